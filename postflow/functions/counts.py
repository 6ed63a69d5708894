"""Parse follower counts such as `742`, `25k` or `1.2M`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    substring,
    when,
)

# `\z` matches only at the end of the string, whereas `$` also matches before a trailing newline.
_COUNT_PATTERN = r"\A *([0-9]{1,12}(?:\.[0-9]{1,6})?)[kKmM]? *\z"
_INTEGER_PATTERN = r"\A *([+-]?[0-9]+) *\z"
_INTEGER_WITH_FRACTION_PATTERN = r"\A *([+-]?[0-9]+)(?:\.[0-9]*)? *\z"


def _extract_number(text: Column, pattern: str, data_type: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast(data_type)


def parse_count(text: Column) -> Column:
    """Parse a count to its exact value, or return null if the text is not a valid count.

    The suffixes `k` and `m` are case-insensitive. Arithmetic is decimal, so `4.35k` is 4350, and
    any remaining fraction is truncated. Signs, commas and exponents are invalid.
    """
    suffix = substring(rtrim(text), -1, 1)
    multiplier = (
        when(suffix.isin("k", "K"), 1_000)
        .when(suffix.isin("m", "M"), 1_000_000)
        .otherwise(1)
    )
    return floor(
        _extract_number(text, _COUNT_PATTERN, "decimal(18,6)") * multiplier
    ).cast("bigint")


def parse_strict_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; return null for anything else."""
    return _extract_number(text, _INTEGER_PATTERN, "int")


def lenient_int(text: Column) -> Column:
    """Parse like `parse_strict_int`, but accept and truncate a fractional part."""
    return _extract_number(text, _INTEGER_WITH_FRACTION_PATTERN, "int")


def expand_count_suffix(text: Column) -> Column:
    """Replace a trailing `k` or `M` with zeros (legacy batch rule), so `1.5k` becomes `1.5000`."""
    return (
        when(text.endswith("k"), replace(text, lit("k"), lit("000")))
        .when(text.endswith("M"), replace(text, lit("M"), lit("000000")))
        .otherwise(text)
    )


def parse_count_old_rule(text: Column) -> Column:
    """Parse a count with the legacy streaming rule, kept to explain the counts it stored.

    It recognizes only lowercase suffixes, matches them anywhere in the text and truncates the
    fraction before multiplying: `3M` is null, `k5` is 5000 and `1.5k` is 1000.
    """
    suffix = when(text.contains("k"), "k").when(text.contains("m"), "m").otherwise("")
    multiplier = when(suffix == "k", 1_000).when(suffix == "m", 1_000_000).otherwise(1)
    return lenient_int(replace(text, suffix)).cast("bigint") * multiplier
