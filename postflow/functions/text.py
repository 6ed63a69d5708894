"""Cleaning rules for single text values: tags, categories, placeholders and payload bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
    try_validate_utf8,
    when,
)


def decode_payload(payload: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def has_line_break(text: Column) -> Column:
    """Check whether `text` contains a line feed or a carriage return."""
    return text.contains("\n") | text.contains("\r")


def is_ascii_line(payload: Column) -> Column:
    """Check whether `payload` is non-empty ASCII with no line breaks. Never returns null."""
    text = payload.cast("string")
    is_ascii = is_valid_utf8(text) & (length(text) == octet_length(text))
    return text.isNotNull() & (text != "") & is_ascii & ~has_line_break(text)


def replace_placeholders(
    text: Column, placeholders: Sequence[str], replacement: str | None = None
) -> Column:
    """Replace missing-value placeholders with `replacement`, which defaults to null."""
    return when(text.isin(*placeholders), lit(replacement)).otherwise(text)


def keep_if_listed(
    value: Column, allowed: Sequence[str], default: str | None = None
) -> Column:
    """Return `value` if it is in `allowed`, or `default` for any other value, including null."""
    return when(value.isin(*allowed), value).otherwise(default)


def keep_if_unlisted(value: Column, excluded: Sequence[str]) -> Column:
    """Return `value` if it is not in `excluded`, otherwise null."""
    return when(~value.isin(*excluded), value)


def split_list(text: Column) -> Column:
    """Split `text` on commas without trimming. Null input returns null."""
    return split(text, ",")


def strip_tag_commas(tag_list: Column) -> Column:
    """Remove commas from a tag list to match the format of the long-term table."""
    return replace(tag_list, lit(","))


def tag_array(tag_list: Column) -> Column:
    """Return trimmed, lowercased, distinct tags in first-seen order, or an empty array for null."""
    raw_tags = split_list(lower(coalesce(tag_list, lit(""))))
    return array_distinct(array_remove(transform(raw_tags, lambda tag: trim(tag)), ""))


def find_normalized_matches(text: Column, candidates: Sequence[str]) -> Column:
    """Return the sorted `candidates` in `text`, ignoring case, padding and word separator style."""
    hyphenated = transform(tag_array(text), lambda item: translate(item, " _", "--"))
    return sort_array(array_intersect(hyphenated, lit(list(candidates))))


def extract_terms(texts: Sequence[Column], tag_list: Column) -> Column:
    """Tokenize `texts` into distinct lowercase words, then append the tags prefixed with `#`."""
    text = lower(concat_ws(" ", *texts))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    return concat(
        words, transform(tag_array(tag_list), lambda tag: concat(lit("#"), tag))
    )
