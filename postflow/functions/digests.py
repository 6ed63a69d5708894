"""Hash digests for comparing long content without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

_HEX_DIGEST_LENGTH = 64


def content_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 of the full values, equal for two rows if and only if all `columns` match.

    Each value is length-prefixed, with -1 for null, so null differs from the empty string and
    field boundaries are unambiguous.
    """
    parts = []
    for name in columns:
        text = col(name).cast("string")
        parts += [coalesce(octet_length(text), lit(-1)).cast("string"), text]
    return unhex(sha2(concat_ws(":", *parts), 256))


def hash_if_long(text: Column) -> Column:
    """Hash long strings with SHA-256. Unhashed strings are too short to collide with a digest."""
    return when(octet_length(text) < _HEX_DIGEST_LENGTH, text).otherwise(
        sha2(text, 256)
    )
