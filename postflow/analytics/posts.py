"""Helpers for deduplicating arrivals into unique posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postflow.operators.rows import dedup_by_key
from postflow.schemas import ARRIVAL_ORDER, KEY


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null key. The empty string is a valid key."""
    return df.filter(col(KEY).isNotNull())


def first_arrivals(arrivals: DataFrame, *columns: str) -> DataFrame:
    """Return the key, arrival time, arrival id and `columns` of each post's first arrival."""
    projected = drop_null_keys(arrivals).select(KEY, *ARRIVAL_ORDER, *columns)
    return dedup_by_key(projected, [KEY], ARRIVAL_ORDER)
