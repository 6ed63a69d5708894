"""Join helpers for arbitrarily large tables and skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from postflow.operators.skew import HOT_KEY_ROWS, find_hot_keys
from postflow.session import get_shuffle_partitions

# Probe keys are broadcast as 64-bit hashes, so this also limits the broadcast size.
MAX_PROBED_KEYS = 1_000_000

# Use more salts than tasks to balance the load when several salts hash to the same partition.
_SALTS_PER_TASK = 8

# Matches types that Spark cannot hash, at any nesting depth.
_UNHASHABLE = re.compile(r"\b(?:map<|variant\b(?!:))")


def prefilter_by_keys(
    table: DataFrame, probe_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return a subset of `table` containing at least every row whose key occurs in `probe_df`.

    `row_count` is an upper bound on the rows in `probe_df`. If it is small, `table` is filtered
    during the scan so a later join does not shuffle all of it. Otherwise it is returned unchanged.
    """
    if row_count > MAX_PROBED_KEYS:
        return table
    key_hashes = broadcast(probe_df.select(xxhash64(*keys).alias("wanted_hash")))
    return table.join(key_hashes, xxhash64(*keys) == col("wanted_hash"), "left_semi")


def anti_join_existing(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` (one row per key) to the keys absent from `existing`. Null keys never match."""
    return df.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting hot keys to reduce skew.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. A hot key gets one salt per
    `rows_per_salt` rows and its lookup row is replicated once per salt, so other keys add no
    overhead. The keys of `df` are counted eagerly in a separate pass.
    """
    hot_keys = find_hot_keys(df, keys, over=rows_per_salt)
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    required_salts = coalesce(ceil(col("hot_rows") / rows_per_salt), lit(1))
    salt_count = least(
        required_salts, lit(_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )

    def add_hot_key_counts(side: DataFrame) -> DataFrame:
        return side.join(hot_keys, xxhash64(*keys) == col("hot_hash"), "left")

    hashable_columns = [
        name for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
    ]
    # The input partition id separates identical rows and, unlike a random value, is retry-safe.
    row_hash = xxhash64(spark_partition_id(), *hashable_columns)
    salt = when(salt_count > 1, pmod(row_hash, salt_count)).otherwise(0)
    salted = add_hot_key_counts(df).select(*df.columns, salt.alias("salt"))
    replicated_lookup = add_hot_key_counts(lookup).select(
        *lookup.columns, explode(sequence(lit(0), salt_count - 1)).alias("salt")
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
