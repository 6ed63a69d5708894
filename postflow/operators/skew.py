"""Hot key detection, so that only skewed keys incur the cost of being split across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, xxhash64

from postflow.session import get_shuffle_partitions

# At or below this row count, the overhead of splitting a key outweighs the benefit.
HOT_KEY_ROWS = 10_000

# A key is hot if it would fill more than a quarter of an average shuffle partition.
_HOT_KEYS_PER_TASK = 4

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], over: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return hot keys with more than `over` rows as a broadcast `(hot_hash, hot_rows)`, or `None`.

    The threshold scales with the total row count, so there are always fewer than four hot keys per
    shuffle partition. Keys are stored as 64-bit hashes, which also bounds the broadcast size.
    """
    counts_df = df.groupBy(xxhash64(*keys).alias("hot_hash")).agg(
        count("*").alias("hot_rows")
    )
    rows_per_task = counts_df.agg(
        F.sum("hot_rows") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    threshold = greatest(lit(over), rows_per_task / _HOT_KEYS_PER_TASK)
    hot_keys = counts_df.filter(col("hot_rows") > threshold).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def route_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    default_fn: Transform,
    hot_key_fn: Transform,
    over: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply `hot_key_fn` to rows with hot keys and `default_fn` to the rest, then union the results.

    Both transforms must produce the same result for a key. `default_fn` is the fast path that
    processes each key in one task, while `hot_key_fn` spreads a key across tasks.
    """
    hot_keys_df = find_hot_keys(df, keys, over)
    if hot_keys_df is None:
        return default_fn(df)
    is_hot = xxhash64(*keys) == col("hot_hash")
    non_skewed_df = default_fn(df.join(hot_keys_df, is_hot, "left_anti"))
    return non_skewed_df.unionByName(
        hot_key_fn(df.join(hot_keys_df, is_hot, "left_semi"))
    )
