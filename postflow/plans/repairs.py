"""Idempotent repair jobs for the incremental table.

Stop the table's loader first: these jobs overwrite the table and would lose concurrent appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from postflow.functions.counts import parse_count
from postflow.operators.joins import salted_join
from postflow.operators.rows import dedup_by_key
from postflow.schemas import INCREMENTAL_TABLE, KEY
from postflow.session import cached, materialize
from postflow.sources.files import set_aside
from postflow.sources.store import TableStore


def repair_keys(
    store: TableStore, removed: str, table: str = INCREMENTAL_TABLE
) -> DataFrame:
    """Keep one row per non-null key, from its earliest batch. Back up and return the removed rows.

    The backup is written before the table changes. It stores identical rows once, with their count
    in `copies`. Full rows are shuffled only once, by digest rather than by key.
    """
    df = store.read(table, "batch_id")
    row_struct = struct(*df.columns)
    hashed_df = df.withColumn("digest", unhex(sha2(to_json(row_struct), 256)))
    candidates_df = hashed_df.filter(col(KEY).isNotNull()).select(
        KEY, "batch_id", "digest"
    )
    retained_df = dedup_by_key(candidates_df, [KEY], ["batch_id"]).select(
        "digest", lit(1).alias("kept")
    )
    distinct_df = hashed_df.groupBy("digest").agg(
        first(row_struct).alias("stored"), count("*").alias("copies")
    )
    removed_count = (col("copies") - zeroifnull("kept")).alias("copies")
    with cached(distinct_df.join(retained_df, "digest", "left")) as flagged_df:
        removed_df = set_aside(
            flagged_df.select("stored.*", removed_count).filter("copies > 0"), removed
        )
        store.overwrite(flagged_df.filter("kept = 1").select("stored.*"), table)
    return removed_df


def backfill_follower_counts(
    source: DataFrame, store: TableStore, table: str = INCREMENTAL_TABLE
) -> DataFrame:
    """Fill null follower counts with the latest parseable upstream value for each key.

    Only rows with a null count are joined; the others are copied without a shuffle.
    Returns `unique_id`, `title`, `batch_id`, `follower_count` and `was_filled` for every row.
    """
    latest_counts_df = (
        source.select(
            KEY, "row_id", parse_count(col("follower_count")).alias("followers")
        )
        .dropna()
        .groupBy(KEY)
        .agg(max_by("followers", "row_id").alias("follower_count"))
    )
    df = store.read(table, "batch_id")
    has_count = col("follower_count").isNotNull()
    missing_count_df = df.filter(~has_count).drop("follower_count")
    backfilled_df = materialize(
        salted_join(missing_count_df, latest_counts_df, [KEY], "left")
    )
    unchanged_df = df.filter(has_count).withColumn("was_filled", lit(False))
    updated_df = unchanged_df.unionByName(
        backfilled_df.withColumn("was_filled", has_count)
    )
    report_df = materialize(
        updated_df.select(KEY, "title", "batch_id", "follower_count", "was_filled")
    )
    if not backfilled_df.filter(has_count).isEmpty():
        store.overwrite(updated_df.drop("was_filled"), table)
    return report_df


def purge_orphans(
    source: DataFrame,
    store: TableStore,
    removed: str,
    table: str = INCREMENTAL_TABLE,
    even_all: bool = False,
) -> DataFrame:
    """Delete posts that no longer exist upstream. Back up and return the removed rows.

    Loads are insert-only, so upstream deletes would otherwise never propagate. Rows with a null key
    cannot be matched and are retained. Also works on the snapshot table. An upstream table with no
    matching keys is likely a mistake, and raises `ValueError` unless `even_all` is set.
    """
    df = store.read(table, "index")
    upstream_keys_df = (
        source.select(KEY).distinct().withColumn("is_upstream", lit(True))
    )
    is_orphan = col(KEY).isNotNull() & col("is_upstream").isNull()
    with cached(salted_join(df, upstream_keys_df, [KEY], "left")) as flagged_df:
        is_unsafe_purge = not even_all and flagged_df.filter("is_upstream").isEmpty()
        if is_unsafe_purge and not flagged_df.filter(is_orphan).isEmpty():
            raise ValueError(f"The upstream table has none of the posts in {table}")
        orphans_df = set_aside(
            flagged_df.filter(is_orphan).select(*df.columns), removed
        )
        if not orphans_df.isEmpty():
            store.overwrite(flagged_df.filter(~is_orphan).select(*df.columns), table)
    return orphans_df


def repack_table(store: TableStore, table: str = INCREMENTAL_TABLE) -> None:
    """Compact the small files that repeated loads have added to a Parquet table."""
    store.overwrite(store.read(table).hint("rebalance"), table)
