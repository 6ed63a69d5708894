"""Rollback of the batches written by a faulty loader run. Stop the table's loader first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from postflow.operators.joins import salted_join
from postflow.schemas import INCREMENTAL_TABLE, KEY
from postflow.sources.files import set_aside
from postflow.sources.ledger import LoadLedger
from postflow.sources.store import TableStore

ROLLBACK_TABLE = "load_rollbacks"


def roll_back(
    store: TableStore, removed: str, cut: int, table: str = INCREMENTAL_TABLE
) -> DataFrame:
    """Delete all batches from batch id `cut` onward, and return the removed rows.

    The batch ids are first reserved in the ledger and recorded in `load_rollbacks`, and the rows
    are backed up, so an interruption loses no data. A rerun reuses the recorded range and leaves
    later batches intact. Those batches can reload the deleted keys, as the table no longer has them.
    """
    df = store.read(table, "batch_id")
    is_rolled_back = (
        col("batch_id")
        .between(cut, _get_last_rolled_back_batch_id(store, df, cut))
        .eqNullSafe(True)
    )
    removed_df = set_aside(df.filter(is_rolled_back), removed, f"from-load-{cut}")
    if not df.filter(is_rolled_back).isEmpty():
        store.overwrite(df.filter(~is_rolled_back), table)
    return removed_df


def label_rollback_rows(retained_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Union the retained and removed rows, labeling each with a `row_state`.

    Retained rows are `kept`. A removed row is `freed` if its key is non-null and absent from the
    retained rows, and `dropped` otherwise.
    """
    retained_keys_df = (
        retained_df.select(KEY).distinct().withColumn("is_held", lit(True))
    )
    is_freed = col(KEY).isNotNull() & col("is_held").isNull()
    labeled_df = salted_join(removed_df, retained_keys_df, [KEY], "left").select(
        *retained_df.columns, when(is_freed, "freed").otherwise("dropped")
    )
    return retained_df.withColumn("row_state", lit("kept")).union(labeled_df)


def _get_last_rolled_back_batch_id(store: TableStore, df: DataFrame, cut: int) -> int:
    if store.exists(ROLLBACK_TABLE):
        existing_rollback = (
            store.read(ROLLBACK_TABLE).filter(col("first_batch_id") == cut).first()
        )
        if existing_rollback:
            return existing_rollback.last_batch_id
    ledger = LoadLedger(store)
    last_batch_id = max(
        df.agg(zeroifnull(F.max("batch_id"))).first()[0], ledger.last_batch_id()
    )
    if last_batch_id >= cut:
        ledger.reserve_through(last_batch_id, f"rollback-from-{cut}")
        bounds = [lit(batch_id).cast("bigint") for batch_id in (cut, last_batch_id)]
        entry_df = store.spark.range(1, numPartitions=1).select(*bounds)
        store.append(entry_df.toDF("first_batch_id", "last_batch_id"), ROLLBACK_TABLE)
    return last_batch_id
