"""Insert-only loads into the incremental table, each identified by a batch id.

Previously loaded keys are read from the table itself, which makes loads idempotent: after a
failure at any point, rerunning the load inserts exactly the keys that are still missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_arrays,
    unix_date,
    when,
    zeroifnull,
)

from postflow.functions.json_text import parse_json_object
from postflow.functions.submissions import validate_submission
from postflow.functions.text import decode_payload
from postflow.functions.times import week_start
from postflow.operators.joins import anti_join_existing
from postflow.operators.rows import dedup_by_key, flatten_struct
from postflow.plans.cleaning import clean_for_incremental
from postflow.plans.ingest import filter_valid_requests
from postflow.schemas import (
    ARRIVAL_ORDER,
    DEAD_LETTER_TABLE,
    INCREMENTAL_POST,
    INCREMENTAL_TABLE,
    KEY,
    MESSAGE_ORDER,
    POST,
    STREAMED_POST,
    select_fields,
    drop_fields,
)
from postflow.session import cached, materialize, new_run_id
from postflow.sources.files import set_aside
from postflow.sources.lake import (
    Lake,
    filter_corrupt_records,
    filter_valid_records,
    if_corrupt,
    is_corrupt,
)
from postflow.sources.ledger import LoadLedger
from postflow.sources.store import TableStore

_LAKE_ORDER = ("stored_at", "object_name", "line_order")


def insert_if_absent(
    df: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    split_by: str | None = None,
    row_count: int | None = None,
) -> None:
    """Append the rows whose key is not yet in the table. Existing rows are never updated.

    `df` must have one row per key. Only the table's key columns are read. Given `row_count`, an
    upper bound on the size of `df`, a small batch looks up only its own keys.
    """
    if store.exists(table):
        if row_count is None:
            existing_df = store.read(table, split_by)
        else:
            existing_df = store.look_up(table, df, keys, row_count, split_by)
        df = anti_join_existing(df, existing_df, keys)
    store.append(df, table)


def table_rows(posts: DataFrame, batch_id: Column) -> DataFrame:
    """Clean raw posts, add `batch_id` and select the incremental table's columns."""
    cleaned_df = clean_for_incremental(posts).withColumn(
        "batch_id", batch_id.cast("bigint")
    )
    return cleaned_df.select(*INCREMENTAL_POST.names)


def append_new_posts(
    records_df: DataFrame,
    order_by: Sequence[str],
    batch_id: Column,
    store: TableStore,
    table: str = INCREMENTAL_TABLE,
    row_count: int | None = None,
) -> None:
    """Clean the first record of each new, non-null key and append it under `batch_id`."""
    batch_df = table_rows(dedup_by_key(records_df, [KEY], order_by), batch_id)
    insert_if_absent(batch_df, store, table, [KEY], "batch_id", row_count)


def backfill_from_lake(
    lake: Lake, store: TableStore, rejects: str, table: str = INCREMENTAL_TABLE
) -> int:
    """Backfill the lake posts that the stream missed as a single batch, and return its batch id.

    A line that is corrupt or has no key is identified by its file position, which is unique and
    never matches the table. A single lake scan therefore yields both the new posts and the rejects.
    """
    key_identity = concat(lit("key "), KEY)
    line_identity = concat_ws(
        " ", lit("line"), col("line_order").cast("string"), "object_name"
    )
    records_df = (
        lake.scan(POST)
        .withColumn("problem", coalesce("problem", when(col(KEY).isNull(), "no_key")))
        .withColumn(
            "identity", when(is_corrupt(), line_identity).otherwise(key_identity)
        )
        .withColumn("raw_text", if_corrupt("raw_text"))
    )
    store.create(table, INCREMENTAL_POST)
    existing_df = store.read(table, "batch_id").select(key_identity.alias("identity"))
    deduped_df = dedup_by_key(records_df, ["identity"], _LAKE_ORDER)
    with cached(anti_join_existing(deduped_df, existing_df, ["identity"])) as new_df:
        set_aside(filter_corrupt_records(new_df), rejects)
        batch_id = LoadLedger(store).next_number(f"backfill-{new_run_id()}", 0)
        store.append(table_rows(filter_valid_records(new_df), lit(batch_id)), table)
    return batch_id


def load_dead_letters(
    store: TableStore,
    letters_table: str = DEAD_LETTER_TABLE,
    table: str = INCREMENTAL_TABLE,
) -> int:
    """Reprocess dead letters whose only error is the type of `index`, and return the batch id.

    Producers that skip validation send `"7"` or `7.0`, which validation would have coerced to 7.
    Keys that have since been loaded are skipped, and the dead-letter table is not modified.
    """
    payload = decode_payload(col("msg_value"))
    coerced_fields = select_fields(STREAMED_POST, "index", KEY)
    other_fields = drop_fields(STREAMED_POST, *coerced_fields.names)
    dead_letters_df = store.read(letters_table, "msg_partition").filter(
        col("reason") == "wrong_type"
    )
    validated_df = flatten_struct(
        dead_letters_df, validate_submission(payload, coerced_fields)
    )
    posts_df = flatten_struct(
        filter_valid_requests(validated_df), parse_json_object(payload, other_fields)
    )
    batch_id = LoadLedger(store).next_number(f"dead-letters-{new_run_id()}", 0)
    records_df = posts_df.select(*MESSAGE_ORDER, *STREAMED_POST.names)
    append_new_posts(records_df, MESSAGE_ORDER, lit(batch_id), store, table)
    return batch_id


def load_by_week(
    arrivals: DataFrame,
    store: TableStore,
    table: str = INCREMENTAL_TABLE,
    stream_id: str = "weekly-catch-up",
) -> DataFrame:
    """Backfill the table with one batch per week of arrivals, and return row counts per batch.

    Each key is assigned to the week of its first arrival, so all weeks are loaded in one pass
    rather than sequentially. A week's ledger epoch is its Monday, as days since 1970, so
    reloading a week reuses its batch id.
    """
    week = week_start(col("arrived_at"))
    weekly_counts_df = materialize(
        arrivals.groupBy(week.alias("week_start")).agg(
            count("*").alias("received"), count_if(col(KEY).isNull()).alias("rejected")
        )
    )
    epochs = sorted(
        day for (day,) in weekly_counts_df.select(unix_date("week_start")).collect()
    )
    batch_ids = LoadLedger(store).numbers(stream_id, epochs)
    batch_id_by_epoch = map_from_arrays(
        lit(list(batch_ids)).cast("array<int>"),
        lit(list(batch_ids.values())).cast("array<bigint>"),
    )

    def count_rows_per_batch(count_column: str) -> DataFrame:
        return (
            store.read(table, "batch_id")
            .groupBy("batch_id")
            .agg(count("*").alias(count_column))
        )

    store.create(table, INCREMENTAL_POST)
    counts_before_df = materialize(count_rows_per_batch("rows_before"))
    keyed_df = arrivals.filter(col(KEY).isNotNull()).drop("sent_at", "downloaded")
    append_new_posts(
        keyed_df, ARRIVAL_ORDER, batch_id_by_epoch[unix_date(week)], store, table
    )

    initial_row_count = counts_before_df.agg(zeroifnull(F.sum("rows_before"))).scalar()
    appended_count = zeroifnull("rows_after") - zeroifnull("rows_before")
    return (
        weekly_counts_df.withColumn(
            "batch_id", batch_id_by_epoch[unix_date("week_start")]
        )
        .join(counts_before_df, "batch_id", "left")
        .join(count_rows_per_batch("rows_after"), "batch_id", "left")
        .select(
            "week_start",
            "batch_id",
            "received",
            "rejected",
            appended_count.alias("appended"),
            (col("received") - col("rejected") - appended_count).alias("skipped"),
            (
                initial_row_count
                + F.sum(appended_count).over(Window.orderBy("week_start"))
            ).alias("table_rows"),
        )
    )
