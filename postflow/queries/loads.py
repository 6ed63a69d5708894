"""Load and repair jobs for the incremental table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, zeroifnull

from postflow.analytics.posts import drop_null_keys
from postflow.operators.joins import anti_join_existing
from postflow.plans.incremental import (
    backfill_from_lake,
    load_by_week,
    load_dead_letters,
)
from postflow.plans.repairs import backfill_follower_counts, purge_orphans, repair_keys
from postflow.plans.rollback import roll_back, label_rollback_rows
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import (
    Workspace,
    open_input_lake,
    open_input_topic,
    split_into_time_batches,
)
from postflow.schemas import (
    INCREMENTAL_TABLE,
    KEY,
    LEDGER_TABLE,
    MESSAGE_ORDER,
    SOURCE_TABLE,
)
from postflow.sources.dataset import stream_table
from postflow.sources.files import ensure_folder
from postflow.sources.ledger import LoadLedger
from postflow.sources.store import CatalogStore, TableStore
from postflow.streaming.intake import relay_requests
from postflow.streaming.loading import (
    RECEIPTS_TABLE,
    UNSEEN_TABLE,
    divert_dead_letters,
    load_topic,
    load_with_receipts,
    pass_unseen_keys,
)
from postflow.streaming.runner import Progress


def _run_loader(workspace: Workspace, store: TableStore, config: Progress) -> None:
    load_topic(
        workspace.topic, store, workspace.path("unusable"), config
    ).awaitTermination()


def _read_appended_rows(workspace: Workspace) -> DataFrame:
    """Return the rows appended to the incremental table in this workspace.

    Existing rows may have batch IDs missing from the ledger, so filtering by ID is not enough.
    """
    last_batch_id = (
        workspace.given(LEDGER_TABLE).agg(zeroifnull(F.max("batch_id"))).first()[0]
    )
    is_newer_batch = col("batch_id") > last_batch_id
    stored_df = drop_null_keys(workspace.store.read(INCREMENTAL_TABLE)).filter(
        is_newer_batch
    )
    return anti_join_existing(
        stored_df, workspace.given(INCREMENTAL_TABLE).filter(is_newer_batch), [KEY]
    )


def topic_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the topic into the incremental table and return the new rows."""
    workspace = Workspace(spark, sf_dir)
    topic = open_input_topic(spark, sf_dir)
    store = workspace.store_with_copies(INCREMENTAL_TABLE, LEDGER_TABLE)
    load_topic(
        topic, store, workspace.path("unusable"), workspace.progress
    ).awaitTermination()
    return _read_appended_rows(workspace)


TOPIC_INCREMENTAL_LOAD_SQL = sql.incremental_load_sql(
    f"SELECT * FROM ({sql.PARSED_MESSAGES}) WHERE reason IS NULL", MESSAGE_ORDER
)


def request_to_incremental_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream requests through the topic into the incremental table and return the new rows."""
    workspace = Workspace(spark, sf_dir)
    requests = stream_table(spark, sf_dir, "api_requests")
    store = workspace.store_with_copies(INCREMENTAL_TABLE, LEDGER_TABLE)
    intake_config = Progress(workspace.path("intake_progress"))
    relay_requests(
        requests, workspace.topic, workspace.path("rejects"), intake_config
    ).awaitTermination()
    _run_loader(workspace, store, workspace.progress)
    return _read_appended_rows(workspace).drop("poster_name")


REQUEST_TO_INCREMENTAL_TABLE_SQL = f"""
SELECT * EXCLUDE (poster_name)
FROM ({sql.incremental_load_sql(sql.VALID_REQUESTS, ("received_at", "request_id"))})"""


def topic_live_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish messages in three batches while the loader is running and return its receipts."""
    workspace = Workspace(spark, sf_dir)
    store = workspace.store_with_copies(INCREMENTAL_TABLE, LEDGER_TABLE)
    messages = workspace.given("topic_messages")
    cutoffs = (
        messages.agg(percentile_approx("msg_offset", [1 / 3, 2 / 3], 100)).first()[0]
        or []
    )
    predicates = [
        lit(False),
        *[col("msg_offset") < cutoff for cutoff in cutoffs],
        lit(True),
    ]

    ensure_folder(spark, workspace.topic.path)
    config = Progress(workspace.progress.checkpoint, interval="1 second")
    query = load_with_receipts(
        workspace.topic, store, workspace.path("unusable"), config
    )
    try:
        for before_start, before_end in pairwise(predicates):
            workspace.topic.append(messages.filter(~before_start & before_end))
            query.processAllAvailable()
    finally:
        query.stop()
    return store.read(RECEIPTS_TABLE)


class PlannedCrash(Exception):
    """Raised to simulate a crash in the recovery test."""


class _CrashingStore(CatalogStore):
    """Store that fails just before its first incremental table append and just after its third."""

    _appends = 0

    def append(self, df: DataFrame, table: str) -> None:
        is_incremental = table == INCREMENTAL_TABLE
        self._appends += is_incremental
        if is_incremental and self._appends == 1:
            raise PlannedCrash("before an append")
        super().append(df, table)
        if is_incremental and self._appends == 3:
            raise PlannedCrash("after an append")


def topic_load_crash_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental load with injected failures and return the final table.

    Neither the table nor the ledger exists initially, and each of three runs receives another
    third of the topic. Run 1 crashes before appending batch 1. Run 2 replays batch 1 and crashes
    after appending batch 2. Run 3 replays batch 2 and completes. A final run with a fresh
    checkpoint reprocesses the whole topic.
    """
    workspace = Workspace(spark, sf_dir)
    crashing_store = _CrashingStore(spark, workspace.store.database)
    for messages in split_into_time_batches(
        workspace.given("topic_messages"), "msg_ts", 3
    ):
        workspace.topic.append(messages)
        try:
            _run_loader(workspace, crashing_store, workspace.progress)
        except StreamingQueryException as exc:
            if PlannedCrash.__name__ not in str(exc):
                raise
    _run_loader(workspace, workspace.store, Progress(workspace.path("new_progress")))
    loaded_df = workspace.store.read(INCREMENTAL_TABLE)
    return loaded_df.select(KEY, "index", "title", "follower_count", "batch_id")


def stream_unseen_key_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the arrivals and return those whose key is not in the incremental table."""
    workspace = Workspace(spark, sf_dir)
    arrivals = stream_table(spark, sf_dir, "post_arrivals").select(
        "arrival_id", "arrived_at", KEY, "title", "follower_count", "category"
    )
    store = workspace.store_with(INCREMENTAL_TABLE)
    pass_unseen_keys(arrivals, store, workspace.progress).awaitTermination()
    return store.read(UNSEEN_TABLE).select(*arrivals.columns)


STREAM_UNSEEN_KEY_FILTER_SQL = """
SELECT arrival_id, arrived_at, unique_id, title, follower_count, category
FROM post_arrivals ANTI JOIN loaded_posts USING (unique_id)"""


def numbered_weekly_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the arrivals as one numbered batch per week and return row counts for each batch."""
    workspace = Workspace(spark, sf_dir)
    store = workspace.store_with_copies(INCREMENTAL_TABLE, LEDGER_TABLE)
    return load_by_week(workspace.given("post_arrivals"), store)


NUMBERED_WEEKLY_LOADS_SQL = f"""
WITH new_posts AS (SELECT arrival_id FROM ({sql.POSTS}) ANTI JOIN loaded_posts USING (unique_id)),
weeks AS (
  SELECT date_trunc('week', arrived_at)::DATE AS week_start, count(*) AS received,
    count(*) - count(unique_id) AS rejected, count(new_posts.arrival_id) AS appended
  FROM post_arrivals LEFT JOIN new_posts USING (arrival_id) GROUP BY ALL)
SELECT week_start,
  (SELECT coalesce(max(batch_id), 0) FROM load_ledger) + row_number() OVER so_far AS batch_id,
  received, rejected, appended, received - rejected - appended AS skipped,
  ((SELECT count(*) FROM loaded_posts) + sum(appended) OVER so_far)::BIGINT AS table_rows
FROM weeks WINDOW so_far AS (ORDER BY week_start)"""


def lake_backfill_missing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill lake posts missing from the incremental table and return the new rows."""
    workspace = Workspace(spark, sf_dir)
    store = workspace.store_with_copies(INCREMENTAL_TABLE, LEDGER_TABLE)
    backfill_from_lake(open_input_lake(spark, sf_dir), store, workspace.path("rejects"))
    return _read_appended_rows(workspace).drop("poster_name")


def dead_letter_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load dead letters that only need `index` coerced to an integer and return the new rows."""
    workspace = Workspace(spark, sf_dir)
    topic = open_input_topic(spark, sf_dir)
    store = workspace.store_with_copies(INCREMENTAL_TABLE, LEDGER_TABLE)
    divert_dead_letters(topic, store, workspace.progress).awaitTermination()
    load_dead_letters(store)
    return _read_appended_rows(workspace)


DEAD_LETTER_RECOVERY_SQL = sql.incremental_load_sql(
    f"""
    SELECT * FROM (
      SELECT * REPLACE ({sql.integer_field_sql("'index'")} AS index)
      FROM ({sql.PARSED_MESSAGES}) WHERE reason = 'wrong_type')
    WHERE index IS NOT NULL""",
    MESSAGE_ORDER,
)


def orphaned_post_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge posts deleted upstream from the incremental table and return the remaining rows."""
    workspace = Workspace(spark, sf_dir)
    store = workspace.store_with(INCREMENTAL_TABLE)
    purge_orphans(
        workspace.given(SOURCE_TABLE), store, workspace.path("removed"), even_all=True
    )
    return store.read(INCREMENTAL_TABLE)


ORPHANED_POST_PURGE_SQL = """
SELECT * FROM loaded_posts
WHERE unique_id IS NULL OR unique_id IN (SELECT unique_id FROM source_posts)"""


def incremental_table_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the table by key and return it with the number of rows removed per key."""
    workspace = Workspace(spark, sf_dir)
    removed_df = repair_keys(
        workspace.store_with(INCREMENTAL_TABLE), workspace.path("removed")
    )
    removed_counts = removed_df.groupBy(KEY).agg(F.sum("copies").alias("removed_rows"))
    return (
        workspace.store.read(INCREMENTAL_TABLE)
        .join(removed_counts, KEY, "left")
        .fillna(0, "removed_rows")
    )


def load_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the latest loader run and label each row as `kept`, `freed` or `dropped`."""
    workspace = Workspace(spark, sf_dir)
    workspace.store_with(INCREMENTAL_TABLE)
    store = workspace.store_with_copies(LEDGER_TABLE)
    start_batch_id = LoadLedger(store).latest_run_start()
    if start_batch_id is None:
        rolled_back_df = store.read(INCREMENTAL_TABLE).filter(lit(False))
    else:
        rolled_back_df = roll_back(store, workspace.path("withdrawn"), start_batch_id)
    return label_rollback_rows(store.read(INCREMENTAL_TABLE), rolled_back_df)


LOAD_ROLLBACK_SQL = """
WITH judged AS (
  SELECT *, (batch_id >= (
    SELECT min(batch_id) FROM load_ledger
    WHERE stream_id = (SELECT arg_max(stream_id, batch_id) FROM load_ledger))) IS NOT TRUE AS stays
  FROM loaded_posts)
SELECT * EXCLUDE (stays),
  CASE WHEN stays THEN 'kept'
       WHEN unique_id IS NULL OR bool_or(stays) OVER (PARTITION BY unique_id) THEN 'dropped'
       ELSE 'freed' END AS row_state
FROM judged"""


def follower_count_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the incremental table's null follower counts from upstream and flag filled rows."""
    workspace = Workspace(spark, sf_dir)
    return backfill_follower_counts(
        workspace.given(SOURCE_TABLE), workspace.store_with(INCREMENTAL_TABLE)
    )


FOLLOWER_COUNT_BACKFILL_SQL = f"""
WITH upstream AS (
  SELECT unique_id, {sql.PARSED_FOLLOWER_COUNT} AS followers FROM source_posts WHERE followers IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY row_id DESC) = 1)
SELECT unique_id, title, batch_id, coalesce(stored.follower_count, followers) AS follower_count,
  stored.follower_count IS NULL AND followers IS NOT NULL AS was_filled
FROM loaded_posts AS stored LEFT JOIN upstream USING (unique_id)"""
