"""Record reconciliation between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.analytics import audits
from postflow.plans.cleaning import clean_for_snapshot
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import open_input_lake, open_input_topic
from postflow.sources.dataset import read_table
from postflow.sources.lake import filter_valid_records


def _read_tables(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, sf_dir, name) for name in names]


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lake records kept by a snapshot rebuild and dropped by each cleaning rule."""
    return audits.snapshot_funnel(open_input_lake(spark, sf_dir).scan())


CLEANING_FUNNEL_SQL = f"""
WITH judged AS (
  SELECT CASE
    WHEN reason IS NOT NULL THEN 'corrupt'
    WHEN row_number() OVER (PARTITION BY reason, {sql.SNAPSHOT_COLUMNS_SQL}) > 1 THEN 'repeat'
    WHEN (is_image_or_video IN {sql.MEDIA_TYPES_SQL}) IS NOT TRUE THEN 'bad_media'
    WHEN (category IN {sql.CATEGORIES_SQL}) IS NOT TRUE THEN 'bad_category'
    ELSE 'kept' END AS outcome
  FROM ({sql.LAKE_RECORDS}))
SELECT outcome, count(judged.outcome) AS records
FROM (SELECT unnest(['corrupt', 'repeat', 'bad_media', 'bad_category', 'kept']) AS outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""


def snapshot_incremental_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the snapshot and incremental tables by key."""
    return audits.reconcile_tables(
        *_read_tables(spark, sf_dir, "snapshot_posts", "loaded_posts")
    )


_CONTENT_SETS = """
SELECT unique_id, count(*) AS n,
  list_sort(list(DISTINCT [title, description, tag_list, image_src])) AS contents"""
SNAPSHOT_INCREMENTAL_RECONCILE_SQL = f"""
WITH s AS ({_CONTENT_SETS} FROM snapshot_posts WHERE corrupt_record IS NULL GROUP BY unique_id),
l AS ({_CONTENT_SETS} FROM loaded_posts GROUP BY unique_id)
SELECT unique_id,
  CASE WHEN l.n IS NULL THEN 'snapshot_only' WHEN s.n IS NULL THEN 'loaded_only'
       WHEN s.contents IS DISTINCT FROM l.contents THEN 'different' ELSE 'same' END AS status,
  coalesce(s.n, 0) AS snapshot_rows, coalesce(l.n, 0) AS loaded_rows
FROM s FULL JOIN l USING (unique_id) WHERE unique_id IS NOT NULL"""


def archive_completeness_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payloads the archiver lost or duplicated, and lake files with no matching message."""
    messages = open_input_topic(spark, sf_dir).read()
    return audits.audit_archive(messages, open_input_lake(spark, sf_dir).objects())


ARCHIVE_COMPLETENESS_AUDIT_SQL = f"""
WITH topic AS (
  SELECT msg_value AS content, count(*) AS n FROM ({sql.MESSAGES})
  WHERE msg_value IS NOT NULL GROUP BY content),
lake AS (
  SELECT encode(body) AS content, count(*) AS n FROM lake_objects
  WHERE ends_with(object_name, '.json') GROUP BY content)
SELECT sha256(content) AS content_sha256, octet_length(content)::INTEGER AS content_bytes,
  coalesce(topic.n, 0) AS topic_copies, coalesce(lake.n, 0) AS lake_copies,
  CASE WHEN lake_copies < topic_copies THEN 'missing' ELSE 'surplus' END AS status
FROM topic FULL JOIN lake USING (content) WHERE topic_copies <> lake_copies"""


def archive_daily_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily share of new payloads missing from the lake, to locate archiver outages."""
    messages = open_input_topic(spark, sf_dir).read()
    return audits.archive_coverage(messages, open_input_lake(spark, sf_dir).lines())


ARCHIVE_DAILY_COVERAGE_SQL = f"""
SELECT sent_day, count(*) AS payloads, count(*) - count(raw_text) AS missing,
  missing / payloads AS missing_share
FROM (SELECT payload, min(msg_ts)::DATE AS sent_day FROM ({sql.ARCHIVABLE_MESSAGES}) GROUP BY payload)
  LEFT JOIN (SELECT DISTINCT raw_text FROM ({sql.ALL_LAKE_LINES})) ON payload = raw_text
GROUP BY sent_day"""


def source_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many source table keys have arrived and how many are loaded, per category."""
    tables = _read_tables(
        spark, sf_dir, "source_posts", "post_arrivals", "loaded_posts"
    )
    return audits.upstream_coverage(*tables)


SOURCE_COVERAGE_SQL = f"""
WITH keys AS (
  SELECT CASE WHEN category IN {sql.CATEGORIES_SQL} THEN category ELSE 'other' END AS category,
    EXISTS (SELECT 1 FROM post_arrivals a WHERE a.unique_id = s.unique_id) AS arrived,
    EXISTS (SELECT 1 FROM loaded_posts l WHERE l.unique_id = s.unique_id) AS loaded
  FROM source_posts s WHERE unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY row_id) = 1)
SELECT category, count(*) AS source_keys, count(*) FILTER (arrived) AS arrived_keys,
  count(*) FILTER (loaded) AS loaded_keys, count(*) FILTER (NOT (arrived OR loaded)) AS unseen_keys,
  loaded_keys / source_keys AS loaded_share
FROM keys GROUP BY category"""


def load_ledger_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the ledger against the incremental table for empty, unrecorded and duplicate loads."""
    return audits.audit_ledger(
        *_read_tables(spark, sf_dir, "load_ledger", "loaded_posts")
    )


LOAD_LEDGER_AUDIT_SQL = """
WITH stored AS (
  SELECT batch_id, unique_id, min(batch_id) OVER (PARTITION BY unique_id) AS first_load
  FROM loaded_posts)
SELECT batch_id, stream_id, count(first_load) AS loaded_rows,
  loaded_rows - count(unique_id) AS null_key_rows,
  count(DISTINCT unique_id) FILTER (first_load = batch_id) AS new_keys,
  loaded_rows - null_key_rows - new_keys AS surplus_rows,
  CASE WHEN stream_id IS NULL THEN 'unrecorded' WHEN loaded_rows = 0 THEN 'empty'
       WHEN null_key_rows > 0 OR surplus_rows > 0 THEN 'dirty' ELSE 'ok' END AS status
FROM load_ledger FULL JOIN stored USING (batch_id) GROUP BY batch_id, stream_id"""


def snapshot_rebuild_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the snapshot rows that a rebuild would keep, add and remove, per category."""
    rebuilt_df = clean_for_snapshot(
        filter_valid_records(open_input_lake(spark, sf_dir).scan())
    )
    return audits.diff_rebuild(read_table(spark, sf_dir, "snapshot_posts"), rebuilt_df)


SNAPSHOT_REBUILD_PREVIEW_SQL = f"""
WITH new AS ({sql.cleaned_snapshot_sql(sql.VALID_LAKE_RECORDS)}),
kept AS (
  SELECT * REPLACE ({sql.CLEANED_DESCRIPTION} AS description, {sql.PARSED_FOLLOWER_COUNT} AS follower_count,
    replace(tag_list, ',', '') AS tag_list)
  FROM (SELECT {sql.SNAPSHOT_COLUMNS_SQL} FROM snapshot_posts WHERE corrupt_record IS NULL)
  INTERSECT ALL FROM new)
SELECT category, count(*) FILTER (side = 'kept') AS kept_rows,
  count(*) FILTER (side = 'new') - kept_rows AS added_rows,
  count(*) FILTER (side = 'old') - kept_rows AS removed_rows
FROM (SELECT category, 'kept' AS side FROM kept UNION ALL SELECT category, 'new' FROM new
      UNION ALL SELECT category, 'old' FROM snapshot_posts)
GROUP BY category"""


def post_delivery_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each post from the source table to both target tables and report where it stalled."""
    return audits.trace_delivery(
        *_read_tables(spark, sf_dir, "source_posts", "api_requests", "topic_messages"),
        open_input_lake(spark, sf_dir).lines(),
        *_read_tables(spark, sf_dir, "snapshot_posts", "loaded_posts"),
    )


POST_DELIVERY_TRACE_SQL = f"""
WITH texts AS (
  SELECT 'request' AS stage, body AS text, received_at AS seen_at FROM api_requests
  UNION ALL SELECT 'message', try(decode(msg_value)), msg_ts FROM ({sql.MESSAGES})
  UNION ALL SELECT 'lake', raw_text, stored_at FROM ({sql.LAKE_LINES})),
carriers AS (
  SELECT stage, doc ->> 'unique_id' AS unique_id, seen_at, NULL AS batch_id
  FROM (SELECT *, {sql.json_object_sql("text")} AS doc FROM texts)
  WHERE json_type(doc, 'unique_id') = 'VARCHAR'
  UNION ALL SELECT 'source', unique_id, NULL, NULL FROM source_posts
  UNION ALL SELECT 'snapshot', unique_id, NULL, NULL FROM snapshot_posts
  UNION ALL SELECT 'loaded', unique_id, NULL, batch_id FROM loaded_posts)
SELECT *, list_filter([
  CASE WHEN source_rows > 0 AND requests = 0 THEN 'submit' END,
  CASE WHEN requests > 0 AND messages = 0 THEN 'publish' END,
  CASE WHEN messages > 0 AND lake_records = 0 THEN 'archive' END,
  CASE WHEN lake_records > 0 AND snapshot_rows = 0 THEN 'rebuild' END,
  CASE WHEN messages > 0 AND loaded_rows = 0 THEN 'load' END],
  lambda step: step IS NOT NULL) AS stuck_at
FROM (
  SELECT unique_id, count(*) FILTER (stage = 'source') AS source_rows,
    count(*) FILTER (stage = 'request') AS requests,
    count(*) FILTER (stage = 'message') AS messages,
    count(*) FILTER (stage = 'lake') AS lake_records,
    count(*) FILTER (stage = 'snapshot') AS snapshot_rows,
    count(*) FILTER (stage = 'loaded') AS loaded_rows,
    min(seen_at) FILTER (stage = 'request') AS first_requested_at,
    min(seen_at) FILTER (stage = 'message') AS first_published_at,
    min(seen_at) FILTER (stage = 'lake') AS first_archived_at, min(batch_id) AS first_batch_id
  FROM carriers WHERE unique_id IS NOT NULL GROUP BY unique_id)"""


def orphaned_post_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored posts that no longer exist in the source table."""
    tables = _read_tables(
        spark, sf_dir, "source_posts", "snapshot_posts", "loaded_posts"
    )
    return audits.find_orphaned_keys(*tables)


ORPHANED_POST_REPORT_SQL = """
SELECT unique_id, coalesce(s.n, 0) AS snapshot_rows, coalesce(l.n, 0) AS loaded_rows
FROM (SELECT unique_id, count(*) AS n FROM snapshot_posts GROUP BY unique_id) s
FULL JOIN (SELECT unique_id, count(*) AS n FROM loaded_posts GROUP BY unique_id) l USING (unique_id)
ANTI JOIN source_posts USING (unique_id)
WHERE unique_id IS NOT NULL"""
