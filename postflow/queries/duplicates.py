"""Duplicate post analysis: redeliveries, edits and reposts under a different key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.analytics import reposts, versions
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import Workspace
from postflow.schemas import CONTENT_FIELDS
from postflow.sources.dataset import read_table


def post_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each post's versions to an SCD Type 2 history table and read it back."""
    workspace = Workspace(spark, sf_dir)
    workspace.store.overwrite(
        versions.version_history(workspace.given("post_arrivals")), "post_versions"
    )
    return workspace.store.read("post_versions")


POST_VERSION_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, row({sql.CONTENT_COLUMNS_SQL}) IS DISTINCT FROM lag(row({sql.CONTENT_COLUMNS_SQL})) OVER so_far AS opens
  FROM post_arrivals WHERE unique_id IS NOT NULL
  WINDOW so_far AS (PARTITION BY unique_id ORDER BY arrived_at, arrival_id)),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY unique_id ORDER BY arrived_at, arrival_id)
    AS version_no
  FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY unique_id, version_no) AS arrivals FROM numbered)
SELECT unique_id, version_no, arrived_at AS valid_from,
  lead(arrived_at) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
  arrivals, title, follower_count, category
FROM sized WHERE opens"""


def conflicting_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys that arrived with conflicting content and list the fields that differ."""
    return versions.find_conflicting_keys(read_table(spark, sf_dir, "post_arrivals"))


_VARYING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in CONTENT_FIELDS
)
CONFLICTING_KEY_REPORT_SQL = f"""
SELECT unique_id, count(*) AS arrivals, count(DISTINCT row({sql.CONTENT_COLUMNS_SQL})) AS contents,
  list_sort(list_distinct([{_VARYING}])) AS differing_fields
FROM post_arrivals WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING contents > 1"""


def daily_redelivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new posts, edits and unchanged redeliveries per day."""
    return versions.daily_redeliveries(read_table(spark, sf_dir, "post_arrivals"))


DAILY_REDELIVERY_REPORT_SQL = f"""
WITH kinds AS (
  SELECT arrived_at::DATE AS arrival_day, CASE
    WHEN unique_id IS NULL THEN 'keyless'
    WHEN row_number() OVER (PARTITION BY unique_id ORDER BY arrived_at, arrival_id) = 1 THEN 'new'
    WHEN row_number() OVER (PARTITION BY unique_id, {sql.CONTENT_COLUMNS_SQL}
                            ORDER BY arrived_at, arrival_id) = 1 THEN 'edit'
    ELSE 'again' END AS kind
  FROM post_arrivals)
SELECT arrival_day, count(*) AS arrivals, count(*) FILTER (kind = 'keyless') AS keyless,
  count(*) FILTER (kind = 'new') AS new_posts, count(*) FILTER (kind = 'again') AS redeliveries,
  count(*) FILTER (kind = 'edit') AS edits, redeliveries / arrivals AS redelivery_share
FROM kinds GROUP BY arrival_day"""


def batch_stream_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find posts for which the batch and streaming rules produce different results."""
    return versions.rule_divergence(read_table(spark, sf_dir, "post_arrivals"))


BATCH_STREAM_DIVERGENCE_SQL = f"""
WITH batch AS (
  SELECT unique_id, count(*) AS kept, min(category) AS batch_category
  FROM ({sql.cleaned_snapshot_sql("SELECT * FROM post_arrivals")}) GROUP BY unique_id),
stream AS (
  SELECT unique_id, CASE WHEN category IN {sql.CATEGORIES_SQL} THEN category END AS stream_category
  FROM ({sql.POSTS}))
SELECT unique_id,
  CASE WHEN kept IS NULL THEN 'stream_only' WHEN kept > 1 THEN 'several_rows'
       WHEN stream_category IS DISTINCT FROM batch_category THEN 'category_differs' END AS verdict,
  coalesce(kept, 0) AS batch_rows, stream_category
FROM stream LEFT JOIN batch USING (unique_id) WHERE verdict IS NOT NULL"""


def repost_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the keys of posts that share an image, directly or transitively through edits."""
    return reposts.image_clusters(read_table(spark, sf_dir, "post_arrivals"))


def key_variant_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys differing only in case or surrounding spaces, which exact deduplication misses."""
    return reposts.find_key_variants(read_table(spark, sf_dir, "post_arrivals"))


KEY_VARIANT_REPORT_SQL = """
SELECT lower(trim(unique_id, ' ')) AS plain_key, count(DISTINCT unique_id) AS spellings,
  count(*) AS arrivals
FROM post_arrivals GROUP BY plain_key HAVING spellings > 1"""
