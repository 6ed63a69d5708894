"""Stateful streaming queries. Each returns its result after processing all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.queries import sql_parts as sql
from postflow.queries.workspace import (
    Workspace,
    open_input_topic,
    split_into_time_batches,
)
from postflow.sources.dataset import stream_table
from postflow.sources.files import stream_parquet
from postflow.streaming import (
    latest_versions,
    publish_loss,
    sessions,
    topic_quality,
    trending,
)


def stream_latest_version_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert arrivals in three streaming runs and return the latest version of each post."""
    workspace = Workspace(spark, sf_dir)
    arrivals = workspace.given("post_arrivals").select(*latest_versions.INPUT_COLUMNS)
    input_path = workspace.path("inbox")
    rejects_path = workspace.path("rejects")
    for batch_df in split_into_time_batches(arrivals, "arrived_at", 3):
        batch_df.write.parquet(input_path, mode="append")
        stream = stream_parquet(spark, input_path, arrivals.schema)
        query = latest_versions.upsert_latest_versions(
            stream, workspace.store, rejects_path, workspace.progress
        )
        query.awaitTermination()
    return latest_versions.latest_versions(workspace.store)


STREAM_LATEST_VERSION_UPSERT_SQL = f"""
SELECT unique_id, arrival_id, coalesce(sent_at, arrived_at) AS version_time, title, poster_name,
  category, {sql.PARSED_FOLLOWER_COUNT} AS followers, count(*) OVER (PARTITION BY unique_id) AS arrivals
FROM post_arrivals WHERE unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY version_time DESC, arrival_id DESC) = 1
"""


def stream_hourly_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid messages, unknown categories and unparseable follower counts per hour."""
    workspace = Workspace(spark, sf_dir)
    topic = open_input_topic(spark, sf_dir)
    topic_quality.monitor_quality(
        topic, workspace.store, workspace.progress
    ).awaitTermination()
    return topic_quality.hourly_quality(workspace.store)


STREAM_HOURLY_QUALITY_SQL = f"""
SELECT date_trunc('hour', msg_ts) AS hour_start, count(*) AS messages, count(reason) AS unusable,
  count(*) FILTER (reason IS NULL AND (category IN {sql.CATEGORIES_SQL}) IS NOT TRUE) AS bad_category,
  count(*) FILTER (reason IS NULL AND {sql.PARSED_FOLLOWER_COUNT} IS NULL) AS bad_count
FROM ({sql.PARSED_MESSAGES}) GROUP BY hour_start"""


def stream_publish_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each valid request was published to the topic within ten minutes."""
    workspace = Workspace(spark, sf_dir)
    topic = open_input_topic(spark, sf_dir)
    requests = stream_table(spark, sf_dir, "api_requests")
    publish_loss.match_publications(
        requests, topic, workspace.store, workspace.progress
    ).awaitTermination()
    return publish_loss.publish_confirmations(workspace.store)


STREAM_PUBLISH_LOSS_SQL = f"""
SELECT request_id, sent.unique_id,
  CASE WHEN msg_ts <= received_at + INTERVAL 10 MINUTE THEN msg_ts END AS published_at,
  published_at IS NOT NULL AS confirmed
FROM ({sql.VALID_REQUESTS}) sent ASOF LEFT JOIN ({sql.PARSED_MESSAGES}) seen
  ON sent.unique_id = seen.unique_id AND received_at <= msg_ts"""


def stream_trending_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five tags in each 24-hour sliding window."""
    workspace = Workspace(spark, sf_dir)
    arrivals = stream_table(spark, sf_dir, "post_arrivals")
    trending.count_tags(
        arrivals, workspace.store, workspace.progress
    ).awaitTermination()
    return trending.trending_tags(workspace.store)


STREAM_TRENDING_TAGS_SQL = f"""
WITH uses AS (
  SELECT unique_id, time_bucket(INTERVAL 6 HOUR, sent_at) AS slot, unnest({sql.NORMALIZED_TAGS}) AS tag
  FROM post_arrivals WHERE sent_at IS NOT NULL AND unique_id IS NOT NULL),
counted AS (
  SELECT window_start, tag, count(DISTINCT unique_id) AS posts
  FROM (SELECT *, slot - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM uses) GROUP BY ALL)
SELECT window_start,
  (row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag))::INTEGER AS tag_rank,
  tag, posts
FROM counted QUALIFY tag_rank <= 5"""


def stream_poster_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each poster's submissions, splitting on gaps of more than 30 minutes."""
    workspace = Workspace(spark, sf_dir)
    arrivals = stream_table(spark, sf_dir, "post_arrivals")
    sessions.track_activity(
        arrivals, workspace.store, workspace.progress
    ).awaitTermination()
    return sessions.poster_sessions(workspace.store)


STREAM_POSTER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY poster_name ORDER BY sent_at)
                      + INTERVAL 30 MINUTE AS follows_break
  FROM post_arrivals WHERE poster_name IS NOT NULL AND sent_at IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY poster_name ORDER BY sent_at) AS n
  FROM marked)
SELECT poster_name, min(sent_at) AS session_start, max(sent_at) AS session_end,
  count(*) AS arrivals, count(DISTINCT unique_id) AS post_keys
FROM numbered GROUP BY poster_name, n"""
