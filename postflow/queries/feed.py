"""Profiling and health checks for the incoming feed before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from postflow.analytics import feed, sketches
from postflow.operators.picking import preview_rows
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import Workspace
from postflow.schemas import ARRIVAL_ORDER, WIRE_POST
from postflow.sources.dataset import read_table


def arrival_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most recent raw records."""
    arrivals = read_table(spark, sf_dir, "post_arrivals").drop("sent_at")
    return preview_rows(arrivals, "arrival_id", [desc(name) for name in ARRIVAL_ORDER])


ARRIVAL_PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY arrived_at DESC, arrival_id DESC))::INTEGER AS preview_rank,
  * EXCLUDE (sent_at)
FROM post_arrivals QUALIFY preview_rank <= 20"""


def field_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for each text field of the arrivals."""
    return feed.profile_fields(read_table(spark, sf_dir, "post_arrivals"))


FIELD_QUALITY_PROFILE_SQL = " UNION ALL ".join(rf"""
    SELECT '{name}' AS field_name, count(*) - count({name}) AS null_rows,
      count(*) FILTER (trim({name}, ' ') = '') AS blank_rows,
      count(*) FILTER (regexp_matches({name}, '[^\x00-\x7f]')) AS non_ascii_rows,
      count(DISTINCT {name}) AS distinct_values,
      max(length({name}))::INTEGER AS max_length, avg(length({name})) AS mean_length
    FROM post_arrivals""" for name in feed.TEXT_FIELDS)


def request_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in requests, and when each was first seen."""
    return feed.schema_drift(read_table(spark, sf_dir, "api_requests"))


REQUEST_SCHEMA_DRIFT_SQL = f"""
WITH members AS (
  SELECT received_at, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
  FROM ({sql.REQUESTS}))
SELECT field_name,
  CASE WHEN kind = 'VARCHAR' THEN 'string'
       WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
       ELSE 'number' END AS json_type,
  count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen,
  field_name IN {sql.string_list_sql(WIRE_POST.names)}
    AND json_type = if(field_name IN ('index', 'downloaded'), 'number', 'string') AS as_declared
FROM members GROUP BY field_name, json_type"""


def topic_partition_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing offsets, duplicate deliveries and late messages per topic partition."""
    return feed.partition_health(read_table(spark, sf_dir, "topic_messages"))


TOPIC_PARTITION_HEALTH_SQL = """
WITH messages AS (
  SELECT msg_partition, msg_offset, epoch_us(msg_ts) AS micros, count(*) AS n
  FROM topic_messages GROUP BY ALL),
steps AS (
  SELECT *, msg_offset - lag(msg_offset) OVER so_far - 1 AS skipped,
    max(micros) OVER so_far - micros AS behind
  FROM messages WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset))
SELECT msg_partition, count(*) AS messages, sum(n - 1)::BIGINT AS repeated_rows,
  min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
  count(*) FILTER (skipped > 0) AS gaps, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
  count(*) FILTER (behind > 0) AS late_messages, max(behind) // 1000 AS max_lag_ms
FROM steps GROUP BY msg_partition"""


def arrival_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count arrivals per hour and flag drops and surges in volume."""
    return feed.volume_alerts(read_table(spark, sf_dir, "post_arrivals"))


ARRIVAL_VOLUME_ALERTS_SQL = """
WITH busy AS (
  SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS n FROM post_arrivals GROUP BY 1),
calendar AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM busy),
hours AS (
  SELECT hour_start, coalesce(n, 0) AS arrivals FROM calendar LEFT JOIN busy USING (hour_start))
SELECT *,
  CASE WHEN count(*) OVER past = 7 THEN quantile_disc(arrivals, 0.5) OVER past END AS baseline,
  CASE WHEN baseline IS NULL OR baseline < 5 THEN 'unknown' WHEN 3 * arrivals < baseline THEN 'drop'
       WHEN arrivals > 3 * baseline THEN 'surge' ELSE 'normal' END AS alert
FROM hours
WINDOW past AS (
  PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def approx_distinct_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct post and poster counts."""
    workspace = Workspace(spark, sf_dir)
    sketches.summarise_days(workspace.given("post_arrivals"), workspace.path("days"))
    return sketches.estimate_distinct_counts(spark, workspace.path("days"))


def approx_arrival_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per day."""
    return sketches.delay_quantiles(read_table(spark, sf_dir, "post_arrivals"))


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent posts, posters and images in the feed."""
    return sketches.find_heavy_hitters(read_table(spark, sf_dir, "post_arrivals"))


def approx_loaded_key_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a membership filter of loaded keys and check which incoming keys are definitely new."""
    workspace = Workspace(spark, sf_dir)
    sketches.save_key_filter(workspace.given("loaded_posts"), workspace.store)
    return sketches.probe_key_filter(workspace.given("post_arrivals"), workspace.store)
