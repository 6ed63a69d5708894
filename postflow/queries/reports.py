"""Reports on posts, posters, categories and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from postflow.analytics import audience, tags
from postflow.plans.reporting import refresh_reporting_tables, read_reporting_posts
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import Workspace
from postflow.schemas import INCREMENTAL_TABLE
from postflow.session import materialize
from postflow.sources.dataset import read_table

_RANKABLE = f"SELECT * FROM ({sql.POSTS}) WHERE category IN {sql.CATEGORIES_SQL} AND followers IS NOT NULL"


def category_media_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up post counts and follower statistics by category and media type."""
    return audience.category_media_totals(read_table(spark, sf_dir, "post_arrivals"))


CATEGORY_MEDIA_ROLLUP_SQL = f"""
SELECT coalesce(theme, 'all') AS category, coalesce(kind, 'all') AS media, count(*) AS posts,
  count(followers) AS counted_posts, avg(followers) AS mean_followers,
  max(followers) AS max_followers
FROM (SELECT followers, if(category IN {sql.CATEGORIES_SQL}, category, 'other') AS theme,
        if(is_image_or_video IN {sql.MEDIA_TYPES_SQL}, is_image_or_video, 'other') AS kind
      FROM ({sql.POSTS}))
GROUP BY ROLLUP (theme, kind)"""


def top_posts_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten posts by follower count in each category."""
    return audience.top_posts(read_table(spark, sf_dir, "post_arrivals"))


TOP_POSTS_PER_CATEGORY_SQL = f"""
SELECT category,
  (row_number() OVER (PARTITION BY category ORDER BY followers DESC, unique_id))::INT AS post_rank,
  unique_id, title, poster_name, followers
FROM ({_RANKABLE}) QUALIFY post_rank <= 10"""


def poster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each poster's post count, main category, latest follower count and active period."""
    return audience.poster_profiles(read_table(spark, sf_dir, "post_arrivals"))


POSTER_PROFILE_SQL = f"""
WITH posts AS (
  SELECT *, count(*) OVER (PARTITION BY poster_name, category) AS in_category
  FROM ({sql.POSTS}) WHERE poster_name IS NOT NULL)
SELECT poster_name, count(*) AS posts,
  (count(DISTINCT category) FILTER (category IN {sql.CATEGORIES_SQL}))::INTEGER AS categories,
  first(category ORDER BY in_category DESC, category) FILTER (category IN {sql.CATEGORIES_SQL})
    AS main_category,
  last(followers ORDER BY arrived_at, arrival_id) FILTER (followers IS NOT NULL)
    AS latest_followers,
  min(arrived_at) AS first_post_at, max(arrived_at) AS last_post_at
FROM posts GROUP BY poster_name"""


def follower_quantiles_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact follower count quantiles for each category."""
    return audience.follower_quantiles(read_table(spark, sf_dir, "post_arrivals"))


FOLLOWER_QUANTILES_BY_CATEGORY_SQL = f"""
SELECT category, posts,
  counts[(25 * posts + 99) // 100] AS p25, counts[(50 * posts + 99) // 100] AS p50,
  counts[(75 * posts + 99) // 100] AS p75, counts[(99 * posts + 99) // 100] AS p99
FROM (SELECT category, count(*) AS posts, list(followers ORDER BY followers) AS counts
      FROM ({_RANKABLE}) GROUP BY category)"""


def daily_category_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative post counts for each category."""
    return audience.category_trend(read_table(spark, sf_dir, "post_arrivals"))


DAILY_CATEGORY_TREND_SQL = f"""
WITH posts AS (SELECT unique_id, category, arrived_at::DATE AS post_day FROM ({sql.POSTS})),
days AS (
  SELECT unnest(generate_series(min(post_day), max(post_day), INTERVAL 1 DAY))::DATE AS post_day
  FROM posts),
daily AS (
  SELECT category, post_day, count(unique_id) AS new_posts
  FROM (SELECT post_day, unnest({sql.CATEGORIES_SQL}) AS category FROM days)
  LEFT JOIN posts USING (category, post_day) GROUP BY ALL)
SELECT *,
  (sum(new_posts) OVER (PARTITION BY category ORDER BY post_day ROWS 6 PRECEDING))::BIGINT
    AS week_posts,
  (sum(new_posts) OVER (PARTITION BY category ORDER BY post_day))::BIGINT AS total_posts
FROM daily"""


def top_tags_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the twenty most frequent tags in each category."""
    return tags.top_tags(read_table(spark, sf_dir, "post_arrivals"))


TOP_TAGS_PER_CATEGORY_SQL = f"""
WITH listed AS (
  SELECT category, tags, count(*) OVER (PARTITION BY category) AS size
  FROM ({sql.POSTS}) WHERE category IN {sql.CATEGORIES_SQL})
SELECT category,
  (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag))::INTEGER AS tag_rank,
  tag, count(*) AS posts, count(*) / size AS post_share
FROM (SELECT category, size, unnest(tags) AS tag FROM listed)
GROUP BY category, size, tag QUALIFY tag_rank <= 20"""


def tag_pair_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for tag pairs."""
    return tags.tag_affinity(read_table(spark, sf_dir, "post_arrivals"))


TAG_PAIR_AFFINITY_SQL = f"""
WITH posts AS ({sql.POSTS}),
uses AS (
  SELECT *, count(*) OVER (PARTITION BY tag) AS n
  FROM (SELECT unique_id, unnest(tags) AS tag FROM posts))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts_both, a.n AS posts_a, b.n AS posts_b,
  count(*) * (SELECT count(*) FROM posts) / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n HAVING count(*) >= 3"""


def tag_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each tag's centrality in the tag co-occurrence graph."""
    return tags.tag_centrality(read_table(spark, sf_dir, "post_arrivals"))


def reporting_tables_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the reporting tables with half the batches, then the rest; return both snapshots."""
    workspace = Workspace(spark, sf_dir)
    store = workspace.store_with(INCREMENTAL_TABLE)
    max_batch_id = (
        store.read(INCREMENTAL_TABLE).agg(zeroifnull(F.max("batch_id"))).first()[0]
    )

    def refresh_and_snapshot(refresh_no: int, end_batch_id: int | None) -> DataFrame:
        refresh_reporting_tables(store, workspace.path("keyless"), end_batch_id)
        return materialize(
            read_reporting_posts(store).select(lit(refresh_no).alias("refresh_no"), "*")
        )

    return refresh_and_snapshot(1, max_batch_id // 2).union(
        refresh_and_snapshot(2, None)
    )
