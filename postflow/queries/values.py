"""Queries that parse and clean individual fields: follower counts, tags and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from postflow.analytics.categories import category_outliers, learn_categories
from postflow.analytics.followers import carry_counts_forward, find_legacy_parse_errors
from postflow.analytics.themes import assign_themes, describe_themes
from postflow.functions.counts import expand_count_suffix, lenient_int, parse_count
from postflow.functions.text import tag_array
from postflow.plans.cleaning import explain_cleaning
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import Workspace
from postflow.sources.dataset import read_table


def cleaning_explanation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each arrival passes the cleaning rules, along with its cleaned values."""
    return explain_cleaning(read_table(spark, sf_dir, "post_arrivals"))


CLEANING_EXPLANATION_SQL = f"""
SELECT arrival_id, (is_image_or_video IN {sql.MEDIA_TYPES_SQL}) IS TRUE AS media_is_listed,
  (category IN {sql.CATEGORIES_SQL}) IS TRUE AS category_is_listed, {sql.PARSED_FOLLOWER_COUNT} AS followers,
  {sql.CLEANED_DESCRIPTION} AS snapshot_description, replace(tag_list, ',', '') AS snapshot_tag_list,
  CASE WHEN category_is_listed THEN [category] END AS incremental_category,
  CASE WHEN NOT category_is_listed THEN category END AS category_outlier,
  row_number() OVER (PARTITION BY {sql.SNAPSHOT_COLUMNS_SQL} ORDER BY arrived_at, arrival_id) > 1
    AS repeats_earlier,
  CASE WHEN unique_id IS NULL THEN 'no_key'
       WHEN row_number() OVER (PARTITION BY unique_id ORDER BY arrived_at, arrival_id) = 1
       THEN 'first' ELSE 'repeat' END AS incremental_outcome
FROM post_arrivals"""


def follower_count_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each arrival's raw follower count and its exact parsed value."""
    counts = read_table(spark, sf_dir, "post_arrivals").select(
        "arrival_id", "follower_count"
    )
    return counts.withColumn("followers", parse_count(col("follower_count")))


FOLLOWER_COUNT_PARSE_SQL = f"""
SELECT arrival_id, follower_count, {sql.PARSED_FOLLOWER_COUNT} AS followers FROM post_arrivals"""


def follower_count_suffix_expansion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each source row's follower count using the legacy batch suffix expansion."""
    return (
        read_table(spark, sf_dir, "source_posts")
        .select("row_id", "follower_count")
        .withColumn("expanded", expand_count_suffix(col("follower_count")))
        .withColumn("as_integer", lenient_int(col("expanded")))
    )


FOLLOWER_COUNT_SUFFIX_EXPANSION_SQL = f"""
SELECT row_id, follower_count,
  CASE right(follower_count, 1) WHEN 'k' THEN replace(follower_count, 'k', '000')
       WHEN 'M' THEN replace(follower_count, 'M', '000000') ELSE follower_count END AS expanded,
  {sql.lenient_integer_sql("expanded")} AS as_integer
FROM source_posts"""


def follower_count_old_rule_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count arrivals for each follower count string that the legacy streaming rule misparses."""
    return find_legacy_parse_errors(read_table(spark, sf_dir, "post_arrivals"))


FOLLOWER_COUNT_OLD_RULE_ERRORS_SQL = f"""
SELECT follower_count,
  CASE WHEN contains(follower_count, 'k')
         THEN {sql.lenient_integer_sql("replace(follower_count, 'k', '')")}::BIGINT * 1000
       WHEN contains(follower_count, 'm')
         THEN {sql.lenient_integer_sql("replace(follower_count, 'm', '')")}::BIGINT * 1000000
       ELSE {sql.lenient_integer_sql("follower_count")} END AS old_followers,
  {sql.PARSED_FOLLOWER_COUNT} AS followers, count(*) AS arrivals
FROM post_arrivals WHERE old_followers IS DISTINCT FROM followers GROUP BY ALL"""


def follower_count_carry_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill missing or unparseable follower counts with the poster's last valid value."""
    return carry_counts_forward(read_table(spark, sf_dir, "post_arrivals"))


FOLLOWER_COUNT_CARRY_FORWARD_SQL = f"""
SELECT arrival_id, poster_name,
  CASE WHEN poster_name IS NULL THEN own ELSE last_value(own IGNORE NULLS) OVER so_far END
    AS followers,
  CASE WHEN own IS NOT NULL THEN 'own' WHEN followers IS NOT NULL THEN 'carried' ELSE 'none' END
    AS origin
FROM (SELECT *, {sql.PARSED_FOLLOWER_COUNT} AS own FROM post_arrivals)
WINDOW so_far AS (PARTITION BY poster_name ORDER BY arrived_at, arrival_id)"""


def tag_list_to_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the normalized tag array and tag count for each source row."""
    source = read_table(spark, sf_dir, "source_posts")
    tags = source.select("row_id", tag_array(col("tag_list")).alias("tags"))
    return tags.withColumn("tag_count", size("tags"))


TAG_LIST_TO_ARRAY_SQL = f"""
SELECT row_id, list_filter(pieces, lambda tag, place: list_position(pieces, tag) = place) AS tags,
  len(list_distinct(pieces))::INTEGER AS tag_count
FROM (SELECT row_id, {sql.NORMALIZED_TAGS} AS pieces FROM source_posts)"""


def category_outlier_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected category values and the allowed categories they match once normalized."""
    return category_outliers(read_table(spark, sf_dir, "post_arrivals"))


CATEGORY_OUTLIER_REPAIR_SQL = f"""
SELECT category AS category_outlier, count(*) AS arrivals, count(DISTINCT unique_id) AS post_keys,
  list_sort(list_intersect({sql.CATEGORIES_SQL},
    [regexp_replace(lower(trim(piece, ' ')), '[ _]', '-', 'g')
     FOR piece IN string_split(category, ',')])) AS suggested
FROM post_arrivals WHERE category NOT IN {sql.CATEGORIES_SQL} GROUP BY category"""


def category_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a text classifier on the source table and predict a category for each of its rows."""
    workspace = Workspace(spark, sf_dir)
    return learn_categories(
        workspace.given("source_posts"), workspace.path("categories")
    )


def unlisted_category_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group posts with unknown categories into themes and suggest new categories."""
    return describe_themes(assign_themes(read_table(spark, sf_dir, "post_arrivals")))
