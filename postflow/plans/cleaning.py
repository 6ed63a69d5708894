"""Cleaning rules for the snapshot and incremental tables, which intentionally differ.

The snapshot table holds only analysis-ready posts: it drops disallowed categories and media types,
deduplicates records and normalizes descriptions and tags. The incremental table holds every post
that has a key, and flags a disallowed category instead of dropping the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from postflow.functions.counts import parse_count
from postflow.functions.digests import content_digest
from postflow.functions.text import (
    keep_if_listed,
    keep_if_unlisted,
    replace_placeholders,
    split_list,
    strip_tag_commas,
)
from postflow.schemas import (
    ARRIVAL_ORDER,
    CATEGORIES,
    DESCRIPTION_PLACEHOLDERS,
    KEY,
    MEDIA_TYPES,
    SNAPSHOT_FIELDS,
)


def has_allowed_category() -> Column:
    """Return true for an allowed category; false or null otherwise."""
    return col("category").isin(*CATEGORIES)


def has_allowed_media_type() -> Column:
    """Return true for an allowed media type; false or null otherwise."""
    return col("is_image_or_video").isin(*MEDIA_TYPES)


def is_valid_for_snapshot() -> Column:
    """Return true for a record that qualifies for the snapshot table; false or null otherwise."""
    return has_allowed_media_type() & has_allowed_category()


def normalize_values(df: DataFrame) -> DataFrame:
    """Normalize follower counts, descriptions and tags for the snapshot table."""
    return df.withColumns(
        {
            "follower_count": parse_count(col("follower_count")),
            "description": replace_placeholders(
                col("description"), DESCRIPTION_PLACEHOLDERS
            ),
            "tag_list": strip_tag_commas(col("tag_list")),
        }
    )


def clean_for_snapshot(df: DataFrame) -> DataFrame:
    """Filter, deduplicate and then normalize snapshot records, so `1k` and `1000` stay two rows."""
    return normalize_values(
        df.filter(is_valid_for_snapshot()).select(*SNAPSHOT_FIELDS).distinct()
    )


def flag_category_outliers(df: DataFrame) -> DataFrame:
    """Convert an allowed category to an array, and move any other value to `category_outlier`."""
    category = col("category")
    return df.withColumns(
        {
            "category": split_list(keep_if_listed(category, CATEGORIES)),
            "category_outlier": keep_if_unlisted(category, CATEGORIES),
        }
    )


def clean_for_incremental(df: DataFrame) -> DataFrame:
    """Parse follower counts and flag category outliers, leaving all other columns unchanged."""
    return flag_category_outliers(df).withColumn(
        "follower_count", parse_count(col("follower_count"))
    )


def explain_cleaning(arrivals: DataFrame) -> DataFrame:
    """Return the result of every snapshot and incremental rule for each arrival, dropping no rows.

    `repeats_earlier` marks an arrival that the snapshot table treats as a duplicate of an earlier one.
    `incremental_outcome` is `first` for the first arrival of a key, otherwise `repeat` or `no_key`.
    """

    def find_first_arrivals(dedup_key: Column, flag_column: str) -> DataFrame:
        first_id = F.min(struct(*ARRIVAL_ORDER))["arrival_id"].alias("arrival_id")
        return (
            arrivals.groupBy(dedup_key)
            .agg(first_id)
            .select("arrival_id", lit(True).alias(flag_column))
        )

    flagged_df = arrivals.join(
        find_first_arrivals(content_digest(SNAPSHOT_FIELDS), "opens_content"),
        "arrival_id",
        "left",
    ).join(find_first_arrivals(col(KEY), "opens_key"), "arrival_id", "left")
    outcome = when(col(KEY).isNull(), "no_key").when(col("opens_key"), "first")
    normalized_df = normalize_values(flagged_df).withColumns(
        {
            "media_is_listed": has_allowed_media_type().eqNullSafe(True),
            "category_is_listed": has_allowed_category().eqNullSafe(True),
        }
    )
    return flag_category_outliers(normalized_df).select(
        "arrival_id",
        "media_is_listed",
        "category_is_listed",
        col("follower_count").alias("followers"),
        col("description").alias("snapshot_description"),
        col("tag_list").alias("snapshot_tag_list"),
        col("category").alias("incremental_category"),
        "category_outlier",
        col("opens_content").isNull().alias("repeats_earlier"),
        outcome.otherwise("repeat").alias("incremental_outcome"),
    )
