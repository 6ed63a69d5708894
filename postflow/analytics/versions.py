"""Analyze the edits and redeliveries that are lost when a load deduplicates by key.

Content is compared by digest, so descriptions are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from postflow.analytics.posts import drop_null_keys
from postflow.functions.digests import content_digest, hash_if_long
from postflow.functions.text import keep_if_listed
from postflow.operators.ordered import with_preceding_aggregates
from postflow.operators.skew import HOT_KEY_ROWS, route_by_skew
from postflow.plans.cleaning import is_valid_for_snapshot
from postflow.schemas import (
    ARRIVAL_ORDER,
    CATEGORIES,
    CONTENT_FIELDS,
    KEY,
    SNAPSHOT_FIELDS,
)
from postflow.session import cached, materialize

_VERSION_OUTPUT_FIELDS = ("title", "follower_count", "category")


def version_history(arrivals: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of identical content in a key's arrivals.

    The current version has a null `valid_to`. Keys with more than `hot_rows` arrivals are split
    across multiple tasks.
    """
    content = content_digest(CONTENT_FIELDS).alias("content")
    rows = drop_null_keys(arrivals).select(
        KEY, *ARRIVAL_ORDER, content, *_VERSION_OUTPUT_FIELDS
    )
    return route_by_skew(
        rows,
        [KEY],
        _build_versions_single_shuffle,
        _build_versions_from_running_totals,
        hot_rows,
    )


def _build_versions_single_shuffle(rows: DataFrame) -> DataFrame:
    """Build versions in one shuffle, using `lag` to detect changes and `lead` to close versions."""
    arrival_window = Window.partitionBy(KEY).orderBy(*ARRIVAL_ORDER)
    unbounded_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = rows.withColumns(
        {
            "before": lag("content").over(arrival_window),
            "place": row_number().over(arrival_window) - 1,
            "end": count("*").over(unbounded_window),
        }
    )
    return with_previous.filter("content IS DISTINCT FROM before").select(
        KEY,
        row_number().over(arrival_window).cast("bigint").alias("version_no"),
        col("arrived_at").alias("valid_from"),
        lead("arrived_at").over(arrival_window).alias("valid_to"),
        (coalesce(lead("place").over(arrival_window), "end") - col("place")).alias(
            "arrivals"
        ),
        *_VERSION_OUTPUT_FIELDS,
    )


def _build_versions_from_running_totals(rows: DataFrame) -> DataFrame:
    """Build the same versions as `_build_versions_single_shuffle` using running totals.

    Running totals only see preceding rows, so each version is emitted at the start of the next
    one, or at an end marker after the key's last arrival.
    """
    with cached(rows) as cached_rows:
        end_markers = materialize(
            cached_rows.groupBy(KEY).agg(count("*").alias("place"))
        )
        with_previous = with_preceding_aggregates(
            cached_rows,
            KEY,
            ARRIVAL_ORDER,
            sums={"place": lit(1)},
            latest={"before": col("content")},
        )
    start_columns = ("place", "arrived_at", *_VERSION_OUTPUT_FIELDS)
    version_starts = with_previous.filter("content IS DISTINCT FROM before").select(
        KEY, *start_columns
    )
    with cached(
        version_starts.unionByName(end_markers, allowMissingColumns=True)
    ) as boundaries:
        closed_versions = with_preceding_aggregates(
            boundaries,
            KEY,
            ["place"],
            sums={"version_no": lit(1)},
            latest={"opening": struct(*start_columns)},
        )
    return closed_versions.filter("version_no > 0").select(
        KEY,
        "version_no",
        col("opening.arrived_at").alias("valid_from"),
        col("arrived_at").alias("valid_to"),
        (col("place") - col("opening.place")).alias("arrivals"),
        *[f"opening.{name}" for name in _VERSION_OUTPUT_FIELDS],
    )


def find_conflicting_keys(arrivals: DataFrame) -> DataFrame:
    """Return the keys that arrived with conflicting content, and the fields that differ."""

    def name_if_differing(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(name) != F.max(name)), name)

    values = [
        hash_if_long(col(name).cast("string")).alias(name) for name in CONTENT_FIELDS
    ]
    differing_fields = array(*map(name_if_differing, sorted(CONTENT_FIELDS)))
    return (
        drop_null_keys(arrivals)
        .groupBy(KEY, *values)
        .count()
        .groupBy(KEY)
        .agg(
            F.sum("count").alias("arrivals"),
            count("*").alias("contents"),
            array_compact(differing_fields).alias("differing_fields"),
        )
        .filter("contents > 1")
    )


def daily_redeliveries(arrivals: DataFrame) -> DataFrame:
    """Break down each day's arrivals into null-key rows, new posts, redeliveries and edits.

    No sort is needed: the first-seen date of each key and of each (key, content) pair is enough.
    Every other arrival with a key is a redelivery.
    """
    day = col("arrived_at").cast("date")
    daily_totals = arrivals.groupBy(day.alias("arrival_day")).agg(
        count("*").alias("arrivals"), count_if(col(KEY).isNull()).alias("keyless")
    )

    def count_first_seen_per_day(name: str, *group_keys: Column | str) -> DataFrame:
        first_seen = (
            drop_null_keys(arrivals)
            .groupBy(*group_keys)
            .agg(F.min(day).alias("arrival_day"))
        )
        return first_seen.groupBy("arrival_day").agg(count("*").alias(name))

    new_posts = zeroifnull("new_posts")
    new_contents = zeroifnull("new_contents")
    redeliveries = col("arrivals") - col("keyless") - new_contents
    content = content_digest(CONTENT_FIELDS)
    return (
        daily_totals.join(
            count_first_seen_per_day("new_posts", KEY), "arrival_day", "left"
        )
        .join(
            count_first_seen_per_day("new_contents", KEY, content),
            "arrival_day",
            "left",
        )
        .select(
            *daily_totals.columns,
            new_posts.alias("new_posts"),
            redeliveries.alias("redeliveries"),
            (new_contents - new_posts).alias("edits"),
            (redeliveries / col("arrivals")).alias("redelivery_share"),
        )
    )


def rule_divergence(arrivals: DataFrame) -> DataFrame:
    """Return the keys for which the batch and streaming rules would store different results."""
    batch_row = when(is_valid_for_snapshot(), content_digest(SNAPSHOT_FIELDS))
    arrival = struct(
        *ARRIVAL_ORDER, keep_if_listed(col("category"), CATEGORIES).alias("category")
    )
    batch_category = F.max(when(col("batch_row").isNotNull(), col("first.category")))
    divergence_type = (
        when(col("batch_rows") == 0, "stream_only")
        .when(col("batch_rows") > 1, "several_rows")
        .when(
            ~col("stream_category").eqNullSafe(col("batch_category")),
            "category_differs",
        )
    )
    return (
        drop_null_keys(arrivals)
        .groupBy(KEY, batch_row.alias("batch_row"))
        .agg(F.min(arrival).alias("first"))
        .groupBy(KEY)
        .agg(
            count("batch_row").alias("batch_rows"),
            batch_category.alias("batch_category"),
            F.min("first")["category"].alias("stream_category"),
        )
        .select(KEY, divergence_type.alias("verdict"), "batch_rows", "stream_category")
        .filter(col("verdict").isNotNull())
    )
