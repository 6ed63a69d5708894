"""Poster, category and follower reports. Posts are deduplicated to their first arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    struct,
    when,
)

from postflow.analytics.posts import first_arrivals
from postflow.functions.counts import parse_count
from postflow.functions.text import keep_if_listed
from postflow.functions.times import day_range
from postflow.operators.ordered import with_preceding_aggregates
from postflow.operators.rows import top_per_group
from postflow.plans.cleaning import has_allowed_category
from postflow.schemas import ARRIVAL_ORDER, CATEGORIES, KEY, MEDIA_TYPES
from postflow.session import materialize


def _posts_with_followers(arrivals: DataFrame, *columns: str) -> DataFrame:
    posts = first_arrivals(arrivals, "category", "follower_count", *columns)
    return posts.withColumn("followers", parse_count(col("follower_count")))


def _rankable_posts(arrivals: DataFrame, *columns: str) -> DataFrame:
    return _posts_with_followers(arrivals, *columns).filter(
        has_allowed_category() & col("followers").isNotNull()
    )


def category_media_totals(arrivals: DataFrame) -> DataFrame:
    """Roll up post and follower stats by category and media type, labelling subtotals `all`."""
    posts = _posts_with_followers(arrivals, "is_image_or_video").select(
        keep_if_listed(col("category"), CATEGORIES, "other").alias("category"),
        keep_if_listed(col("is_image_or_video"), MEDIA_TYPES, "other").alias("media"),
        "followers",
    )
    totals = posts.rollup("category", "media").agg(
        count("*").alias("posts"),
        count("followers").alias("counted_posts"),
        avg("followers").alias("mean_followers"),
        F.max("followers").alias("max_followers"),
    )
    # A rollup returns no rows for empty input, but the grand total must always be reported.
    grand_total = arrivals.sparkSession.sql(
        "VALUES ('all', 'all') AS total (category, media)"
    )
    with_grand_total = totals.fillna("all").join(
        grand_total, grand_total.columns, "full"
    )
    return with_grand_total.fillna(0, ["posts", "counted_posts"])


def top_posts(arrivals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` posts by follower count in each allowed category."""
    posts = _rankable_posts(arrivals, "title", "poster_name")
    top = top_per_group(posts, ["category"], [desc("followers"), KEY], n, "post_rank")
    return top.select("category", "post_rank", KEY, "title", "poster_name", "followers")


def poster_profiles(arrivals: DataFrame) -> DataFrame:
    """Return each poster's post count, main category, latest follower count and active period."""
    category = col("category")
    follower_reading = when(
        col("followers").isNotNull(), struct(*ARRIVAL_ORDER, "followers")
    )
    per_category = (
        _posts_with_followers(arrivals, "poster_name")
        .filter(col("poster_name").isNotNull())
        .groupBy("poster_name", keep_if_listed(category, CATEGORIES).alias("category"))
        .agg(
            count("*").alias("posts"),
            F.max(follower_reading).alias("reading"),
            F.min("arrived_at").alias("first_post_at"),
            F.max("arrived_at").alias("last_post_at"),
        )
    )
    category_sort_key = when(category.isNotNull(), struct(-col("posts"), category))
    return per_category.groupBy("poster_name").agg(
        F.sum("posts").alias("posts"),
        count(category).cast("int").alias("categories"),
        F.min(category_sort_key)["category"].alias("main_category"),
        F.max("reading")["followers"].alias("latest_followers"),
        F.min("first_post_at").alias("first_post_at"),
        F.max("last_post_at").alias("last_post_at"),
    )


def follower_quantiles(
    arrivals: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the follower count in each allowed category.

    Uses cumulative counts because `percentile_disc` would process a whole category in one task.
    """
    histogram = materialize(
        _rankable_posts(arrivals).groupBy("category", "followers").count()
    )
    category_totals = histogram.groupBy("category").agg(F.sum("count").alias("posts"))
    cumulative = with_preceding_aggregates(
        histogram, "category", ["followers"], sums={"below": col("count")}
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (col("below") + col("count")) * 100 >= col("posts") * percent
        return F.min(when(reaches_rank, col("followers"))).alias(f"p{percent}")

    # Safe to broadcast: one row for each of the few allowed categories.
    with_totals = cumulative.join(broadcast(category_totals), "category")
    return with_totals.groupBy("category", "posts").agg(*map(percentile, percentiles))


def category_trend(arrivals: DataFrame) -> DataFrame:
    """Return gap-filled daily new post counts per allowed category, with 7-day and running sums."""
    day = col("arrived_at").cast("date")
    daily = materialize(
        first_arrivals(arrivals, "category")
        .groupBy(
            keep_if_listed(col("category"), CATEGORIES).alias("category"),
            day.alias("post_day"),
        )
        .agg(count("*").alias("new_posts"))
    )
    date_spine = (
        daily.agg(
            F.min("post_day").alias("first_day"), F.max("post_day").alias("last_day")
        )
        .select(explode(day_range(col("first_day"), col("last_day"))).alias("post_day"))
        .withColumn("category", explode(lit(list(CATEGORIES))))
    )
    category_window = Window.partitionBy("category").orderBy("post_day")
    return (
        date_spine.join(daily, ["category", "post_day"], "left")
        .fillna(0)
        .withColumn(
            "week_posts", F.sum("new_posts").over(category_window.rowsBetween(-6, 0))
        )
        .withColumn("total_posts", F.sum("new_posts").over(category_window))
    )
