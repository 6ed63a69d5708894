"""Forward-fill unparseable follower counts and find errors from the legacy streaming parser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, last, when

from postflow.functions.counts import parse_count, parse_count_old_rule
from postflow.operators.ordered import with_preceding_aggregates
from postflow.operators.skew import HOT_KEY_ROWS, route_by_skew
from postflow.schemas import ARRIVAL_ORDER


def find_legacy_parse_errors(records: DataFrame) -> DataFrame:
    """Find count strings the legacy parser gets wrong, with both results and the record count."""
    raw_count = col("follower_count")
    return (
        records.groupBy(raw_count)
        .agg(count("*").alias("arrivals"))
        .select(
            raw_count,
            parse_count_old_rule(raw_count).alias("old_followers"),
            parse_count(raw_count).alias("followers"),
            "arrivals",
        )
        .filter("old_followers IS DISTINCT FROM followers")
    )


def carry_counts_forward(
    arrivals: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return each arrival's `followers`, forward-filling nulls from the poster's last known count.

    `origin` is `own` if parsed, `carried` if filled, or `none` if no count is available. Posters
    with more than `hot_rows` arrivals are split across tasks to limit skew.
    """
    own_count = col("own")
    carried_count = col("carried")
    fill_value = when(col("poster_name").isNotNull(), own_count)

    def fill_regular_keys(counts: DataFrame) -> DataFrame:
        poster_window = Window.partitionBy("poster_name").orderBy(*ARRIVAL_ORDER)
        preceding = poster_window.rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn(
            "carried", last(fill_value, ignorenulls=True).over(preceding)
        )

    def fill_hot_keys(counts: DataFrame) -> DataFrame:
        return with_preceding_aggregates(
            counts, "poster_name", ARRIVAL_ORDER, latest={"carried": fill_value}
        )

    counts = arrivals.select(
        "poster_name", *ARRIVAL_ORDER, parse_count(col("follower_count")).alias("own")
    )
    origin = (
        when(own_count.isNotNull(), "own")
        .when(carried_count.isNotNull(), "carried")
        .otherwise("none")
    )
    return route_by_skew(
        counts, ["poster_name"], fill_regular_keys, fill_hot_keys, hot_rows
    ).select(
        "arrival_id",
        "poster_name",
        coalesce(own_count, carried_count).alias("followers"),
        origin.alias("origin"),
    )
