"""Tests for the sketches on inputs large enough to force approximation."""

import pytest
from pyspark.sql.functions import count_distinct

from postflow.analytics import sketches
from tests.helpers import to_multiset

pytestmark = pytest.mark.usefixtures("many_tasks")

NUM_ROWS = 200_000


@pytest.fixture
def arrivals(spark):
    """Return two days of arrivals with delays unique per day and two hot keys (33% and 1% of rows)."""
    return spark.range(0, NUM_ROWS, numPartitions=1).selectExpr(
        "TIMESTAMP_NTZ '2024-03-04 12:00' + make_dt_interval(int(id % 2)) AS arrived_at",
        "arrived_at - make_dt_interval(0, 0, 0, id div 2) AS sent_at",
        "CASE WHEN id % 100 = 1 THEN 'warm' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"
        " AS unique_id",
        "string(id % 9000) AS poster_name",
        "string(id) AS image_src",
    )


def test_distinct_estimates_ignore_row_order_and_duplicates(spark, arrivals, tmp_path):
    def collect_estimates(df, subdir):
        sketches.summarise_days(df, str(tmp_path / subdir))
        return (
            sketches.estimate_distinct_counts(spark, str(tmp_path / subdir))
            .drop("arrivals")
            .collect()
        )

    estimates = collect_estimates(arrivals, "plain")
    duplicated_df = arrivals.union(
        arrivals.filter("poster_name LIKE '%7'")
    ).repartition(5)
    assert to_multiset(estimates) == to_multiset(
        collect_estimates(duplicated_df, "repeated")
    )
    (total,) = (row for row in estimates if row.grain == "all")
    exact_counts = arrivals.agg(
        count_distinct("unique_id"), count_distinct("poster_name")
    ).first()
    assert (total.post_keys, total.posters) == pytest.approx(
        tuple(exact_counts), rel=0.03
    )


def test_merged_delay_quantiles_stay_within_rank_error(arrivals):
    max_delay_ms = (NUM_ROWS // 2 - 1) * 1_000
    expected = pytest.approx(
        [q * max_delay_ms for q in (0.5, 0.95, 0.99)], abs=0.002 * max_delay_ms
    )
    daily_stats = sketches.delay_quantiles(arrivals.repartition(7)).collect()
    assert [(row.arrivals, row.max_ms) for row in daily_stats] == [
        (NUM_ROWS // 2, max_delay_ms)
    ] * 2
    assert all([row.p50_ms, row.p95_ms, row.p99_ms] == expected for row in daily_stats)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(arrivals):
    heavy_hitters_df = sketches.find_heavy_hitters(arrivals.repartition(7)).drop(
        "field_name"
    )
    exact_df = arrivals.groupBy("unique_id").count().filter("count > 1")
    assert dict(heavy_hitters_df.collect()) == pytest.approx(
        dict(exact_df.collect()), abs=0.0025 * NUM_ROWS
    )
