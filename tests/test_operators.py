"""Tests for the generic operators, with low thresholds to exercise their large-data code paths."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    last,
    lit,
    sign,
    spark_partition_id,
    zeroifnull,
)

from postflow.operators import joins
from postflow.operators.components import connected_components
from postflow.operators.key_screen import BloomFilter
from postflow.operators.networks import count_co_occurrences, page_rank
from postflow.operators.ordered import with_preceding_aggregates
from postflow.operators.picking import paginate, sample_with_replacement
from postflow.operators.rows import dedup_by_key, top_per_group
from postflow.operators.skew import find_hot_keys, route_by_skew
from tests import plain_rules
from tests.helpers import to_multiset, make_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 60% of rows share one hot key and 20% have a null key."""
    return spark.range(0, 3_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 5 < 3 THEN 'hot' WHEN id % 5 = 3 THEN 'k' || id % 70 END AS key",
        "id * 7919 % 3001 AS time",
        "CASE WHEN id % 997 = 1 OR id % 15 = 3 THEN id % 101 END AS value",
    )


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_preceding_aggregates_match_window_and_split_hot_key(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = col("value")
    aggregates = F.sum(value), F.max(value), last(value, ignorenulls=True)
    running_sum, running_max, last_value = (agg.over(window) for agg in aggregates)
    expected_df = skewed.select("*", zeroifnull(running_sum), running_max, last_value)
    actual_df = with_preceding_aggregates(
        skewed,
        "key",
        ["time"],
        sums={"sum": value},
        maxima={"max": value},
        latest={"last": value},
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())
    assert (
        largest_partition_fraction(actual_df)
        < 0.4
        < largest_partition_fraction(expected_df)
    )


def test_only_hot_keys_are_routed_to_skew_handler(skewed):
    def get_hot_routed_keys(threshold):
        routed_rows = route_by_skew(
            skewed,
            ["key"],
            lambda df: df.withColumn("is_hot", lit(False)),
            lambda df: df.withColumn("is_hot", lit(True)),
            threshold,
        ).collect()
        assert to_multiset(row[:-1] for row in routed_rows) == to_multiset(
            skewed.collect()
        )
        return {row.key for row in routed_rows if row.is_hot}

    assert [get_hot_routed_keys(threshold) for threshold in (100, 1_000, 10_000)] == [
        {"hot", None},
        {"hot"},
        set(),
    ]


def test_hot_keys_require_minimum_fraction_of_total_rows(spark):
    keys_df = spark.range(20_000).selectExpr("IF(id % 4 = 0, -1, id % 1000) AS key")
    assert [
        row.hot_rows for row in find_hot_keys(keys_df, ["key"], over=1).collect()
    ] == [5_000]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("k3", 2), ("absent", 3), (None, 4)], "key string, n int"
    )
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how, rows_per_salt=50)
    assert to_multiset(joined_df.collect()) == to_multiset(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 3_200, numPartitions=32).select(
        sign("id").alias("key")
    )
    lookup_df = make_df(spark, [(1.0, "found")], "key double, note string")
    assert (
        largest_partition_fraction(
            joins.salted_join(duplicates_df, lookup_df, ["key"], "left", 50)
        )
        < 0.5
    )


@pytest.mark.parametrize("value", ["map('id', id)", "struct(array(parse_json('[1]')))"])
def test_salted_join_supports_unhashable_columns(spark, value):
    df = spark.range(0, 3_200, numPartitions=32).selectExpr(
        "'hot' AS key", f"{value} AS value"
    )
    joined_df = joins.salted_join(
        df, make_df(spark, [("hot",)], "key string"), ["key"], "inner", 50
    )
    assert joined_df.dtypes == df.dtypes and joined_df.count() == 3_200
    assert largest_partition_fraction(joined_df) < 0.5


def test_prefilter_applies_only_to_batches_within_broadcast_limit(spark):
    table_df = spark.range(1_000)
    batch_df = spark.range(990, 1_010)
    assert joins.prefilter_by_keys(table_df, batch_df, ["id"], 20).count() == 10
    assert (
        joins.prefilter_by_keys(table_df, batch_df, ["id"], joins.MAX_PROBED_KEYS + 1)
        is table_df
    )


def test_anti_join_keeps_null_keys(spark):
    incoming_df = make_df(spark, [("a",), ("",), (None,)], "key string")
    existing_df = make_df(spark, [("a",), ("a",), (None,)], "key string")
    assert to_multiset(
        joins.anti_join_existing(incoming_df, existing_df, ["key"]).collect()
    ) == to_multiset([[""], [None]])


def test_dedup_keeps_first_row_per_key_using_partial_aggregation(skewed):
    deduped_df = dedup_by_key(skewed, ["key"], ["time"])
    latest_first = sorted(skewed.collect(), key=lambda row: -row.time)
    assert to_multiset(deduped_df.collect()) == to_multiset(
        {row.key: row for row in latest_first}.values()
    )
    assert "partial_min" in get_physical_plan(deduped_df)


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan_lines = get_physical_plan(
        top_per_group(skewed, ["key"], ["time"], 3, "rank")
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_pagination_handles_gaps_in_ids(spark):
    ids = [-(2**63), -5, *range(10, 20_000, 2), 2**40, 2**63 - 1]
    df = make_df(spark, [(row_id,) for row_id in reversed(ids)], "id bigint")
    for offset, size in [
        (0, 3),
        (3, 4),
        (5_000, 50),
        (len(ids) - 4, 9),
        (len(ids), 5),
        (7, 0),
    ]:
        expected = list(enumerate(ids))[offset : offset + size]
        assert to_multiset(paginate(df, "id", offset, size).collect()) == to_multiset(
            expected
        )
    with pytest.raises(ValueError):
        paginate(df, "id", -1, 5)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    population_df = spark.range(0, 75_000, 3)

    def collect_sample(df, seed):
        return dict(sample_with_replacement(df, "id", seed, draws=500).collect())

    baseline = collect_sample(population_df, 1)
    assert sorted(baseline) == list(range(500))
    assert baseline == collect_sample(
        population_df.repartition(5).sortWithinPartitions(desc("id")), 1
    )
    assert baseline != collect_sample(population_df, 2)


def test_bloom_filter_is_compact_with_no_false_negatives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "'key ' || id AS key", "id < 30000 AS is_member"
    )
    bloom_filter = BloomFilter.of(keys_df.filter("is_member"), "key")
    rates_df = (
        bloom_filter.probe(keys_df, "key", "maybe")
        .groupBy("is_member")
        .agg(expr("avg(int(maybe))"))
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[True] == 1 and positive_rates[False] < 0.005
    assert bloom_filter.blocks.count() * 64 < 30_000 * 2


@pytest.mark.parametrize("hub_edges", [40, 10_000])
def test_connected_components_with_chains_hubs_and_cycles(spark, hub_edges):
    nodes = [f"n{i}" for i in range(400)] + ["", "￮", "😀"]
    random.Random(3).shuffle(nodes)
    edges = [
        *pairwise(nodes[:120]),
        *((nodes[120], leaf) for leaf in nodes[121:250]),
        *combinations(nodes[250:256], 2),
        *zip(nodes[257::2], nodes[258::2]),
    ]
    edges_df = make_df(
        spark, [*edges, *edges[:9], ("alone", "alone")], "a string, b string"
    )
    components_df = connected_components(edges_df, hub_edges)
    assert to_multiset(components_df.collect()) == to_multiset(
        plain_rules.components(edges).items()
    )


def test_co_occurrences_across_blocks(spark):
    itemsets = [list("gfedcba"), list("abc"), list("cba"), ["a"], [], None]
    expected = Counter(
        pair for items in itemsets for pair in combinations(sorted(items or []), 2)
    )
    df = make_df(spark, [(items,) for items in itemsets], "items array<string>")
    pair_counts = count_co_occurrences(df, "items", block_size=2).collect()
    assert to_multiset(pair_counts) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def test_page_rank_matches_with_and_without_broadcast(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("c", "d", 2), ("x", "y", 1)]
    edges_df = make_df(spark, edges, "first string, second string, together bigint")
    broadcast_df = page_rank(edges_df, 3)
    shuffled_df = page_rank(edges_df, 3, max_broadcast_bytes=0, edges_per_salt=2)
    assert to_multiset(broadcast_df.collect()) == to_multiset(shuffled_df.collect())
    assert sum(row.score for row in shuffled_df.collect()) == pytest.approx(1)
