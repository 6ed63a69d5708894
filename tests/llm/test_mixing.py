"""Test source mixing against a reference budget allocation and brute-force subset sums."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postflow.llm import queries
from postflow.llm.mixing import MixConfig, mix_sources, plan_mix
from postflow.llm.subset_sum import fit_budget
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_documents,
    split_on_whitespace,
)
from tests.test_operators import largest_partition_fraction


def reference_targets(sizes, config):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sources, cycle(config.weights)))
    targets = {}
    budget = Fraction(config.scale) * sum(sizes.values())
    while uncapped_weights:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        shares = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source in shares
            if shares[source] > config.max_repeats * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = config.max_repeats * sizes[source]
            del uncapped_weights[source]
    return targets


def total(lengths, counts):
    return sum(length * count for length, count in zip(lengths, counts))


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=4), st.floats(0, 1)
)
def test_fit_budget_finds_closest_subset_sum(histogram, fraction):
    lengths = sorted(histogram)
    counts = [histogram[length] for length in lengths]
    budget, subset_sums = round(fraction * total(lengths, counts)), {0}
    for length, count in histogram.items():
        subset_sums = {
            subtotal + length * n for subtotal in subset_sums for n in range(count + 1)
        }
    selected_counts = fit_budget(lengths, counts, budget)
    assert all(
        0 <= selected <= count
        for selected, count in zip(selected_counts, counts, strict=True)
    )
    assert total(lengths, selected_counts) == min(
        sorted(subset_sums), key=lambda x: abs(x - budget)
    )


def test_fit_budget_is_exact_and_preserves_length_distribution_for_large_source():
    lengths = list(range(50, 20_000))
    counts = [1_000_003] * 19_950
    budget = total(lengths, counts) * 3 // 10 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert total(lengths, selected_counts) == budget
    assert all(abs(selected - 300_001) < 10 for selected in selected_counts)


def test_mix_respects_named_weights_and_seed(spark):
    docs = documents(
        spark, [(n, "w " * (1 + n % 7), None, "abc"[n % 3]) for n in range(210)]
    )

    def collect_mix(df, seed):
        return mix_sources(
            df, MixConfig({"a": 3, "b": 1}, scale=0.25, seed=seed)
        ).collect()

    baseline_rows = collect_mix(docs, 1)
    sampled_sizes = Counter()
    for row in baseline_rows:
        sampled_sizes[row.source] += len(row.text.split())
    assert sampled_sizes == {"a": 158, "b": 53}
    assert (
        to_multiset(baseline_rows)
        == to_multiset(collect_mix(docs.repartition(7), 1))
        != to_multiset(collect_mix(docs, 2))
    )
    with pytest.raises(ValueError):
        MixConfig(weights=())


def test_skewed_source_and_length_is_ranked_across_partitions(spark, many_tasks):
    docs = documents(
        spark, [(doc_id, "the same text", None, "hot") for doc_id in range(2_000)]
    )
    plan = plan_mix(docs, MixConfig([1], scale=0.5))
    assert Counter(row.copies for row in plan.collect()) == {0: 1_000, 1: 1_000}
    assert largest_partition_fraction(plan) < 0.4


def test_selects_lowest_hashes_when_hash_prefixes_collide(spark):
    docs = spark.range(1 << 21).selectExpr(
        "id AS doc_id", "'word' AS text", "'hot' AS source"
    )
    sampled_df = mix_sources(docs, MixConfig([1], scale=1_000 / (1 << 21), seed=5))
    expected_df = (
        docs.selectExpr("*", "xxhash64(5, doc_id, text) AS draw")
        .orderBy("draw")
        .limit(1_000)
    )
    assert to_multiset(sampled_df.collect()) == to_multiset(
        row[:3] for row in expected_df.collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_duplicate_rows_are_sampled_exactly_without_skew(
    spark, many_tasks, broadcast_bytes
):
    rows = [(None, "the same text", None, None)] * 1_800 + [
        (n, "a b c") for n in range(200)
    ]
    config = MixConfig([1], scale=0.5, broadcast_bytes=broadcast_bytes)
    plan = plan_mix(documents(spark, rows).repartition(16), config)
    assert Counter(row.copies for row in plan.collect()) == {0: 1_000, 1: 1_000}
    assert largest_partition_fraction(plan) < 0.6


def test_shuffles_documents_only_when_cutoffs_exceed_broadcast_threshold(
    spark, many_tasks
):
    docs = spark.range(600).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 4) AS text",
        "nullif(id % 3, 0) AS source",
    )
    broadcast_df = mix_sources(docs, queries.MIX)
    shuffle_df = mix_sources(docs, replace(queries.MIX, broadcast_bytes=1_000))
    assert "hashpartitioning" not in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(shuffle_df)
    assert to_multiset(broadcast_df.collect()) == to_multiset(shuffle_df.collect())


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    sizes = Counter()
    for _, text, _, source in edge_case_documents():
        sizes[source] += len(split_on_whitespace(text))
    targets = reference_targets(sizes, queries.MIX)
    plan = plan_mix(odd_docs, queries.MIX).collect()
    assert to_multiset(row[:4] for row in plan) == to_multiset(
        (doc_id, len(split_on_whitespace(text)), sizes[source], float(targets[source]))
        for doc_id, text, _, source in edge_case_documents()
    )
    upsampled_df = mix_sources(odd_docs, MixConfig([1], scale=5, max_repeats=2))
    assert upsampled_df.columns == odd_docs.columns
    assert to_multiset(upsampled_df.collect()) == to_multiset(2 * odd_docs.collect())
    assert mix_sources(no_docs, queries.MIX).isEmpty()
    assert plan_mix(odd_docs.filter("doc_id = 1"), queries.MIX).first() == (
        1,
        0,
        0,
        0.0,
        0,
    )


def test_query_meets_every_source_target(spark, usual_data, usual_docs):
    rows = collect_by_id(queries.source_mixing(spark, usual_data))
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in usual_docs:
        sizes[doc["source"]] += len(split_on_whitespace(doc["text"]))
        sampled_sizes[doc["source"]] += rows[doc["doc_id"]].taken
    targets = reference_targets(sizes, queries.MIX)
    for doc in usual_docs:
        row, source, size = (
            rows[doc["doc_id"]],
            doc["source"],
            len(split_on_whitespace(doc["text"])),
        )
        assert row[1:4] == pytest.approx((size, sizes[source], float(targets[source])))
        assert row.taken in (0, size, 2 * size)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 0.5 for source in sizes)
