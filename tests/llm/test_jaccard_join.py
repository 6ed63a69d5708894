"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postflow.llm import queries
from postflow.llm.divide_skip import InvertedIndex, merge_skip
from postflow.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from postflow.llm.shingles import compute_rare_prefixes, build_shingle_sets
from tests import plain_rules
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_numbered_documents,
    edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.test_execution import simulate_executor_loss


def shingles(text, width):
    words = split_on_whitespace(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_clusters(rows, similarity):
    shingle_sets = [(row[0], shingles(row[1], similarity.width)) for row in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2)
        if left_id != right_id
        and (overlap := len(left_set & right_set))
        and overlap >= similarity.ratio * (len(left_set) + len(right_set) - overlap)
    ]
    components = plain_rules.components(edges)
    return to_multiset(
        (doc_id, len(shingle_set), components.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            "uvwxyz", k=rng.randint(0, 2)
        )
    return " ".join(words)


@given(st.lists(st.sets(st.integers(0, 25)), max_size=9), st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    expected = sorted(pair for pair in counts.items() if pair[1] >= min_count)
    assert (
        list(merge_skip([sorted(values) for values in posting_lists], min_count))
        == expected
    )


@given(
    st.lists(st.sets(st.sampled_from("abcdefghijkl")), min_size=2), st.integers(1, 10)
)
def test_divide_skip_finds_exact_overlaps(token_sets, min_overlap):
    index = InvertedIndex(
        build_shingle_sets(
            pa.chunked_array([[" ".join(tokens) for tokens in token_sets]]), 1
        )
    )
    overlaps = {
        i: len(token_sets[0] & tokens) for i, tokens in enumerate(token_sets) if i
    }
    actual = index.search(
        0, np.arange(len(token_sets)) > 0, np.full(len(token_sets), min_overlap)
    )
    assert actual == {
        i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
    }


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 0.85, block_shingles=2_000, shard_bytes=10_000),
        SimilarityConfig(1, 0.6, block_shingles=3_000, shard_bytes=20_000),
        SimilarityConfig(shard_bytes=10_000, fan_out=5),
    ],
)
def test_clusters_near_duplicates_around_threshold(spark, similarity):
    rng = random.Random(5)
    texts = []
    boilerplate = generate_text("shared", 60)
    for group_id in range(8):
        variants = [
            f"{generate_text(group_id, rng.randint(8, 120))} {boilerplate * (group_id % 2)}"
        ]
        for _ in range(rng.choice([3, 30, 70])):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 3), rng)
            )
        texts += variants
    rng.shuffle(texts)
    clusters_df = cluster_similar_documents(
        make_numbered_documents(spark, texts), similarity
    )
    assert to_multiset(clusters_df.collect()) == reference_clusters(
        list(enumerate(texts)), similarity
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    rng = random.Random(6)
    base_text = generate_text("base", 90)
    texts = [apply_random_edits(base_text, rng.randint(0, 3), rng) for _ in range(60)]
    first_id_by_set, expected = {}, []
    for doc_id, shingle_set in enumerate(
        frozenset(shingles(text, 5)) for text in texts
    ):
        candidates = (
            [shingle_set] if shingle_set in first_id_by_set else list(first_id_by_set)
        )
        scored = [
            (
                doc_id,
                first_id_by_set[other],
                len(shingle_set & other) / len(shingle_set | other),
            )
            for other in candidates
        ]
        expected += [pair for pair in scored if pair[2] >= 0.8]
        first_id_by_set.setdefault(shingle_set, doc_id)
    pairs_df = find_similar_pairs(
        make_numbered_documents(spark, [*texts, None, ""]),
        SimilarityConfig(block_shingles=4_000),
    )
    simulate_executor_loss(spark)
    assert to_multiset(pairs_df.collect()) == to_multiset(expected)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        words[:20],
        words[:17],
        words[:15],
        words[20:],
        words[20:36],
        ["A", "é"],
        ["a", "é"],
    ]
    docs_df = make_numbered_documents(spark, [*map(" ".join, texts), "a É"])
    actual = (
        cluster_similar_documents(docs_df, SimilarityConfig(1, 0.85))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 0, 3, 4, 5, 5, 7]


def test_handles_skew_from_exact_and_near_duplicates(spark):
    base_text = generate_text("base", 80)
    rows = [
        (
            doc_id,
            [
                generate_text("copied", 30),
                f"{base_text} n{doc_id}",
                generate_text(doc_id, 30),
            ][doc_id % 3],
        )
        for doc_id in range(3_000)
    ]
    clusters_df = cluster_similar_documents(
        documents(spark, rows), SimilarityConfig(block_shingles=20_000)
    )
    expected = {
        doc_id: doc_id if doc_id % 3 == 2 else doc_id % 3 for doc_id in range(3_000)
    }
    assert {row.doc_id: row.component_id for row in clusters_df.collect()} == expected


def test_multi_stage_and_direct_shuffles_produce_same_prefixes(spark):
    texts = [
        f"{generate_text(doc_id % 7, 60)} {generate_text(doc_id % 45, 9)} n{doc_id}"
        for doc_id in range(120)
    ]
    docs_df = make_numbered_documents(spark, [*texts, None, ""])

    def collect_prefixes(fan_out):
        rows = compute_rare_prefixes(
            docs_df, 3, Fraction(4, 5), 2_000, fan_out
        ).collect()
        return {row.doc_id: (row.n_unique, row.prefix) for row in rows}

    direct_prefixes = collect_prefixes(1_000)
    assert all(direct_prefixes[doc_id][1] for doc_id in range(120))
    assert collect_prefixes(6) == direct_prefixes == collect_prefixes(4)


def test_heavily_duplicated_row_is_shingled_once(spark):
    text = generate_text("repeated", 60)
    other_docs_df = documents(spark, [(2, f"{text} more"), (9, generate_text(9, 60))])
    docs_df = spark.range(25_000).selectExpr("5L", f"'{text}'", "null", "null")
    docs_df = other_docs_df.union(docs_df)
    assert compute_rare_prefixes(docs_df, 5, Fraction(4, 5)).count() == 3
    counts_df = (
        cluster_similar_documents(docs_df).groupBy("doc_id", "component_id").count()
    )
    assert to_multiset(counts_df.collect()) == to_multiset(
        [(2, 2, 1), (5, 2, 25_000), (9, 9, 1)]
    )


def test_handles_edge_cases(odd_docs):
    assert to_multiset(
        cluster_similar_documents(odd_docs).collect()
    ) == reference_clusters(edge_case_documents(), SimilarityConfig())
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*range(1, 9), None, None, -(2**63)]
    )
    assert set(deduplicated_df.collect()) <= set(odd_docs.collect())


def test_handles_empty_input_and_rejects_invalid_config(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_query_matches_all_pairs_reference(spark, usual_data, usual_docs):
    rows = [(doc["doc_id"], doc["text"]) for doc in usual_docs]
    actual = queries.jaccard_join(spark, usual_data).collect()
    assert to_multiset(actual) == reference_clusters(rows, SimilarityConfig(4, 0.85))
