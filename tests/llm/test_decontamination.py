"""Test decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from postflow.llm import queries, words
from postflow.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import to_multiset, make_df, get_physical_plan, stored
from tests.llm.corpus import (
    collect_by_id,
    lower_ascii,
    make_numbered_documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def normalised_tokens(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_ngram_search(rows, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = normalised_tokens(text)
        for start in range(max(len(tokens) - width + 1, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + width]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text, *_ in rows:
        tokens = normalised_tokens(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[tokens[start : start + size]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def random_case():
    rng = random.Random(2)

    def random_text(max_tokens):
        fragments = ["a ", "B, ", "b-", "é ", "É ", "7_", "c\n"]
        return "".join(rng.choices(fragments, k=rng.randint(0, max_tokens)))

    items = [(rng.choice([None, *range(12)]), random_text(9)) for _ in range(14)]
    return [random_text(60) for _ in range(60)], items


@pytest.mark.parametrize("part_bytes", [120, 1 << 20])
def test_short_and_long_items_match_reference(spark, part_bytes):
    texts, items = random_case()
    result_df = find_contamination(
        make_numbered_documents(spark, texts), benchmark(spark, items), 4, part_bytes
    )
    assert to_multiset(result_df.drop("spans").collect()) == to_multiset(
        reference_ngram_search(enumerate(texts), items, 4)
    )


def test_matches_are_exact_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        words, "hash_all", lambda values: np.zeros(len(values), np.uint64)
    )
    texts, items = random_case()
    result_df = find_contamination(
        make_numbered_documents(spark, texts), benchmark(spark, items), 4
    )
    assert to_multiset(result_df.drop("spans").collect()) == to_multiset(
        reference_ngram_search(enumerate(texts), items, 4)
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, "one two three four"), (2, "four five six")])
    texts = ["😀 é: ONE, two\nthree four five six! é one two", "one two", "three"]
    docs_df = make_numbered_documents(spark, texts)
    cleaned = collect_by_id(cut_contamination(docs_df, benchmark_df, width=3))
    assert [cleaned[doc_id].text for doc_id in range(3)] == [
        "😀 é: \n! é one two",
        *texts[1:],
    ]
    assert sorted(
        collect_by_id(drop_contaminated(docs_df.coalesce(1), benchmark_df, width=3))
    ) == [1, 2]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    suffix = " ".join(generate_text(6, 40_000).split()[-12:])
    items = [
        (10, suffix),
        (9, suffix),
        (9, suffix),
        (None, "one"),
        (3, None),
        (4, "?!"),
    ]
    result_df = find_contamination(odd_docs, benchmark(spark, items)).drop("spans")
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_ngram_search(edge_case_documents(), items)
    )
    filtered_df = drop_contaminated(odd_docs, benchmark(spark, items))
    assert to_multiset(filtered_df.collect()) == to_multiset(
        row for row in odd_docs.collect() if row[0] not in (4, 6)
    )
    unchanged_df = cut_contamination(odd_docs, benchmark(spark, []))
    assert unchanged_df.columns == odd_docs.columns
    assert to_multiset(unchanged_df.collect()) == to_multiset(odd_docs.collect())
    assert find_contamination(no_docs, benchmark(spark, items)).isEmpty()


def test_query_matches_reference_without_shuffle(spark, usual_data, usual_docs):
    items = [
        (item["item_id"], item["text"]) for item in stored(usual_data, "benchmark")
    ]
    rows = [(doc["doc_id"], doc["text"]) for doc in usual_docs]
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, ids in reference_ngram_search(rows, items)
    ]
    result_df = queries.decontamination(spark, usual_data)
    assert to_multiset(result_df.collect()) == to_multiset(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_physical_plan(result_df)
