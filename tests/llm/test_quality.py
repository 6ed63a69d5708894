"""Test quality rules against a pure Python reference and held-out labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from postflow.llm import queries
from postflow.llm.quality import (
    QualityModel,
    QualityRules,
    evaluate_quality,
    keep_good_quality,
    select_trusted_documents,
    train_quality_model,
)
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    is_native,
    make_numbered_documents,
    edge_case_documents,
    generate_text,
    split_on_whitespace,
)


def reference_metrics(doc_id, text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a\n", "B ", "😀|", "\r"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    eight_gram = "a b c d e f g h"
    texts += [
        eight_gram,
        f"{eight_gram} {eight_gram}",
        "x " * 9,
        f"{'x ' * 9}{generate_text(1, 21)}",
        "a\n \n \na\na ",
    ]
    metrics_df = evaluate_quality(
        make_numbered_documents(spark, texts), QualityModel((0,))
    ).drop("kept", "score")
    assert to_multiset(metrics_df.collect()) == to_multiset(
        reference_metrics(*row) for row in enumerate(texts)
    )


def test_long_document_is_not_truncated(spark):
    text = f"{generate_text(1, 9)} {generate_text(2, 500_000)} {generate_text(1, 9)}"
    metrics_df = evaluate_quality(
        make_numbered_documents(spark, [text]), QualityModel((0,))
    )
    assert metrics_df.first()[:7] == reference_metrics(0, text)


def test_score_is_mean_log_ratio_of_target_and_background_multinomials(spark):
    trusted = ["a b a", "b, c"]
    raw = ["a b a", "b, c", "x | x |", "a | b", "c"]

    def extract_features(text):
        tokens = text.replace(",", " ,").split()
        return [*tokens, *zip(["", *tokens], tokens)]

    target, background = (
        Counter(sum(map(extract_features, texts), [])) for texts in (trusted, raw)
    )
    scale = target.total() / background.total()
    model = train_quality_model(
        make_numbered_documents(spark, trusted),
        make_numbered_documents(spark, raw),
        smoothing=0.5,
    )
    scored = collect_by_id(evaluate_quality(make_numbered_documents(spark, raw), model))
    for doc_id, text in enumerate(raw):
        ratios = [
            (target[feature] + 0.5) / (background[feature] * scale + 0.5)
            for feature in extract_features(text)
        ]
        expected = sum(map(math.log, ratios)) / len(ratios)
        assert scored[doc_id].score == pytest.approx(expected, abs=1e-4)


def test_min_score_threshold_is_inclusive(spark):
    docs = make_numbered_documents(spark, [generate_text(1, 20)])
    model = QualityModel((-2_500,))
    assert keep_good_quality(docs, model, QualityRules(min_score=-0.25)).count() == 1
    assert keep_good_quality(docs, model, QualityRules(min_score=-0.24)).count() == 0


def test_model_predicts_held_out_labels(spark, usual_data):
    docs, labels = (
        queries.read(spark, usual_data, name) for name in ("documents", "labels")
    )
    is_held_out = queries.in_fold(0, 2)
    model = train_quality_model(
        select_trusted_documents(docs, labels.filter(~is_held_out)), docs
    )
    held_out_df = evaluate_quality(docs, model).join(
        labels.filter(is_held_out), "doc_id"
    )
    pass_rates_df = (
        held_out_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    model = train_quality_model(odd_docs, odd_docs)
    expected = [reference_metrics(*row[:2]) for row in edge_case_documents()]
    assert to_multiset(evaluate_quality(odd_docs, model).collect()) == to_multiset(
        (*row, not row[-1], 0.0) for row in expected
    )
    filtered_df = keep_good_quality(odd_docs, train_quality_model(no_docs, odd_docs))
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == 6
    assert evaluate_quality(no_docs, train_quality_model(no_docs, no_docs)).isEmpty()


def test_query_is_native_projection_without_shuffle(spark, usual_data, usual_docs):
    result = queries.quality_rules(spark, usual_data)
    assert is_native(result) and "Exchange" not in get_physical_plan(result)
    expected = to_multiset(
        reference_metrics(doc["doc_id"], doc["text"]) for doc in usual_docs
    )
    assert to_multiset(row[:7] for row in result.collect()) == expected
