"""Test language identification on synthetic languages and held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import queries
from postflow.llm.language_id import (
    identify_languages,
    keep_languages,
    train_language_id,
)
from postflow.llm.viterbi import viterbi_decode
from postflow.llm.words import lengths_to_offsets
from tests.helpers import to_multiset
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_numbered_documents,
    edge_case_documents,
    generate_text,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "ru"),
    "bb": ("sch", "ung", "ber", "eit", "öl"),
    "cc": ("ка", "ло", "ми", "не", "ру"),
    "dd": ("कि", "लो", "मा", "ने"),
}


def generate_language_text(lang, num_words, seed="new"):
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, 150, seed), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return train_language_id(
        documents(spark, [*rows, (9, "123", "no letters"), (9, "xyz", None)])
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 4),
    st.integers(0, 99),
)
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(lengths)
    scores = rng.integers(-6, 0, (3, 7)).astype(float)
    codes = rng.integers(0, 7, offsets[-1])
    scores[0, 0] = -np.inf

    def score_path(path, observations):
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(scores[label, code] for label, code in zip(path, observations))
            - penalty * switches
        )

    labels = viterbi_decode(scores, codes, offsets, penalty)
    for start, end in pairwise(offsets):
        path_scores = [
            score_path(path, codes[start:end])
            for path in product(range(3), repeat=end - start)
        ]
        assert score_path(labels[start:end], codes[start:end]) == max(path_scores)


def test_segments_mixed_language_text_into_spans(spark, model):
    word_counts = [("aa", 40), ("bb", 12), ("cc", 1), ("dd", 3), ("aa", 10)]
    segments = [
        (lang, generate_language_text(lang, num_words).title())
        for lang, num_words in word_counts
    ]
    text = "😀 " + ". 12 ".join(segment for _, segment in segments) + "!"
    row = identify_languages(make_numbered_documents(spark, [text]), model).first()
    assert [(lang, text[start:end]) for start, end, lang in row.spans] == segments
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.9


def test_switch_penalty_prevents_split_on_loanword(spark, model):
    docs_df = make_numbered_documents(
        spark,
        [f"{generate_language_text('aa', 10)} öl {generate_language_text('aa', 10)}"],
    )
    span_counts = [
        len(identify_languages(docs_df, model, penalty).first().spans)
        for penalty in (20, 0.5)
    ]
    assert span_counts == [1, 3]


def test_unicode_script_restricts_candidate_languages(spark, model):
    texts = ["щъ", "αβγ δε", "12 \u0301 ²!", "", None]
    rows = collect_by_id(
        identify_languages(make_numbered_documents(spark, texts), model)
    )
    predictions = [
        (rows[doc_id].lang_pred, rows[doc_id].score) for doc_id in range(len(texts))
    ]
    assert model.languages == tuple(SYLLABLES)
    assert (
        predictions[0] == ("cc", 1)
        and predictions[1][0] in SYLLABLES
        and predictions[1][1] == 0
    )
    assert predictions[2:] == [("und", 0)] * 3


def test_filter_keeps_only_allowed_languages(spark, model):
    docs_df = make_numbered_documents(
        spark,
        [generate_language_text("aa", 9), generate_language_text("bb", 9), "αβγ", "?"],
    )
    assert sorted(collect_by_id(keep_languages(docs_df, model))) == [0, 1]
    assert sorted(collect_by_id(keep_languages(docs_df, model, ["bb"]))) == [1]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = train_language_id(odd_docs)
    expected = [
        (doc_id, "aa" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, *_ in edge_case_documents()
    ]
    assert to_multiset(
        row[:2] for row in identify_languages(odd_docs, model).collect()
    ) == to_multiset(expected)
    filtered_df = keep_languages(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == 8
    assert identify_languages(no_docs, model).isEmpty()
    untrained_predictions_df = identify_languages(odd_docs, train_language_id(no_docs))
    assert {row[1:3] for row in untrained_predictions_df.collect()} == {("und", 0)}


def test_held_out_accuracy_exceeds_threshold(spark, usual_data, usual_docs):
    rows = collect_by_id(queries.language_id(spark, usual_data))
    held_out = [
        doc for doc in usual_docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id in rows if rows[doc_id].held_out
    }
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.97
    )
    assert len(rows) == len(usual_docs) and all(
        0 <= row.score <= 1 for row in rows.values()
    )
