"""Test lattice likelihoods against brute-force segmentation and reference word counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import queries
from postflow.llm.lattice import Lattice, build_vocabulary, load_vocabulary
from postflow.llm.lm_scoring import score_documents, train_language_model
from postflow.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import to_multiset
from tests.llm.corpus import (
    collect_by_id,
    lower_ascii,
    make_numbered_documents,
    edge_case_documents,
    generate_text,
    split_on_whitespace,
)

SCORES = {
    "▁": -2.0,
    "a": -1.5,
    "b": -2.5,
    "▁a": -1.2,
    "ab": -2.2,
    "bab": -3.0,
    "éa": -4.0,
}
VOCABULARY = build_vocabulary(SCORES)


def segmentations(text):
    """Return every segmentation of the text, each as a list of piece IDs."""
    if not text:
        return [[]]
    prefixes = [
        ([piece_id], piece)
        for piece_id, piece in enumerate(SCORES)
        if text.startswith(piece)
    ]
    if text[0] not in SCORES:
        prefixes.append(([len(SCORES) + byte for byte in text[0].encode()], text[0]))
    return [
        prefix_ids + suffix_ids
        for prefix_ids, piece in prefixes
        for suffix_ids in segmentations(text[len(piece) :])
    ]


def weighted_segmentations(word):
    return [
        (piece_ids, math.exp(VOCABULARY.log_probs[piece_ids].sum()))
        for piece_ids in segmentations(f"▁{word}")
    ]


def marginal(word):
    return sum(weight for _, weight in weighted_segmentations(word))


def reference_baseline(training_texts, rows):
    def tokenize(text):
        return [*split_on_whitespace(lower_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, round(
            score, 5
        )


@settings(deadline=None)
@given(st.lists(st.text("abé😀▁", min_size=1, max_size=7), min_size=1, max_size=5))
def test_lattice_matches_brute_force_segmentation(words):
    lattice = Lattice(pa.array(words), VOCABULARY)
    word_counts = np.arange(1, len(words) + 1)
    assert lattice.log_marginals() == pytest.approx(
        [math.log(marginal(word)) for word in words]
    )
    expected = np.zeros(len(VOCABULARY.log_probs))
    for word, count in zip(words, word_counts):
        for piece_ids, weight in weighted_segmentations(word):
            np.add.at(expected, piece_ids, count * weight / marginal(word))
    assert lattice.expected_counts(word_counts) == pytest.approx(expected)


def test_long_word_does_not_underflow():
    score = Lattice(pa.array(["b" * 5_000]), VOCABULARY).log_marginals()
    assert score == pytest.approx(
        VOCABULARY.log_probs[0] + 5_000 * VOCABULARY.log_probs[2]
    )


@pytest.mark.parametrize("broadcast_words", [0, 2, 100])
def test_document_score_includes_words_and_end_token(spark, broadcast_words):
    texts = ["Ab ab\nbab", "a a a a ab é", "", "bab éa zz"]
    docs = make_numbered_documents(spark, texts)
    model = train_language_model(docs.filter("doc_id < 3"), VOCABULARY, em_steps=0)
    scored = collect_by_id(score_documents(docs, model, broadcast_words))
    end_probability = math.exp(VOCABULARY.log_probs[VOCABULARY.end_piece])
    for expected, text in zip(reference_baseline(texts[:3], enumerate(texts)), texts):
        probability = end_probability * math.prod(map(marginal, text.lower().split()))
        assert scored[expected[0]] == pytest.approx(
            (*expected, math.log10(probability)), abs=1e-5
        )


def test_em_improves_held_out_score_and_scrambled_text_scores_lower(spark):
    vocabulary = load_vocabulary(resolve_tokenizer_path(queries.SUBWORD_VOCABULARY))
    training_df = make_numbered_documents(
        spark, [generate_text(seed, 200) for seed in range(20)]
    )
    text = generate_text("held out", 200)
    held_out_df = make_numbered_documents(
        spark, [text, "".join(random.Random(1).sample(text, len(text)))]
    )
    models = [
        train_language_model(training_df, vocabulary, steps) for steps in (0, 1, 2)
    ]
    scores = [collect_by_id(score_documents(held_out_df, model)) for model in models]
    assert scores[0][0].score < scores[1][0].score < scores[2][0].score < 0
    assert scores[2][1].score < 2 * scores[2][0].score
    assert np.exp(models[2].vocabulary.log_probs).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    texts = [row[1] for row in edge_case_documents()]
    for training_df, training_texts in ((odd_docs, texts), (no_docs, [])):
        model = train_language_model(training_df, VOCABULARY)
        scored = score_documents(odd_docs, model).collect()
        expected = to_multiset(
            reference_baseline(training_texts, edge_case_documents())
        )
        assert (
            to_multiset((*row[:4], round(row.base_score, 5)) for row in scored)
            == expected
        )
        assert all(-math.inf < row.score < 0 for row in scored)
    assert score_documents(no_docs, model).isEmpty()


def test_query_trains_on_six_of_seven_folds(spark, usual_data, usual_docs):
    rows = [(doc["doc_id"], doc["text"]) for doc in usual_docs]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scored = collect_by_id(queries.lm_scoring(spark, usual_data))
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    for doc_id, *expected in reference_baseline(training_texts, rows):
        assert scored[doc_id][1:6] == pytest.approx(
            (doc_id in held_out_ids, *expected), abs=1e-4
        )
