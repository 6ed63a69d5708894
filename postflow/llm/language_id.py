"""Language identification for whole documents and for spans within mixed-language text.

A word's script restricts its candidates to the languages that use that script. Each candidate
scores the word with naive Bayes on hashed character n-grams. Viterbi decoding then labels the
words, penalising each language switch so that a single loanword does not start a new span.

The model has a fixed size per language. Training shuffles at most one model's counts per task, and
inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from postflow.llm.scripts import SCRIPT_COUNT, code_points, script_table, script_words
from postflow.llm.viterbi import viterbi_decode
from postflow.llm.words import (
    TokenizedTexts,
    map_text_slices,
    slice_batch,
    text_or_empty,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0

# Maximum number of counts in a model. Limits the collected and broadcast data to 128 MB.
MAX_MODEL_CELLS = 1 << 25

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A language uses a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02

# Fraction of each language's probability mass that is spread uniformly over all n-gram buckets.
_SMOOTHING = 0.02

_SLICE_BYTES, _SLICE_CELLS = 4 << 20, 32 << 20

_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


class LanguageModel(NamedTuple):
    """N-gram bucket log-probabilities and script usage for each of `languages`."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    uses_script: np.ndarray
    script_of: np.ndarray


def train_language_id(docs: DataFrame, bucket_bits: int = 17) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, including duplicates.

    Languages whose training text contains no letters are left out of the model.
    """
    labelled_df = docs.select("lang", text_or_empty().alias("text")).dropna(
        subset=["lang"]
    )
    num_buckets = 1 << bucket_bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    script_lookup = script_table()
    num_features = num_buckets + SCRIPT_COUNT
    script_broadcast = docs.sparkSession.sparkContext.broadcast(script_lookup)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for chunk in slice_batch(
                    batch.filter(pc.equal(batch["lang"], lang)), _SLICE_BYTES
                ):
                    chunk_counts = _count_features(
                        chunk["text"], script_broadcast.value, bucket_bits
                    )
                    totals[lang] = totals.get(lang, 0) + chunk_counts
        for lang, total in totals.items():
            feature_ids = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * num_features + feature_ids,
                    "n": total[feature_ids],
                }
            )

    counts_df = (
        labelled_df.mapInArrow(count_partition_features, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n"))
    )
    counts = np.bincount(
        *counts_df.toArrow().columns, len(languages) * num_features
    ).reshape(-1, num_features)
    has_features = counts.any(axis=1)
    ngram_counts, letter_counts = np.hsplit(counts[has_features], [num_buckets])
    probs = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / num_buckets
    return LanguageModel(
        tuple(lang for lang, is_trained in zip(languages, has_features) if is_trained),
        np.log(probs, dtype=np.float32),
        letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True),
        script_lookup,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return `(doc_id, lang_pred, score, spans)` for each row, including duplicates and null ids.

    Predictions depend only on `text`; see `detect_language`.
    """
    prediction = detect_language(docs.sparkSession, col("text"), model, switch_penalty)
    predictions_df = docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return predictions_df.withColumnRenamed("lang", "lang_pred")


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep whole rows detected as one of `languages` (default: any) with at least `min_score`."""
    prediction = detect_language(docs.sparkSession, col("text"), model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        docs.select(struct("*").alias("row"), prediction.alias("verdict"))
        .filter(
            col("verdict.lang").isin(sorted(allowed_languages))
            & (col("verdict.score") >= min_score)
        )
        .select("row.*")
    )


def detect_language(
    spark: SparkSession,
    text: Column,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a struct column of `lang`, a `score` from 0 to 1, and `spans` as code point offsets.

    `lang` is the language with the most letters, with ties broken alphabetically. `score` is the
    fraction of letters labelled `lang` and written in one of its scripts, times its posterior
    probability on those words. Null text and text without letters get `und` with score 0, as does
    all text if the model has no languages. `switch_penalty` is in nats.
    """
    model_broadcast = spark.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(
            texts, LanguageModel(*model_broadcast.value), switch_penalty
        )

    slice_bytes = min(_SLICE_BYTES, _SLICE_CELLS // max(len(model.languages), 1))
    return map_text_slices(
        predict, text if model.languages else lit(""), _PREDICTION_SCHEMA, slice_bytes
    )


def _hash_ngrams(
    distinct_words: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word index and bucket of all n-grams of the padded lowercase words."""
    separator = "  ".encode("utf-32-le")
    joined_words = separator.join(distinct_words.to_numpy(zero_copy_only=False)).decode(
        "utf-32-le"
    )
    chars = code_points(f" {joined_words.lower()} " if joined_words else "")
    word_ids = (np.cumsum(chars == 0x20, dtype=np.int32) - 1) // 2
    hashes = np.ones(len(chars) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ chars[offset:]
        ) * _NGRAM_HASH_MULTIPLIER
        is_within_word = word_ids[: len(hashes)] == word_ids[offset:]
        yield word_ids[offset:][is_within_word], hashes[is_within_word] >> np.uint32(
            32 - bucket_bits
        )


def _count_features(
    texts: pa.Array, script_lookup: np.ndarray, bucket_bits: int
) -> np.ndarray:
    """Return n-gram counts per bucket, followed by letter counts per script."""
    words, scripts = script_words(texts, script_lookup)
    word_counts = np.bincount(words.codes)
    ngram_counts = sum(
        np.bincount(buckets, word_counts[word_ids], 1 << bucket_bits)
        for word_ids, buckets in _hash_ngrams(words.distinct, bucket_bits)
    )
    letter_counts = np.bincount(
        scripts[words.codes], words.ends - words.starts, SCRIPT_COUNT
    )
    return np.append(ngram_counts, letter_counts).astype(np.int64)


def _score_words(
    words: TokenizedTexts, matches_script: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Score each distinct word per language. A script that no language uses excludes none."""
    scores = np.zeros(matches_script.shape, np.float32)
    for word_ids, buckets in _hash_ngrams(
        words.distinct, model.log_probs.shape[1].bit_length() - 1
    ):
        for lang_scores, log_probs in zip(scores, model.log_probs):
            lang_scores += np.bincount(
                word_ids, log_probs.take(buckets), len(lang_scores)
            )
    scores[~matches_script & matches_script.any(axis=0)] = -np.inf
    # Each letter appears in n-grams of every length, so the sum overstates the evidence.
    return scores / _MAX_NGRAM_LENGTH


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    words, scripts = script_words(texts, model.script_of)
    text_ids = words.owners()
    num_languages = len(model.languages)
    labels = text_ids
    text_labels = np.full(len(texts), num_languages)
    confidence = np.zeros(len(texts))
    if len(text_ids):
        matches_script = model.uses_script[:, scripts]
        scores = _score_words(words, matches_script, model)
        labels = viterbi_decode(scores, words.codes, words.bounds, switch_penalty)
        lengths = words.ends - words.starts
        letter_counts = np.bincount(
            text_ids * num_languages + labels, lengths, len(texts) * num_languages
        )
        letter_counts = letter_counts.reshape(-1, num_languages)
        text_labels = np.where(
            letter_counts.any(axis=1), letter_counts.argmax(axis=1), num_languages
        )

        is_match = (labels == text_labels[text_ids]) & matches_script[
            labels, words.codes
        ]
        matched_text_ids = text_ids[is_match]
        matched_word_ids = words.codes[is_match]
        text_scores = np.array(
            [
                np.bincount(matched_text_ids, row[matched_word_ids], len(texts))
                for row in scores
            ]
        )
        predicted_scores = text_scores[
            text_labels.clip(max=num_languages - 1), np.arange(len(texts))
        ]
        posterior = np.exp(
            predicted_scores - np.logaddexp.reduce(text_scores.astype(float), axis=0)
        )
        matched_letters = np.bincount(matched_text_ids, lengths[is_match], len(texts))
        confidence = posterior * matched_letters / letter_counts.sum(axis=1).clip(min=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    spans = _build_language_spans(words, text_ids, labels, lang_names)
    return pa.StructArray.from_arrays(
        [lang_names.take(text_labels), confidence, spans], ["lang", "score", "spans"]
    )


def _build_language_spans(
    words: TokenizedTexts,
    text_ids: np.ndarray,
    labels: np.ndarray,
    lang_names: pa.Array,
) -> pa.Array:
    """Merge consecutive words with the same label into a list of spans for each text."""
    boundaries = np.flatnonzero(
        np.diff(text_ids * len(lang_names) + labels, prepend=-1, append=-2)
    )
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words],
            words.ends[last_words],
            lang_names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans)
