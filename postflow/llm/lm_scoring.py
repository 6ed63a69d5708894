"""Score documents by their marginal likelihood under a subword unigram model.

A text is tokenized into words, with A-Z lower-cased, plus an end-of-sequence (EOS) token. Pieces
never cross word boundaries, so a text's lattice is the concatenation of its word lattices (see
`lattice`), and its log-probability is the sum of theirs.

The vocabulary's set of pieces is fixed. Its scores are the initial values and the prior for a few
EM steps over the training corpus's distinct words, which fit the model to the corpus. The same word
counts give a baseline word unigram model with add-one smoothing.

A bounded number of the most frequent words are broadcast with their counts and scores. This keeps
hot keys out of the shuffle; counts for the remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from postflow.llm.lattice import Lattice, Vocabulary
from postflow.llm.words import (
    hash_all,
    lengths_to_offsets,
    slice_batches,
    slice_batch,
    split_words,
    text_or_empty,
)
from postflow.operators.joins import salted_join
from postflow.session import materialize_as_parquet

# A lattice uses about 100 times the memory of its input words.
_LATTICE_BYTES = 256 << 10

# Fixed-point scale. Expected counts are summed as integers so aggregation order does not matter.
_COUNT_UNITS = 1 << 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted vocabulary and `word_counts` as `(text, count)`, where empty text represents EOS."""

    vocabulary: Vocabulary
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    em_steps: int = 2,
    prior_weight: float = 1_000.0,
) -> LanguageModel:
    """Count the words in `docs` and fit the piece probabilities with EM.

    The initial scores act as a prior worth `prior_weight` pseudo-counts, and are unchanged if there
    are no EM steps or no documents. Null text is treated as empty, and duplicate rows all count.
    """
    word_counts_df = materialize_as_parquet(
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(_count_words, "text binary, count bigint")
        .groupBy("text")
        .agg(F.sum("count").alias("count"))
    )
    prior = prior_weight * np.exp(vocabulary.log_probs)
    for _ in range(em_steps):
        counts = prior + _expected_counts(word_counts_df, vocabulary)
        vocabulary = vocabulary._replace(log_probs=np.log(counts / counts.sum()))
    return LanguageModel(vocabulary, word_counts_df)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = 1 << 20
) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, train_tokens, base_score, score)` for each row.

    Tokens are the words plus EOS; known tokens are those seen in training. `score` is the log10
    marginal probability of the text, and `base_score` is its log10 probability under the word
    model. Null or empty text is scored as EOS alone. Duplicate rows and null ids are scored
    normally, and other columns are ignored. `max_broadcast_words` limits the broadcast size
    (24 bytes per word) and does not affect the results.
    """
    vocabulary = model.vocabulary
    train_tokens, num_distinct, min_count = _compute_token_stats(
        model.word_counts, max_broadcast_words
    )
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        _frequent_words(model, min_count)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches):
            yield _partial_scores(chunk, vocabulary, *frequent_broadcast.value)

    partial_scores_df = materialize_as_parquet(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .mapInArrow(
            score_partition,
            "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, "
            "rare array<binary>",
        )
        .withColumn("row_no", monotonically_increasing_id())
    )
    rare_tokens_df = partial_scores_df.select("row_no", explode("rare").alias("text"))
    rare_counts_df = model.word_counts.filter(col("count") < min_count)
    rare_scores_df = (
        salted_join(rare_tokens_df, rare_counts_df, ["text"], "inner")
        .groupBy("row_no")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    return (
        partial_scores_df.drop("rare")
        .join(rare_scores_df, "row_no", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - col("n_tokens") * math.log10(train_tokens + num_distinct + 1)
            ).alias("base_score"),
            "score",
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens (EOS last), each token's index into them, and per-text offsets."""
    words = split_words(texts)
    distinct_tokens = pa.concat_arrays(
        [words.distinct.cast(pa.binary()), pa.array([b""])]
    )
    token_ids = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return distinct_tokens, token_ids, words.bounds + np.arange(len(words.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches):
        distinct_tokens, token_ids, _ = _tokenize(chunk["text"])
        yield pa.record_batch(
            {"text": distinct_tokens, "count": np.bincount(token_ids)}
        )


def _score_tokens(tokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the log10 probability of each token, treating the empty token as EOS."""
    chunks = slice_batch(pa.record_batch({"text": tokens}), _LATTICE_BYTES)
    marginals = [Lattice(chunk["text"], vocabulary).log_marginals() for chunk in chunks]
    is_eos = tokens.to_numpy(zero_copy_only=False) == b""
    eos_log_prob = vocabulary.log_probs[vocabulary.end_piece]
    return np.where(is_eos, eos_log_prob, np.concatenate([[], *marginals])) / math.log(
        10
    )


def _expected_counts(word_counts_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute expected piece counts (the E-step). Each task emits at most one row per piece."""

    def count_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary.log_probs))
        for batch in batches:
            is_eos = batch["text"].to_numpy(zero_copy_only=False) == b""
            totals[vocabulary.end_piece] += batch["count"].to_numpy()[is_eos].sum()
            for chunk in slice_batch(batch.filter(~is_eos), _LATTICE_BYTES):
                totals += Lattice(chunk["text"], vocabulary).expected_counts(
                    chunk["count"].to_numpy()
                )
        nonzero_ids = np.flatnonzero(totals)
        scaled_counts = np.round(totals[nonzero_ids] * _COUNT_UNITS).astype(np.int64)
        yield pa.record_batch({"piece": nonzero_ids, "units": scaled_counts})

    partial_counts_df = word_counts_df.mapInArrow(
        count_partition_pieces, "piece bigint, units bigint"
    )
    piece_ids, scaled_counts = (
        partial_counts_df.groupBy("piece").agg(F.sum("units")).toArrow().columns
    )
    return (
        np.bincount(piece_ids, scaled_counts, len(vocabulary.log_probs)) / _COUNT_UNITS
    )


def _compute_token_stats(
    word_counts_df: DataFrame, max_broadcast_words: int
) -> tuple[int, int, int]:
    """Return total tokens, distinct tokens, and the minimum count for a word to be broadcast.

    The minimum count is at least 2, and at most `max_broadcast_words` words reach it.
    """
    histogram = (
        word_counts_df.groupBy(length(F.bin("count")).alias("bits"))
        .agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .collect()
    )
    min_bits = 2
    while (
        sum(row.words for row in histogram if row.bits >= min_bits)
        > max_broadcast_words
    ):
        min_bits += 1
    num_tokens, num_distinct = (
        sum(row[name] for row in histogram) for name in ("tokens", "words")
    )
    return num_tokens, num_distinct, 1 << (min_bits - 1)


def _frequent_words(model: LanguageModel, min_count: int) -> list[np.ndarray]:
    """Return sorted 64-bit hashes, counts and scores of words seen at least `min_count` times."""
    vocabulary = model.vocabulary

    def hash_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_all(batch["text"]).view(np.int64)
            scores = _score_tokens(batch["text"], vocabulary)
            yield pa.record_batch(
                {"hash": hashes, "count": batch["count"], "score": scores}
            )

    frequent_df = model.word_counts.filter(col("count") >= min_count)
    table = frequent_df.mapInArrow(
        hash_and_score, "hash bigint, count bigint, score double"
    ).toArrow()
    return [column.to_numpy() for column in table.sort_by("hash").columns]


def _partial_scores(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    frequent_hashes: np.ndarray,
    frequent_counts: np.ndarray,
    frequent_scores: np.ndarray,
) -> pa.RecordBatch:
    """Return each text's full lattice score, frequent-word baseline terms, and rare words."""
    distinct_tokens, token_ids, offsets = _tokenize(batch["text"])
    hashes = hash_all(distinct_tokens).view(np.int64)
    indices = np.searchsorted(frequent_hashes, hashes)
    is_frequent = indices < len(frequent_hashes)
    is_frequent[is_frequent] = (
        frequent_hashes[indices[is_frequent]] == hashes[is_frequent]
    )

    log_counts = np.zeros(len(distinct_tokens))
    scores = np.empty(len(distinct_tokens))
    log_counts[is_frequent] = np.log10(frequent_counts[indices[is_frequent]] + 1)
    scores[is_frequent] = frequent_scores[indices[is_frequent]]
    scores[~is_frequent] = _score_tokens(
        distinct_tokens.filter(~is_frequent), vocabulary
    )

    is_rare = ~is_frequent[token_ids]
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": np.add.reduceat(log_counts[token_ids], offsets[:-1]),
            "score": np.add.reduceat(scores[token_ids], offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, distinct_tokens.take(token_ids[is_rare])
            ),
        }
    )
