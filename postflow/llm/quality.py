"""Quality filters in pure Spark SQL, based on text statistics and an n-gram likelihood ratio.

Two multinomials over hashed unigrams and bigrams are estimated, one from trusted documents and one
from the whole raw corpus (Xie et al., "Data selection for language models via importance
resampling"). A document's score is the mean log-ratio of its n-grams. Typical text scores near
zero; text dominated by n-grams that occur in the raw corpus but not the trusted one scores far lower.

Training shuffles at most one count per bucket per task. Evaluation is a projection with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from postflow.llm.words import WORD_CHARACTER, text_or_empty, word_array
from postflow.operators.rows import flatten_struct

# Broadcast up to this many labelled ids (eight bytes each); larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# Runs of ASCII punctuation are separate tokens because they make up most junk text. The character
# classes enumerate each character: Java matches such a list in one step, but multiple ranges slowly.
_PUNCTUATION = "".join(rf"\x{ord(char):02X}" for char in string.punctuation)
_SPACE_AND_CONTROL = "".join(rf"\x{code:02X}" for code in (*range(0x21), 0x7F))
_TOKEN_PATTERN = f"[^{_PUNCTUATION}{_SPACE_AND_CONTROL}]++|[{_PUNCTUATION}]++"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8

# Log-ratios are stored as fixed-point integers at this scale so that their sums are exact.
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on a document's word count, repeated-word percentage and model score."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.15


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios of trusted to raw text, one per n-gram hash bucket."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log-ratio of all n-grams in the text, in nats, or 0 if there are none."""
        num_buckets = len(self.log_ratios)
        lookup = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<bigint>"
        )

        def mean_log_ratio(tokens: Column) -> Column:
            def score_token(token: Column, position: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    get(tokens, position - 1), token, num_buckets
                )
                return lookup[unigram] + lookup[bigram]

            total = _sum(transform(tokens, score_token))
            return total / greatest(size(tokens), lit(1)) / (2 * _UNITS_PER_NAT)

        return _let(_tokenize(text), mean_log_ratio)


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with quality 1 and not labelled toxic."""
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    trusted_ids = trusted_ids.withColumn("doc_id", col("doc_id").cast("bigint"))
    can_broadcast = trusted_ids.count() <= MAX_BROADCAST_IDS
    return docs.join(
        broadcast(trusted_ids) if can_broadcast else trusted_ids, "doc_id", "left_semi"
    )


def train_quality_model(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    num_buckets: int = 1 << 14,
    smoothing: float = 10.0,
) -> QualityModel:
    """Count every n-gram in the `text` of both tables, repeated rows as often as they come.

    Each bucket of the trusted counts gets `smoothing` more, and the raw counts get the same in
    proportion, so rare n-grams carry no weight. If a table has no token, every score is 0.
    """
    target = _bucket_counts(trusted_docs, num_buckets)
    background = _bucket_counts(raw_docs, num_buckets)
    if not target or not background:
        return QualityModel((0,))
    scale = sum(target.values()) / sum(background.values())
    ratios = (
        (target.get(bucket, 0) + smoothing)
        / (background.get(bucket, 0) * scale + smoothing)
        for bucket in range(num_buckets)
    )
    return QualityModel(
        tuple(round(math.log(ratio) * _UNITS_PER_NAT) for ratio in ratios)
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id` and the `quality_verdict` fields per row, keeping duplicates and null ids."""
    evaluated_docs = flatten_struct(
        docs.select("doc_id", "text"), quality_verdict(col("text"), model, rules)
    )
    return evaluated_docs.drop("text")


def keep_good_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, preserving all columns regardless of name."""
    return docs.filter(quality_verdict(col("text"), model, rules)["kept"])


def quality_verdict(text: Column, model: QualityModel, rules: QualityRules) -> Column:
    """Return a struct of statistics for the full text, plus `base_failed`, `kept` and `score`.

    `word_chars` counts the code points in words, `n_dup_lines` the lines that contain a word and
    duplicate an earlier line, and `n_repeat_words` the words covered by any repeated 8-gram.
    Null text is treated as empty and therefore too short. The score threshold is inclusive.
    """
    text = text_or_empty(text)

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _let(_lines_with_words(text), _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    def apply_rules(metrics: Column) -> Column:
        counts = metrics["counts"]
        score = metrics["score"]
        num_words = counts["n_words"]
        num_repeated = counts["n_repeat_words"]
        failed = (num_words < rules.min_words) | (
            100 * num_repeated > rules.max_repeat_percent * num_words
        )
        return (
            counts.withField("base_failed", failed)
            .withField("kept", ~failed & (score >= rules.min_score))
            .withField("score", score)
        )

    stats = _let(word_array(text), compute_stats).alias("counts")
    return _let(struct(stats, model.score(text).alias("score")), apply_rules)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(
    prev_token: Column, token: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. `prev_token` is null at the start of the text."""
    bigram = xxhash64(coalesce(prev_token, lit("")), token)
    return pmod(xxhash64(token), lit(num_buckets)), pmod(bigram, lit(num_buckets))


def _bucket_counts(docs: DataFrame, num_buckets: int) -> dict[int, int]:
    prev_token = get("tokens", col("position") - 1)
    return dict(
        docs.select(explode(array(_tokenize(col("text")))).alias("tokens"))
        .select("tokens", posexplode("tokens").alias("position", "token"))
        .select(
            explode(
                array(*_ngram_buckets(prev_token, col("token"), num_buckets))
            ).alias("bucket")
        )
        .groupBy("bucket")
        .count()
        .collect()
    )


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash pre-check rules out most texts. For the rest, the n-grams are sorted and compared exactly.
    """
    starts = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, _REPEAT_WINDOW))
        )

    def build_ngram(start: Column) -> Column:
        ngram_text = array_join(F.slice(words, start, _REPEAT_WINDOW), " ")
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, position: Column) -> Column:
            prev_ngram = get(ngrams, position - 1)
            next_ngram = get(ngrams, position + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def non_overlapping_length(start: Column, position: Column) -> Column:
            return least(get(repeat_starts, position + 1) - start, lit(_REPEAT_WINDOW))

        return _sum(transform(repeat_starts, non_overlapping_length))

    ngram_hashes = _let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    exact_count = _let(
        _let(sort_array(transform(starts, build_ngram)), find_repeat_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(_let(ngram_hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
