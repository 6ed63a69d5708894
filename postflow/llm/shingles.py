"""Word shingle sets and rarest-first prefixes for prefix filtering in a similarity join.

Under any global ordering, two sets with Jaccard similarity of at least `t` share a shingle within
the first `1 - t` of each set. When ordered by ascending frequency, that prefix usually contains
only shingles unique to the document, which can then be pruned without any comparison.

Counting shingle frequencies is the largest step of a similarity join, so it shuffles packed arrays.
Documents are hash-partitioned into shards. Each shard sends its local counts to each hash range and
receives, in the same order, a one-byte corpus frequency rank per shingle.

There are as many hash ranges as shards, so in a large corpus a shard would send only a single
shingle to each. Each sender is therefore limited to `FAN_OUT` destinations. Beyond that, counts go
through intermediate aggregators, each of which merges a wide range from a group of shards and splits
it into narrower ranges. One shuffle step handles 32 GB of text and two handle 256 TB. This also
bounds skew: even a shingle present in every document reaches a task at most `FAN_OUT` times.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, pmod, xxhash64

from postflow.llm.words import (
    cut,
    lengths_to_offsets,
    split_words,
    text_or_empty,
    to_utf8_buffer,
    iter_ngram_hashes,
)
from postflow.session import materialize_as_parquet

SHARD_BYTES = 4 << 20
FAN_OUT = 1 << 13

# Per-row overhead added to the text size when sizing shards.
_ROW_BYTES = 64

# Up to this many rows per id, deduplication is not worth shuffling all the text.
_REPEATS_THRESHOLD = 8

# Messages are exchanged between aggregators, each keyed by a shard group and a hash range.
_REQUEST_SCHEMA = "senders bigint, hash_range bigint, hashes binary, counts binary"
_RESPONSE_SCHEMA = "senders bigint, hash_range bigint, ranks binary"

_PREFIX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "repeats": pa.int64(),
        "n_shingles": pa.int64(),
        "n_unique": pa.int64(),
        "fingerprint": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "text": pa.string(),
    }
)


class ShingleSets(NamedTuple):
    """Sorted distinct 64-bit hashes per text. Text `i` has `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.ChunkedArray, width: int) -> ShingleSets:
    """Hash each text's `width`-word shingles. Shorter texts have one shingle; empty texts, none."""
    words = split_words(texts.combine_chunks())
    *_, hashes = iter_ngram_hashes(words, width)
    lengths = np.diff(words.bounds)
    is_shingle = words.remaining() >= np.repeat(np.minimum(lengths, width), lengths)
    hashes = hashes[is_shingle]
    bounds = lengths_to_offsets(is_shingle)[words.bounds]
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return ShingleSets(hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[bounds])


def compute_rare_prefixes(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `n_unique`, the number of shingles found in no other row.

    Each row represents `repeats` identical rows of `docs`. Candidates for a similarity match also
    get the shared shingles of their `prefix` (rarest first), a 128-bit `fingerprint` of their
    shingle set, and their `text`. `docs` is read multiple times and must be deterministic.
    """
    texts = _with_repeat_counts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    num_steps = next(
        depth for depth in itertools.count(1) if fan_out**depth >= num_shards
    )
    first_step = _ShuffleStep(math.ceil(num_shards ** (1 / num_steps)), 1, num_steps)

    def count_shingles(shard: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            build_shingle_sets(shard["text"], width).hashes, return_counts=True
        )
        return _build_requests(shard["shard"][0].as_py(), hashes, counts, first_step)

    def build_prefixes(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_shard_prefixes(shard, responses, width, threshold)

    shards = texts.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(num_shards))
    )
    ranks = _resolve_requests(
        shards.groupBy("shard").applyInArrow(count_shingles, _REQUEST_SCHEMA),
        first_step,
    )
    return (
        shards.groupBy("shard")
        .cogroup(ranks.groupBy("senders"))
        .applyInArrow(
            build_prefixes,
            "doc_id bigint, repeats bigint, n_shingles bigint, n_unique bigint, "
            "fingerprint binary, prefix array<bigint>, text string",
        )
    )


def _with_repeat_counts(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, text, repeats)`, deduplicating rows if any id occurs many times.

    Identical rows hash to the same shard, so a large number of them would cause skew.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    if (
        texts.groupBy("doc_id")
        .count()
        .filter(col("count") > _REPEATS_THRESHOLD)
        .isEmpty()
    ):
        return texts.withColumn("repeats", expr("1L"))
    return materialize_as_parquet(
        texts.groupBy("doc_id", "text").agg(count("*").alias("repeats"))
    )


class _ShuffleStep(NamedTuple):
    """Step `number` of `steps`. Each splits hash ranges and merges senders by a factor of `ways`."""

    ways: int
    number: int
    steps: int

    @property
    def hash_type(self) -> np.dtype:
        """The dtype of shuffled hashes. The high 32 bits select the range, so the last step omits them.

        Collisions on both range and low bits overestimate frequency, but never cause a missed match.
        """
        return np.dtype("<u4" if self.number == self.steps else "<u8")


def _build_requests(
    sender_id: int, hashes: np.ndarray, counts: np.ndarray, step: _ShuffleStep
) -> pa.Table:
    """Pack sorted distinct hashes and their counts into one request row per hash range."""
    high_bits = (hashes >> np.uint64(32)).astype(np.int64)
    hash_ranges = (high_bits * step.ways**step.number) >> 32
    range_starts = np.flatnonzero(np.diff(hash_ranges, prepend=-1))
    offsets = np.append(range_starts, len(hashes))
    return pa.table(
        {
            "senders": np.full(len(range_starts), sender_id),
            "hash_range": hash_ranges[range_starts],
            "hashes": cut(hashes.astype(step.hash_type), offsets).cast(pa.binary()),
            "counts": cut(counts.clip(max=0xFFFF).astype("<u2"), offsets).cast(
                pa.binary()
            ),
        }
    )


def _resolve_requests(requests_df: DataFrame, step: _ShuffleStep) -> DataFrame:
    """Return each request's frequency ranks: 0 for a document frequency of 1, plus 6 per doubling."""
    next_step = step._replace(number=step.number + 1)

    def merge_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        request_hashes = _unpack_array(requests["hashes"], step.hash_type)
        hashes, inverse = np.unique(request_hashes, return_inverse=True)
        return (
            hashes,
            inverse,
            np.bincount(inverse, _unpack_array(requests["counts"], "<u2")),
        )

    def build_responses(requests: pa.Table, ranks: np.ndarray) -> pa.Table:
        lengths = (
            pc.binary_length(requests["hashes"]).to_numpy() // step.hash_type.itemsize
        )
        packed = cut(ranks, lengths_to_offsets(lengths)).cast(pa.binary())
        return requests.select(["senders", "hash_range"]).append_column("ranks", packed)

    def compute_ranks(requests: pa.Table) -> pa.Table:
        _, inverse, counts = merge_counts(requests)
        return build_responses(
            requests,
            np.ceil(6 * np.log2(counts)).clip(max=255).astype(np.uint8)[inverse],
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        hashes, _, counts = merge_counts(requests)
        return _build_requests(
            requests["station"][0].as_py(), hashes, counts, next_step
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, inverse, _ = merge_counts(requests)
        return build_responses(
            requests, _extract_ranks(responses, len(hashes))[inverse]
        )

    keyed_requests = requests_df.withColumn("station", expr(f"senders DIV {step.ways}"))
    grouped_requests = keyed_requests.groupBy("station", "hash_range")
    if step.number == step.steps:
        return grouped_requests.applyInArrow(compute_ranks, _RESPONSE_SCHEMA)
    responses_df = _resolve_requests(
        grouped_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_step
    )
    keyed_responses = responses_df.withColumn(
        "wider_range", expr(f"hash_range DIV {step.ways}")
    )
    return grouped_requests.cogroup(
        keyed_responses.groupBy("senders", "wider_range")
    ).applyInArrow(route_responses, _RESPONSE_SCHEMA)


def _unpack_array(packed: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(to_utf8_buffer(packed.combine_chunks())[0], dtype)


def _extract_ranks(responses: pa.Table, expected_count: int) -> np.ndarray:
    """Return the ranks of a sender's hashes in request order."""
    ranks = _unpack_array(responses.sort_by("hash_range")["ranks"], "u1")
    if len(ranks) != expected_count:
        raise RuntimeError(
            "The documents changed while their shingles were being counted"
        )
    return ranks


def _build_shard_prefixes(
    shard: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, bounds = build_shingle_sets(shard["text"], width)
    distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
    ranks = _extract_ranks(responses, len(distinct_hashes))[inverse]
    sizes = np.diff(bounds)
    num_unique = np.diff(lengths_to_offsets(ranks == 0)[bounds])
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    fingerprints, prefixes, texts = ([None] * len(shard) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (num_unique <= max_unmatched)):
        row_slice = slice(bounds[row], bounds[row + 1])
        rank_order = np.argsort(ranks[row_slice], kind="stable")
        prefixes[row] = hashes[row_slice][
            rank_order[num_unique[row] : max_unmatched[row] + 1]
        ].view(np.int64)
        fingerprints[row] = xxhash.xxh3_128_digest(hashes[row_slice])
        texts[row] = shard["text"][row].as_py()
    columns = [
        shard["doc_id"],
        shard["repeats"],
        sizes,
        num_unique,
        fingerprints,
        prefixes,
        texts,
    ]
    return pa.table(columns, _PREFIX_SCHEMA)
