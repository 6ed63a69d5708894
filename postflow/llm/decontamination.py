"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words: A-Z is lowercased, and every non-alphanumeric ASCII character is a
separator. The hashes of all word windows (n-grams) in the benchmark items are broadcast. Each task
looks up the windows of its documents and verifies every hit word by word, so hash collisions never
cause false positives. The documents are not shuffled.

A benchmark too large for one broadcast is split into parts, with one corpus scan per part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from postflow.llm.spans import replace_spans
from postflow.llm.words import (
    TokenizedTexts,
    map_text_slices,
    concat_ranges,
    split_words,
    text_or_empty,
    to_utf8_buffer,
    iter_ngram_hashes,
)
from postflow.session import materialize

WINDOW_WORDS = 10

# An index is about five times the size of the items it is built from.
PART_BYTES = 16 << 20

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_SPAN_SCHEMA = (
    "struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>"
)
_HITS_SCHEMA = (
    f"struct<n_words: bigint, spans: array<{_SPAN_SCHEMA}>, item_ids: array<string>>"
)


class _WindowIndex(NamedTuple):
    """Index of the distinct word windows in a set of benchmark items, sorted by hash.

    Window `w` consists of the `widths[w]` entries of `codes` starting at `starts[w]`. Codes are
    indices into `vocabulary`, and `item_ids[w]` lists the items that contain the window. `screen`
    is a prefilter, indexed by the low bits of a hash, that is true if any window has those bits.
    """

    hashes: np.ndarray
    screen: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    distinct_widths: list[int]
    item_ids: pa.ListArray
    codes: np.ndarray
    vocabulary: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, item_ids, spans)` per row, including duplicate and null ids.

    A window is `width` consecutive words of a `benchmark` item, or the whole item if it is shorter.
    `n_hit` counts the words covered by any matching window, and `spans` gives their ranges in code
    points. `item_ids` holds the distinct ids of the matching items as sorted strings. Items with a
    null id still match but are not listed. A null text has no words.
    """
    scanned = _scan(docs.select("doc_id", "text"), benchmark, width, part_bytes)
    coverage = aggregate(
        "spans",
        expr("named_struct('words', 0L, 'reached', 0L)"),
        lambda acc, span: struct(
            (
                acc.words
                + greatest(span.end_word, acc.reached)
                - greatest(span.first_word, acc.reached)
            ).alias("words"),
            greatest(span.end_word, acc.reached).alias("reached"),
        ),
    )
    spans = transform("spans", lambda span: span.dropFields("first_word", "end_word"))
    return scanned.select(
        "row.doc_id",
        "n_words",
        coverage.words.alias("n_hit"),
        "item_ids",
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop rows that match the benchmark, keeping all columns and any rows with null text."""
    return (
        _scan(docs, benchmark, width, part_bytes)
        .filter(size("spans") == 0)
        .select("row.*")
    )


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Replace each contaminated span in `text` with a newline, keeping all rows and columns."""
    cleaned_text = replace_spans(col("row.text"), col("spans"), "\n")
    scanned = _scan(docs, benchmark, width, part_bytes).withColumn(
        "cleaned", cleaned_text
    )
    cleaned_docs = scanned.select(
        col("row").withField("text", col("cleaned")).alias("row")
    )
    return cleaned_docs.select("row.*")


def _scan(
    docs: DataFrame, benchmark: DataFrame, width: int, part_bytes: int
) -> DataFrame:
    """Return each `row` as a struct with `n_words`, plus `spans` and `item_ids` from all parts."""
    if width < 1:
        raise ValueError("A window needs at least one word")
    scanned = docs.select(
        struct("*").alias("row"),
        array().cast(f"array<{_SPAN_SCHEMA}>").alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for part_no, items in enumerate(_split_benchmark(benchmark, part_bytes)):
        scanned = _scan_part(
            materialize(scanned) if part_no else scanned, _index(items, width)
        )
    return scanned


def _scan_part(scanned: DataFrame, index: _WindowIndex) -> DataFrame:
    broadcast_index = scanned.sparkSession.sparkContext.broadcast(tuple(index))
    hits = map_text_slices(
        lambda texts: _find_hits(texts, _WindowIndex(*broadcast_index.value)),
        col("row.text"),
        _HITS_SCHEMA,
    )
    return scanned.withColumn("hits", hits).select(
        "row",
        "hits.n_words",
        sort_array(concat("spans", "hits.spans")).alias("spans"),
        sort_array(array_union("item_ids", "hits.item_ids")).alias("item_ids"),
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark parts, each verified to fit in `part_bytes` or to hold a single item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id")) + 8
    pending = [(0, items.distinct())]
    while pending:
        seed, part = pending.pop()
        n_items, total_bytes = part.agg(count("*"), F.sum(item_bytes)).first()
        if n_items > 1 and total_bytes > part_bytes:
            n_buckets = min(math.ceil(1.25 * total_bytes / part_bytes), n_items)
            bucket = pmod(xxhash64(lit(seed), "item_id", "text"), lit(n_buckets))
            pending += [(seed + 1, part.filter(bucket == i)) for i in range(n_buckets)]
        elif n_items or not seed:
            yield part.toArrow()


def _index(items: pa.Table, width: int) -> _WindowIndex:
    words = split_words(items["text"].combine_chunks(), _WORD_CHARACTER)
    *_, hashes = iter_ngram_hashes(words, width)
    item_indices = words.owners()
    widths = np.minimum(np.diff(words.bounds), width)[item_indices]
    starts = np.flatnonzero(words.remaining() >= widths)
    starts = starts[np.argsort(hashes[starts], kind="stable")]
    hashes, widths = hashes[starts], widths[starts]

    is_new = np.ones(len(starts), bool)
    is_new[1:] = widths[1:] != widths[:-1]
    for position in range(width):
        codes = words.codes[starts + np.minimum(position, widths - 1)]
        is_new[1:] |= codes[1:] != codes[:-1]
    item_ids = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_new), len(starts)),
        items["item_id"]
        .combine_chunks()
        .dictionary_encode()
        .take(item_indices[starts]),
    )
    prefilter = np.zeros(1 << max(16, (4 * len(starts)).bit_length()), bool)
    prefilter[hashes & np.uint64(len(prefilter) - 1)] = True
    return _WindowIndex(
        hashes[is_new],
        prefilter,
        starts[is_new].astype(np.int32),
        widths[is_new].astype(np.int32),
        np.unique(widths).tolist(),
        item_ids,
        words.codes,
        words.distinct,
    )


def _match_windows(
    words: TokenizedTexts, index: _WindowIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and window id of every match."""
    remaining = words.remaining()
    candidates = [np.empty((2, 0), np.int64)]
    hashes_by_width = iter_ngram_hashes(words, max(index.distinct_widths, default=1))
    for width, hashes in enumerate(hashes_by_width, start=1):
        if width in index.distinct_widths:
            passes_prefilter = index.screen[
                hashes.view(np.int64) & (len(index.screen) - 1)
            ]
            starts = np.flatnonzero(passes_prefilter & (remaining >= width))
            lower_bounds = np.searchsorted(index.hashes, hashes[starts])
            n_matches = (
                np.searchsorted(index.hashes, hashes[starts], "right") - lower_bounds
            )
            pairs = np.stack(
                [np.repeat(starts, n_matches), concat_ranges(lower_bounds, n_matches)]
            )
            candidates.append(pairs[:, index.widths[pairs[1]] == width])
    starts, window_ids = np.hstack(candidates)

    for position in range(max(index.distinct_widths, default=0)):
        offsets = np.minimum(position, index.widths[window_ids] - 1)
        actual = words.distinct.take(words.codes[starts + offsets])
        expected = index.vocabulary.take(
            index.codes[index.starts[window_ids] + offsets]
        )
        is_match = pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        starts = starts[is_match]
        window_ids = window_ids[is_match]
    return starts, window_ids


def _find_hits(texts: pa.Array, index: _WindowIndex) -> pa.Array:
    words = split_words(texts, _WORD_CHARACTER)
    starts, window_ids = _match_windows(words, index)
    order = np.argsort(starts)
    starts = starts[order]
    window_ids = window_ids[order]
    bounds = np.searchsorted(starts, words.bounds)
    item_ids: list[list[str]] = [[] for _ in texts]
    for row in np.flatnonzero(np.diff(bounds)):
        matched_items = index.item_ids.take(
            np.unique(window_ids[bounds[row] : bounds[row + 1]])
        )
        item_ids[row] = matched_items.flatten().unique().drop_null().to_pylist()
    return pa.StructArray.from_arrays(
        [
            np.diff(words.bounds),
            _merge_spans(texts, words, starts, starts + index.widths[window_ids]),
            pa.array(item_ids, pa.list_(pa.string())),
        ],
        ["n_words", "spans", "item_ids"],
    )


def _merge_spans(
    texts: pa.Array, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping sorted word ranges and compute their code point offsets in each text."""
    max_ends = np.maximum.accumulate(np.append(0, ends))
    span_breaks = np.flatnonzero(np.append(starts, len(words.codes)) >= max_ends)
    starts, ends = starts[span_breaks[:-1]], max_ends[span_breaks[1:]]
    bounds = np.searchsorted(starts, words.bounds)

    data, text_offsets = to_utf8_buffer(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    text_byte_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
    text_start, span_start, span_end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (text_byte_starts, words.starts[starts], words.ends[ends - 1])
    )
    first_word = np.repeat(words.bounds[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [
            span_start - text_start,
            span_end - text_start,
            starts - first_word,
            ends - first_word,
        ],
        ["start", "end", "first_word", "end_word"],
    )
    return pa.ListArray.from_arrays(bounds, spans)
