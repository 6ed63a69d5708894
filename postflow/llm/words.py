"""Word tokenization, both as column expressions and over Arrow batches within a task.

Batches are processed in slices of a few megabytes, and per-word work runs once per distinct word in
a slice. A text never spans slices, so a task's memory usage scales with its longest text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SLICE_BYTES = 2 << 20

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_array(text: Column) -> Column:
    """Split the text into an array of words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def word_count(text: Column) -> Column:
    """Count the words returned by `word_array`."""
    return F.size(word_array(text)).cast("bigint")


def slice_batch(
    batch: pa.RecordBatch, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices, each with at most `size` bytes of `text` plus one more row."""
    lengths = pc.binary_length(batch["text"]).to_numpy()
    slice_ids = lengths_to_offsets(lengths)[:-1] // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the slices of every batch in a task."""
    for batch in batches:
        yield from slice_batch(batch, size)


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the texts one slice at a time, returning a column of `return_type`."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_batch(pa.record_batch({"text": texts}), size)
        return pa.concat_arrays([func(batch["text"]) for batch in slices])

    # Mark the UDF nondeterministic so the optimizer does not repeat it in each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text_or_empty(text))


class TokenizedTexts(NamedTuple):
    """The words of multiple texts, in order. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Texts must be non-null."""
    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def cut(units: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `units` at `offsets` into a binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets * units.itemsize), pa.py_buffer(units)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def runs(
    units: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    """Tokenize each text into runs of bytes or code points with the same non-zero class."""
    is_boundary = np.ones(len(units) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = char_classes[boundaries[:-1]] != 0
    encoded = cut(units, boundaries).filter(is_word).dictionary_encode()
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    bounds = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), starts, ends, bounds
    )


def split_words(
    texts: pa.Array, word_char_pattern: str = WORD_CHARACTER
) -> TokenizedTexts:
    """Lowercase A-Z and tokenize the texts into runs of `word_char_pattern`.

    The pattern must be a character class that excludes only ASCII characters.
    """
    is_word_byte = re.compile(word_char_pattern.encode()).fullmatch
    class_table = bytes(bool(is_word_byte(bytes([byte]))) for byte in range(256))
    data, offsets = to_utf8_buffer(texts)
    data = data.lower()
    char_classes = np.frombuffer(data.translate(class_table), np.uint8)
    return runs(np.frombuffer(data, np.uint8), char_classes, offsets)


def hash_all(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    hashes = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def iter_ngram_hashes(words: TokenizedTexts, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at each word, for n from 1 to `max_n`.

    N-grams are truncated at the end of their text. Each iteration overwrites the yielded array.
    """
    word_hashes = hash_all(words.distinct)[words.codes]
    remaining = words.remaining()
    hashes = word_hashes.copy()
    yield hashes
    for offset in range(1, max_n):
        prefixes = hashes[:-offset]
        extended = (
            prefixes ^ (prefixes >> np.uint64(29))
        ) * _HASH_MULTIPLIER + word_hashes[offset:]
        np.copyto(prefixes, extended, where=remaining[:-offset] > offset)
        yield hashes
