"""Encode texts with a `tokenizers` model, caching the token ids of repeated words."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from postflow.llm.words import cut, lengths_to_offsets, slice_batch, to_utf8_buffer

_MEMO_BYTES = 24 << 20

# The tokenizer uses about 100 bytes of memory per input byte in a single call.
_CALL_BYTES = 64 << 10
_CHUNKS_PER_SEQUENCE = 100


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """A caching encoder equivalent to tokenizing each full text without adding special tokens.

    A plain byte-level tokenizer has guaranteed token boundaries, such as between a word and a
    following space. Texts are split at these boundaries, and each distinct chunk is encoded once
    and cached. Texts are not split if they contain an added token or the tokenizer is another type.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False) -> None:
        # Each task has one core, and every extra thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_token = "|".join(re.escape(token.content) for token in added_tokens)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        skip_chunking = np.full(len(texts), self._token_bytes is None)
        if self._added_token:
            skip_chunking |= np.array(
                pc.match_substring_regex(texts, self._added_token)
            )
        if skip_chunking.all():
            return self._encode_whole(texts)
        chunked_ids = self._encode_in_chunks(texts.filter(~skip_chunking))
        all_ids = pa.concat_arrays(
            [chunked_ids, self._encode_whole(texts.filter(skip_chunking))]
        )
        return all_ids.take(np.argsort(np.argsort(skip_chunking, kind="stable")))

    def _encode_in_chunks(self, texts: pa.Array) -> pa.ListArray:
        utf8, is_boundary, text_offsets = _find_guaranteed_boundaries(texts)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = cut(utf8, boundaries).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding and caching any cache misses.

        A full cache evicts its newer half, since older entries tend to be the more frequent chunks.
        """
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        cache_indices = np.array(pc.index_in(chunks, self._known).fill_null(-1))
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(cache_misses)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Concatenate chunks at guaranteed boundaries, encode, and split the ids by byte offset."""
        utf8, is_boundary, offsets = _find_guaranteed_boundaries(chunks)
        is_split = ~is_boundary[offsets]
        is_split[::_CHUNKS_PER_SEQUENCE] = True
        ids = self._encode_whole(
            cut(utf8, offsets[is_split]).cast(pa.large_string())
        ).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        id_arrays, lengths = [np.empty(0, np.uint32)], []
        for batch in slice_batch(pa.record_batch({"text": texts}), _CALL_BYTES):
            batch_texts = batch["text"].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            )
            ids = chain.from_iterable(encoding.ids for encoding in encodings)
            id_arrays.append(np.fromiter(ids, np.uint32))
            lengths += map(len, encodings)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(id_arrays)
        )


def _find_guaranteed_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, a mask of guaranteed token boundaries, and the text offsets.

    A token always starts at an ASCII non-letter that follows an ASCII letter, and at a space or
    line feed that follows a character whose leading byte shows it cannot be whitespace.
    """
    data, offsets = to_utf8_buffer(texts)
    utf8 = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (utf8 | 0x20) - ord("a") < 26
    ends_non_space = (utf8 > 0x20) & (utf8 < 0x7F)
    ends_non_space[1:] |= (utf8[:-1] >= 0xC3) & (utf8[:-1] < 0xE0)
    ends_non_space[2:] |= (utf8[:-2] == 0xE0) | (
        (utf8[:-2] >= 0xE4) & (utf8[:-2] < 0xF0)
    )
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (utf8[1:] < 0x80)
    is_boundary[1:-1] |= ends_non_space[:-1] & ((utf8[1:] == 0x20) | (utf8[1:] == 0x0A))
    return utf8, is_boundary, offsets


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is plain byte-level."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
    )
    if not is_plain_byte_level:
        return None
    vocab = model["vocab"]
    return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int32)
