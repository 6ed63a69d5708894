"""Token id files with random access to individual documents, in Zstandard's seekable format.

    frame ... frame     independent Zstandard frames of little-endian ids, split between documents
    document index      skippable frame: bytes per id, then (doc_id, has_id, n_tokens) per document
    seek table          skippable frame: (compressed size, decompressed size, checksum) for each
                        preceding frame, then the frame count, a flag byte and a magic number

Each checksum is the low 32 bits of the XXH64 of a frame's content. Standard Zstandard tools skip
the last two frames, so they decompress the file to a plain stream of ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from postflow.llm.words import lengths_to_offsets

# Magic numbers and the checksum flag, from the format's specification.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = "<II"
_SEEK_ENTRY = "<III"
_FOOTER = "<IBI"
_ENTRY_BYTES = struct.calcsize(_SEEK_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to a stream, flushing a frame once the buffer reaches `frame_bytes`."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_bytes: int) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = bytearray()
        self._seek_table = bytearray()
        self._documents: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append one document."""
        self._documents.append((doc_id or 0, doc_id is not None, len(token_ids)))
        self._pending += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> None:
        """Write the last frame, the document index and the seek table."""
        if self._pending:
            self._end_frame()
        index_entries = np.array(self._documents, _DOCUMENT_DTYPE).tobytes()
        index = self._compressor.compress(bytes([self._id_bytes]) + index_entries)
        self._write(
            struct.pack(_SKIPPABLE_HEADER, _INDEX_MAGIC, len(index)) + index, b""
        )
        num_frames = len(self._seek_table) // _ENTRY_BYTES
        seek_table = self._seek_table + struct.pack(
            _FOOTER, num_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            struct.pack(_SKIPPABLE_HEADER, _SEEK_TABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        content, self._pending = bytes(self._pending), bytearray()
        self._write(self._compressor.compress(content), content)

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._seek_table += struct.pack(
            _SEEK_ENTRY, len(frame), len(content), _checksum(content)
        )


class TokenFileReader:
    """Loads the seek table and document index of a seekable stream, then reads frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        stream.seek(0, os.SEEK_END)
        footer_offset = stream.tell() - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_BYTES)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        seek_table = self._read(
            footer_offset - num_frames * _ENTRY_BYTES, num_frames * _ENTRY_BYTES
        )
        frame_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._stored_at = lengths_to_offsets(frame_sizes)
        self._content_at = lengths_to_offsets(content_sizes)
        index = self._unpack(num_frames - 1, skip=struct.calcsize(_SKIPPABLE_HEADER))
        self._id_bytes = index[0]
        self._documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=1)

    def documents(
        self, doc_ids: Collection[int] | None = None
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield `(doc_id, token offset in the file, token ids)` for `doc_ids` (default: all)."""
        index = self._documents
        starts = lengths_to_offsets(self._documents["n_tokens"])
        selected = np.arange(len(index))
        if doc_ids is not None:
            selected = selected[
                index["has_id"] & np.isin(index["doc_id"], list(doc_ids))
            ]
        frames = (
            np.searchsorted(
                self._content_at, starts[selected] * self._id_bytes, "right"
            )
            - 1
        )
        cached_frame, content = None, b""
        for (doc_id, has_id, num_tokens), start, frame in zip(
            index[selected].tolist(), starts[selected].tolist(), frames.tolist()
        ):
            if frame != cached_frame:
                cached_frame, content = frame, self._unpack(frame)
                if _checksum(content) != self._checksums[frame]:
                    raise CorruptFileError(f"Frame {frame} does not match its checksum")
            offset = start * self._id_bytes - self._content_at[frame]
            token_ids = np.frombuffer(
                content, f"<u{self._id_bytes}", num_tokens, offset
            )
            yield doc_id if has_id else None, start, token_ids

    def _unpack(self, frame: int, skip: int = 0) -> bytes:
        start, end = self._stored_at[frame : frame + 2].tolist()
        try:
            return zstandard.decompress(self._read(start + skip, end - start - skip))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {frame} cannot be unpacked") from error

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is too short")
        self._stream.seek(offset)
        return self._stream.read(length)
