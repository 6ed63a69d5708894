"""Test token files against the reference tokenizer and a standard Zstandard decoder."""

import io
import struct
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from postflow.llm import queries, tokenizing
from postflow.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from postflow.llm.token_files import write_token_files
from postflow.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import make_numbered_documents, edge_case_documents, generate_text

FRAGMENTS = [
    *" \n\t\r'.aZ7[`@é😀日क\u00a0\u1680\u2003\u3000\x85\x00\x1f",
    *("  ", "'s", " 'll", "<|endoftext|>"),
]


@cache
def encoders(name=queries.TOKENIZER):
    path = resolve_tokenizer_path(name)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text(encoding="utf-8"))


def reference_token_ids(text, name=queries.TOKENIZER):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def make_small_token_file():
    """Return the bytes of a file with ten documents of ten token IDs each, two documents per frame."""
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=2, frame_bytes=40)
    for doc_id, token_ids in enumerate(np.arange(100).reshape(10, 10)):
        writer.add(doc_id, token_ids)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    actual = encoders(name)[1].encode(pa.array(texts)).to_pylist()
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2_000)
    for seed in range(8):
        text = generate_text(seed, 300)
        assert encoders()[1].encode(pa.array([text])).to_pylist() == [
            reference_token_ids(text)
        ]


def test_file_conforms_to_zstd_seekable_format():
    data = make_small_token_file()
    reader = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
    assert reader.read() == np.arange(100, dtype="<u2").tobytes()
    assert struct.unpack("<IBI", data[-9:]) == (6, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", data[-89:-81]) == (0x184D2A5E, 81)
    offset = 0
    for compressed_size, decompressed_size, checksum in struct.iter_unpack(
        "<III", data[-81:-9]
    ):
        content = (
            zstandard.decompress(data[offset : offset + compressed_size])
            if decompressed_size
            else b""
        )
        assert (len(content), xxhash.xxh64_intdigest(content) % 2**32) == (
            decompressed_size,
            checksum,
        )
        offset += compressed_size
    assert offset == len(data) - 89


@pytest.mark.parametrize("place", [15, -73])
def test_corruption_is_detected_and_isolated_to_one_frame(place):
    # Deliberately corrupt the first frame or its checksum in the seek table.
    data = bytearray(make_small_token_file())
    data[place] ^= 1
    reader = TokenFileReader(io.BytesIO(data))
    actual = [
        (doc_id, start, token_ids[0])
        for doc_id, start, token_ids in reader.documents([9, 2, 77])
    ]
    assert actual == [(2, 20, 20), (9, 90, 90)]
    with pytest.raises(CorruptFileError):
        list(reader.documents([1]))


@pytest.mark.parametrize("length", [0, 5, -1])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptFileError):
        TokenFileReader(io.BytesIO(make_small_token_file()[:length]))


def test_reads_documents_by_id_across_files(spark, many_tasks, tmp_path):
    texts, output_dir = [
        generate_text(seed, 30) for seed in range(200)
    ], tmp_path / "a 100% #corpus"
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    corpus = write_token_files(
        make_numbered_documents(spark, texts),
        str(output_dir),
        tokenizer_path,
        70_000,
        500,
    )
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "tokens-000000-lost.zst").write_bytes(b"half a file")
    assert corpus.manifest().count() == 4 and corpus.read().count() == 200

    requested_ids_df = make_df(
        spark, [(3,), (3,), (150,), (999,), (None,)], "doc_id bigint"
    )
    token_ids = [[*reference_token_ids(text), 70_000] for text in texts]
    expected = [
        (doc_id, sum(map(len, token_ids[:doc_id])), token_ids[doc_id])
        for doc_id in (3, 150)
    ]
    assert to_multiset(
        corpus.read(requested_ids_df).drop("packed").collect()
    ) == to_multiset(expected)
    with pytest.raises(AnalysisException):
        write_token_files(
            make_numbered_documents(spark, texts), str(output_dir), tokenizer_path, 2
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    rows = write_token_files(odd_docs, str(tmp_path / "odd"), tokenizer_path, 2).read()
    rows = rows.orderBy("start").collect()
    expected = [
        (doc_id, [*reference_token_ids(text), 2])
        for doc_id, text, *_ in edge_case_documents()
    ]
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [None, None, -(2**63), *range(1, 8), 7, 8, 8]
    assert [row.start for row in rows[1:]] == [
        row.start + len(row.ids) for row in rows[:-1]
    ]
    assert (
        write_token_files(no_docs, str(tmp_path / "none"), tokenizer_path, 2)
        .read()
        .isEmpty()
    )


def test_query_matches_reference_tokenizer(spark, usual_data, usual_docs):
    expected, start = [], 0
    for doc in sorted(usual_docs, key=lambda doc: doc["doc_id"]):
        token_ids = np.array([*reference_token_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert to_multiset(queries.token_files(spark, usual_data).collect()) == to_multiset(
        expected
    )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    docs = spark.range(0, 3_200, numPartitions=32).selectExpr(
        "7 AS doc_id", "'same' AS text"
    )
    corpus = write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(queries.TOKENIZER), 2
    )
    assert max(len(row.doc_ids) for row in corpus.manifest().collect()) < 1_600
    start_offsets = [row.start for row in corpus.read(docs).collect()]
    assert sorted(start_offsets) == list(range(0, 6_400, 2))
