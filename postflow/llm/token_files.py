"""Store a corpus as token ids in seekable Zstandard files (see `seekable`), sorted by `doc_id`.

Each task encodes one range of document ids and streams it to a file with a name unique to the task
attempt. A Parquet manifest, committed by Spark, lists the valid files. A lost executor or retried
task can therefore leave an orphaned file, but cannot corrupt the corpus.

The folder may be on any file system that both Spark and `pyarrow.fs` can access from all executors.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from postflow.llm.seekable import TokenFileReader, TokenFileWriter
from postflow.llm.tokenizing import Encoder
from postflow.llm.words import lengths_to_offsets, slice_batches, text_or_empty
from postflow.session import get_shuffle_partitions
from postflow.sources import files

FRAME_BYTES = 256 << 10
TEXT_BYTES_PER_FILE = 48 << 20

_MANIFEST_SCHEMA = "file_no int, file string, n_tokens bigint, doc_ids array<bigint>"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids array<int>, packed binary"
_IDS_PER_BATCH = 1 << 20
_SLICE_BYTES = 4 << 20

# Per-document overhead in bytes, added to the text length when sizing files.
_ROW_BYTES = 64


@dataclass(frozen=True)
class TokenCorpus:
    """A tokenized corpus written by `write_token_files`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return `(file_no, file, n_tokens, doc_ids)` per file. `file_no` defines file order."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Return `(doc_id, start, ids, packed)` for the documents in `doc_ids_df` (default: all).

        `start` is the document's token offset in the corpus, and `packed` is `ids` as little-endian
        32-bit integers. Only frames containing a requested document are fetched and decompressed,
        and each is verified against its checksum. Unknown and null document ids match nothing.
        """
        preceding_files = Window.orderBy("file_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        file_offsets = self.manifest().select(
            "file", zeroifnull(F.sum("n_tokens").over(preceding_files)).alias("start")
        )
        if doc_ids_df is None:
            requests = file_offsets.withColumn(
                "doc_ids", lit(None).cast("array<bigint>")
            )
        else:
            requests = file_offsets.join(
                self.manifest()
                .select("file", explode(array_distinct("doc_ids")).alias("doc_id"))
                .join(doc_ids_df.select("doc_id").distinct(), "doc_id", "left_semi")
                .groupBy("file")
                .agg(collect_list("doc_id").alias("doc_ids")),
                "file",
            )
        repartitioned = requests.repartition(get_shuffle_partitions(self.spark))
        return repartitioned.mapInArrow(
            _make_file_reader(self.folder), _DOCUMENT_SCHEMA
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_bytes: int = FRAME_BYTES,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    specials_as_text: bool = False,
) -> TokenCorpus:
    """Tokenize each text in full, append `end_id`, and write the ids in ascending `doc_id` order.

    A null or empty text produces only the end id. Duplicate rows are preserved; ties on `doc_id`
    are broken by a hash of the text, and null ids sort first. Other columns are ignored. Empty
    input produces a corpus with no files. The write fails if the folder already contains a corpus.
    With `specials_as_text`, special token strings in the input are encoded as ordinary text.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not 0 <= end_id < 1 << 31:
        raise ValueError("The end id must be a non-negative 32-bit integer")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    folder = files.resolve_path(spark, files.ensure_folder(spark, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, _SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        encoder = Encoder(tokenizer_broadcast.value, specials_as_text)
        file_no = TaskContext.get().partitionId()
        doc_ids = []
        n_tokens = 0
        file_name = f"tokens-{file_no:06d}-{uuid.uuid4().hex}.zst"
        file_system, path = _resolve_filesystem(f"{folder}/{file_name}")
        with file_system.open_output_stream(path, compression=None) as stream:
            writer = TokenFileWriter(stream, id_bytes, frame_bytes)
            for batch in chain([first_slice], slices):
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
                ):
                    writer.add(doc_id, np.append(ids.values.to_numpy(), end_id))
                    doc_ids.append(doc_id)
                    n_tokens += len(ids) + 1
                pa.default_memory_pool().release_unused()
            writer.finish()
        yield pa.record_batch(
            {
                "file_no": pa.array([file_no], pa.int32()),
                "file": [file_name],
                "n_tokens": [n_tokens],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            }
        )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    file_count = max(
        math.ceil(total_bytes / text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    # The input partition id separates identical rows and, unlike a random value, is retry-safe.
    (
        texts.withColumns(
            {"tie_break": xxhash64("text"), "origin": spark_partition_id()}
        )
        .repartitionByRange(file_count, "doc_id", "tie_break", "origin")
        .sortWithinPartitions("doc_id", "tie_break")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )
    return TokenCorpus(spark, folder)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is not percent-encoded."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return pyarrow.fs.LocalFileSystem(), local_match[1]
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _make_file_reader(
    folder: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = _resolve_filesystem(f"{folder}/{request['file']}")
            with file_system.open_input_file(path) as stream:
                for doc_id, start, ids in TokenFileReader(stream).documents(
                    request["doc_ids"]
                ):
                    buffer.append((doc_id, request["start"] + start, ids))
                    buffered_tokens += len(ids)
                    if buffered_tokens >= _IDS_PER_BATCH:
                        yield _document_batch(buffer)
                        buffer, buffered_tokens = [], 0
        if buffer:
            yield _document_batch(buffer)

    return read_files


def _document_batch(
    documents: list[tuple[int | None, int, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, starts, id_arrays = zip(*documents)
    offsets = lengths_to_offsets([len(ids) for ids in id_arrays])
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "ids": pa.ListArray.from_arrays(
                offsets, np.concatenate(id_arrays).astype(np.int32)
            ),
            "packed": [ids.astype("<u4").tobytes() for ids in id_arrays],
        }
    )
