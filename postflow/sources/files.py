"""Side outputs, file streams and path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable
from contextlib import AbstractContextManager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from postflow.session import defaults, new_run_id

logger = logging.getLogger(__name__)

# Default micro-batch size limit. A batch always includes at least one file, even if it is larger.
MICRO_BATCH_BYTES = 32 << 30

_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


def isolate_job_attempt(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that isolates an append of `rows` under a random job attempt ID.

    Completed tasks stage their output in `_temporary/<attempt>`, and a job commits everything
    there. With the default attempt ID, always 0, it would also commit rows left by a killed job.
    """
    return defaults(
        rows.sparkSession, {_ATTEMPT_SETTING: str(secrets.randbits(30) + 1)}
    )


def exclude_written_rows(folder: str, rows: DataFrame, file_format: str) -> DataFrame:
    """Exclude rows that a previous attempt already wrote to `folder`."""
    if not exists(rows.sparkSession, folder):
        return rows
    return rows.exceptAll(rows.sparkSession.read.load(folder, file_format, rows.schema))


def set_aside(rows: DataFrame, folder: str, run_id: str | None = None) -> DataFrame:
    """Write `rows` as a side output to `folder/run=<run_id>` and return the stored rows.

    Each run has its own partition, so earlier runs are preserved and `folder` reads as one Parquet
    table. A micro-batch passes a stable `run_id` so that a replay appends only the missing rows.
    """
    path = f"{folder}/run={run_id or new_run_id()}"
    with isolate_job_attempt(rows):
        exclude_written_rows(path, rows, "parquet").write.parquet(path, mode="append")
    logger.info("Wrote the side output %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_file_stream_reader(
    spark: SparkSession,
    max_files: int | None = None,
    max_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataStreamReader:
    """Build a reader that reads each file once, capping batches by `max_files` or else `max_bytes`."""
    # By default, Spark skips new files that are over a week older than the newest file seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    max_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet folder or single file with the limits of `build_file_stream_reader`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        # The file source rejects a single-file path, but accepts a glob matching only that file.
        path = (
            f"{hadoop_path.getParent().toString() or '.'}/{{{hadoop_path.getName()}}}"
        )
    reader = build_file_stream_reader(spark, max_files, max_bytes).schema(schema)
    return reader.parquet(path, recursiveFileLookup=True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getPath().toString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    fs_paths = [_get_filesystem_and_path(spark, path) for path in (first, second)]
    outer, inner = sorted(
        f"{fs.makeQualified(hadoop_path).toString()}/" for fs, hadoop_path in fs_paths
    )
    return inner.startswith(outer)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local disk or mount rather than HDFS or an object store."""
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme() == "file"


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing, so that it can be read before any data is written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folder if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The operation is atomic except on object stores."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def path_of(address: str) -> str:
    """Decode a percent-encoded file URI reported by Spark into a path."""
    return unquote(address)


def size(spark: SparkSession, addresses: Iterable[str]) -> int:
    """Return the total size of the given files in bytes. Intended for a small number of files."""
    fs_paths = (_get_filesystem_and_path(spark, path_of(uri)) for uri in addresses)
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_paths)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()
