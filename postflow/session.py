"""Helpers for Spark session setup, shared storage, checkpointing and caching."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Let AQE coalesce small shuffle partitions in cached plans, as it does in uncached ones.
_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for standalone runs. Every job also accepts an existing session."""
    builder = SparkSession.builder.appName("postflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results, which must survive executor loss.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local mode falls back to a
    temporary folder when no checkpoint directory is set.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="postflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder so later reads can prune wide columns."""
    path = f"{get_shared_folder(rows.sparkSession)}/table_{new_run_id()}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit.

    Blocks lost with an executor are recomputed. Each row is cached as a single struct, because
    columnar compression of free text takes longer than parsing it. The struct hides the partition
    key from Spark; set `keep_partitioning` to cache the columns directly instead.
    """
    cached_df = rows if keep_partitioning else rows.select(struct("*").alias("row"))
    with defaults(rows.sparkSession, {} if keep_partitioning else _ADAPTIVE_CACHE):
        cached_df.persist()
    try:
        yield cached_df if keep_partitioning else cached_df.select("row.*")
    finally:
        cached_df.unpersist()


def new_run_id() -> str:
    """Generate a unique, time-sortable ID that is safe in paths and SQL identifiers."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"
