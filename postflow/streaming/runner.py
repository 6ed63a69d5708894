"""Run streaming queries that process each micro-batch with batch code via `foreachBatch`."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.session import defaults
from postflow.sources import files

logger = logging.getLogger(__name__)

_STREAMING = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as `"1 second"`, the query runs until it is stopped. Without one, it
    processes all available data and terminates, which suits a scheduled job.
    """

    checkpoint: str
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier that is stable across replays but changes with a new checkpoint."""

    stream_id: str
    epoch: int
    may_be_replay: bool = True

    @property
    def name(self) -> str:
        """The name used for this micro-batch's output directories."""
        return f"{self.stream_id}-{self.epoch:010d}"

    def set_aside(self, df: DataFrame, output_dir: str) -> None:
        """Write a side output idempotently. No directory is created if `df` is empty."""
        if not df.isEmpty():
            files.set_aside(df, output_dir, self.name)


def micro_batch_sink(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    config: Progress,
) -> StreamingQuery:
    """Start `stream` and call `handler` for each micro-batch.

    The first micro-batch after startup may replay a failed one, so `handler` must be idempotent.
    """
    stream_id: Future[str] = Future()
    is_first_batch = True

    def process_batch(df: DataFrame, epoch: int) -> None:
        nonlocal is_first_batch
        batch, start_time = (
            MicroBatch(stream_id.result(), epoch, is_first_batch),
            time.monotonic(),
        )
        handler(df, batch)
        is_first_batch = False
        logger.info(
            "Micro-batch %s took %.1f s", batch.name, time.monotonic() - start_time
        )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    # A query copies the session config at startup, so these settings are only needed until then.
    with defaults(
        stream.sparkSession, _stream_settings(stream.sparkSession, config.checkpoint)
    ):
        query = writer.start(checkpointLocation=config.checkpoint)
    stream_id.set_result(query.id)
    return query


def _stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    if not files.is_local(spark, checkpoint):
        return {}
    # On a local filesystem, the default manager spawns several processes for every file it writes.
    manager_class = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    return {"spark.sql.streaming.checkpointFileManagerClass": manager_class}
