"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both return the columns of `schemas.MESSAGE`, so consumers can use them interchangeably.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from postflow.functions.times import epoch_micros, to_utc_ntz, micros_at
from postflow.schemas import MESSAGE, MESSAGE_POSITION
from postflow.session import new_run_id
from postflow.sources import files

# Default maximum number of messages read from a broker per micro-batch.
MICRO_BATCH_MESSAGES = 20_000_000


class Topic(ABC):
    """A partitioned log of messages, each identified by its partition and offset."""

    @abstractmethod
    def publish(self, messages_df: DataFrame) -> None:
        """Publish each `(sequence_no, sent_at, payload)` row as a message with no key."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages delivered so far as a batch DataFrame."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offsets, in micro-batches of bounded size."""

    @abstractmethod
    def stream_from(self, start: datetime | None, checkpoint: str) -> DataFrame:
        """Stream each partition from its first message at or after `start`, or else its latest offset.

        `start` only applies the first time a checkpoint is used.
        """

    @abstractmethod
    def stream_backlog(self, max_rows: int) -> DataFrame:
        """Like `stream`, but read the next `max_rows` messages by offset, or the whole backlog, per batch."""

    @abstractmethod
    def first_deliveries(
        self, batch_df: DataFrame, checkpoint: str, epoch: int
    ) -> DataFrame:
        """Deduplicate a micro-batch by partition and offset, excluding messages seen in earlier batches."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` connector and forwards `options` to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> None:
        values_df = messages_df.select(col("payload").cast("binary").alias("value"))
        values_df.write.save(format="kafka", topic=self.name, **self._connection())

    def read(self) -> DataFrame:
        return self._messages(self.spark.read)

    def stream(self) -> DataFrame:
        return self._subscribe(startingOffsets="earliest")

    def stream_from(self, start: datetime | None, checkpoint: str) -> DataFrame:
        if start is None:
            return self._subscribe(startingOffsets="latest")
        return self._subscribe(
            startingTimestamp=str(micros_at(start) // 1_000),
            startingOffsetsByTimestampStrategy="latest",
        )

    def stream_backlog(self, max_rows: int) -> DataFrame:
        # The limit applies to the total across partitions, so it also bounds each partition.
        return self._subscribe(
            startingOffsets="earliest", maxOffsetsPerTrigger=str(max_rows)
        )

    def first_deliveries(
        self, batch_df: DataFrame, checkpoint: str, epoch: int
    ) -> DataFrame:
        # Spark tracks Kafka offsets itself and never reads one twice.
        return batch_df

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscribe(self, **offset_options: str) -> DataFrame:
        max_offsets = self.options.get(
            "maxOffsetsPerTrigger", str(MICRO_BATCH_MESSAGES)
        )
        return self._messages(
            self.spark.readStream,
            **{"maxOffsetsPerTrigger": max_offsets} | offset_options,
        )

    def _messages(
        self, reader: DataFrameReader | DataStreamReader, **offset_options: str
    ) -> DataFrame:
        options = {**self._connection(), **offset_options}
        return reader.load(format="kafka", subscribe=self.name, **options).select(
            col("partition").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            to_utc_ntz(col("timestamp")).alias("msg_ts"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a consumer's Parquet log, which may contain duplicate messages.

    Files are read in write order, at most `max_files` per micro-batch. Published messages are
    written to `partition` with their sequence number as the offset, so each producer needs its
    own partition.
    """

    spark: SparkSession
    path: str
    max_files: int | None = None
    partition: int = 0

    def publish(self, messages_df: DataFrame) -> None:
        # A single logical partition preserves producer order; files are still written in parallel.
        self.append(
            messages_df.select(
                lit(self.partition).alias("msg_partition"),
                col("sequence_no").alias("msg_offset"),
                col("sent_at").alias("msg_ts"),
                lit(None).cast("binary").alias("msg_key"),
                col("payload").cast("binary").alias("msg_value"),
            )
        )

    def append(self, messages_df: DataFrame) -> None:
        """Atomically append messages that already have a partition and offset."""
        run_id = new_run_id()
        messages_df.select(*MESSAGE.names).write.parquet(f"{self.path}/_{run_id}")
        files.rename(self.spark, f"{self.path}/_{run_id}", f"{self.path}/{run_id}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        return files.stream_parquet(self.spark, self.path, MESSAGE, self.max_files)

    def stream_from(self, start: datetime | None, checkpoint: str) -> DataFrame:
        offsets_path = f"{checkpoint}/start_offsets"
        if not files.glob_paths(self.spark, f"{offsets_path}/part-*"):
            # Write a single file, with one row per partition, so the offsets are saved atomically.
            initial_offsets_df = self._start_offsets(start).repartition(1)
            with files.isolate_job_attempt(initial_offsets_df):
                initial_offsets_df.write.parquet(offsets_path, mode="append")
        offsets_df = self.spark.read.schema(
            "msg_partition int, start_offset bigint"
        ).parquet(offsets_path)
        return (
            self.stream()
            .join(offsets_df, "msg_partition", "left")
            .filter("start_offset IS NULL OR msg_offset >= start_offset")
            .drop("start_offset")
        )

    def stream_backlog(self, max_rows: int) -> DataFrame:
        return files.stream_parquet(
            self.spark, self.path, MESSAGE, self.max_files, max_bytes=None
        )

    def first_deliveries(
        self, batch_df: DataFrame, checkpoint: str, epoch: int
    ) -> DataFrame:
        # Duplicates keep the original timestamp, so a watermark would also drop late originals.
        # Track seen offsets instead, using one 64-bit bitmap per block of 64 offsets.
        log_path = f"{checkpoint}/seen_offsets"
        block_keys = ["msg_partition", "offset_block"]
        offset_mask = expr("shiftleft(1L, int(msg_offset & 63))")
        messages_df = batch_df.withColumn("offset_block", shiftright("msg_offset", 6))
        bitmaps_df = messages_df.groupBy(*block_keys).agg(
            bit_or(offset_mask).alias("seen")
        )
        with files.isolate_job_attempt(bitmaps_df):
            bitmaps_df.write.parquet(f"{log_path}/epoch={epoch}", mode="append")
        if epoch > 0:
            log_df = batch_df.sparkSession.read.schema(bitmaps_df.schema).parquet(
                log_path
            )
            min_block = messages_df.agg(F.min("offset_block")).first()[0]
            prior_log_df = log_df.filter(
                (col("epoch") < epoch) & (col("offset_block") >= min_block)
            )
            prior_bitmaps_df = prior_log_df.groupBy(*block_keys).agg(
                bit_or("seen").alias("seen")
            )
            is_new = zeroifnull("seen").bitwiseAND(offset_mask) == 0
            messages_df = messages_df.join(prior_bitmaps_df, block_keys, "left").filter(
                is_new
            )
        return messages_df.select(*batch_df.columns).dropDuplicates(
            list(MESSAGE_POSITION)
        )

    def _start_offsets(self, start: datetime | None) -> DataFrame:
        is_in_range = (
            epoch_micros(col("msg_ts")) >= micros_at(start) if start else lit(False)
        )
        first_offset = F.min(when(is_in_range, col("msg_offset")))
        end_offset = F.max("msg_offset") + 1
        start_offset = coalesce(first_offset, end_offset).alias("start_offset")
        return self.read().groupBy("msg_partition").agg(start_offset)
