"""Process a topic in numbered chunks of bounded size, in a configurable order.

A broker can limit the number of messages per read. The files of a file-based topic may not be in
message order, so its stream reads all pending files. If they hold more than one chunk, the rows
are sorted once and staged in the checkpoint directory, and each chunk then reads only its own
rows.

Spark's per-job overhead outweighs the cost of processing a small chunk, so a handler can request
multiple pending chunks in one pass. Progress is checkpointed after every pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from postflow.schemas import MESSAGE_ORDER, build_schema
from postflow.session import new_run_id
from postflow.sources import files
from postflow.sources.topic import MICRO_BATCH_MESSAGES, Topic
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink

# Column holding the zero-based index of a row's chunk within its pass.
PORTION_NO = "portion_no"


@dataclass(frozen=True)
class ChunkOrder:
    """Chunk ordering: sort messages by `columns` and apply the row limit per `groups` key."""

    groups: Sequence[str]
    columns: Sequence[str]


BY_TIME = ChunkOrder((), MESSAGE_ORDER)
BY_OFFSET = ChunkOrder(("msg_partition",), ("msg_offset",))


def chunk_sink(
    topic: Topic,
    handler: Callable[[DataFrame, MicroBatch], None],
    config: Progress,
    max_rows: int,
    order: ChunkOrder,
    each_message_once: bool = False,
) -> StreamingQuery:
    """Call `handler` for each chunk as a separate micro-batch.

    Chunks are never empty, and their epochs are consecutive from 0. The first chunk after startup
    may replay a failed one with the same rows and epoch, so `handler` must be idempotent.
    """

    def process_chunk(df: DataFrame, batch: MicroBatch, epochs: range) -> None:
        handler(df.drop(PORTION_NO), batch)

    return multi_chunk_sink(
        topic, process_chunk, config, max_rows, order, each_message_once
    )


def multi_chunk_sink(
    topic: Topic,
    handler: Callable[[DataFrame, MicroBatch, range], None],
    config: Progress,
    max_rows: int,
    order: ChunkOrder,
    each_message_once: bool = False,
    max_portions: int = 1,
) -> StreamingQuery:
    """Like `chunk_sink`, but pass up to `max_portions` full chunks to each `handler` call.

    `handler` receives the rows with a `PORTION_NO` column, the first chunk's micro-batch and the
    epochs of all the chunks. Chunks are combined up to a total of `MICRO_BATCH_MESSAGES` rows.
    A partial chunk is always processed on its own.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    may_be_replay = True

    def get_chunks_per_pass(num_groups: int) -> int:
        return max(
            min(max_portions, MICRO_BATCH_MESSAGES // (max_rows * num_groups)), 1
        )

    def process_batch(df: DataFrame, arrival: MicroBatch) -> None:
        nonlocal may_be_replay
        spark, folder = df.sparkSession, f"{config.checkpoint}/portions"
        if each_message_once:
            df = topic.first_deliveries(df, config.checkpoint, arrival.epoch)
        group_sizes = df.groupBy(*order.groups).count()
        max_group_size, num_groups = group_sizes.agg(
            zeroifnull(F.max("count")), F.count("*")
        ).first()
        first_epoch, next_epoch = _get_resume_epochs(spark, folder, arrival.epoch)
        backlog = (
            _Backlog(df, order, f"{folder}/{arrival.epoch}")
            if max_group_size > max_rows
            else None
        )
        while (start := (next_epoch - first_epoch) * max_rows) < max_group_size:
            num_chunks = (
                min(
                    (max_group_size - start) // max_rows,
                    get_chunks_per_pass(num_groups),
                )
                or 1
            )
            if num_chunks > 1:
                batch_df = backlog.portions(start, max_rows, num_chunks)
            else:
                chunk_df = backlog.between(start, start + max_rows) if backlog else df
                batch_df = chunk_df.withColumn(PORTION_NO, lit(0))
            batch = replace(arrival, epoch=next_epoch, may_be_replay=may_be_replay)
            handler(batch_df, batch, range(next_epoch, next_epoch + num_chunks))
            next_epoch, may_be_replay = next_epoch + num_chunks, False
            files.touch(spark, f"{folder}/{arrival.epoch}/reached-{next_epoch}")

    stream = topic.stream_backlog(max_rows * get_chunks_per_pass(num_groups=1))
    return micro_batch_sink(stream, process_batch, config)


def _get_resume_epochs(
    spark: SparkSession, folder: str, arrival: int
) -> tuple[int, int]:
    """Return the epochs of the first chunk and first unfinished chunk in source batch `arrival`."""

    def read_epoch_markers(source_epoch: int) -> list[int]:
        paths = files.glob_paths(spark, f"{folder}/{source_epoch}/reached-*")
        return [int(path.rpartition("-")[2]) for path in paths]

    epochs = read_epoch_markers(arrival) or [
        max(read_epoch_markers(arrival - 1), default=arrival)
    ]
    files.touch(spark, f"{folder}/{arrival}/reached-{min(epochs)}")
    return min(epochs), max(epochs)


@dataclass(frozen=True)
class _RowRange:
    """A contiguous range of one group's rows within a single backlog partition."""

    slice_no: int
    group: Sequence[object]
    first_rank: int
    first_row_no: int
    last_row_no: int


class _Backlog:
    """Sorted, range-partitioned rows on disk, indexed in memory by partition and group."""

    def __init__(self, df: DataFrame, order: ChunkOrder, folder: str) -> None:
        self._spark = df.sparkSession
        sort_columns = [*order.groups, *order.columns]
        sorted_df = (
            df.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .withColumn("row_no", monotonically_increasing_id())
        )
        marker_glob = f"{folder}/sorted-*/_FINISHED"
        if not files.glob_paths(self._spark, marker_glob):
            attempt_path = f"{folder}/sorted-{new_run_id()}"
            partitioned_df = sorted_df.withColumn("slice_no", spark_partition_id())
            partitioned_df.write.parquet(attempt_path, partitionBy="slice_no")
            files.touch(self._spark, f"{attempt_path}/_FINISHED")
        self._path = files.glob_paths(self._spark, marker_glob)[0].removesuffix(
            "/_FINISHED"
        )
        self._schema = sorted_df.schema
        self._place = ["slice_no", *order.groups]
        self._extents = (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .groupBy(*self._place)
            .agg(F.min("row_no").alias("first_row_no"), F.count("*"))
            .orderBy("first_row_no")
            .collect()
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return the rows whose zero-based rank within their group is in `[start, end)`."""
        row_ranges = list(self._runs(start, end))
        predicates = [
            col("row_no").between(r.first_row_no, r.last_row_no) for r in row_ranges
        ]
        return (
            self._slices(row_ranges)
            .filter(reduce(or_, predicates))
            .drop("row_no", "slice_no")
        )

    def portions(self, start: int, size: int, count: int) -> DataFrame:
        """Return `count` chunks of `size` rows per group from rank `start`, with `PORTION_NO`."""
        row_ranges = list(self._runs(start, start + size * count))
        df = self._slices(row_ranges).withColumn("place", struct(*self._place))
        rank_offsets = pa.table(
            {
                "place": [
                    dict(zip(self._place, (r.slice_no, *r.group))) for r in row_ranges
                ],
                "shift": [r.first_rank - start - r.first_row_no for r in row_ranges],
            }
        )
        schema = build_schema(place=df.schema["place"].dataType, shift=LongType())
        joined_df = df.join(
            broadcast(self._spark.createDataFrame(rank_offsets, schema)), "place"
        )
        return (
            joined_df.withColumn(
                PORTION_NO, floor((col("row_no") + col("shift")) / size)
            )
            .filter(col(PORTION_NO).between(0, count - 1))
            .drop("row_no", "slice_no", *schema.names)
        )

    def _runs(self, start: int, end: int) -> Iterator[_RowRange]:
        running_counts = Counter()
        for slice_no, *group, first_row_no, row_count in self._extents:
            base_rank = running_counts[tuple(group)]
            running_counts[tuple(group)] += row_count
            low = max(start - base_rank, 0)
            high = min(end - base_rank, row_count)
            if low < high:
                row_bounds = first_row_no + low, first_row_no + high - 1
                yield _RowRange(slice_no, group, base_rank + low, *row_bounds)

    def _slices(self, row_ranges: Sequence[_RowRange]) -> DataFrame:
        paths = {f"{self._path}/slice_no={r.slice_no}" for r in row_ranges}
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
