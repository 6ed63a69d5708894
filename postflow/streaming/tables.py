"""Streaming sink tables with exactly-once writes per micro-batch.

Jobs that must account for late data can never evict a key. They keep their state in these tables
rather than in Spark's state store because the tables are columnar, queryable and independent of
the stream's initial partition count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType, StructType

from postflow.schemas import concat_schemas, build_schema
from postflow.sources.store import TableStore
from postflow.streaming.runner import MicroBatch

_BATCH_METADATA_SCHEMA = build_schema(stream_id=StringType(), batch_no=LongType())


@dataclass(frozen=True)
class AppendTable:
    """An append-only table for one stream. Rows include `stream_id` and a one-based `batch_no`."""

    store: TableStore
    name: str

    def create(self, schema: StructType) -> None:
        """Ensure the table exists even if the stream never produces a micro-batch."""
        self.store.create(self.name, concat_schemas(schema, _BATCH_METADATA_SCHEMA))

    def append(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append a micro-batch's rows exactly once."""
        self.store.append(self.still_missing(df, batch), self.name)

    def still_missing(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return `df` with batch metadata, excluding rows already written by a failed attempt."""
        df = _with_batch_metadata(df, batch)
        if self._was_tried(batch):
            return df.exceptAll(
                self.stored().filter(_is_in_batch(batch)).select(*df.columns)
            )
        return df

    def stored(self) -> DataFrame:
        """Return all stored rows, including their batch metadata."""
        return self.store.read(self.name, "batch_no")

    def before(self, batch: MicroBatch) -> DataFrame | None:
        """Return the rows from earlier micro-batches, or `None` for the first micro-batch."""
        if batch.epoch == 0:
            return None
        return (
            self.stored()
            .filter(~_is_in_batch(batch))
            .drop(*_BATCH_METADATA_SCHEMA.names)
        )

    def _was_tried(self, batch: MicroBatch) -> bool:
        if not batch.may_be_replay or not self.store.exists(self.name):
            return False
        is_other_stream = col("stream_id") != batch.stream_id
        first_match = (
            self.stored()
            .filter(_is_in_batch(batch) | is_other_stream)
            .select(is_other_stream)
            .first()
        )
        if first_match and first_match[0]:
            raise ValueError(
                f"{self.name} belongs to another checkpoint; rows would count twice"
            )
        return first_match is not None


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, combining values with the aggregates in `merge`.

    Rewriting a large table for every small micro-batch would dominate the processing cost, so the
    table is compacted only on micro-batches 1, 2, 3, 5, 9, 17, ... and once every `max_pending`
    micro-batches. The others append deltas, which `read` merges.
    """

    keys: Sequence[str]
    merge: Mapping[str, Callable[[str], Column]]
    max_pending: int = 256

    def upsert(self, df: DataFrame, batch: MicroBatch) -> None:
        """Insert new keys and update existing ones. Replaying a micro-batch is idempotent."""
        should_compact = (
            batch.epoch.bit_count() <= 1 or batch.epoch % self.max_pending == 0
        )
        if not should_compact:
            self.append(self._merged(df).withColumn("is_pending", lit(True)), batch)
        elif self._was_tried(batch):
            # Compaction is atomic, so it has already completed. Upstream stateful operators
            # still need their output consumed.
            df.write.save(format="noop", mode="append")
        else:
            if (existing_df := self.before(batch)) is not None:
                df = df.unionByName(existing_df.drop("is_pending"))
            merged_df = self._merged(df).withColumn("is_pending", lit(False))
            self.store.overwrite(_with_batch_metadata(merged_df, batch), self.name)

    def read(self) -> DataFrame:
        """Return the current row for each key, merging any pending deltas."""
        df = self.stored()
        if df.filter("is_pending").isEmpty():
            return df.select(*self.keys, *self.merge)
        return self._merged(df)

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.merge.items()
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)


def _is_in_batch(batch: MicroBatch) -> Column:
    return col("batch_no") == batch.epoch + 1


def _with_batch_metadata(df: DataFrame, batch: MicroBatch) -> DataFrame:
    batch_no = lit(batch.epoch + 1).cast("bigint")
    return df.withColumns({"stream_id": lit(batch.stream_id), "batch_no": batch_no})
