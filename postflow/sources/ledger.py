"""Load ledger that assigns each load a batch ID that is stable across restarts and replays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from postflow.schemas import LEDGER_TABLE
from postflow.sources.store import TableStore


class LoadLedger:
    """An append-only table of `(batch_id, stream_id, epoch_no)`, created on first use."""

    def __init__(self, store: TableStore, table: str = LEDGER_TABLE) -> None:
        self.store = store
        self.table = table
        self._last: int | None = None

    def last_batch_id(self) -> int:
        """Return the highest batch ID, or 0 if there is none."""
        if not self.store.exists(self.table):
            return 0
        return self.store.read(self.table).agg(zeroifnull(F.max("batch_id"))).first()[0]

    def number(self, stream_id: str, epoch: int) -> int:
        """Get or assign the batch ID for a single epoch; see `numbers`."""
        return self.numbers(stream_id, [epoch])[epoch]

    def numbers(self, stream_id: str, epochs: Sequence[int]) -> dict[int, int]:
        """Map each epoch to its recorded batch ID, assigning the next available ID if it has none.

        New IDs are persisted before they are returned, and therefore before any row uses them,
        so a load replayed after a crash gets the same ID.
        """
        self._last, existing_ids = self._recorded(stream_id, epochs)
        return existing_ids | self._record(
            stream_id, [epoch for epoch in epochs if epoch not in existing_ids]
        )

    def next_number(self, stream_id: str, epoch: int) -> int:
        """Assign a batch ID to a single new epoch; see `next_numbers`."""
        return self.next_numbers(stream_id, [epoch])[epoch]

    def next_numbers(self, stream_id: str, epochs: Sequence[int]) -> dict[int, int]:
        """Record epochs that are known to be new, and return the batch ID of each.

        A running loader is the ledger's only writer, so it does not need to reread the table.
        """
        return self._record(stream_id, list(epochs))

    def latest_run_start(self) -> int | None:
        """Return the first batch ID of the run that wrote the latest batch, or `None` if there is none."""
        runs = self.store.read(self.table).groupBy("stream_id")
        id_ranges_df = runs.agg(
            F.min("batch_id").alias("first"), F.max("batch_id").alias("last")
        )
        return id_ranges_df.agg(max_by("first", "last")).first()[0]

    def reserve_through(self, batch_id: int, stream_id: str) -> None:
        """Reserve all IDs up to and including `batch_id`, so later loads get higher ones."""
        if self.last_batch_id() < batch_id:
            self._last = batch_id - 1
            self._record(stream_id, [0])

    def _recorded(
        self, stream_id: str, epochs: Sequence[int]
    ) -> tuple[int, dict[int, int]]:
        if not self.store.exists(self.table):
            return 0, {}
        is_requested = (col("stream_id") == stream_id) & col("epoch_no").isin(
            list(epochs)
        )
        requested_entries = collect_list(
            when(is_requested, struct("epoch_no", "batch_id"))
        )
        last_id, entries = (
            self.store.read(self.table)
            .agg(F.max("batch_id"), requested_entries)
            .first()
        )
        return last_id or 0, {entry.epoch_no: entry.batch_id for entry in entries}

    def _record(self, stream_id: str, epochs: list[int]) -> dict[int, int]:
        first_id = 1 + (self.last_batch_id() if self._last is None else self._last)
        if epochs:
            entries_df = self.store.spark.range(len(epochs), numPartitions=1).select(
                (col("id") + first_id).alias("batch_id"),
                lit(stream_id).alias("stream_id"),
                lit(epochs)[col("id")].cast("bigint").alias("epoch_no"),
            )
            self.store.append(entries_df, self.table)
        self._last = first_id + len(epochs) - 1
        return {
            epoch: batch_id for batch_id, epoch in enumerate(epochs, start=first_id)
        }
