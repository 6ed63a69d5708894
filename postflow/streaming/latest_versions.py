"""Maintain a table of each post's latest version. The incremental table keeps only the first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.counts import parse_count
from postflow.schemas import KEY
from postflow.sources.store import TableStore
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink
from postflow.streaming.tables import UpsertTable

_PASSTHROUGH_COLUMNS = ("title", "poster_name", "category")
INPUT_COLUMNS = (
    "arrival_id",
    "arrived_at",
    "sent_at",
    KEY,
    *_PASSTHROUGH_COLUMNS,
    "follower_count",
)


def _latest_value(name: str) -> Column:
    return max_by(name, struct("version_time", "arrival_id"))


def _get_versions_table(store: TableStore) -> UpsertTable:
    aggregations = dict.fromkeys(
        ("arrival_id", "version_time", *_PASSTHROUGH_COLUMNS, "followers"),
        _latest_value,
    )
    return UpsertTable(
        store, "latest_versions", [KEY], {**aggregations, "arrivals": F.sum}
    )


def upsert_latest_versions(
    arrivals: DataFrame, store: TableStore, rejects: str, progress: Progress
) -> StreamingQuery:
    """Upsert a stream of arrivals by key, writing rows with a null key to `rejects`.

    Versions are ordered by event time (`sent_at`, falling back to `arrived_at`), so a late row
    never overwrites a newer one.
    """
    table = _get_versions_table(store)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.set_aside(batch_df.filter(col(KEY).isNull()), rejects)
        versions_df = batch_df.filter(col(KEY).isNotNull()).select(
            KEY,
            "arrival_id",
            coalesce("sent_at", "arrived_at").alias("version_time"),
            *_PASSTHROUGH_COLUMNS,
            parse_count(col("follower_count")).alias("followers"),
            lit(1).alias("arrivals"),
        )
        table.upsert(versions_df, batch)

    return micro_batch_sink(arrivals.select(*INPUT_COLUMNS), upsert_batch, progress)


def latest_versions(store: TableStore) -> DataFrame:
    """Return the latest version and arrival count for each key."""
    return _get_versions_table(store).read()
