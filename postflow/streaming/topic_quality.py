"""Hourly data quality metrics for topic messages that would be rejected or lose data in cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.counts import parse_count
from postflow.plans.cleaning import has_allowed_category
from postflow.schemas import MESSAGE_ORDER
from postflow.session import cached
from postflow.sources.store import TableStore
from postflow.sources.topic import Topic
from postflow.streaming.messages import parse_messages
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink
from postflow.streaming.tables import UpsertTable

_ERROR_METRICS = ("unusable", "bad_category", "bad_count")


def _get_hourly_quality_table(store: TableStore) -> UpsertTable:
    aggregations = dict.fromkeys(("messages", *_ERROR_METRICS), F.sum)
    return UpsertTable(store, "hourly_quality", ["hour_start"], aggregations)


def monitor_quality(
    topic: Topic, store: TableStore, progress: Progress
) -> StreamingQuery:
    """Count messages and data quality errors per event-time hour, including all late data."""
    is_valid = col("reason").isNull()
    flags_df = parse_messages(topic.stream(), "category", "follower_count").select(
        *MESSAGE_ORDER,
        (~is_valid).alias("unusable"),
        (is_valid & ~has_allowed_category().eqNullSafe(True)).alias("bad_category"),
        (is_valid & parse_count(col("follower_count")).isNull()).alias("bad_count"),
    )
    hour_start = window("msg_ts", "1 hour")["start"].alias("hour_start")
    agg_exprs = [
        count("*").alias("messages"),
        *[count_if(metric).alias(metric) for metric in _ERROR_METRICS],
    ]

    def update_metrics(df: DataFrame, batch: MicroBatch) -> None:
        with cached(df) as deliveries:
            deduped_df = topic.first_deliveries(
                deliveries, progress.checkpoint, batch.epoch
            )
            _get_hourly_quality_table(store).upsert(
                deduped_df.groupBy(hour_start).agg(*agg_exprs), batch
            )

    return micro_batch_sink(flags_df, update_metrics, progress)


def hourly_quality(store: TableStore) -> DataFrame:
    """Return the current quality metrics, with one row for each hour that has messages."""
    return _get_hourly_quality_table(store).read()
