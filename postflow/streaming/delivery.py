"""Topic consumers for replay from a timestamp and rate-limited delivery."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import decode_payload
from postflow.schemas import MESSAGE
from postflow.sources.store import TableStore
from postflow.sources.topic import Topic
from postflow.streaming.portions import BY_OFFSET, chunk_sink
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink
from postflow.streaming.tables import AppendTable

REPLAYED_TABLE = "replayed_messages"
DELIVERED_TABLE = "delivered_messages"


def replay_topic(
    topic: Topic,
    store: TableStore,
    progress: Progress,
    start: datetime | None = None,
    table: str = REPLAYED_TABLE,
) -> StreamingQuery:
    """Replay messages from `start` (UTC) into a table, decoding their payloads.

    Each partition is read by offset from its first message at or after `start`, so subsequent
    messages with earlier timestamps are included. Without `start`, only new messages are read.
    A restart resumes from the checkpoint instead.
    """
    payload = decode_payload(col("msg_value")).alias("payload")
    messages_df = topic.stream_from(start, progress.checkpoint).select(
        "msg_partition", "msg_offset", "msg_ts", payload
    )

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        deduplicated_df = topic.first_deliveries(
            batch_df, progress.checkpoint, batch.epoch
        )
        AppendTable(store, table).append(deduplicated_df, batch)

    return micro_batch_sink(messages_df, append_batch, progress)


def deliver_paced(
    topic: Topic,
    store: TableStore,
    progress: Progress,
    max_rows: int = 1_000,
    seconds_apart: float = 1.0,
    table: str = DELIVERED_TABLE,
) -> StreamingQuery:
    """Append the topic's backlog to a table in rate-limited micro-batches.

    Each micro-batch has at most `max_rows` messages per partition, and appends start at least
    `seconds_apart` seconds apart. Throttling happens in the sink rather than the trigger, so a
    `progress` config without an interval is still rate-limited and stops once the backlog is drained.
    """
    target_table = AppendTable(store, table)
    target_table.create(MESSAGE)
    next_append_time = time.monotonic()

    def deliver_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        nonlocal next_append_time
        missing_df = target_table.still_missing(batch_df, batch)
        time.sleep(max(next_append_time - time.monotonic(), 0))
        next_append_time = time.monotonic() + seconds_apart
        store.append(missing_df, table)

    return chunk_sink(
        topic, deliver_batch, progress, max_rows, BY_OFFSET, each_message_once=True
    )
