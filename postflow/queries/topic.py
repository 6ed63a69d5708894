"""Topic consumers other than the incremental load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, octet_length

from postflow.queries import sql_parts as sql
from postflow.queries.workspace import (
    Workspace,
    open_input_topic,
    split_into_time_batches,
)
from postflow.schemas import DEAD_LETTER_TABLE, MESSAGE_POSITION
from postflow.streaming.archive import archive_topic
from postflow.streaming.delivery import (
    DELIVERED_TABLE,
    REPLAYED_TABLE,
    deliver_paced,
    replay_topic,
)
from postflow.streaming.loading import divert_dead_letters

REPLAY_START = datetime(2024, 3, 18)


def topic_archive_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the topic, restarting halfway, and count the copies of each payload in the lake."""
    workspace = Workspace(spark, sf_dir)
    quarantine_path = workspace.path("quarantine")
    for messages in split_into_time_batches(
        workspace.given("topic_messages"), "msg_ts", 2
    ):
        workspace.topic.append(messages)
        archive_topic(
            workspace.topic, workspace.lake, quarantine_path, workspace.progress
        ).awaitTermination()
    by_payload = workspace.lake.lines().groupBy(col("raw_text").alias("payload"))
    return by_payload.agg(count("*").alias("copies"))


TOPIC_ARCHIVE_TO_LAKE_SQL = f"""
SELECT payload, count(*) AS copies FROM ({sql.ARCHIVABLE_MESSAGES}) GROUP BY payload"""


def topic_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route invalid messages to the dead-letter table, restart the job and return the table."""
    workspace = Workspace(spark, sf_dir)
    topic = open_input_topic(spark, sf_dir)
    divert_dead_letters(topic, workspace.store, workspace.progress).awaitTermination()
    divert_dead_letters(topic, workspace.store, workspace.progress).awaitTermination()
    return workspace.store.read(DEAD_LETTER_TABLE)


TOPIC_DEAD_LETTERS_SQL = f"""
SELECT msg_partition, msg_offset, msg_ts, reason, msg_value FROM ({sql.PARSED_MESSAGES})
WHERE reason IS NOT NULL"""


def topic_replay_from_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the topic from `REPLAY_START` and return the replayed messages."""
    workspace = Workspace(spark, sf_dir)
    topic = open_input_topic(spark, sf_dir)
    replay_topic(
        topic, workspace.store, workspace.progress, REPLAY_START
    ).awaitTermination()
    return workspace.store.read(REPLAYED_TABLE).select(
        *MESSAGE_POSITION, "msg_ts", "payload"
    )


TOPIC_REPLAY_FROM_TIME_SQL = f"""
SELECT msg_partition, msg_offset, msg_ts, try(decode(msg_value)) AS payload FROM ({sql.MESSAGES})
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_ts >= TIMESTAMP '{REPLAY_START}')
                      OVER (PARTITION BY msg_partition)"""


def topic_paced_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliver messages at 1,000 per second per partition and return each one's batch number."""
    workspace = Workspace(spark, sf_dir)
    topic = open_input_topic(spark, sf_dir)
    deliver_paced(topic, workspace.store, workspace.progress).awaitTermination()
    payload_bytes = octet_length("msg_value").alias("payload_bytes")
    return workspace.store.read(DELIVERED_TABLE).select(
        *MESSAGE_POSITION, payload_bytes, "batch_no"
    )
