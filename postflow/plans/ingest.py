"""Ingestion of posts from submitted requests or the upstream table into the topic or the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    isnull,
    size,
    when,
)

from postflow.functions.json_text import encode_json
from postflow.functions.submissions import validate_submission
from postflow.functions.times import to_utc_ntz
from postflow.operators.rows import flatten_struct
from postflow.schemas import SOURCE_TABLE, WIRE_POST
from postflow.sources.files import set_aside
from postflow.sources.lake import FolderLake
from postflow.sources.store import TableStore
from postflow.sources.topic import Topic


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each `body` into typed wire fields and validation `problems`. Supports streaming."""
    return flatten_struct(requests, validate_submission(col("body"), WIRE_POST))


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_df.filter(size("problems") == 0)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests, each with its body and all of its validation errors."""
    rejected_df = validated_df.filter(size("problems") > 0)
    return rejected_df.select("request_id", "received_at", "body", "problems")


def build_request_payloads(requests: DataFrame) -> DataFrame:
    """Return each request with its `problems`, plus a `payload` if valid or its `body` if not."""
    is_valid = size("problems") == 0
    return validate_requests(requests).select(
        "request_id",
        "received_at",
        "problems",
        when(is_valid, encode_json(WIRE_POST.names)).alias("payload"),
        when(~is_valid, col("body")).alias("body"),
    )


def to_topic_messages(validated_df: DataFrame) -> DataFrame:
    """Convert the valid requests to the message schema used for publishing to a topic."""
    return filter_valid_requests(validated_df).selectExpr(
        "request_id AS sequence_no", "received_at AS sent_at", "payload"
    )


def publish_requests(requests: DataFrame, topic: Topic, rejects: str) -> DataFrame:
    """Publish each valid request as one ASCII JSON message. Quarantine and return the rest.

    `requests` has the columns `request_id`, `received_at` and `body`. Validation is recomputed for
    each output to avoid caching the requests on the executors.
    """
    validated_df = build_request_payloads(requests)
    rejected_df = set_aside(rejected(validated_df), rejects)
    topic.publish(to_topic_messages(validated_df))
    return rejected_df


def publish_table(
    store: TableStore, topic: Topic, rejects: str, table: str = SOURCE_TABLE
) -> DataFrame:
    """Publish each upstream row that would pass request validation. Quarantine and return the rest.

    This seeds a new topic in bulk, instead of submitting the rows one by one. The table's columns
    are already typed, so the only check needed is that no wire field is null.
    """
    source_df = store.read(table, split_by="row_id")
    null_fields = array_compact(
        array(*[when(isnull(name), name) for name in WIRE_POST.names])
    )
    incomplete_df = source_df.withColumn("null_fields", null_fields).filter(
        size("null_fields") > 0
    )
    rejected_df = set_aside(incomplete_df, rejects)
    topic.publish(
        source_df.dropna(subset=WIRE_POST.names).select(
            col("row_id").alias("sequence_no"),
            to_utc_ntz(current_timestamp()).alias("sent_at"),
            encode_json(WIRE_POST.names).alias("payload"),
        )
    )
    return rejected_df


def export_table(
    store: TableStore,
    lake: FolderLake,
    table: str = SOURCE_TABLE,
    split_by: str = "row_id",
) -> FolderLake:
    """Export a table to the lake as ASCII JSON Lines, and return the new subfolder."""
    source_df = store.read(table, split_by)
    return lake.add(source_df.select(encode_json(source_df.columns)))
