"""Verify that each accepted request was published to the topic within the deadline.

A stream-stream interval join would pair every request for a hot key with every nearby message for
that key, and requires a watermark that drops late rows. Instead, both streams are unioned into one
event stream, and each request is matched only to the next message with the same key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, when
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.json_text import parse_json_object
from postflow.functions.text import decode_payload
from postflow.functions.times import (
    epoch_micros,
    from_epoch_micros,
    to_micros,
    count_whole_intervals,
)
from postflow.operators.joins import prefilter_by_keys
from postflow.operators.ordered import with_preceding_aggregates
from postflow.operators.rows import flatten_struct
from postflow.operators.skew import HOT_KEY_ROWS, route_by_skew
from postflow.plans.ingest import filter_valid_requests, validate_requests
from postflow.schemas import KEY, POST, select_fields
from postflow.session import cached
from postflow.sources.store import TableStore
from postflow.sources.topic import Topic
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink
from postflow.streaming.tables import AppendTable, UpsertTable

DEADLINE = timedelta(minutes=10)


def _get_matches_table(store: TableStore) -> UpsertTable:
    return UpsertTable(
        store, "publish_matches", ["request_id", KEY], {"published_at": F.min}
    )


def match_publications(
    requests: DataFrame, topic: Topic, store: TableStore, progress: Progress
) -> StreamingQuery:
    """Match each valid request to the earliest message with its key within `DEADLINE` after it.

    Requests and messages may arrive in either order. Each micro-batch is combined with previously
    stored events near its time range, and a late message can only make a request's match earlier.
    """
    history = AppendTable(store, "publish_events")
    matches = _get_matches_table(store)
    deadline_micros = to_micros(DEADLINE)

    def update_matches(df: DataFrame, batch: MicroBatch) -> None:
        with cached(df) as events:
            row_count, min_ts, max_ts = events.agg(
                count("*"), F.min("micros"), F.max("micros")
            ).first()
            candidates = events
            if row_count and (history_df := history.before(batch)) is not None:
                nearby_df = history_df.filter(
                    col("micros").between(
                        min_ts - deadline_micros, max_ts + deadline_micros
                    )
                )
                candidates = events.unionByName(
                    prefilter_by_keys(nearby_df, events, [KEY], row_count)
                )
            matches.upsert(_match_next_messages(candidates), batch)
            history.append(events, batch)

    return micro_batch_sink(
        _build_events(requests, topic.stream()), update_matches, progress
    )


def publish_confirmations(store: TableStore) -> DataFrame:
    """Return one row per valid request so far; `confirmed` is false for lost or late messages."""
    return (
        _get_matches_table(store)
        .read()
        .withColumn("confirmed", col("published_at").isNotNull())
    )


def _build_events(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both inputs as `(unique_id, micros, request_id)`; `request_id` is null for messages."""
    request_events = filter_valid_requests(validate_requests(requests)).select(
        KEY, epoch_micros(col("received_at")).alias("micros"), "request_id"
    )
    message_events = (
        flatten_struct(
            messages,
            parse_json_object(
                decode_payload(col("msg_value")), select_fields(POST, KEY)
            ),
        )
        .filter(col(KEY).isNotNull())
        .select(KEY, epoch_micros(col("msg_ts")).alias("micros"))
    )
    return request_events.unionByName(message_events, allowMissingColumns=True)


def _match_next_messages(events: DataFrame) -> DataFrame:
    """Return each request with the timestamp of its key's next message, if within the deadline.

    Events are bucketed into `DEADLINE`-sized time slots to spread a hot key across tasks. Each
    message is replicated to the preceding slot, the only other one that can hold matching requests.
    Slots that are still skewed by a burst of events are split further into ranges.
    """
    micros = col("micros")
    is_message = col("request_id").isNull()
    slot = count_whole_intervals(micros, DEADLINE)
    requests = events.filter(~is_message).withColumn("slot", slot)
    messages = events.filter(is_message).distinct()
    bucketed_df = requests.unionByName(
        messages.withColumn("slot", explode(array(slot - 1, slot)))
    )
    message_micros = when(is_message, micros)

    def match_with_window(df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(KEY, "slot").orderBy(micros.desc())
        return df.withColumn("next_message", F.min(message_micros).over(latest_first))

    def match_skewed_keys(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumns({"burst": struct(KEY, "slot"), "age": -micros})
        matched_df = with_preceding_aggregates(
            keyed_df,
            "burst",
            ["age", "request_id"],
            latest={"next_message": message_micros},
        )
        return matched_df.drop("burst", "age")

    next_message = col("next_message")
    published_micros = when(next_message - micros <= to_micros(DEADLINE), next_message)
    return (
        route_by_skew(
            bucketed_df,
            [KEY, "slot"],
            match_with_window,
            match_skewed_keys,
            HOT_KEY_ROWS,
        )
        .filter(~is_message)
        .select(
            "request_id", KEY, from_epoch_micros(published_micros).alias("published_at")
        )
    )
