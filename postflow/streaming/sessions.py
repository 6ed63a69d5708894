"""Sessionize poster activity to detect clients that resend continuously.

A late row can merge two sessions, so no session is ever final, and `session_window` would send
all rows for a high-volume poster to one task. The stream therefore stores partial aggregates in
time slots of length `SESSION_GAP`. A slot cannot contain a session break, so each session is a
sequence of slots.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lag, lit
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.times import (
    epoch_micros,
    from_epoch_micros,
    to_micros,
    count_whole_intervals,
)
from postflow.schemas import KEY
from postflow.sources.store import TableStore
from postflow.streaming.runner import Progress, micro_batch_sink
from postflow.streaming.tables import UpsertTable

SESSION_GAP = timedelta(minutes=30)

_SLOT_KEYS = ["poster_name", "slot"]
_AGGREGATIONS = {"first_micros": F.min, "last_micros": F.max, "arrivals": F.sum}


def _get_activity_table(store: TableStore) -> UpsertTable:
    return UpsertTable(store, "poster_activity", [*_SLOT_KEYS, KEY], _AGGREGATIONS)


def track_activity(
    arrivals: DataFrame, store: TableStore, progress: Progress
) -> StreamingQuery:
    """Aggregate a stream of arrivals into one row per poster, time slot and post."""
    micros = epoch_micros(col("sent_at"))
    activity_df = arrivals.dropna(subset=["poster_name", "sent_at"]).select(
        "poster_name",
        count_whole_intervals(micros, SESSION_GAP).alias("slot"),
        KEY,
        micros.alias("first_micros"),
        micros.alias("last_micros"),
        lit(1).alias("arrivals"),
    )
    return micro_batch_sink(activity_df, _get_activity_table(store).upsert, progress)


def poster_sessions(store: TableStore) -> DataFrame:
    """Return all sessions so far. Inactivity longer than `SESSION_GAP` starts a new session."""
    activity_df = _get_activity_table(store).read()

    # This window runs over aggregated slots (at most 48 per poster per day), not the raw rows.
    poster_window = Window.partitionBy("poster_name").orderBy("slot")
    gap_micros = col("first_micros") - lag("last_micros").over(poster_window)
    slots = (
        activity_df.groupBy(*_SLOT_KEYS)
        .agg(
            F.min("first_micros").alias("first_micros"),
            F.max("last_micros").alias("last_micros"),
        )
        .withColumn("follows_break", gap_micros > to_micros(SESSION_GAP))
        .select(
            *_SLOT_KEYS,
            count_if("follows_break").over(poster_window).alias("session_no"),
        )
    )
    return (
        activity_df.join(slots, _SLOT_KEYS)
        .groupBy("poster_name", "session_no")
        .agg(
            from_epoch_micros(F.min("first_micros")).alias("session_start"),
            from_epoch_micros(F.max("last_micros")).alias("session_end"),
            F.sum("arrivals").alias("arrivals"),
            count_distinct(KEY).alias("post_keys"),
        )
        .drop("session_no")
    )
