"""Archive topic messages to the raw lake, and load new lake files into the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.digests import content_digest
from postflow.functions.text import is_ascii_line
from postflow.plans.cleaning import is_valid_for_snapshot, normalize_values
from postflow.plans.incremental import insert_if_absent
from postflow.schemas import SNAPSHOT_FIELDS
from postflow.session import cached
from postflow.sources.lake import (
    FolderLake,
    filter_corrupt_records,
    filter_valid_records,
    if_corrupt,
    is_corrupt,
    parse_records,
)
from postflow.sources.store import TableStore
from postflow.sources.topic import Topic
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink

REFRESHED_TABLE = "refreshed_posts"

_DIGEST_COLUMN = "raw_digest"


def archive_topic(
    topic: Topic,
    lake: FolderLake,
    quarantine: str,
    progress: Progress,
    skip_backlog: bool = False,
) -> StreamingQuery:
    """Copy every payload unchanged to the lake, one per line, including duplicates.

    Empty, non-ASCII and multi-line payloads would not round-trip, so they are quarantined
    instead. Each micro-batch writes to its own directory, so neither a restart nor a second
    archiver overwrites earlier records. With `skip_backlog`, a new checkpoint starts from the
    latest offsets.
    """
    payload = col("msg_value")
    is_archivable = col("fits")

    def archive_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        lake.add(
            batch_df.filter(is_archivable).select(payload.cast("string")), batch.name
        )
        batch.set_aside(batch_df.filter(~is_archivable).drop("fits"), quarantine)

    stream_df = (
        topic.stream_from(None, progress.checkpoint) if skip_backlog else topic.stream()
    )
    return micro_batch_sink(
        stream_df.withColumn("fits", is_ascii_line(payload)), archive_batch, progress
    )


def refresh_snapshot(
    lake: FolderLake,
    store: TableStore,
    quarantine: str,
    progress: Progress,
    table: str = REFRESHED_TABLE,
    max_files: int | None = None,
) -> StreamingQuery:
    """Incrementally refresh a table to match a full rebuild from the lake, reading each file once.

    Cleaning can make distinct records identical, so rows are deduplicated on `raw_digest`, the
    SHA-256 of their raw fields. This detects duplicates no matter how late they arrive.
    """
    digest = content_digest(SNAPSHOT_FIELDS).alias(_DIGEST_COLUMN)

    def load_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df) as records_df:
            record_count = records_df.count()
            batch.set_aside(filter_corrupt_records(records_df), quarantine)
            posts_df = (
                filter_valid_records(records_df)
                .select(*SNAPSHOT_FIELDS, digest)
                .dropDuplicates([_DIGEST_COLUMN])
            )
            insert_if_absent(
                normalize_values(posts_df),
                store,
                table,
                [_DIGEST_COLUMN],
                "index",
                record_count,
            )

    stream_df = (
        parse_records(lake.stream_lines(max_files))
        .filter(is_corrupt() | is_valid_for_snapshot())
        .withColumn("raw_text", if_corrupt("raw_text"))
    )
    return micro_batch_sink(stream_df, load_batch, progress)
