"""Raw lake maintenance: compacting small files, handling corrupt records and backfilling gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from postflow.functions.digests import content_digest
from postflow.functions.json_text import encode_json, integer_fields
from postflow.functions.submissions import validate_submission
from postflow.functions.text import is_ascii_line
from postflow.operators.joins import anti_join_existing
from postflow.operators.rows import flatten_struct
from postflow.schemas import WIRE_POST, select_fields
from postflow.session import cached
from postflow.sources.files import paths_overlap, set_aside
from postflow.sources.lake import (
    FolderLake,
    Lake,
    filter_corrupt_records,
    filter_valid_records,
    drop_blank_lines,
)
from postflow.sources.topic import Topic

# String fields accept any value, so only the integer fields are needed to detect corrupt records.
_DECIDING_FIELDS = select_fields(WIRE_POST, *integer_fields(WIRE_POST))


def compact_lake(
    lake: Lake, target: FolderLake, days: Sequence[date] | None = None
) -> None:
    """Compact all records, unchanged, into large files under `target/stored_day=<day>`.

    Only partitions that receive data are overwritten; `days` restricts the run to the given days.
    Rebalancing evens out file sizes: a small partition gets one file and a large one is split
    across many tasks.
    """
    if paths_overlap(target.spark, lake.path, target.path):
        raise ValueError(
            "The new lake must lie apart from the old one, which is never changed"
        )
    stored_day = col("stored_at").cast("date").alias("stored_day")
    records_df = drop_blank_lines(lake.lines()).select(stored_day, "raw_text")
    if days is not None:
        records_df = records_df.filter(col("stored_day").isin(list(days)))
    target.replace_folders(records_df.hint("rebalance", "stored_day"), "stored_day")


def split_corrupt_records(lake: Lake, target: FolderLake, quarantine: str) -> DataFrame:
    """Copy valid records to `target` and corrupt ones to `quarantine`, and return the latter.

    The files are scanned once per output, since caching the records would put a copy of the whole
    lake on the executors.
    """
    records_df = lake.scan(_DECIDING_FIELDS)
    target.add(filter_valid_records(records_df).select("raw_text"))
    return set_aside(filter_corrupt_records(records_df), quarantine)


def recover_records(lake: Lake, target: FolderLake, quarantine: str) -> FolderLake:
    """Rewrite corrupt records that pass submission validation as correctly typed JSON.

    These are complete records whose integers arrived as strings, floats or booleans. Each gets an
    extra `object_name` field with its source file. All other corrupt records are quarantined.
    Returns the new subfolder of `target`.
    """
    corrupt_df = filter_corrupt_records(lake.scan(_DECIDING_FIELDS))
    is_recoverable = size("problems") == 0
    with cached(
        flatten_struct(corrupt_df, validate_submission(col("raw_text"), WIRE_POST))
    ) as validated_df:
        set_aside(
            validated_df.filter(~is_recoverable).select(*corrupt_df.columns), quarantine
        )
        recovered_json = encode_json(["object_name", *WIRE_POST.names])
        return target.add(validated_df.filter(is_recoverable).select(recovered_json))


def refill_lake(topic: Topic, lake: Lake, target: FolderLake) -> FolderLake:
    """Archive the distinct topic payloads that are missing from the lake.

    This backfills gaps left by archiver outages, as long as the topic still retains the messages.
    The lake is reduced to digests before the join. Returns the new subfolder of `target`.
    """
    digest = content_digest(["raw_text"]).alias("digest")
    messages_df = topic.read().filter(is_ascii_line(col("msg_value")))
    payloads_df = messages_df.select(col("msg_value").cast("string").alias("raw_text"))
    deduped_df = payloads_df.select(digest, "raw_text").dropDuplicates(["digest"])
    missing_df = anti_join_existing(deduped_df, lake.lines().select(digest), ["digest"])
    return target.add(missing_df.select("raw_text"))
