"""Audits that reconcile records between pipeline stages.

Stages are compared with a union and an aggregation instead of a join, so duplicate keys are
partially aggregated before the shuffle and cannot fan out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_if,
    every,
    expr,
    least,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
    zeroifnull,
)

from postflow.analytics.posts import drop_null_keys
from postflow.functions.digests import content_digest
from postflow.functions.json_text import json_members, get_string_member
from postflow.functions.text import decode_payload, is_ascii_line
from postflow.operators.rows import flatten_struct
from postflow.plans.cleaning import (
    has_allowed_media_type,
    is_valid_for_snapshot,
    normalize_values,
)
from postflow.schemas import CATEGORIES, KEY, MESSAGE_POSITION, SNAPSHOT_FIELDS
from postflow.sources.lake import is_corrupt

_FUNNEL_OUTCOMES = ("corrupt", "repeat", "bad_media", "bad_category", "kept")
_RECONCILED_FIELDS = ("title", "description", "tag_list", "image_src")

# Maps each delivery step to its (upstream, downstream) stages.
_DELIVERY_STEPS = {
    "submit": ("source_rows", "requests"),
    "publish": ("requests", "messages"),
    "archive": ("messages", "lake_records"),
    "rebuild": ("lake_records", "snapshot_rows"),
    "load": ("messages", "loaded_rows"),
}


def _union_with_source_flags(**dfs: DataFrame) -> DataFrame:
    """Union the inputs, adding a flag column per input that is 1 for its rows and 0 otherwise."""
    flagged = [
        df.withColumns({name: lit(int(name == source_name)) for name in dfs})
        for source_name, df in dfs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), flagged
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def snapshot_funnel(records: DataFrame) -> DataFrame:
    """Count the parsed lake records that a rebuild keeps and that each of its rules drops."""
    validation_result = (
        when(is_corrupt(), "corrupt")
        .when(is_valid_for_snapshot(), "kept")
        .when(has_allowed_media_type(), "bad_category")
        .otherwise("bad_media")
    )
    dedup_key = when(~is_corrupt(), content_digest(SNAPSHOT_FIELDS))
    groups = records.groupBy(validation_result.alias("verdict"), dedup_key).count()

    in_corrupt_group = col("verdict") == "corrupt"
    totals = {
        outcome: count_if(col("verdict") == outcome) for outcome in _FUNNEL_OUTCOMES
    } | {
        "corrupt": F.sum(when(in_corrupt_group, col("count"))),
        "repeat": F.sum(when(~in_corrupt_group, col("count") - 1)),
    }
    counts = groups.agg(
        *[zeroifnull(total).alias(name) for name, total in totals.items()]
    )
    return counts.unpivot([], list(_FUNNEL_OUTCOMES), "outcome", "records")


def diff_rebuild(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count the rows a rebuild would keep, add and remove in the uncleaned table, per category.

    A stored row is kept if it pairs with a rebuilt row. The rest count as removed under their own
    category: corrupt rows, rows with disallowed values, duplicates and rows missing from the lake.
    """
    digest = content_digest(SNAPSHOT_FIELDS)
    non_corrupt_digest = when(col("corrupt_record").isNull(), digest)
    kept_count = least("old", "new")
    return (
        _union_with_source_flags(
            old=normalize_values(stored).select(
                "category", non_corrupt_digest.alias("content")
            ),
            new=rebuilt.select("category", digest.alias("content")),
        )
        .groupBy("category", "content")
        .agg(*_sum_columns("old", "new"))
        .groupBy("category")
        .agg(
            F.sum(kept_count).alias("kept_rows"),
            F.sum(col("new") - kept_count).alias("added_rows"),
            F.sum(col("old") - kept_count).alias("removed_rows"),
        )
    )


def reconcile_tables(snapshot: DataFrame, loaded: DataFrame) -> DataFrame:
    """Report whether the uncleaned snapshot table and the incremental table match for each key."""
    digest = content_digest(_RECONCILED_FIELDS).alias("content")
    combined = _union_with_source_flags(
        snapshot_rows=drop_null_keys(snapshot)
        .filter(col("corrupt_record").isNull())
        .select(KEY, digest),
        loaded_rows=drop_null_keys(loaded).select(KEY, digest),
    )
    counts = _sum_columns("snapshot_rows", "loaded_rows")
    status = (
        when(F.sum("loaded_rows") == 0, "snapshot_only")
        .when(F.sum("snapshot_rows") == 0, "loaded_only")
        .when(every(least("snapshot_rows", "loaded_rows") > 0), "same")
        .otherwise("different")
    )
    digest_counts = combined.groupBy(KEY, "content").agg(*counts)
    return digest_counts.groupBy(KEY).agg(status.alias("status"), *counts)


def audit_archive(messages: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Find payloads whose copy counts differ between the topic and the lake's record files."""

    def digest_and_size(content: Column) -> list[Column]:
        digest = sha2(content, 256)
        size = octet_length(content)
        return [digest.alias("content_sha256"), size.alias("content_bytes")]

    payload = col("msg_value")
    published = messages.filter(payload.isNotNull()).select(
        *MESSAGE_POSITION, *digest_and_size(payload)
    )
    is_missing = col("lake_copies") < col("topic_copies")
    return (
        _union_with_source_flags(
            topic_copies=published.distinct(),
            lake_copies=lake_files.select(*digest_and_size(col("body"))),
        )
        .groupBy("content_sha256", "content_bytes")
        .agg(*_sum_columns("topic_copies", "lake_copies"))
        .filter("topic_copies != lake_copies")
        .withColumn("status", when(is_missing, "missing").otherwise("surplus"))
    )


def archive_coverage(messages: DataFrame, lake_lines: DataFrame) -> DataFrame:
    """Count payloads missing from the lake by the day they were first sent, to pinpoint outages.

    Payloads are deduplicated, because a resent post that was archived earlier would hide the gap.
    """
    payload = col("msg_value")
    digest = content_digest(["raw_text"]).alias("digest")
    sent = (
        messages.filter(is_ascii_line(payload))
        .withColumn("raw_text", payload.cast("string"))
        .select(digest, col("msg_ts").cast("date").alias("sent_day"))
    )
    return (
        _union_with_source_flags(in_topic=sent, in_lake=lake_lines.select(digest))
        .groupBy("digest")
        .agg(F.min("sent_day").alias("sent_day"), *_sum_columns("in_topic", "in_lake"))
        .filter("in_topic > 0")
        .groupBy("sent_day")
        .agg(
            count("*").alias("payloads"), count_if(col("in_lake") == 0).alias("missing")
        )
        .withColumn("missing_share", col("missing") / col("payloads"))
    )


def upstream_coverage(
    source: DataFrame, arrivals: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Count the upstream keys in each category that have arrived, been loaded, or neither."""
    # Encode the category as an integer to allow a hash aggregate; 0 means not an allowed category.
    category_index = zeroifnull(array_position(lit(list(CATEGORIES)), col("category")))
    category = lit(["other", *CATEGORIES])[col("category_no")]
    combined = _union_with_source_flags(
        upstream=source.select(KEY, "row_id", category_index.alias("category_no")),
        arrived=arrivals.select(KEY),
        loaded=loaded.select(KEY),
    )
    return (
        drop_null_keys(combined)
        .groupBy(KEY)
        .agg(
            min_by("category_no", "row_id").alias("category_no"),
            *_sum_columns("upstream", "arrived", "loaded"),
        )
        .filter("upstream > 0")
        .groupBy(category.alias("category"))
        .agg(
            count("*").alias("source_keys"),
            count_if(col("arrived") > 0).alias("arrived_keys"),
            count_if(col("loaded") > 0).alias("loaded_keys"),
            count_if(col("arrived") + col("loaded") == 0).alias("unseen_keys"),
        )
        .withColumn("loaded_share", col("loaded_keys") / col("source_keys"))
    )


def find_orphaned_keys(
    source: DataFrame, snapshot: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Find stored keys missing from the upstream table, with their row counts in each table.

    Neither load propagates deletes, so posts deleted upstream remain as orphans.
    """
    tables = {"upstream_rows": source, "snapshot_rows": snapshot, "loaded_rows": loaded}
    combined = _union_with_source_flags(
        **{name: drop_null_keys(df).select(KEY) for name, df in tables.items()}
    )
    return (
        combined.groupBy(KEY)
        .agg(*_sum_columns(*tables))
        .filter("upstream_rows = 0")
        .drop("upstream_rows")
    )


def trace_delivery(
    source: DataFrame,
    requests: DataFrame,
    messages: DataFrame,
    lake_lines: DataFrame,
    snapshot: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    """Report each key's row count and first appearance per stage, and the steps where it stalled.

    Keys are extracted from any JSON object with a string key field, even an otherwise invalid one.
    """

    def extract_keys(df: DataFrame, text: Column, *columns: Column | str) -> DataFrame:
        key = json_members(text, lambda members: get_string_member(members, KEY))
        return flatten_struct(df, struct(key.alias(KEY))).select(KEY, *columns)

    first_seen_aliases = {
        "received_at": "first_requested_at",
        "msg_ts": "first_published_at",
        "stored_at": "first_archived_at",
        "batch_id": "first_batch_id",
    }
    deliveries = extract_keys(
        messages, decode_payload(col("msg_value")), "msg_ts", *MESSAGE_POSITION
    )
    stages = {
        "source_rows": source.select(KEY),
        "requests": extract_keys(requests, col("body"), "received_at"),
        "messages": deliveries.distinct().drop(*MESSAGE_POSITION),
        "lake_records": extract_keys(lake_lines, col("raw_text"), "stored_at"),
        "snapshot_rows": snapshot.select(KEY),
        "loaded_rows": loaded.select(KEY, "batch_id"),
    }
    stalled_steps = [
        when((col(upstream) > 0) & (col(downstream) == 0), step)
        for step, (upstream, downstream) in _DELIVERY_STEPS.items()
    ]
    return (
        drop_null_keys(_union_with_source_flags(**stages))
        .groupBy(KEY)
        .agg(
            *_sum_columns(*stages),
            *[F.min(column).alias(name) for column, name in first_seen_aliases.items()],
        )
        .withColumn("stuck_at", array_compact(array(*stalled_steps)))
    )


def audit_ledger(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Report each batch's row and key counts, and its status: unrecorded, empty, dirty or ok."""
    batch_counts = loaded.groupBy("batch_id").agg(
        count("*").alias("loaded_rows"),
        count_if(col(KEY).isNull()).alias("null_key_rows"),
    )
    first_batches = (
        drop_null_keys(loaded).groupBy(KEY).agg(F.min("batch_id").alias("batch_id"))
    )
    new_keys = first_batches.groupBy("batch_id").agg(count("*").alias("new_keys"))
    status = (
        when(col("stream_id").isNull(), "unrecorded")
        .when(col("loaded_rows") == 0, "empty")
        .when(col("loaded_rows") > col("new_keys"), "dirty")
        .otherwise("ok")
    )
    return (
        ledger.select("batch_id", "stream_id")
        .join(batch_counts.join(new_keys, "batch_id", "left"), "batch_id", "full")
        .fillna(0)
        .withColumn("surplus_rows", expr("loaded_rows - null_key_rows - new_keys"))
        .withColumn("status", status)
    )
