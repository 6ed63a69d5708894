"""Maintenance of the lake and the snapshot table built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_extract

from postflow.plans.erasure import erase_posters
from postflow.plans.lake_upkeep import (
    compact_lake,
    recover_records,
    refill_lake,
    split_corrupt_records,
)
from postflow.plans.snapshot import clean_snapshot, load_raw_snapshot, rebuild_snapshot
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import (
    Workspace,
    open_input_lake,
    open_input_topic,
    split_into_time_batches,
)
from postflow.schemas import (
    INCREMENTAL_TABLE,
    LAKE_OBJECT,
    LAKE_TABLE,
    SNAPSHOT_FIELDS,
    SNAPSHOT_TABLE,
    SOURCE_TABLE,
    WIRE_POST,
    concat_schemas,
    select_fields,
)
from postflow.sources.lake import drop_blank_lines
from postflow.streaming.archive import REFRESHED_TABLE, refresh_snapshot

ERASED_POSTERS = ("thimo_thomo", "vitri_thimo")


def lake_snapshot_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the snapshot table from the lake's JSON files and read it back."""
    workspace = Workspace(spark, sf_dir)
    lake = workspace.unpack(open_input_lake(spark, sf_dir).objects())
    rebuild_snapshot(
        lake, workspace.store_with(SNAPSHOT_TABLE), workspace.path("quarantine")
    )
    return workspace.store.read(SNAPSHOT_TABLE)


LAKE_SNAPSHOT_REBUILD_SQL = sql.cleaned_snapshot_sql(sql.VALID_LAKE_RECORDS)


def lake_raw_snapshot_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the lake's JSON files into the snapshot table without cleaning and read it back."""
    workspace = Workspace(spark, sf_dir)
    lake = workspace.unpack(open_input_lake(spark, sf_dir).objects())
    load_raw_snapshot(lake, workspace.store_with(SNAPSHOT_TABLE))
    return workspace.store.read(SNAPSHOT_TABLE)


LAKE_RAW_SNAPSHOT_LOAD_SQL = f"""
SELECT {sql.WIRE_COLUMNS_SQL}, CASE WHEN reason IS NOT NULL THEN raw_text END AS corrupt_record
FROM ({sql.LAKE_RECORDS})"""


def stream_lake_snapshot_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the cleaned table after each of three batches of files and return it."""
    workspace = Workspace(spark, sf_dir)
    quarantine = workspace.path("quarantine")
    for objects in split_into_time_batches(
        open_input_lake(spark, sf_dir).objects(), "stored_at", 3
    ):
        lake = workspace.unpack(objects)
        refresh_snapshot(
            lake, workspace.store, quarantine, workspace.progress
        ).awaitTermination()
    return workspace.store.read(REFRESHED_TABLE).select(*SNAPSHOT_FIELDS)


STREAM_LAKE_SNAPSHOT_REFRESH_SQL = LAKE_SNAPSHOT_REBUILD_SQL


def snapshot_clean_in_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw snapshot table in place and read it back."""
    workspace = Workspace(spark, sf_dir)
    clean_snapshot(workspace.store_with(SNAPSHOT_TABLE), workspace.path("quarantine"))
    return workspace.store.read(SNAPSHOT_TABLE)


SNAPSHOT_CLEAN_IN_PLACE_SQL = sql.cleaned_snapshot_sql(
    "SELECT * FROM snapshot_posts WHERE corrupt_record IS NULL"
)


def lake_corrupt_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the lake into valid and corrupt records and return the corrupt ones."""
    workspace = Workspace(spark, sf_dir)
    return split_corrupt_records(
        open_input_lake(spark, sf_dir), workspace.lake, workspace.path("quarantine")
    )


LAKE_CORRUPT_QUARANTINE_SQL = f"""
SELECT object_name, raw_text, reason FROM ({sql.LAKE_RECORDS}) WHERE reason IS NOT NULL"""


def lake_quarantine_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover corrupt records that only need numeric type coercion and read them back."""
    workspace = Workspace(spark, sf_dir)
    recovered = recover_records(
        open_input_lake(spark, sf_dir), workspace.lake, workspace.path("quarantine")
    )
    schema = concat_schemas(select_fields(LAKE_OBJECT, "object_name"), WIRE_POST)
    return spark.read.json(recovered.path, schema, mode="FAILFAST")


_CORRUPT_OBJECTS = (
    f"SELECT object_name, doc FROM ({sql.LAKE_RECORDS}) WHERE reason IS NOT NULL"
)
LAKE_QUARANTINE_RECOVERY_SQL = f"""
SELECT object_name, {sql.WIRE_COLUMNS_SQL} FROM ({sql.valid_submissions_sql(_CORRUPT_OBJECTS)})"""


def lake_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the lake into daily partitions and count copies of each raw record per partition."""
    workspace = Workspace(spark, sf_dir)
    compact_lake(open_input_lake(spark, sf_dir), workspace.lake)
    stored_day = regexp_extract(
        "_metadata.file_path", "stored_day=([^/]+)/[^/]+$", 1
    ).cast("date")
    lines = spark.read.text(workspace.lake.path, recursiveFileLookup=True)
    records = drop_blank_lines(
        lines.select(stored_day, "value").toDF("stored_day", "raw_text")
    )
    grouped = records.groupBy("stored_day", col("raw_text").alias("record_text"))
    return grouped.agg(count("*").alias("copies"))


LAKE_COMPACTION_SQL = f"""
SELECT stored_at::DATE AS stored_day, raw_text AS record_text, count(*) AS copies
FROM ({sql.LAKE_LINES}) GROUP BY ALL"""


def poster_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase `ERASED_POSTERS` from the lake and both tables, and count deleted and retained rows."""
    workspace = Workspace(spark, sf_dir)
    store = workspace.store_with(LAKE_TABLE, SNAPSHOT_TABLE, INCREMENTAL_TABLE)
    source_df = workspace.given(SOURCE_TABLE)
    arrivals = workspace.given("post_arrivals")
    return erase_posters(ERASED_POSTERS, source_df, arrivals, store)


def lake_gap_refill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill topic payloads missing from the lake and read them back."""
    workspace = Workspace(spark, sf_dir)
    backfill = refill_lake(
        open_input_topic(spark, sf_dir), open_input_lake(spark, sf_dir), workspace.lake
    )
    return backfill.lines().select(col("raw_text").alias("payload"))


LAKE_GAP_REFILL_SQL = f"""
SELECT payload FROM ({sql.ARCHIVABLE_MESSAGES}) EXCEPT SELECT raw_text FROM ({sql.ALL_LAKE_LINES})"""
