"""Ingestion of API requests and the source table into the topic and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline

from postflow.functions.text import decode_payload
from postflow.operators.picking import paginate, sample_with_replacement
from postflow.operators.rows import flatten_struct
from postflow.plans.ingest import (
    export_table,
    publish_requests,
    publish_table,
    rejected,
    validate_requests,
)
from postflow.plans.snapshot import rebuild_snapshot
from postflow.queries import sql_parts as sql
from postflow.queries.workspace import Workspace
from postflow.schemas import KEY, SNAPSHOT_TABLE, SOURCE_TABLE, WIRE_POST
from postflow.sources.dataset import TABLES, read_table
from postflow.sources.files import set_aside
from postflow.streaming.archive import archive_topic


def _publish_to_new_workspace(spark: SparkSession, sf_dir: str) -> Workspace:
    workspace = Workspace(spark, sf_dir)
    publish_requests(
        workspace.given("api_requests"), workspace.topic, workspace.path("rejects")
    )
    return workspace


def _run_archiver(workspace: Workspace) -> None:
    quarantine = workspace.path("unarchived")
    archive_topic(
        workspace.topic, workspace.lake, quarantine, workspace.progress
    ).awaitTermination()


def _read_decoded_messages(workspace: Workspace, id_column: str) -> DataFrame:
    payloads = workspace.topic.read().select(
        "msg_offset", decode_payload(col("msg_value"))
    )
    return flatten_struct(
        payloads.toDF(id_column, "payload"), from_json("payload", WIRE_POST)
    )


def request_validate_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish valid requests and return the topic's messages with their decoded fields."""
    return _read_decoded_messages(
        _publish_to_new_workspace(spark, sf_dir), "request_id"
    )


def request_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rejected requests and return one row per validation error."""
    workspace = Workspace(spark, sf_dir)
    rejected_df = rejected(validate_requests(workspace.given("api_requests")))
    return set_aside(rejected_df, workspace.path("rejects")).select(
        "request_id", inline("problems")
    )


REQUEST_REJECTS_SQL = f"""
SELECT request_id, '*' AS field_name,
  CASE WHEN json_valid(body) THEN 'not_object' ELSE 'not_json' END AS reason
FROM ({sql.REQUESTS}) WHERE doc IS NULL
UNION ALL
SELECT request_id, field_name, {sql.field_error_sql("field_name")} AS reason
FROM (SELECT *, unnest({sql.string_list_sql(WIRE_POST.names)}) AS field_name FROM ({sql.REQUESTS}))
WHERE doc IS NOT NULL AND reason IS NOT NULL"""


def request_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate, publish and archive requests, restart the archiver, and return the lake records."""
    workspace = _publish_to_new_workspace(spark, sf_dir)
    _run_archiver(workspace)
    _run_archiver(workspace)
    return workspace.lake.scan().select(*WIRE_POST.names)


REQUEST_TO_LAKE_SQL = f"SELECT {sql.WIRE_COLUMNS_SQL} FROM ({sql.VALID_REQUESTS})"


def request_to_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and archive requests, then rebuild and return the snapshot table."""
    workspace = _publish_to_new_workspace(spark, sf_dir)
    _run_archiver(workspace)
    rebuild_snapshot(workspace.lake, workspace.store, workspace.path("quarantine"))
    return workspace.store.read(SNAPSHOT_TABLE)


REQUEST_TO_SNAPSHOT_SQL = sql.cleaned_snapshot_sql(sql.VALID_REQUESTS)


def source_table_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the source SQL table to the lake as JSON and read the files back."""
    workspace = Workspace(spark, sf_dir)
    export = export_table(workspace.store_with(SOURCE_TABLE), workspace.lake)
    return spark.read.json(export.path, TABLES[SOURCE_TABLE], mode="FAILFAST")


SOURCE_TABLE_EXPORT_SQL = "SELECT * FROM source_posts"


def source_table_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed a topic with the source table's complete rows and return the decoded messages."""
    workspace = Workspace(spark, sf_dir)
    publish_table(
        workspace.store_with(SOURCE_TABLE), workspace.topic, workspace.path("rejects")
    )
    return _read_decoded_messages(workspace, "row_id").drop("payload")


SOURCE_TABLE_PUBLISH_SQL = f"""
SELECT row_id, {sql.WIRE_COLUMNS_SQL} FROM source_posts WHERE COLUMNS(* EXCLUDE (poster_name)) IS NOT NULL"""


def source_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 50-row page starting at the midpoint of the source table."""
    source_df = read_table(spark, sf_dir, SOURCE_TABLE)
    return paginate(source_df, "row_id", offset=source_df.count() // 2, size=50)


SOURCE_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_position, * FROM source_posts
QUALIFY row_position - count(*) OVER () // 2 BETWEEN 0 AND 49"""


def source_sample_with_replacement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible, uniform bootstrap sample the same size as the source table."""
    source_df = read_table(spark, sf_dir, SOURCE_TABLE).select(
        "row_id", KEY, "title", "category"
    )
    return sample_with_replacement(source_df, "row_id", seed=100)
