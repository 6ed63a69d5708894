"""Readers for a dataset with one Parquet table (a file or folder) per pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from postflow import schemas
from postflow.schemas import concat_schemas, build_schema
from postflow.sources.files import stream_parquet

_ID = LongType()
_TIME = TimestampNTZType()
_TEXT = StringType()

TABLES = {
    "source_posts": concat_schemas(build_schema(row_id=_ID), schemas.POST),
    "api_requests": build_schema(request_id=_ID, received_at=_TIME, body=_TEXT),
    "topic_messages": schemas.MESSAGE,
    "lake_objects": schemas.LAKE_OBJECT,
    "post_arrivals": concat_schemas(
        build_schema(arrival_id=_ID, arrived_at=_TIME, sent_at=_TIME), schemas.POST
    ),
    "snapshot_posts": concat_schemas(
        schemas.WIRE_POST, build_schema(corrupt_record=_TEXT)
    ),
    "loaded_posts": schemas.INCREMENTAL_POST,
    "load_ledger": schemas.LEDGER_ENTRY,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in the dataset folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    return stream_parquet(spark, table_path(folder, name), TABLES[name])
