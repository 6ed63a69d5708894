"""Raw data lake of JSON Lines files, stored exactly as received."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from postflow.functions.json_text import parse_json
from postflow.functions.text import has_line_break
from postflow.functions.times import to_utc_ntz
from postflow.operators.rows import flatten_struct
from postflow.schemas import LAKE_OBJECT, WIRE_POST
from postflow.session import new_run_id
from postflow.sources import files

logger = logging.getLogger(__name__)

RECORD_SUFFIX = ".json"

# Uploads end in `.json`; text files written by Spark are named `part-*.txt`.
_RECORD_FILE_OPTIONS = {
    "pathGlobFilter": f"{{*{RECORD_SUFFIX},part-*.txt,part-*.txt.gz}}",
    "recursiveFileLookup": "true",
}


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces and tabs."""
    return lines_df.filter(ltrim("raw_text", lit(" \t")) != "")


def parse_records(lines_df: DataFrame, schema: StructType = WIRE_POST) -> DataFrame:
    """Parse lines into the fields of `schema`, plus a `problem` column that flags corrupt records.

    Each line is validated strictly and independently. Spark's JSON file reader would instead
    expand an array into multiple records and accept two objects on one line.
    """
    return flatten_struct(
        drop_blank_lines(lines_df), parse_json(col("raw_text"), schema)
    )


def is_corrupt() -> Column:
    """Return a predicate that is true for corrupt records."""
    return col("problem").isNotNull()


def if_corrupt(name: str) -> Column:
    """Return the column `name` for corrupt records, and null for valid ones, which do not need it."""
    return when(is_corrupt(), col(name)).alias(name)


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return records_df.filter(~is_corrupt())


def filter_corrupt_records(records_df: DataFrame) -> DataFrame:
    """Return corrupt records in the quarantine schema: `(object_name, raw_text, reason)`."""
    return records_df.filter(is_corrupt()).selectExpr(
        "object_name", "raw_text", "problem AS reason"
    )


class Lake(ABC):
    """A collection of named objects at `path`, each containing any number of lines."""

    path: str

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return `(object_name, stored_at, line_order, raw_text)` for each line of the record files."""

    def scan(self, schema: StructType = WIRE_POST) -> DataFrame:
        """Read and parse all records using `schema`; see `parse_records`."""
        return parse_records(self.lines(), schema)


@dataclass(frozen=True)
class FolderLake(Lake):
    """A lake backed by a directory or bucket, such as `s3a://bucket/raw`, read recursively.

    If `compressed` is set, new files are gzipped. Reads always include both plain and gzip files.
    """

    spark: SparkSession
    path: str
    compressed: bool = False

    def lines(self) -> DataFrame:
        # The block start orders a file's splits; the ID orders lines within a task.
        line_order = struct(
            col("_metadata.file_block_start"), monotonically_increasing_id()
        )
        text_df = self.spark.read.options(**_RECORD_FILE_OPTIONS).text(self.path)
        self._report_hidden_files()
        return text_df.select(
            *self._origin(), line_order.alias("line_order"), _raw_text_column()
        )

    def stream_lines(self, max_files: int | None = None) -> DataFrame:
        """Stream each file's lines once as it arrives, with at most `max_files` files per micro-batch."""
        reader = files.build_file_stream_reader(self.spark, max_files).options(
            **_RECORD_FILE_OPTIONS
        )
        self._report_hidden_files()
        return reader.text(self.path).select(*self._origin(), _raw_text_column())

    def hidden_files(self, max_depth: int = 3) -> list[str]:
        """List the record files that Spark skips because their names start with `_` or `.`."""
        patterns = [
            f"{self.path}/{'*/' * depth}[_.]*{RECORD_SUFFIX}"
            for depth in range(max_depth)
        ]
        return [
            path
            for pattern in patterns
            for path in files.glob_paths(self.spark, pattern)
        ]

    def add(self, lines_df: DataFrame, run_id: str | None = None) -> FolderLake:
        """Write one string column to multi-line files in a new subdirectory, returned as a lake.

        Micro-batches pass their name as `run_id`, so a replay appends only the missing rows.
        Existing files are never overwritten, since readers may already have listed them.
        """
        run_lake = FolderLake(self.spark, f"{self.path}/{run_id or new_run_id()}")
        missing_df = files.exclude_written_rows(
            run_lake.path, lines_df.toDF("raw_text"), "text"
        )
        with files.isolate_job_attempt(missing_df):
            self._writer(missing_df).mode("append").text(run_lake.path)
        return run_lake

    def replace_folders(self, lines_df: DataFrame, partition_column: str) -> None:
        """Write `raw_text` partitioned by `partition_column`, overwriting only the affected partitions."""
        writer = (
            self._writer(lines_df)
            .partitionBy(partition_column)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.mode("overwrite").text(self.path)

    def _report_hidden_files(self) -> None:
        if hidden_paths := self.hidden_files():
            logger.warning(
                "Skipping %d files until renamed, such as %s",
                len(hidden_paths),
                hidden_paths[0],
            )

    def _origin(self) -> list[Column]:
        """Return columns for the source file's lake-relative path and modification time."""
        prefix_pattern = (
            rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{files.depth(self.spark, self.path)}}}/"
        )
        relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
        # Paths are URI-encoded. Escape plus signs so they are not decoded as spaces.
        object_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
        stored_at = to_utc_ntz(col("_metadata.file_modification_time"))
        return [object_name.alias("object_name"), stored_at.alias("stored_at")]

    def _writer(self, lines_df: DataFrame) -> DataFrameWriter:
        # Readers strip a byte order mark at the start of a file, so prepend a blank line to keep it.
        text = col("raw_text")
        has_bom = text.startswith("\N{BYTE ORDER MARK}")
        bom_safe_text = when(has_bom, concat(lit("\n"), text)).otherwise(text)
        writer = lines_df.withColumn("raw_text", bom_safe_text).write
        return writer.option("compression", "gzip" if self.compressed else "none")


@dataclass(frozen=True)
class PackedLake(Lake):
    """A bucket packed into a Parquet table of `(object_name, stored_at, body)`."""

    spark: SparkSession
    path: str

    def objects(self) -> DataFrame:
        """Return one row per record file, including its full contents."""
        objects_df = self.spark.read.schema(LAKE_OBJECT).parquet(self.path)
        return objects_df.filter(col("object_name").endswith(RECORD_SUFFIX))

    def lines(self) -> DataFrame:
        # Split only when needed: most objects are one line, and a regex split costs as much as parsing.
        body = col("body")
        line_array = when(has_line_break(body), split(body, r"\r\n?|\n")).otherwise(
            array(body)
        )
        exploded_lines = posexplode(line_array).alias("line_order", "raw_text")
        return self.objects().select("object_name", "stored_at", exploded_lines)


def _raw_text_column() -> Column:
    return col("value").alias("raw_text")
