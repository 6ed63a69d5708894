"""An isolated topic, lake and database for a single query run."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, transform

from postflow.functions.times import epoch_micros, from_epoch_micros
from postflow.session import new_run_id, get_shared_folder
from postflow.sources.dataset import TABLES, read_table, table_path
from postflow.sources.lake import FolderLake, PackedLake
from postflow.sources.store import CatalogStore
from postflow.sources.topic import FolderTopic
from postflow.streaming.runner import Progress


class Workspace:
    """Per-run scratch storage under the shared folder, with access to the input dataset."""

    def __init__(self, spark: SparkSession, data_folder: str) -> None:
        self.spark = spark
        self.data_folder = data_folder
        self.name = f"postflow_{new_run_id()}"
        self.folder = f"{get_shared_folder(spark)}/{self.name}"
        self.topic = FolderTopic(spark, self.path("topic"))
        self.lake = FolderLake(spark, self.path("lake"))
        self.progress = Progress(self.path("progress"))

    def path(self, name: str) -> str:
        """Return the path of `name` inside the workspace."""
        return f"{self.folder}/{name}"

    def given(self, table: str) -> DataFrame:
        """Read a table from the input dataset."""
        return read_table(self.spark, self.data_folder, table)

    @cached_property
    def store(self) -> CatalogStore:
        """The workspace's SQL database, accessible from all executors."""
        return CatalogStore(self.spark, self.name, self.path("tables"))

    def store_with(self, *tables: str) -> CatalogStore:
        """Attach input tables so that jobs can read or replace them, and return the store."""
        for table in tables:
            self.store.attach(table, table_path(self.data_folder, table), TABLES[table])
        return self.store

    def store_with_copies(self, *tables: str) -> CatalogStore:
        """Copy input tables so that jobs can also append to them, and return the store."""
        for table in tables:
            self.store.append(self.given(table), table)
        return self.store

    def unpack(self, objects: DataFrame) -> FolderLake:
        """Write the `body` column of `objects` to the lake as files and return the lake."""
        self.lake.add(objects.select("body"))
        return self.lake


def open_input_topic(spark: SparkSession, data_folder: str) -> FolderTopic:
    """Open the input dataset's messages as a topic without copying them."""
    return FolderTopic(spark, table_path(data_folder, "topic_messages"))


def open_input_lake(spark: SparkSession, data_folder: str) -> PackedLake:
    """Open the input dataset's lake without copying it."""
    return PackedLake(spark, table_path(data_folder, "lake_objects"))


def split_into_time_batches(
    df: DataFrame, time_column: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` chronological batches of similar size to feed to a stream.

    Rows with the same timestamp stay in the same batch.
    """
    timestamp = col(time_column)
    quantiles = percentile_approx(
        timestamp, [i / num_batches for i in range(1, num_batches)], 100
    )
    cutoffs = df.agg(transform(quantiles, epoch_micros)).first()[0] or [0] * (
        num_batches - 1
    )
    is_before = [timestamp < from_epoch_micros(lit(cutoff)) for cutoff in cutoffs]
    bounds = pairwise([lit(False), *is_before, lit(True)])
    return [
        df.filter(~before_start & before_end) for before_start, before_end in bounds
    ]
