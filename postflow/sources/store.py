"""The table store interface used by all jobs, and its Spark catalog implementation."""

from __future__ import annotations

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postflow.operators.joins import prefilter_by_keys
from postflow.schemas import KEY
from postflow.sources import files
from postflow.sources.key_index import KeyIndex

logger = logging.getLogger(__name__)

# Maximum number of post keys for an index lookup; larger lookups scan the key column.
MAX_INDEXED_KEYS = 5_000

_REPLACED_SUFFIX = "__replaced"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"Use only lower-case letters, digits and underscores in {name!r}"
        )
    return name


class TableStore(ABC):
    """A store of named SQL tables with one writer each. Every read sees the data current at that time."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def exists(self, table: str) -> bool:
        """Return whether the table exists, or raise if the store is unreachable."""
        return self._holder(table) is not None

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._create(table, schema.toNullable())

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read all rows. JDBC reads are range-partitioned on the integer column `split_by`."""
        return self._read(self._holder(table) or table, split_by)

    def look_up(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int,
        split_by: str | None = None,
    ) -> DataFrame:
        """Return a superset of the table's keys that occur in `df`, which has at most `row_count` rows."""
        return prefilter_by_keys(self.read(table, split_by), df, keys, row_count)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns by name. Task retries do not create duplicates.

        A missing table is created first, so a killed job leaves no orphaned data.
        """
        resolved_table = self._holder(table)
        if resolved_table is None:
            self.create(table, df.schema)
        self._append(df, resolved_table or table)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Overwrite a table's data and schema. `df` may be derived from the same table.

        Rows are written to a staging table, which is then renamed to the target. The old data
        stays readable under the target name until then, so an interruption never loses data.
        """
        backup_table = table + _REPLACED_SUFFIX
        with self._staging(table) as staging_table:
            self._stage(df, staging_table)
            if self._has(table):
                self._drop(backup_table)
                self._rename(table, backup_table)
            self._rename(staging_table, table)
        self._drop(backup_table)
        logger.info("Wrote the table %s", table)

    @contextmanager
    def _staging(self, table: str) -> Iterator[str]:
        """Yield a unique staging table name, and drop that table on exit if it exists."""
        staging_table = f"{_validate_identifier(table)}__{uuid.uuid4().hex[:8]}"
        try:
            yield staging_table
        finally:
            self._drop(staging_table)

    def _holder(self, table: str) -> str | None:
        """Resolve the table name, falling back to its backup if an overwrite stopped between renames."""
        return next(
            filter(self._has, (_validate_identifier(table), table + _REPLACED_SUFFIX)),
            None,
        )

    def _has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} RENAME TO {self._local(new_name)}"
        )

    @abstractmethod
    def _local(self, table: str) -> str:
        """Return the table name relative to its catalog."""

    @abstractmethod
    def _qualified(self, table: str) -> str:
        """Return the qualified table name for use in Spark SQL."""

    @abstractmethod
    def _read(self, table: str, split_by: str | None) -> DataFrame:
        """Read an existing table."""

    @abstractmethod
    def _create(self, table: str, schema: StructType) -> None:
        """Create an empty table atomically."""

    @abstractmethod
    def _stage(self, df: DataFrame, table: str) -> None:
        """Write `df` to a new staging table, which has no other readers until it is complete."""

    @abstractmethod
    def _append(self, df: DataFrame, table: str) -> None:
        """Append `df` to an existing table."""


class CatalogStore(TableStore):
    """Parquet tables in a Spark SQL database, for data too large for a database server.

    Tables persist across sessions if a metastore is configured.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        super().__init__(spark)
        self.database = _validate_identifier(database)
        self._attached: set[str] = set()
        self._indexes: dict[str, KeyIndex] = {}
        location_clause = f" LOCATION {location!r}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location_clause}")

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table, without copying it.

        The store does not own the files, so it rejects appends. The table can still be read
        or overwritten; overwriting leaves the original files in place.
        """
        qualified_name = self._qualified(_validate_identifier(table))
        self.spark.catalog.createTable(
            qualified_name, files.resolve_path(self.spark, path), "parquet", schema
        )
        self._attached.add(table)

    def look_up(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int,
        split_by: str | None = None,
    ) -> DataFrame:
        table_df, candidates_df = self.read(table), None
        if list(keys) == [KEY] and row_count <= MAX_INDEXED_KEYS:
            candidates_df = self._index(table).find(table_df, df)
        return (
            prefilter_by_keys(table_df, df, keys, row_count)
            if candidates_df is None
            else candidates_df
        )

    def overwrite(self, df: DataFrame, table: str) -> None:
        self._index(table).drop()
        super().overwrite(df, table)
        self._attached.discard(table)

    def _index(self, table: str) -> KeyIndex:
        qualified_name = self._qualified(_validate_identifier(table))
        return self._indexes.setdefault(
            table, KeyIndex(self.spark, qualified_name, KEY)
        )

    def _local(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _qualified(self, table: str) -> str:
        return self._local(table)

    def _read(self, table: str, split_by: str | None) -> DataFrame:
        # Micro-batches write through a cloned session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def _create(self, table: str, schema: StructType) -> None:
        self.spark.catalog.createTable(
            self._qualified(table), source="parquet", schema=schema
        )

    def _stage(self, df: DataFrame, table: str) -> None:
        df.write.saveAsTable(self._qualified(table), format="parquet")

    def _append(self, df: DataFrame, table: str) -> None:
        if table.removesuffix(_REPLACED_SUFFIX) in self._attached:
            raise ValueError(
                f"{table} is attached to files that this store does not own"
            )
        with files.isolate_job_attempt(df):
            df.write.saveAsTable(
                self._qualified(table), format="parquet", mode="append"
            )
