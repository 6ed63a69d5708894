"""JDBC table store for relational databases such as PostgreSQL."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    monotonically_increasing_id,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from postflow.sources.store import TableStore

logger = logging.getLogger(__name__)

# Maximum number of keys pushed down as an IN list, which lets the database use its index.
MAX_IN_LIST_KEYS = 2_000

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_JSON_SUFFIX = "__json"
_ROW_NUMBER_COLUMN = "staged_row_no"
_WRITE_ATTEMPTS = 3


class JdbcStore(TableStore):
    """A JDBC table store that uses at most `connections` concurrent connections.

    `options` are Spark JDBC options, such as `user` and `password`. In databases without array
    support, an array column `c` is stored as a JSON string in `c__json`.

    Spark commits JDBC writes per task, so losing an executor just after a commit would duplicate
    its rows on retry. Tasks therefore write to a staging table, which is checked for such
    duplicates and then copied to the target table in a single statement.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        super().__init__(spark)
        self._connections = connections
        self._has_arrays = url.startswith("jdbc:postgresql:")
        self._is_derby = url.startswith("jdbc:derby:")
        self._login = dict(options or {})
        self._options = {
            "url": url,
            "isolationLevel": "READ_COMMITTED",
            "batchsize": "5000",
            "fetchsize": "5000",
            "preferTimestampNTZ": "true",
            # Derby stores strings as CLOBs, which do not support comparisons.
            "pushDownPredicate": str(not self._is_derby).lower(),
            **self._login,
        }
        fingerprint = hashlib.sha256(
            repr(sorted(self._options.items())).encode()
        ).hexdigest()
        self._catalog = f"jdbc_{fingerprint[:12]}"
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _JDBC_CATALOG)
        for name, value in self._options.items():
            spark.conf.set(f"spark.sql.catalog.{self._catalog}.{name}", value)

    def look_up(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int,
        split_by: str | None = None,
    ) -> DataFrame:
        if row_count > MAX_IN_LIST_KEYS:
            return super().look_up(table, df, keys, row_count, split_by)
        key_rows = df.select(*keys).dropna().collect()
        candidates_df = self.read(table)
        for key in keys:
            candidates_df = candidates_df.filter(
                col(key).isin({row[key] for row in key_rows})
            )
        return candidates_df

    def _local(self, table: str) -> str:
        return table.upper() if self._is_derby else table

    def _qualified(self, table: str) -> str:
        return f"{self._catalog}.{self._local(table)}"

    def _read(self, table: str, split_by: str | None) -> DataFrame:
        partition_options = self._ranges(table, split_by) if split_by else {}
        df = self.spark.read.load(
            format="jdbc", dbtable=table, **self._options, **partition_options
        )
        array_renames = {
            name: name[: -len(_JSON_SUFFIX)]
            for name in df.columns
            if name.endswith(_JSON_SUFFIX)
        }
        parsed_df = df.withColumns(
            {name: from_json(name, "array<string>") for name in array_renames}
        )
        return parsed_df.withColumnsRenamed(array_renames)

    def _ranges(self, table: str, column: str) -> dict[str, str]:
        """Return the options for a partitioned read, pushing the bounds query down to the database."""
        bounds_df = self.spark.table(self._qualified(table)).agg(
            F.min(column), F.max(column)
        )
        lower_bound, upper_bound = bounds_df.first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self._connections),
        }

    def _create(self, table: str, schema: StructType) -> None:
        self.overwrite(self.spark.range(0).select().to(schema), table)

    def _stage(self, df: DataFrame, table: str) -> None:
        # Without a shuffle, the connection limit would also cap upstream parallelism.
        repartitioned_df = self._storable(df).repartition(self._connections)
        # Every attempt of a task generates the same IDs, so a duplicate ID reveals a duplicate write.
        numbered_df = repartitioned_df.withColumn(
            _ROW_NUMBER_COLUMN, monotonically_increasing_id()
        )
        for _ in range(_WRITE_ATTEMPTS):
            self._save(numbered_df, table)
            staged_df = self.spark.table(self._qualified(table))
            row_count, distinct_count = staged_df.agg(
                count("*"), count_distinct(_ROW_NUMBER_COLUMN)
            ).first()
            if row_count == distinct_count:
                self.spark.sql(
                    f"ALTER TABLE {self._qualified(table)} DROP COLUMN {_ROW_NUMBER_COLUMN}"
                )
                return
            logger.warning(
                "A retried task repeated rows in %s; writing it again", table
            )
            self._drop(table)
        raise RuntimeError(
            f"Retried tasks repeated rows in every attempt to write {table}"
        )

    def _append(self, df: DataFrame, table: str) -> None:
        with self._staging(table) as staging_table:
            self._stage(df, staging_table)
            self._copy(staging_table, table, self._storable(df).columns)

    def _storable(self, df: DataFrame) -> DataFrame:
        if self._has_arrays:
            return df
        array_columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        encoded_df = df.withColumns({name: to_json(name) for name in array_columns})
        return encoded_df.withColumnsRenamed(
            {name: name + _JSON_SUFFIX for name in array_columns}
        )

    def _save(self, df: DataFrame, table: str) -> None:
        df.write.save(format="jdbc", mode="append", dbtable=table, **self._options)

    def _copy(self, source: str, target: str, columns: Sequence[str]) -> None:
        """Copy rows within the database in one transaction, which Spark SQL cannot express."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._login)
        with closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        ) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            column_list = ", ".join(f"{quote}{name}{quote}" for name in columns)
            insert_sql = f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
            connection.createStatement().executeUpdate(insert_sql)
