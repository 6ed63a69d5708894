"""Key index for Parquet tables, which lets small loads avoid a full scan of the key column.

Keys are stored in runs sorted by hash and written in small pages, so Parquet statistics can
prune most pages when looking up a few hashes. A second table tracks which data files are indexed.
The few files added since are scanned directly, so lookups are never stale, even after an
external append or an interrupted job.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split, xxhash64

from postflow.session import defaults, materialize
from postflow.sources import files

# New files are indexed once their count or total size exceeds these limits.
MAX_SCANNED_FILES = 64
MAX_SCANNED_BYTES = 256 << 20

_KEYS_PER_PAGE = 500

# For IN lists longer than this threshold, Parquet prunes pages only by the list's min and max.
_EXACT_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_HASHES_PER_LIST = 200


class KeyIndex:
    """An index on the `key` column of a Spark catalog table."""

    def __init__(self, spark: SparkSession, table: str, key: str) -> None:
        self._spark, self._key = spark, key
        self._keys_table = f"{table}__keys"
        self._files_table = f"{table}__key_files"
        self._covered: set[str] | None = None

    def drop(self) -> None:
        """Drop the index. The next lookup on a large table rebuilds it."""
        for name in (self._files_table, self._keys_table):
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._covered = set()

    def find(self, table: DataFrame, lookup_df: DataFrame) -> DataFrame | None:
        """Return a superset of the keys in `table` that match a small `lookup_df`.

        Return `None` if the table is too small to need an index.
        """
        unindexed_files = self._catch_up(table)
        if not self._covered:
            return None
        self._spark.catalog.refreshTable(self._keys_table)
        keys_df = self._spark.table(self._keys_table)
        if unindexed_files:
            keys_df = keys_df.unionByName(self._keys_in(table, unindexed_files))
        hashes = {
            f"{key_hash}L"
            for (key_hash,) in lookup_df.select(xxhash64(self._key)).collect()
        }
        predicates = [
            f"key_hash IN ({', '.join(chunk)})" for chunk in _lists(sorted(hashes))
        ]
        with defaults(self._spark, {_EXACT_LIST_SETTING: str(_HASHES_PER_LIST)}):
            return materialize(
                keys_df.filter(" OR ".join(predicates) or "false").select(self._key)
            )

    def _catch_up(self, table: DataFrame) -> set[str]:
        """Index new files if they exceed the scan limits, and return any that remain unindexed."""
        data_files = set(table.inputFiles())
        if self._covered is None:
            self._covered = set()
            if self._spark.catalog.tableExists(self._files_table):
                self._covered = {
                    file for (file,) in self._spark.table(self._files_table).collect()
                }
        if not self._covered <= data_files:
            self.drop()
        new_files = data_files - self._covered
        if (
            len(new_files) <= MAX_SCANNED_FILES
            and files.size(self._spark, new_files) <= MAX_SCANNED_BYTES
        ):
            return new_files
        if not self._covered:
            self.drop()
        self._append(
            self._keys_in(table, new_files).orderBy("key_hash"), self._keys_table
        )
        file_column = explode(split(lit("\n".join(new_files)), "\n")).alias("file")
        self._append(
            self._spark.range(1, numPartitions=1).select(file_column), self._files_table
        )
        self._covered = data_files
        return set()

    def _keys_in(self, table: DataFrame, file_uris: set[str]) -> DataFrame:
        df = self._spark.read.schema(table.schema).parquet(
            *map(files.path_of, file_uris)
        )
        return df.select(xxhash64(self._key).alias("key_hash"), self._key)

    def _append(self, df: DataFrame, name: str) -> None:
        with files.isolate_job_attempt(df):
            writer = df.write.option("parquet.page.row.count.limit", _KEYS_PER_PAGE)
            writer.saveAsTable(name, format="parquet", mode="append")


def _lists(hashes: list[str]) -> Iterator[list[str]]:
    for start in range(0, len(hashes), _HASHES_PER_LIST):
        yield hashes[start : start + _HASHES_PER_LIST]
