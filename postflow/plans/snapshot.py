"""Jobs that overwrite the snapshot table."""

from __future__ import annotations

from pyspark.sql.functions import col

from postflow.plans.cleaning import (
    clean_for_snapshot,
    is_valid_for_snapshot,
    normalize_values,
)
from postflow.schemas import SNAPSHOT_FIELDS, SNAPSHOT_TABLE, WIRE_POST
from postflow.session import cached
from postflow.sources.files import set_aside
from postflow.sources.lake import (
    Lake,
    filter_corrupt_records,
    filter_valid_records,
    if_corrupt,
    is_corrupt,
)
from postflow.sources.store import TableStore


def rebuild_snapshot(
    lake: Lake, store: TableStore, quarantine: str, table: str = SNAPSHOT_TABLE
) -> None:
    """Overwrite the table with the lake's valid posts, deduplicated and normalized.

    Corrupt lines go through the same deduplication shuffle, kept distinct by their file and line
    position. The lake is thus read and parsed once, and only rows for the two outputs are cached.
    """
    corrupt_cols = map(if_corrupt, ("object_name", "line_order", "raw_text"))
    filtered_df = lake.scan().filter(is_corrupt() | is_valid_for_snapshot())
    with cached(
        filtered_df.select(*SNAPSHOT_FIELDS, "problem", *corrupt_cols).distinct()
    ) as records:
        set_aside(filter_corrupt_records(records), quarantine)
        store.overwrite(
            normalize_values(filter_valid_records(records).select(*SNAPSHOT_FIELDS)),
            table,
        )


def load_raw_snapshot(
    lake: Lake, store: TableStore, table: str = SNAPSHOT_TABLE
) -> None:
    """Overwrite the table with all raw lake records, keeping the original text of corrupt ones."""
    corrupt_record = if_corrupt("raw_text").alias("corrupt_record")
    store.overwrite(lake.scan().select(*WIRE_POST.names, corrupt_record), table)


def clean_snapshot(
    store: TableStore, quarantine: str, table: str = SNAPSHOT_TABLE
) -> None:
    """Clean a table written by `load_raw_snapshot` in place.

    Corrupt rows are quarantined before the overwrite. No-op if the table is already cleaned.
    """
    snapshot_df = store.read(table, split_by="index")
    if "corrupt_record" not in snapshot_df.columns:
        return
    has_corrupt_record = col("corrupt_record").isNotNull()
    set_aside(snapshot_df.filter(has_corrupt_record), quarantine)
    store.overwrite(clean_for_snapshot(snapshot_df.filter(~has_corrupt_record)), table)
