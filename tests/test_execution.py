"""Tests for the main jobs' physical plans (scans and shuffles) and recovery from executor loss."""

import re

import pytest

from postflow.plans import incremental, ingest, lake_upkeep, repairs, snapshot
from postflow.queries.catalog import QUERIES
from postflow.schemas import INCREMENTAL_TABLE, SNAPSHOT_TABLE
from postflow.sources import files
from postflow.sources.store import CatalogStore
from tests.expected import assert_result
from tests.helpers import get_physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans_by_table = {}

    def capture_plan(write):
        def wrapper(store, df, table):
            plans_by_table[table] = get_physical_plan(df)
            write(store, df, table)

        return wrapper

    for name in ("append", "overwrite"):
        monkeypatch.setattr(
            CatalogStore, name, capture_plan(getattr(CatalogStore, name))
        )
    return plans_by_table


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("lake_snapshot_rebuild", SNAPSHOT_TABLE),
        ("topic_incremental_load", INCREMENTAL_TABLE),
        ("lake_backfill_missing_keys", INCREMENTAL_TABLE),
        ("numbered_weekly_loads", INCREMENTAL_TABLE),
        ("incremental_table_repair", INCREMENTAL_TABLE),
    ],
)
def test_writes_avoid_single_partition_windows_and_python_udfs(
    spark, plans, awkward_data, name, table
):
    QUERIES[name](spark, awkward_data)
    assert "hashpartitioning" in plans[table]
    assert not re.search("SinglePartition|Window|Python", plans[table])


def test_raw_load_does_not_shuffle(spark, plans, awkward_data):
    QUERIES["lake_raw_snapshot_load"](spark, awkward_data)
    assert "Exchange" not in plans[SNAPSHOT_TABLE]


def test_corrupt_record_quarantine_does_not_cache_or_shuffle(
    spark, monkeypatch, awkward_data
):
    monkeypatch.setattr(lake_upkeep, "set_aside", lambda df, _: get_physical_plan(df))
    plan = QUERIES["lake_corrupt_quarantine"](spark, awkward_data)
    assert "FileScan" in plan and not re.search("InMemoryRelation|Exchange", plan)


def test_incremental_load_prunes_target_scan_to_key_column(spark, plans, awkward_data):
    QUERIES["topic_incremental_load"](spark, awkward_data)
    scans = re.findall(
        r"FileScan parquet \S+\.loaded_posts\[(.*?)\]", plans[INCREMENTAL_TABLE]
    )
    assert [re.sub(r"#\d+", "", columns) for columns in scans] == ["unique_id"]


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("request_to_lake", ingest),
        ("lake_snapshot_rebuild", snapshot),
        ("lake_backfill_missing_keys", incremental),
        ("incremental_table_repair", repairs),
        ("topic_incremental_load", files),
    ],
)
def test_recovers_from_executor_loss_between_writes(
    spark, monkeypatch, awkward_data, name, module
):
    original_write = files.set_aside
    executor_losses = []

    def write_then_lose_executors(*args):
        written_df = original_write(*args)
        simulate_executor_loss(spark)
        executor_losses.append(name)
        return written_df

    monkeypatch.setattr(module, "set_aside", write_then_lose_executors)
    assert_result(name, QUERIES[name](spark, awkward_data), awkward_data)
    assert executor_losses
