"""Tests for batch job outputs and idempotency."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from postflow.analytics import sketches
from postflow.plans import incremental, ingest, lake_upkeep, repairs, snapshot
from postflow.queries.workspace import (
    open_input_lake,
    open_input_topic,
    split_into_time_batches,
)
from postflow.schemas import (
    INCREMENTAL_TABLE,
    LEDGER_TABLE,
    SNAPSHOT_TABLE,
    SOURCE_TABLE,
    WIRE_POST,
)
from postflow.sources.dataset import read_table
from postflow.sources.lake import (
    FolderLake,
    filter_corrupt_records,
    filter_valid_records,
)
from postflow.sources.topic import FolderTopic
from tests import made_up
from tests.expected import assert_result
from tests.helpers import to_multiset, collect_dicts, stored


@pytest.fixture
def table(spark, awkward_data):
    return lambda name: read_table(spark, awkward_data, name)


@pytest.fixture
def lake(spark, awkward_data):
    return open_input_lake(spark, awkward_data)


@pytest.fixture
def target(spark, tmp_path):
    return FolderLake(spark, str(tmp_path / "target"))


@pytest.fixture
def aside(tmp_path):
    return str(tmp_path / "aside")


def test_every_request_is_published_or_rejected(spark, table, tmp_path, aside):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    requests_df = table("api_requests")
    ingest.publish_requests(requests_df, topic, aside)
    rejected_df = spark.read.parquet(aside).select(*requests_df.columns)
    ids_df = (
        topic.read()
        .filter("msg_key IS NULL")
        .select("msg_offset")
        .union(rejected_df[["request_id"]])
    )
    assert to_multiset(ids_df.collect()) == to_multiset(
        requests_df.select("request_id").collect()
    )
    assert rejected_df.exceptAll(requests_df).isEmpty()


def test_every_source_row_is_published_or_rejected(
    spark, any_store, table, tmp_path, aside
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), partition=4)
    any_store.append(table(SOURCE_TABLE), SOURCE_TABLE)
    rejected_df = ingest.publish_table(any_store, topic, aside)
    ids_df = (
        topic.read()
        .filter("msg_partition = 4")
        .select("msg_offset")
        .union(rejected_df[["row_id"]])
    )
    assert to_multiset(ids_df.collect()) == to_multiset(
        table(SOURCE_TABLE).select("row_id").collect()
    )
    for row in rejected_df.collect():
        assert (
            row.null_fields
            == [name for name in WIRE_POST.names if row[name] is None]
            != []
        )


def test_export_is_ascii_with_explicit_nulls(any_store, table, target, awkward_data):
    any_store.append(table(SOURCE_TABLE), SOURCE_TABLE)
    lines = [
        row.raw_text for row in ingest.export_table(any_store, target).lines().collect()
    ]
    columns = table(SOURCE_TABLE).columns
    assert all(line.isascii() for line in lines)
    assert to_multiset(map(json.loads, lines), columns) == to_multiset(
        stored(awkward_data, SOURCE_TABLE), columns
    )


def test_snapshot_rebuild_is_idempotent(spark, any_store, lake, tmp_path, awkward_data):
    for run in ("first", "second"):
        snapshot.rebuild_snapshot(lake, any_store, str(tmp_path / run))
        assert_result(
            "lake_snapshot_rebuild", any_store.read(SNAPSHOT_TABLE), awkward_data
        )
    quarantined_df = spark.read.parquet(str(tmp_path / "first")).drop("run")
    assert_result("lake_corrupt_quarantine", quarantined_df, awkward_data)


def test_duplicate_corrupt_lines_are_all_quarantined(spark, store, tmp_path):
    # Synthetic corruption: the same truncated line, twice in each of two files with the same name.
    for day in ("monday", "tuesday"):
        (tmp_path / "lake" / day).mkdir(parents=True)
        (tmp_path / "lake" / day / "upload.json").write_text('{"index\n{"index\n')
    lake = FolderLake(spark, str(tmp_path / "lake"))
    for job in (snapshot.rebuild_snapshot, incremental.backfill_from_lake):
        quarantine_path = str(tmp_path / job.__name__)
        job(lake, store, quarantine_path)
        assert spark.read.parquet(quarantine_path).count() == 4


def test_raw_load_then_clean_matches_rebuild(
    spark, any_store, lake, aside, awkward_data
):
    snapshot.load_raw_snapshot(lake, any_store)
    for _ in range(2):
        snapshot.clean_snapshot(any_store, aside)
    assert_result("lake_snapshot_rebuild", any_store.read(SNAPSHOT_TABLE), awkward_data)
    assert (
        spark.read.parquet(aside).count() == filter_corrupt_records(lake.scan()).count()
    )


def test_corrupt_record_split_preserves_all_records(lake, target, aside):
    quarantined_df = lake_upkeep.split_corrupt_records(lake, target, aside)
    combined_df = (
        target.scan().select("raw_text").union(quarantined_df.select("raw_text"))
    )
    assert to_multiset(combined_df.collect()) == to_multiset(
        lake.scan().select("raw_text").collect()
    )
    assert filter_corrupt_records(target.scan()).isEmpty()


def test_corrupt_records_are_recovered_or_stay_in_quarantine(
    spark, lake, target, aside
):
    recovered_count = filter_valid_records(
        lake_upkeep.recover_records(lake, target, aside).scan()
    ).count()
    assert recovered_count > 0
    assert (
        recovered_count + spark.read.parquet(aside).count()
        == filter_corrupt_records(lake.scan()).count()
    )


def test_recompacting_a_day_overwrites_only_its_partition(lake, target, tmp_path):
    def list_part_files():
        return set((tmp_path / "target").glob("*/part-*"))

    lake_upkeep.compact_lake(lake, target)
    files_before = list_part_files()
    lake_upkeep.compact_lake(lake, target, [date(2024, 3, 10)])
    assert {file.parent.name for file in files_before ^ list_part_files()} == {
        "stored_day=2024-03-10"
    }
    assert len(list_part_files()) == len({file.parent for file in files_before})
    assert to_multiset(target.scan()[["raw_text"]].collect()) == to_multiset(
        lake.scan()[["raw_text"]].collect()
    )


@pytest.mark.parametrize("place", ["", "/days", "/../target", "/.."])
def test_compaction_rejects_overlapping_source_and_target_paths(spark, target, place):
    with pytest.raises(ValueError, match="apart"):
        lake_upkeep.compact_lake(target, FolderLake(spark, target.path + place))


def test_lake_refill_is_idempotent(spark, target, awkward_data):
    topic = open_input_topic(spark, awkward_data)
    target.add(spark.range(1).select(lit("{}")))
    assert lake_upkeep.refill_lake(topic, target, target).lines().count() > 0
    assert lake_upkeep.refill_lake(topic, target, target).lines().count() == 0


def test_backfill_rerun_appends_no_rows(spark, any_store, table, lake, aside):
    any_store.append(table(INCREMENTAL_TABLE), INCREMENTAL_TABLE)
    assert incremental.backfill_from_lake(lake, any_store, aside) == 1
    first_run_rows = to_multiset(any_store.read(INCREMENTAL_TABLE).collect())
    assert first_run_rows > to_multiset(table(INCREMENTAL_TABLE).collect())
    assert incremental.backfill_from_lake(lake, any_store, aside) == 2
    assert to_multiset(any_store.read(INCREMENTAL_TABLE).collect()) == first_run_rows
    reasons = {row.reason for row in spark.read.parquet(aside).dropna().collect()}
    assert reasons == {"not_object", "wrong_type", "no_key"}


def test_reloaded_weeks_append_no_rows_and_keep_batch_ids(any_store, table):
    arrivals_df = table("post_arrivals")
    early_df = arrivals_df.filter("arrived_at < TIMESTAMP_NTZ '2024-03-18'")
    first_run = collect_dicts(
        incremental.load_by_week(early_df, any_store).orderBy("week_start")
    )
    second_run = collect_dicts(
        incremental.load_by_week(arrivals_df, any_store).orderBy("week_start")
    )
    assert [load["batch_id"] for load in first_run + second_run] == [1, 2, 1, 2, 3, 4]
    assert first_run[0]["appended"] > 0 and [
        load["appended"] for load in second_run[:2]
    ] == [0, 0]
    key_count = arrivals_df.select("unique_id").dropna().distinct().count()
    assert (
        second_run[-1]["table_rows"]
        == any_store.read(INCREMENTAL_TABLE).count()
        == key_count
    )
    assert any_store.read(LEDGER_TABLE).count() == 4


def test_key_repair_saves_removed_rows_and_is_idempotent(any_store, table, aside):
    any_store.append(table(INCREMENTAL_TABLE), INCREMENTAL_TABLE)
    removed_rows = repairs.repair_keys(any_store, aside).collect()
    remaining_rows = any_store.read(INCREMENTAL_TABLE).collect()
    restored_rows = remaining_rows + [
        row[:-1] for row in removed_rows for _ in range(row.copies)
    ]
    assert to_multiset(restored_rows) == to_multiset(table(INCREMENTAL_TABLE).collect())
    assert repairs.repair_keys(any_store, aside).isEmpty()


def test_follower_count_backfill_preserves_other_columns_and_is_idempotent(
    any_store, table
):
    original_df = table(INCREMENTAL_TABLE)
    any_store.append(original_df, INCREMENTAL_TABLE)
    report = collect_dicts(
        repairs.backfill_follower_counts(table(SOURCE_TABLE), any_store)
    )
    updated_df = any_store.read(INCREMENTAL_TABLE)
    report_cols = ["unique_id", "title", "batch_id", "follower_count"]
    other_cols = [name for name in original_df.columns if name != "follower_count"]
    assert (
        any(row["was_filled"] for row in report)
        and updated_df.columns == original_df.columns
    )
    assert to_multiset(collect_dicts(updated_df), report_cols) == to_multiset(
        report, report_cols
    )
    assert to_multiset(collect_dicts(updated_df), other_cols) == to_multiset(
        collect_dicts(original_df), other_cols
    )
    rerun_df = repairs.backfill_follower_counts(table(SOURCE_TABLE), any_store)
    assert rerun_df.filter("was_filled").isEmpty()


@pytest.mark.parametrize("name", [INCREMENTAL_TABLE, SNAPSHOT_TABLE])
def test_purge_saves_removed_rows_and_is_idempotent(any_store, table, aside, name):
    source_df = table(SOURCE_TABLE).filter(
        "unique_id IS NULL OR unique_id NOT LIKE 'k%'"
    )
    any_store.append(table(name), name)
    removed_rows = repairs.purge_orphans(source_df, any_store, aside, name).collect()
    remaining_rows = any_store.read(name).collect()
    source_keys = {row.unique_id for row in source_df.collect()} | {None}
    assert removed_rows and not source_keys & {row.unique_id for row in removed_rows}
    assert remaining_rows and source_keys >= {row.unique_id for row in remaining_rows}
    assert to_multiset(remaining_rows + removed_rows) == to_multiset(
        table(name).collect()
    )
    assert repairs.purge_orphans(source_df, any_store, aside, name).isEmpty()


def test_purge_rejects_empty_source_table(store, table, aside):
    store.append(table(INCREMENTAL_TABLE), INCREMENTAL_TABLE)
    with pytest.raises(ValueError, match="none of the posts"):
        repairs.purge_orphans(table(SOURCE_TABLE).limit(0), store, aside)
    assert store.read(INCREMENTAL_TABLE).count() == table(INCREMENTAL_TABLE).count()


def test_repack_compacts_files_and_preserves_rows(store, table):
    store.append(table(INCREMENTAL_TABLE).repartition(9), INCREMENTAL_TABLE)
    repairs.repack_table(store)
    assert len(store.read(INCREMENTAL_TABLE).inputFiles()) == 1
    assert to_multiset(store.read(INCREMENTAL_TABLE).collect()) == to_multiset(
        table(INCREMENTAL_TABLE).collect()
    )


def test_daily_summaries_can_be_written_incrementally(
    spark, table, aside, awkward_data
):
    arrivals_df = table("post_arrivals")
    for day_filter in ("< 12", "> 10"):
        sketches.summarise_days(
            arrivals_df.filter(f"day(arrived_at) {day_filter}"), aside
        )
    assert_result(
        "approx_distinct_posts",
        sketches.estimate_distinct_counts(spark, aside),
        awkward_data,
    )


def test_time_batches_contain_each_row_once_when_timestamps_are_equal(spark, tmp_path):
    rows = [
        {"arrival_id": arrival_id, "arrived_at": datetime(2024, 3, 4)}
        for arrival_id in range(5)
    ]
    data_dir = made_up.write_data_folder(tmp_path, {"post_arrivals": rows})
    batches = split_into_time_batches(
        read_table(spark, data_dir, "post_arrivals"), "arrived_at", 3
    )
    assert sorted(batch_df.count() for batch_df in batches) == [0, 0, 5]
