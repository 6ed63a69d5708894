"""Tests for table stores, the load ledger, data lakes, topics and the shared folder."""

import json
import os
import uuid
from datetime import UTC, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id, udf

from postflow.schemas import INCREMENTAL_POST, LEDGER_ENTRY, LEDGER_TABLE, MESSAGE
from postflow.session import cached, get_shared_folder
from postflow.sources import key_index
from postflow.sources.files import set_aside
from postflow.sources.jdbc import MAX_IN_LIST_KEYS, JdbcStore
from postflow.sources.lake import FolderLake
from postflow.sources.ledger import LoadLedger
from postflow.sources.topic import MICRO_BATCH_MESSAGES, FolderTopic, KafkaTopic
from tests.helpers import to_multiset, collect_dicts, make_df, get_physical_plan
from tests.made_up import make_message

SCHEMA = "id bigint, index int, text string, tags array<string>, at timestamp_ntz, data binary"
ROWS = [
    (1, 2, "é\n" * 40_000, ["a", 'b"'], datetime(2024, 3, 10, 2, 30, 0, 7), b"\xff"),
    (5, None, "", [], None, b""),
    (None, None, None, None, None, None),
]


def test_append_creates_table_and_preserves_values(spark, any_store):
    df = make_df(spark, ROWS, SCHEMA)
    assert not any_store.exists("things")
    any_store.append(df, "things")
    any_store.append(df.select(*reversed(df.columns)), "things")
    assert any_store.read("things").dtypes == df.dtypes
    assert to_multiset(
        any_store.read("things", split_by="id").collect()
    ) == to_multiset(ROWS * 2)


def test_overwrite_can_read_from_target_table(spark, any_store):
    any_store.overwrite(spark.range(3), "things")
    any_store.overwrite(
        any_store.read("things").selectExpr("'n' || id AS name"), "things"
    )
    assert to_multiset(any_store.read("things").collect()) == to_multiset(
        [["n0"], ["n1"], ["n2"]]
    )


def test_failed_overwrite_preserves_existing_rows(spark, any_store):
    any_store.append(spark.range(3), "things")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        any_store.overwrite(spark.range(3).selectExpr("1 / id AS ratio"), "things")
    assert any_store.read("things").count() == 3


@pytest.mark.parametrize("renames_done", [0, 1])
def test_interrupted_table_swap_loses_no_data(
    spark, any_store, monkeypatch, renames_done
):
    any_store.append(spark.range(3), "things")
    steps = iter(
        [any_store._rename] * renames_done + [MagicMock(side_effect=InterruptedError)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(any_store, "_rename", lambda *names: next(steps)(*names))
        any_store.overwrite(spark.range(9), "things")
    any_store.append(spark.range(1), "things")
    assert any_store.read("things").count() == 4
    any_store.overwrite(spark.range(9), "things")
    assert any_store.read("things").count() == 9


def test_jdbc_read_is_partitioned_and_prunes_columns(spark, jdbc_store):
    jdbc_store.append(spark.range(100).withColumn("text", lit("long")), "things")
    ids_df = jdbc_store.read("things", split_by="id").select("id")
    assert ids_df.rdd.getNumPartitions() == 2
    assert "ReadSchema: struct<id:bigint>" in get_physical_plan(ids_df)


def inject_duplicate_task_commit(store, monkeypatch, times):
    """Simulate executor loss by committing one task's rows twice in the next `times` writes."""
    save, attempts = store._save, iter(range(times))

    def save_with_duplicate_commit(df, table):
        save(df, table)
        if next(attempts, None) is not None:
            save(df.filter(spark_partition_id() == 0), table)

    monkeypatch.setattr(store, "_save", save_with_duplicate_commit)


def list_tables(spark, jdbc_store):
    tables_df = spark.sql(f"SHOW TABLES IN {jdbc_store._catalog}.APP")
    return [row.tableName for row in tables_df.collect()]


@pytest.mark.parametrize(("write", "expected"), [("append", 13), ("overwrite", 10)])
def test_duplicate_task_commit_adds_no_extra_rows(
    spark, jdbc_store, monkeypatch, write, expected
):
    identical_df = spark.range(10).select(lit("same").alias("text"))
    jdbc_store.append(identical_df.limit(3), "things")
    inject_duplicate_task_commit(jdbc_store, monkeypatch, times=1)
    getattr(jdbc_store, write)(identical_df, "things")
    assert to_multiset(jdbc_store.read("things").collect()) == to_multiset(
        [["same"]] * expected
    )
    assert list_tables(spark, jdbc_store) == ["THINGS"]


def test_failed_jdbc_append_adds_no_rows(spark, jdbc_store, monkeypatch):
    jdbc_store.append(spark.range(3), "things")
    inject_duplicate_task_commit(jdbc_store, monkeypatch, times=99)
    with pytest.raises(RuntimeError, match="repeated rows"):
        jdbc_store.append(spark.range(10), "things")
    assert jdbc_store.read("things").count() == 3
    assert list_tables(spark, jdbc_store) == ["THINGS"]


def test_jdbc_lookup_pushes_down_only_small_key_sets(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    database = JdbcStore(spark, url, {"pushDownPredicate": "true"}, connections=2)
    database.append(spark.range(100), "things")
    keys_df = spark.range(98, 102)
    pushdown_df = database.look_up("things", keys_df, ["id"], row_count=4)
    scan_df = database.look_up(
        "things", keys_df, ["id"], row_count=MAX_IN_LIST_KEYS + 1
    )
    assert (
        to_multiset(pushdown_df.collect())
        == to_multiset(scan_df.collect())
        == to_multiset([[98], [99]])
    )
    assert "*In(id" in get_physical_plan(
        pushdown_df
    ) and "In(id" not in get_physical_plan(scan_df)
    assert database.look_up("things", keys_df.limit(0), ["id"], row_count=0).isEmpty()


def write_uncommitted_task_output(folder):
    """Copy a folder's part files under `_temporary` to simulate a killed job's task output."""
    task_dir = folder / "_temporary" / "0" / "task_202403040000_0001_m_000000"
    task_dir.mkdir(parents=True)
    for file in list(folder.rglob("part-*")):
        (task_dir / file.name.replace("part-", "part-killed-")).write_bytes(
            file.read_bytes()
        )


def test_append_ignores_uncommitted_output_of_killed_job(spark, store, tmp_path):
    df = make_df(spark, [make_message(1, b"x")], MESSAGE)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    store.append(df, "things")
    topic.append(df)
    write_uncommitted_task_output(tmp_path / "tables" / "things")
    write_uncommitted_task_output(tmp_path / "topic")
    store.append(df, "things")
    topic.append(df)
    assert (store.read("things").count(), topic.read().count()) == (2, 2)


def test_lake_replay_completes_partial_write_and_keeps_existing_files(spark, tmp_path):
    lake = FolderLake(spark, str(tmp_path))
    folder = tmp_path / "batch"
    lines_df = make_df(spark, [("same",), ("same",), ("other",)], "text string")
    lake.add(lines_df.filter("text = 'same'").limit(1), "batch")
    (folder / "_SUCCESS").unlink()
    write_uncommitted_task_output(folder)
    original_files = set(folder.glob("part-*"))
    for _ in range(2):
        lake.add(lines_df, "batch")
        assert to_multiset(lake.lines().select("raw_text").collect()) == to_multiset(
            lines_df.collect()
        )
    assert original_files <= set(folder.glob("part-*"))


def test_attached_files_are_never_modified(spark, store, tmp_path):
    folder = tmp_path / "owned_by_others"
    df = spark.range(5)
    df.write.parquet(str(folder))
    before = {file: file.read_bytes() for file in folder.iterdir()}
    store.attach("things", os.path.relpath(folder), df.schema)
    with pytest.raises(ValueError, match="does not own"):
        store.append(df, "things")
    store.overwrite(store.read("things").filter("id < 2"), "things")
    store.append(df, "things")
    assert store.read("things").count() == 7
    assert {file: file.read_bytes() for file in folder.iterdir()} == before


def test_rejects_sql_injection_in_table_name(store):
    with pytest.raises(ValueError):
        store.exists("posts; DROP TABLE posts")


def test_ledger_assigns_sequential_batch_ids_idempotently(spark, any_store):
    ledger = LoadLedger(any_store)
    assert ledger.last_batch_id() == 0
    any_store.append(make_df(spark, [(41, "old", 0)], LEDGER_ENTRY), LEDGER_TABLE)
    assert ledger.number("new", 0) == 42
    assert ledger.numbers("new", [0, 7, 14]) == {0: 42, 7: 43, 14: 44}
    assert (ledger.number("old", 0), ledger.last_batch_id()) == (41, 44)
    assert any_store.read(LEDGER_TABLE).count() == 4


def test_running_loader_reads_ledger_once(store, monkeypatch):
    assert LoadLedger(store).next_number("earlier", 0) == 1
    ledger = LoadLedger(store)
    assert ledger.number("stream", 0) == 2
    with monkeypatch.context() as patch:
        patch.setattr(store, "read", MagicMock(side_effect=AssertionError))
        assert [ledger.next_number("stream", epoch) for epoch in (1, 2)] == [3, 4]
    assert LoadLedger(store).numbers("stream", [1, 2, 3]) == {1: 3, 2: 4, 3: 5}


def test_cached_dataframe_is_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(number):
        calls.add(1)
        return number

    with cached(spark.range(10).select("id", count_calls("id").alias("again"))) as df:
        assert df.filter("again < 3").count() == 3
        assert to_multiset(df.collect()) == to_multiset(
            (number, number) for number in range(10)
        )
    assert calls.value == 10


def test_side_outputs_keep_every_run_without_duplicating_replays(spark, tmp_path):
    for run_id in (None, None, "batch", "batch"):
        set_aside(spark.range(1), str(tmp_path), run_id)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_folder_lake_reads_json_files_line_by_line(spark, tmp_path, caplog):
    # Synthetic files, some intentionally malformed.
    files = {
        "a b+c.json": '{"index": 1}\r\n \t\r{"index": 2}\n[{"index": 3}]',
        "deep/empty.json": "",
        "deep/more.json": '{"index": "4", "title": "kept"}',
        "other.JSON": "{}",
        "other.json.tmp": "{}",
        "note.txt": "{}",
        "_b.json": "{}",
        "deep/.c.json": "{}",
    }
    (tmp_path / "deep").mkdir()
    stored_at = datetime(2024, 3, 10, 2, 30)
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode())
        os.utime(tmp_path / name, (0, stored_at.replace(tzinfo=UTC).timestamp()))
    records = collect_dicts(
        FolderLake(spark, str(tmp_path)).scan().orderBy("object_name", "line_order")
    )
    assert [
        (r["object_name"], r["index"], r["title"], r["problem"]) for r in records
    ] == [
        ("a b+c.json", 1, None, None),
        ("a b+c.json", 2, None, None),
        ("a b+c.json", None, None, "not_object"),
        ("deep/more.json", None, "kept", "wrong_type"),
    ]
    assert {record["stored_at"] for record in records} == {stored_at}
    assert "Skipping 2 files" in caplog.text


def test_lake_preserves_leading_byte_order_mark(spark, tmp_path):
    bom_text = "\N{BYTE ORDER MARK}{}"
    line_df = make_df(spark, [(bom_text, 1)], "raw_text string, day int")
    lake = FolderLake(spark, str(tmp_path))
    lake.add(line_df.select("raw_text"))
    lake.replace_folders(line_df, "day")
    assert [record.raw_text for record in lake.scan().collect()] == [bom_text] * 2


def test_lake_reads_compressed_and_uncompressed_files_together(spark, tmp_path):
    line_df = spark.range(1).select(lit(json.dumps({"index": 1})))
    for compressed in (False, True):
        FolderLake(spark, str(tmp_path), compressed).add(line_df)
    assert len(list(tmp_path.glob("*/part-*.gz"))) > 0
    assert FolderLake(spark, str(tmp_path)).scan().filter("index = 1").count() == 2


def test_kafka_options_and_columns(spark):
    """No broker is available, so a mock session captures the Kafka reader options."""
    session = MagicMock()
    session.read.load.return_value = session.readStream.load.return_value = spark.sql(
        "SELECT binary(NULL) AS key, binary('x') AS value, 3 AS partition, 9L AS offset,"
        " TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp"
    )
    topic = KafkaTopic(session, "broker:9092", "posts")

    def get_stream_options():
        return session.readStream.load.call_args.kwargs

    messages_df = topic.stream()
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert tuple(messages_df.first()) == (
        3,
        9,
        datetime(2024, 3, 10, 2, 30),
        None,
        b"x",
    )
    assert get_stream_options() == {
        "format": "kafka",
        "subscribe": "posts",
        "kafka.bootstrap.servers": "broker:9092",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MICRO_BATCH_MESSAGES),
    }
    topic.stream_from(datetime(1970, 1, 1, 0, 0, 2), "unused")
    assert get_stream_options()["startingTimestamp"] == "2000"
    topic.stream_from(None, "unused")
    assert get_stream_options()["startingOffsets"] == "latest"
    topic.stream_backlog(500)
    assert get_stream_options()["maxOffsetsPerTrigger"] == "500"
    assert topic.read().collect() == messages_df.collect()
    assert session.read.load.call_args.kwargs["subscribe"] == "posts"


@pytest.fixture
def writes(monkeypatch):
    """Stub `DataFrameWriter.save` and record the DataFrame and options of each call."""
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df, options)),
    )
    return calls


def test_kafka_publish_writes_binary_values_without_key(spark, writes):
    messages_df = spark.sql("SELECT 1 AS sequence_no, NULL AS sent_at, '{}' AS payload")
    KafkaTopic(spark, "broker:9092", "posts").publish(messages_df)
    ((written_df, options),) = writes
    assert (
        written_df.dtypes == [("value", "binary")] and written_df.first().value == b"{}"
    )
    assert options.pop("kafka.bootstrap.servers") == "broker:9092"
    assert options == {"format": "kafka", "topic": "posts"}


def test_postgresql_write_uses_native_arrays(spark, writes):
    database = JdbcStore(spark, "jdbc:postgresql://db.test/posts")
    posts_df = make_df(spark, [{"category": ["art"]}], INCREMENTAL_POST)
    database._save(database._storable(posts_df), "loaded_posts")
    ((written_df, options),) = writes
    assert written_df.schema == INCREMENTAL_POST and written_df.first().category == [
        "art"
    ]
    assert (options["format"], options["dbtable"]) == ("jdbc", "loaded_posts")


def test_small_lookup_scans_fraction_of_key_index(spark, store, monkeypatch):
    scanned_row_counts = []

    def record_scan_metrics(df):
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = [
            scans.apply(n).metrics().apply("numOutputRows") for n in range(scans.size())
        ]
        scanned_row_counts.append(sum(metric.value() for metric in metrics))
        return df

    def make_keys(*bounds):
        return spark.range(*bounds).selectExpr("'key ' || id AS unique_id")

    def look_up_keys():
        rows = store.look_up(
            "posts", make_keys(199_999, 200_029), ["unique_id"], 30
        ).collect()
        return {row.unique_id for row in rows}

    monkeypatch.setattr(key_index, "MAX_SCANNED_BYTES", 100_000)
    monkeypatch.setattr(key_index, "materialize", record_scan_metrics)
    store.append(make_keys(200_000), "posts")
    assert look_up_keys() == {"key 199999"}
    store.append(make_keys(200_000, 200_001), "posts")
    assert look_up_keys() == {"key 199999", "key 200000"}
    store.overwrite(make_keys(200_028, 300_000), "posts")
    assert look_up_keys() == {"key 200028"}
    assert len(scanned_row_counts) == 3 and max(scanned_row_counts) < 16_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"
