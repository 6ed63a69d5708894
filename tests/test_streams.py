"""Tests for streaming jobs across multiple micro-batches, restarts and crashes.

All messages and files are synthetic, and some are intentionally malformed.
"""

import json
import os
import random
import time
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postflow.plans.incremental import load_dead_letters
from postflow.schemas import (
    DEAD_LETTER_TABLE,
    INCREMENTAL_POST,
    INCREMENTAL_TABLE,
    LEDGER_ENTRY,
    LEDGER_TABLE,
    MESSAGE,
)
from postflow.sources.dataset import TABLES
from postflow.sources.files import stream_parquet
from postflow.sources.lake import FolderLake
from postflow.sources.topic import FolderTopic
from postflow.streaming import (
    archive,
    delivery,
    intake,
    latest_versions,
    loading,
    portions,
    publish_loss,
    sessions,
    topic_quality,
    trending,
)
from postflow.streaming.runner import MicroBatch, Progress
from postflow.streaming.tables import AppendTable, UpsertTable
from tests.expected import assert_result
from tests.helpers import arrow_table, to_multiset, make_df, stored
from tests.made_up import START, make_message, make_post


class FileStreamHarness:
    """Manage the input folders and checkpoint of a file-based stream under test."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(spark, str(folder / "topic_messages"))
        self.progress = Progress(str(folder / "progress"))
        self.aside = str(folder / "aside")

    def add(self, table, rows):
        input_dir = self.folder / table
        input_dir.mkdir(exist_ok=True)
        temp_file = input_dir / ".unfinished"
        pq.write_table(arrow_table(rows, TABLES[table]), temp_file)
        temp_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")

    def send(self, *messages):
        self.add("topic_messages", messages)

    def stream(self, table):
        return stream_parquet(self.spark, str(self.folder / table), TABLES[table])

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the sink write."""
        commits_dir = self.folder / "progress" / "commits"
        last_epoch = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_epoch}", f".{last_epoch}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def test_loads_each_key_once_across_replays_and_checkpoint_loss(spark, feed, any_store):
    existing_df = make_df(
        spark, [{"unique_id": "z", "title": "old", "batch_id": 41}], INCREMENTAL_POST
    )
    any_store.append(existing_df, INCREMENTAL_TABLE)
    any_store.append(make_df(spark, [(41, "old", 0)], LEDGER_ENTRY), LEDGER_TABLE)

    def load(config=feed.progress):
        loading.load_topic(feed.topic, any_store, feed.aside, config).awaitTermination()

    feed.send(
        make_message(1, make_post("a", title="later"), seconds=9),
        make_message(2, make_post("a", title="first")),
        make_message(3, make_post("z")),
    )
    load()
    feed.send(
        make_message(4, make_post("a"), seconds=0),
        make_message(5, make_post("c")),
        make_message(6, make_post(None)),
    )
    load()
    feed.forget_last_commit()
    load()
    rejected_df = spark.read.parquet(feed.aside).select("msg_offset", "reason")
    assert to_multiset(rejected_df.collect()) == to_multiset([(6, "no_key")])
    feed.send(make_message(7, make_post("a")))
    load()
    feed.send(make_message(8, make_post("d")))
    load(Progress(feed.progress.checkpoint + "_new"))

    loaded_df = any_store.read(INCREMENTAL_TABLE).select(
        "unique_id", "title", "batch_id"
    )
    expected = [
        ("z", "old", 41),
        ("a", "first", 42),
        ("c", "plain", 43),
        ("d", "plain", 45),
    ]
    assert to_multiset(loaded_df.collect()) == to_multiset(expected)
    ledger_df = any_store.read(LEDGER_TABLE).select("batch_id", "epoch_no")
    assert to_multiset(ledger_df.collect()) == to_multiset(
        [(41, 0), (42, 0), (43, 1), (44, 2), (45, 0)]
    )


def test_partial_load_resumes_with_same_batch_id(feed, store, monkeypatch):
    append = store.append

    def append_partially_and_crash(df, table):
        append(
            df.filter("unique_id = 'a'") if table == INCREMENTAL_TABLE else df, table
        )
        if table == INCREMENTAL_TABLE:
            raise InterruptedError

    feed.send(make_message(1, make_post("a")), make_message(2, make_post("b")))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "append", append_partially_and_crash)
        loading.load_topic(
            feed.topic, store, feed.aside, feed.progress
        ).awaitTermination()
    loading.load_topic(feed.topic, store, feed.aside, feed.progress).awaitTermination()
    loaded_df = store.read(INCREMENTAL_TABLE).select("unique_id", "batch_id")
    assert to_multiset(loaded_df.collect()) == to_multiset([("a", 1), ("b", 1)])


def test_load_with_max_rows_deduplicates_across_micro_batches(feed, store):
    feed.send(
        *(make_message(offset, make_post(key)) for offset, key in enumerate("abbcad"))
    )
    loading.load_topic(
        feed.topic, store, feed.aside, feed.progress, max_rows=2
    ).awaitTermination()
    loaded_df = store.read(INCREMENTAL_TABLE).select("unique_id", "batch_id")
    assert to_multiset(loaded_df.collect()) == to_multiset(
        [("a", 1), ("b", 1), ("c", 2), ("d", 3)]
    )


@pytest.mark.parametrize("max_rows", [2, 100])
def test_max_rows_does_not_change_which_version_is_stored(
    feed, store, many_tasks, max_rows
):
    feed.send(
        *(
            make_message(offset, make_post(key, title="busy"))
            for offset, key in enumerate("abcd", 1)
        )
    )
    feed.send(
        make_message(5, make_post("a", title="late"), seconds=0),
        make_message(1, make_post("d", title="quiet"), partition=1, seconds=9),
    )
    query = loading.load_topic(
        feed.topic, store, feed.aside, feed.progress, max_rows=max_rows
    )
    query.awaitTermination()
    titles = dict(store.read(INCREMENTAL_TABLE).select("unique_id", "title").collect())
    assert titles == {"a": "late", "b": "busy", "c": "busy", "d": "busy"}


def test_receipts_survive_crash_mid_backlog(feed, store, monkeypatch):
    append = store.append

    def append_and_crash(df, table):
        append(df, table)
        if table == INCREMENTAL_TABLE and store.read(table).count() == 2:
            raise InterruptedError

    def load():
        load_args = feed.topic, store, feed.aside, feed.progress
        loading.load_with_receipts(*load_args, max_rows=2).awaitTermination()

    feed.send(
        *(
            make_message(offset, make_post(key))
            for offset, key in enumerate([*"aa", None, *"bc"])
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "append", append_and_crash)
        load()
    feed.send(make_message(3, make_post("b")), make_message(64, make_post("b")))
    load()
    receipts = store.read(loading.RECEIPTS_TABLE).orderBy("msg_offset").collect()
    outcomes = ["appended", "skipped", "rejected", "appended", "appended", "skipped"]
    assert [row[-2:] for row in receipts] == list(zip(outcomes, [1, 1, 2, 2, 3, 4]))
    assert store.read(INCREMENTAL_TABLE).count() == 3


def test_larger_backlog_needs_no_extra_writes(feed, store, monkeypatch):
    append = store.append
    written_tables = []
    write_counts = []
    monkeypatch.setattr(
        store, "append", lambda *args: (written_tables.append(args[1]), append(*args))
    )
    for offsets in (range(5), range(5, 18)):
        feed.send(
            *(make_message(offset, make_post(f"k{offset}")) for offset in offsets)
        )
        load_args = feed.topic, store, feed.aside, feed.progress
        loading.load_with_receipts(*load_args, max_rows=2).awaitTermination()
        write_counts.append(len(written_tables) - sum(write_counts))
    assert write_counts[0] == write_counts[1]
    ledger_df = store.read(LEDGER_TABLE).select("batch_id", "epoch_no")
    assert to_multiset(ledger_df.collect()) == to_multiset(
        (epoch + 1, epoch) for epoch in range(10)
    )
    assert store.read(INCREMENTAL_TABLE).count() == 18


@pytest.mark.parametrize(
    "torn_table", [LEDGER_TABLE, loading.RECEIPTS_TABLE, INCREMENTAL_TABLE]
)
def test_multi_batch_write_preserves_batch_boundaries_after_crash(
    spark, feed, any_store, many_tasks, monkeypatch, torn_table
):
    monkeypatch.setattr(loading, "LOADS_PER_PASS", 2)
    append = any_store.append

    def crash_on_fourth_batch(df, table):
        if table == torn_table and not df.filter("batch_id = 4").isEmpty():
            append(df.filter("batch_id < 4"), table)
            raise InterruptedError
        append(df, table)

    def load():
        load_args = feed.topic, any_store, feed.aside, feed.progress
        loading.load_with_receipts(*load_args, max_rows=2).awaitTermination()

    expected = [
        (0, 0, "a", "skipped", 1),
        (0, 1, "b", "appended", 1),
        (1, 5, "a", "appended", 1),
        (1, 6, None, "rejected", 1),
        (0, 2, "b", "skipped", 2),
        (0, 7, "c", "appended", 2),
        (1, 9, "a", "skipped", 2),
        (0, 8, "d", "appended", 3),
        (0, 70, "c", "skipped", 3),
        (0, 71, None, "rejected", 4),
        (0, 72, "e", "appended", 4),
        (0, 73, "e", "skipped", 5),
    ]
    # Timestamps decrease as offsets increase, so a key's earliest message is not in its first batch.
    feed.send(
        *(
            make_message(n, make_post(key, index=n), partition, -n)
            for partition, n, key, *_ in expected
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(any_store, "append", crash_on_fourth_batch)
        load()
    load()

    assert to_multiset(any_store.read(loading.RECEIPTS_TABLE).collect()) == to_multiset(
        expected
    )
    loaded_df = any_store.read(INCREMENTAL_TABLE).select(
        "index", "unique_id", "batch_id"
    )
    expected_posts = [(5, "a", 1), (1, "b", 1), (7, "c", 2), (8, "d", 3), (72, "e", 4)]
    assert to_multiset(loaded_df.collect()) == to_multiset(expected_posts)
    ledger_df = any_store.read(LEDGER_TABLE).select("batch_id", "epoch_no")
    assert to_multiset(ledger_df.collect()) == to_multiset(
        (epoch + 1, epoch) for epoch in range(5)
    )
    assert sorted(
        row.msg_offset for row in spark.read.parquet(feed.aside).collect()
    ) == [6, 71]


def test_multi_chunk_sink_limits_rows_per_pass_across_partitions(
    feed, many_tasks, monkeypatch
):
    monkeypatch.setattr(portions, "MICRO_BATCH_MESSAGES", 12)
    passes = []

    def record_pass(df, batch, epochs):
        rows = df.collect()
        assert all(epochs[row.portion_no] == row.msg_offset // 2 for row in rows)
        passes.append((batch.epoch, len(rows)))

    feed.send(
        *(
            make_message(offset, b"", partition)
            for offset in range(11)
            for partition in range(3)
        )
    )
    sink_args = feed.topic, record_pass, feed.progress, 2, portions.BY_OFFSET
    portions.multi_chunk_sink(*sink_args, max_portions=100).awaitTermination()
    assert passes == [(0, 12), (2, 12), (4, 6), (5, 3)]


def test_running_rate_limited_delivery_picks_up_new_messages(feed, store):
    feed.send(make_message(1, b""))
    config = Progress(feed.progress.checkpoint, interval="100 milliseconds")
    query = delivery.deliver_paced(feed.topic, store, config, 2, seconds_apart=0)
    try:
        for offsets in ([1], [1, 2, 3, 4]):
            query.processAllAvailable()
            feed.send(*(make_message(offset, b"") for offset in offsets))
        query.processAllAvailable()
    finally:
        query.stop()
    delivered_df = store.read(delivery.DELIVERED_TABLE).select("msg_offset", "batch_no")
    assert to_multiset(delivered_df.collect()) == to_multiset(
        [(1, 1), (2, 2), (3, 2), (4, 3)]
    )


def test_unseen_key_filter_excludes_keys_loaded_after_startup(spark, feed, store):
    store.create(INCREMENTAL_TABLE, INCREMENTAL_POST)
    feed.add("post_arrivals", [{"arrival_id": 1, "unique_id": "a"}])
    config = Progress(feed.progress.checkpoint, interval="100 milliseconds")
    query = loading.pass_unseen_keys(feed.stream("post_arrivals"), store, config)
    try:
        query.processAllAvailable()
        store.append(
            make_df(spark, [{"unique_id": "a"}], INCREMENTAL_POST), INCREMENTAL_TABLE
        )
        feed.add(
            "post_arrivals", [{"arrival_id": 2, "unique_id": "a"}, {"arrival_id": 3}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert {row.arrival_id for row in store.read(loading.UNSEEN_TABLE).collect()} == {
        1,
        3,
    }


def test_archiver_does_not_duplicate_or_overwrite_records(spark, feed, tmp_path):
    lake = FolderLake(spark, str(tmp_path / "lake"))

    def run_archiver(config, **options):
        archive.archive_topic(
            feed.topic, lake, feed.aside, config, **options
        ).awaitTermination()

    feed.send(
        make_message(1, b" x "),
        make_message(2, b" x "),
        make_message(3, b"a\nb"),
        make_message(4, None),
    )
    run_archiver(feed.progress)
    feed.forget_last_commit()
    run_archiver(feed.progress)
    new_config = Progress(feed.progress.checkpoint + "_new")
    run_archiver(new_config, skip_backlog=True)
    feed.send(make_message(5, b"y"), make_message(1, b"z", partition=1))
    run_archiver(new_config, skip_backlog=True)
    assert sorted(row.raw_text for row in lake.lines().collect()) == [
        " x ",
        " x ",
        "y",
        "z",
    ]
    assert sorted(
        row.msg_offset for row in spark.read.parquet(feed.aside).collect()
    ) == [3, 4]


def test_refresh_reads_each_file_once_and_deduplicates_across_runs(
    spark, feed, any_store, tmp_path
):
    folder = tmp_path / "lake"
    folder.mkdir()
    line_template = (
        '{"category": "art", "is_image_or_video": "image", "follower_count": "%s"}\n'
    )

    def refresh():
        lake = FolderLake(spark, str(folder))
        query = archive.refresh_snapshot(lake, any_store, feed.aside, feed.progress)
        query.awaitTermination()
        return query.lastProgress["numInputRows"]

    (folder / "one.json").write_text(line_template % "1k" * 3)
    assert refresh() == 3
    (folder / "two.json").write_text(line_template % "1k" + line_template % "1000")
    a_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(folder / "two.json", (a_year_ago, a_year_ago))
    assert refresh() == 2
    feed.forget_last_commit()
    refresh()
    rows = any_store.read(archive.REFRESHED_TABLE).collect()
    assert [row.follower_count for row in rows] == [1_000, 1_000]


def test_dead_letters_are_deduplicated(feed, any_store):
    for offsets in ([1, 1], [1, 2]):
        feed.send(*(make_message(offset, b"\xff") for offset in offsets))
        loading.divert_dead_letters(
            feed.topic, any_store, feed.progress
        ).awaitTermination()
        feed.forget_last_commit()
    dead_letters_df = any_store.read(DEAD_LETTER_TABLE).select(
        "msg_offset", "reason", "msg_value"
    )
    assert to_multiset(dead_letters_df.collect()) == to_multiset(
        (n, "bad_encoding", b"\xff") for n in (1, 2)
    )


def test_repaired_dead_letters_are_loaded_once(feed, any_store):
    feed.send(
        make_message(1, make_post("loaded")),
        make_message(2, make_post("loaded", index="5")),
        make_message(3, make_post("mended", index=" 7 ")),
        make_message(4, make_post("mended", index=8.0)),
        make_message(5, make_post("hopeless", index="seven")),
        make_message(6, make_post(None, index="9")),
    )
    loading.load_topic(
        feed.topic, any_store, feed.aside, feed.progress
    ).awaitTermination()
    dead_letter_config = Progress(feed.progress.checkpoint + "_letters")
    loading.divert_dead_letters(
        feed.topic, any_store, dead_letter_config
    ).awaitTermination()
    assert [load_dead_letters(any_store) for _ in range(2)] == [2, 3]
    loaded_df = any_store.read(INCREMENTAL_TABLE).select(
        "unique_id", "index", "batch_id"
    )
    assert to_multiset(loaded_df.collect()) == to_multiset(
        [("loaded", 0, 1), ("mended", 7, 2)]
    )


def test_requests_republished_on_replay_are_loaded_once(spark, feed, store):
    def submit(first_id, *posts):
        rows = [(first_id + n, START, json.dumps(body)) for n, body in enumerate(posts)]
        feed.add("api_requests", rows)
        requests_df = feed.stream("api_requests")
        loader_config = Progress(f"{feed.folder}/loader")
        intake.relay_requests(
            requests_df, feed.topic, feed.aside, feed.progress
        ).awaitTermination()
        loading.load_topic(
            feed.topic, store, f"{feed.folder}/unusable", loader_config
        ).awaitTermination()

    submit(1, make_post("a", title="first"), make_post("b", index=None))
    feed.forget_last_commit()
    submit(3, make_post("a"), make_post("b"))
    assert sorted(row.msg_offset for row in feed.topic.read().collect()) == [1, 1, 3, 4]
    assert [row.request_id for row in spark.read.parquet(feed.aside).collect()] == [2]
    loaded_df = store.read(INCREMENTAL_TABLE).select("unique_id", "title", "batch_id")
    assert to_multiset(loaded_df.collect()) == to_multiset(
        [("a", "first", 1), ("b", "plain", 2)]
    )
    assert not (feed.folder / "unusable").exists()


def test_restarted_replay_ignores_start_time(feed, store):
    def replay(seconds):
        start_time = START + timedelta(seconds=seconds)
        delivery.replay_topic(
            feed.topic, store, feed.progress, start_time
        ).awaitTermination()

    feed.send(
        make_message(1, b"early"),
        make_message(5, b"due"),
        make_message(6, b"late", seconds=0),
    )
    replay(5)
    feed.send(make_message(5, b"due"), make_message(7, b"new"))
    replay(0)
    payloads = [row.payload for row in store.read(delivery.REPLAYED_TABLE).collect()]
    assert sorted(payloads) == ["due", "late", "new"]


def test_delivery_enforces_rate_limit_and_resumes_from_checkpoint(
    feed, store, monkeypatch
):
    append, write_times = store.append, []
    monkeypatch.setattr(
        store, "append", lambda *args: (write_times.append(time.time()), append(*args))
    )

    def deliver(seconds):
        delivery.deliver_paced(
            feed.topic, store, feed.progress, 2, seconds
        ).awaitTermination()

    feed.send(
        *(make_message(offset, b"") for offset in (90, 1, 1, 2, 50, 7)),
        make_message(3, b"", 1),
    )
    deliver(seconds=1.5)
    assert len(write_times) == 3 and all(b - a > 1.4 for a, b in pairwise(write_times))
    feed.forget_last_commit()
    feed.send(make_message(90, b""), make_message(91, b""))
    deliver(seconds=0)
    delivered_df = store.read(delivery.DELIVERED_TABLE).select("msg_offset", "batch_no")
    assert to_multiset(delivered_df.collect()) == to_multiset(
        [(1, 1), (2, 1), (3, 1), (7, 2), (50, 2), (90, 3), (91, 4)]
    )


MONITORS = {
    "stream_latest_version_upsert": (
        lambda feed, store: latest_versions.upsert_latest_versions(
            feed.stream("post_arrivals"), store, feed.aside, feed.progress
        ),
        latest_versions.latest_versions,
    ),
    "stream_hourly_quality": (
        lambda feed, store: topic_quality.monitor_quality(
            feed.topic, store, feed.progress
        ),
        topic_quality.hourly_quality,
    ),
    "stream_publish_loss": (
        lambda feed, store: publish_loss.match_publications(
            feed.stream("api_requests"), feed.topic, store, feed.progress
        ),
        publish_loss.publish_confirmations,
    ),
    "stream_trending_tags": (
        lambda feed, store: trending.count_tags(
            feed.stream("post_arrivals"), store, feed.progress
        ),
        trending.trending_tags,
    ),
    "stream_poster_sessions": (
        lambda feed, store: sessions.track_activity(
            feed.stream("post_arrivals"), store, feed.progress
        ),
        sessions.poster_sessions,
    ),
}


@pytest.mark.parametrize("name", MONITORS)
def test_result_is_independent_of_input_order_batching_and_replays(
    feed, store, awkward_data, name
):
    start_query, read_result = MONITORS[name]
    tables = ("post_arrivals", "api_requests", "topic_messages")
    rows_by_table = {table: stored(awkward_data, table) for table in tables}
    for rows in rows_by_table.values():
        random.Random(1).shuffle(rows)
    for batch_index in range(4):
        for table, rows in rows_by_table.items():
            feed.add(table, rows[batch_index::4])
        start_query(feed, store).awaitTermination()
        if batch_index % 2:
            feed.forget_last_commit()
    start_query(feed, store).awaitTermination()
    assert_result(name, read_result(store), awkward_data)


def test_replay_appends_only_missing_rows_and_preserves_duplicates(spark, any_store):
    table = AppendTable(any_store, "log")
    batch = MicroBatch("stream", 0)
    table.append(make_df(spark, [(None,)], "n int"), batch)
    table.append(make_df(spark, [(None,), (None,), (1,)], "n int"), batch)
    assert to_multiset(table.stored().select("n").collect()) == to_multiset(
        [[None], [None], [1]]
    )


def test_table_rejects_writes_from_another_checkpoint(spark, store):
    table = AppendTable(store, "log")
    table.create(MESSAGE)
    table.append(make_df(spark, [{}], MESSAGE), MicroBatch("one", 3))
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(make_df(spark, [{}], MESSAGE), MicroBatch("other", 0))


def test_upsert_compacts_table_at_increasing_intervals(spark, any_store):
    table = UpsertTable(any_store, "totals", ["key"], {"total": F.sum})
    update_df = make_df(spark, [("a", 1)], "key string, total bigint")
    row_counts = []
    for epoch in range(9):
        table.upsert(update_df, MicroBatch("stream", epoch, may_be_replay=False))
        row_counts.append(table.stored().count())
        assert to_multiset(table.read().collect()) == to_multiset([("a", epoch + 1)])
    assert row_counts == [1, 1, 1, 2, 1, 2, 3, 4, 1]


def test_streams_do_not_modify_session_config(spark, feed, store):
    original_conf = spark.conf.getAll
    feed.send(make_message(1, b""))
    loading.divert_dead_letters(feed.topic, store, feed.progress).awaitTermination()
    assert spark.conf.getAll == original_conf
