"""Tests for crash recovery and idempotency of rollback, erasure and reporting table refreshes.

All posts are synthetic, and some are intentionally malformed.
"""

import pytest

from postflow.plans import reporting
from postflow.plans.erasure import erase_posters
from postflow.plans.incremental import load_by_week
from postflow.plans.rollback import roll_back
from postflow.schemas import INCREMENTAL_TABLE, LAKE_TABLE, LEDGER_TABLE, SNAPSHOT_TABLE
from postflow.sources.dataset import TABLES
from tests.helpers import to_multiset, make_df
from tests.made_up import START


def populate_tables(store, **tables):
    for name, rows in tables.items():
        store.append(make_df(store.spark, rows, TABLES[name]), name)


def run_with_write_failure(store, monkeypatch, method, table, job):
    """Run `job`, injecting a failure just before it writes to `table`."""
    write = getattr(store, method)

    def write_or_fail(df, name):
        if name == table:
            raise InterruptedError
        write(df, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, method, write_or_fail)
        job()


def test_rollback_allows_reloading_keys_without_reusing_batch_ids(
    spark, any_store, monkeypatch, tmp_path
):
    rows = [
        {"unique_id": key, "batch_id": batch_id}
        for key, batch_id in zip("aabc", (1, 2, 2, 7))
    ]
    populate_tables(
        any_store,
        **{INCREMENTAL_TABLE: rows, LEDGER_TABLE: [(1, "good", 0), (2, "bad", 0)]}
    )

    def run_rollback():
        return roll_back(any_store, str(tmp_path / "withdrawn"), cut=2)

    run_with_write_failure(
        any_store, monkeypatch, "overwrite", INCREMENTAL_TABLE, run_rollback
    )
    assert run_rollback().count() == 3
    arrivals = [
        {"arrival_id": 1, "arrived_at": START, "unique_id": key} for key in "ab"
    ]
    load_by_week(make_df(spark, arrivals, TABLES["post_arrivals"]), any_store)
    assert run_rollback().count() == 3
    loaded_df = any_store.read(INCREMENTAL_TABLE).select("unique_id", "batch_id")
    assert to_multiset(loaded_df.collect()) == to_multiset([("a", 1), ("b", 8)])


def test_interrupted_erasure_resumes_and_preserves_unrelated_bytes(
    spark, store, monkeypatch
):
    expected_bodies = {
        '{\n "unique_id": "\\u006b"\n}': "",
        '{"unique_id": "x"}\r\n{"poster_name": "gone"}\n \n{"id": "k\r{"title": "k"}': (
            '{"unique_id": "x"}\r\n \n{"title": "k"}'
        ),
        '{"unique_id": 5}\n{"unique_id": "5"}': '{"unique_id": 5}\n',
        '{"unique_id": "gone", "poster_name": "k"}': '{"unique_id": "gone", "poster_name": "k"}',
    }
    loaded_rows = [
        {"unique_id": key, "poster_name": "gone", "batch_id": 1}
        for key in ("k", "5", "")
    ]
    populate_tables(
        store,
        lake_objects=[(body, START, body) for body in expected_bodies],
        snapshot_posts=[
            {"unique_id": "k"},
            {"unique_id": ""},
            {"corrupt_record": '"gone", '},
        ],
        loaded_posts=[*loaded_rows, {"unique_id": "k", "batch_id": 2}, {"batch_id": 2}],
    )
    empty_df = make_df(spark, [], TABLES["source_posts"])

    def erase():
        return erase_posters(["gone"], empty_df, empty_df, store)

    run_with_write_failure(store, monkeypatch, "overwrite", SNAPSHOT_TABLE, erase)
    table_counts = erase().filter("store = 'table'").drop("store").collect()
    assert to_multiset(table_counts) == to_multiset(
        [(SNAPSHOT_TABLE, 2, 1), (INCREMENTAL_TABLE, 4, 1)]
    )
    assert (
        dict(store.read(LAKE_TABLE).select("object_name", "body").collect())
        == expected_bodies
    )
    assert erase().filter("erased > 0").isEmpty()


def test_interrupted_refresh_resumes_and_is_idempotent(store, monkeypatch, tmp_path):
    def refresh():
        reporting.refresh_reporting_tables(store, str(tmp_path / "keyless"))
        return to_multiset(reporting.read_reporting_posts(store).collect())

    populate_tables(
        store,
        loaded_posts=[
            {"unique_id": "b", "tag_list": "y", "batch_id": 1},
            {"batch_id": 1},
        ],
    )
    initial_rows = refresh()
    later_post = {"poster_name": "p", "tag_list": "Y,x", "batch_id": 2}
    populate_tables(
        store, loaded_posts=[later_post | {"unique_id": key} for key in "ab"]
    )
    run_with_write_failure(store, monkeypatch, "append", reporting.POST_TAGS, refresh)
    expected = initial_rows + to_multiset([("a", 2, "p", 1, ["x", "y"], [2, 1], 2)])
    assert refresh() == refresh() == expected
    assert store.spark.read.parquet(str(tmp_path / "keyless")).count() == 1
