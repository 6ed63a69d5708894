"""Check every query against an independent reference on typical, edge-case and empty data."""

import json
from datetime import timedelta

import pytest

from postflow.analytics.followers import carry_counts_forward
from postflow.analytics.tags import tag_affinity
from postflow.analytics.versions import version_history
from postflow.queries.catalog import QUERIES
from postflow.sources.dataset import TABLES, read_table
from postflow.streaming import publish_loss
from tests.expected import assert_result
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.made_up import START, make_message, make_post, write_data_folder


@pytest.mark.parametrize("data", ["usual_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
    assert_result(name, result_df, data_dir)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("hot_rows", [0, 50])
@pytest.mark.parametrize("data", ["usual_data", "awkward_data"])
@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("post_version_history", version_history),
        ("follower_count_carry_forward", carry_counts_forward),
    ],
)
def test_splitting_hot_keys_preserves_results(
    spark, request, name, report, data, hot_rows
):
    data_dir = request.getfixturevalue(data)
    assert_result(
        name, report(read_table(spark, data_dir, "post_arrivals"), hot_rows), data_dir
    )


@pytest.mark.usefixtures("many_tasks")
def test_publish_loss_matching_handles_hot_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish_loss, "HOT_KEY_ROWS", 10)
    tables = {
        "api_requests": [
            (n, START + timedelta(seconds=n), json.dumps(make_post()))
            for n in range(200)
        ],
        "topic_messages": [
            make_message(seconds, make_post()) for seconds in (7, 150, 760)
        ],
    }
    data_dir = write_data_folder(tmp_path, tables)
    assert_result(
        "stream_publish_loss", QUERIES["stream_publish_loss"](spark, data_dir), data_dir
    )


def test_tag_affinity_keeps_frequent_pairs_among_many_rare_tags(spark):
    rows = [
        {
            "arrival_id": post_id,
            "arrived_at": START,
            "unique_id": str(post_id),
            "tag_list": ",".join(
                ["a", *(f"rare {post_id} {n}" for n in range(20_000)), "z"]
            ),
        }
        for post_id in range(3)
    ]
    pairs_df = tag_affinity(make_df(spark, rows, TABLES["post_arrivals"]))
    assert to_multiset(pairs_df.collect()) == to_multiset([("a", "z", 3, 3, 3, 1.0)])
