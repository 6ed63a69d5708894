"""Tests for the CLI, run in the shared test SparkSession."""

import uuid
from pathlib import Path

import pytest

from postflow import cli
from postflow.queries.catalog import QUERIES
from postflow.schemas import SNAPSHOT_TABLE, SOURCE_TABLE
from postflow.sources.dataset import table_path
from postflow.sources.topic import FolderTopic, KafkaTopic
from tests.expected import assert_result
from tests.helpers import to_multiset


@pytest.fixture
def command(spark):
    def run(*args, **options):
        flags = [f"--{name}={value}" for name, value in options.items()]
        return cli.run(spark, cli.build_parser().parse_args([*args, *flags]))

    return run


def test_batch_pipeline_end_to_end(spark, command, tmp_path, awkward_data):
    topic_path = tmp_path / "topic"
    lake_path = tmp_path / "lake"
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    requests_path = table_path(awkward_data, "api_requests")
    command(
        "publish",
        requests=requests_path,
        topic=topic_path,
        rejects=tmp_path / "rejects",
    )
    command(
        "archive",
        topic=topic_path,
        lake=lake_path,
        quarantine=tmp_path / "q",
        checkpoint=tmp_path / "c",
    )
    command("rebuild", lake=lake_path, store=jdbc_url, quarantine=tmp_path / "corrupt")
    snapshot_df = cli.open_store(spark, jdbc_url).read(SNAPSHOT_TABLE)
    assert_result("request_to_snapshot", snapshot_df, awkward_data)


def test_streaming_monitor_returns_current_result(
    command, store, tmp_path, awkward_data
):
    arrivals_path = table_path(awkward_data, "post_arrivals")
    sessions_df = command(
        "watch-sessions",
        arrivals=arrivals_path,
        store=store.database,
        checkpoint=tmp_path / "c",
    )
    assert_result("stream_poster_sessions", sessions_df, awkward_data)


def test_queries_are_listed_and_run_by_name(command, capsys, awkward_data):
    cli.main(["queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    assert command("query", "cleaning_funnel", data=awkward_data).count() == 5


def test_open_source_supports_parquet_and_jdbc(spark, awkward_data):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    source_df = cli.open_source(spark, table_path(awkward_data, SOURCE_TABLE))
    cli.open_store(spark, jdbc_url).append(source_df, SOURCE_TABLE)
    assert to_multiset(cli.open_source(spark, jdbc_url).collect()) == to_multiset(
        source_df.collect()
    )


def test_open_topic_parses_kafka_url():
    topic = cli.open_topic(None, "kafka://a:9092,b:9092/posts?minPartitions=64")
    assert topic == KafkaTopic(None, "a:9092,b:9092", "posts", {"minPartitions": "64"})


def test_open_topic_parses_folder_topic_options():
    topic = cli.open_topic(None, "s3a://bucket/topic?max_files=9&partition=2")
    assert topic == FolderTopic(None, "s3a://bucket/topic", max_files=9, partition=2)


def test_only_catalog_stores_default_to_hive_metastore():
    def get_catalog_impl(*args):
        settings = cli.session_settings(
            cli.build_parser().parse_args(["repack", *args])
        )
        return settings.get("spark.sql.catalogImplementation")

    assert get_catalog_impl("--store=posts") == "hive"
    assert get_catalog_impl("--store=jdbc:postgresql://db/posts") is None
    assert (
        get_catalog_impl("--store=posts", "--conf=spark.sql.catalogImplementation=own")
        == "own"
    )


def test_every_job_and_query_is_documented():
    root = Path(__file__).parents[1]
    readme = (root / "README.md").read_text()
    query_docs = (root / "docs" / "queries.md").read_text()
    assert [name for name in cli.JOBS if f"`{name}`" not in readme] == []
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
