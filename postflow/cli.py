"""CLI entry point: `postflow JOB --option value ...` and `postflow query NAME --data FOLDER`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.analytics.categories import learn_categories, propose_categories
from postflow.plans import (
    erasure,
    incremental,
    ingest,
    lake_upkeep,
    repairs,
    reporting,
    rollback,
    snapshot,
)
from postflow.queries.catalog import QUERIES
from postflow.schemas import SOURCE_TABLE
from postflow.session import build_session
from postflow.sources.dataset import TABLES
from postflow.sources.files import stream_parquet
from postflow.sources.jdbc import JdbcStore
from postflow.sources.lake import FolderLake, Lake, PackedLake
from postflow.sources.store import CatalogStore, TableStore
from postflow.sources.topic import FolderTopic, KafkaTopic, Topic
from postflow.streaming import (
    archive,
    delivery,
    intake,
    latest_versions,
    loading,
    publish_loss,
    sessions,
    topic_quality,
    trending,
)
from postflow.streaming.runner import Progress

JOBS: dict[str, Callable[..., object]] = {
    "publish": ingest.publish_requests,
    "relay": intake.relay_requests,
    "seed": ingest.publish_table,
    "export": ingest.export_table,
    "archive": archive.archive_topic,
    "rebuild": snapshot.rebuild_snapshot,
    "load-raw": snapshot.load_raw_snapshot,
    "clean": snapshot.clean_snapshot,
    "refresh": archive.refresh_snapshot,
    "load": loading.load_topic,
    "load-live": loading.load_with_receipts,
    "dead-letters": loading.divert_dead_letters,
    "unseen": loading.pass_unseen_keys,
    "replay": delivery.replay_topic,
    "pace": delivery.deliver_paced,
    "backfill": incremental.backfill_from_lake,
    "load-weeks": incremental.load_by_week,
    "load-dead-letters": incremental.load_dead_letters,
    "repair-keys": repairs.repair_keys,
    "fill-counts": repairs.backfill_follower_counts,
    "purge-orphans": repairs.purge_orphans,
    "repack": repairs.repack_table,
    "roll-back": rollback.roll_back,
    "erase": erasure.erase_posters,
    "refresh-reporting": reporting.refresh_reporting_tables,
    "compact": lake_upkeep.compact_lake,
    "quarantine": lake_upkeep.split_corrupt_records,
    "recover": lake_upkeep.recover_records,
    "refill": lake_upkeep.refill_lake,
    "upsert-versions": latest_versions.upsert_latest_versions,
    "watch-quality": topic_quality.monitor_quality,
    "watch-publishing": publish_loss.match_publications,
    "watch-tags": trending.count_tags,
    "watch-sessions": sessions.track_activity,
    "learn-categories": learn_categories,
    "propose-categories": propose_categories,
}

# Readers for the running result that each streaming job maintains in its store.
RESULTS: dict[str, Callable[[TableStore], DataFrame]] = {
    "upsert-versions": latest_versions.latest_versions,
    "watch-quality": topic_quality.hourly_quality,
    "watch-publishing": publish_loss.publish_confirmations,
    "watch-tags": trending.trending_tags,
    "watch-sessions": sessions.poster_sessions,
}

_CREDENTIAL_VARIABLES = {
    "user": "POSTFLOW_JDBC_USER",
    "password": "POSTFLOW_JDBC_PASSWORD",
}


def open_topic(spark: SparkSession, location: str) -> Topic:
    """kafka://HOST:PORT[,...]/NAME[?OPTION=VALUE&...], or FOLDER[?max_files=N&partition=N]"""
    address, _, query = location.partition("?")
    parts = urlsplit(address)
    options = dict(parse_qsl(query))
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.lstrip("/"), options)
    return FolderTopic(
        spark, address, **{name: int(value) for name, value in options.items()}
    )


def open_lake(spark: SparkSession, location: str) -> Lake:
    """a folder of JSON files or, for reading, a packed bucket whose name ends in .parquet"""
    return (PackedLake if location.endswith(".parquet") else FolderLake)(
        spark, location
    )


def open_store(spark: SparkSession, location: str) -> TableStore:
    """a JDBC address, or a Spark SQL database as NAME or NAME=FOLDER"""
    if location.startswith("jdbc:"):
        credentials = {
            option: os.environ.get(name)
            for option, name in _CREDENTIAL_VARIABLES.items()
        }
        return JdbcStore(
            spark,
            location,
            {option: value for option, value in credentials.items() if value},
        )
    database, _, folder = location.partition("=")
    return CatalogStore(spark, database, folder or None)


def open_source(spark: SparkSession, location: str) -> DataFrame:
    """the upstream table, as the JDBC address of its database or as Parquet"""
    if location.startswith("jdbc:"):
        return open_store(spark, location).read(SOURCE_TABLE, split_by="row_id")
    return spark.read.schema(TABLES[SOURCE_TABLE]).parquet(location)


@dataclass(frozen=True)
class _OptionSpec:
    convert: Callable[[str], Any]
    help: str


_LOCATION_OPENERS = {
    "topic": open_topic,
    "lake": open_lake,
    "target": open_lake,
    "store": open_store,
    "source": open_source,
}
_INPUT_TABLES = {"requests": "api_requests", "arrivals": "post_arrivals"}
_OPTION_SPECS = {
    "rejects": _OptionSpec(str, "folder for refused rows"),
    "quarantine": _OptionSpec(str, "folder for damaged records"),
    "removed": _OptionSpec(str, "folder for removed rows"),
    "folder": _OptionSpec(str, "folder of the model"),
    "table": _OptionSpec(str, "table in the store"),
    "letters_table": _OptionSpec(str, "table of dead letters"),
    "receipts_table": _OptionSpec(str, "table for the receipts"),
    "output_table": _OptionSpec(str, "table for the rows passed on"),
    "stream_id": _OptionSpec(
        str, "name that the loads are recorded under in the ledger"
    ),
    "split_by": _OptionSpec(
        str, "integer column to read a database table in ranges of"
    ),
    "max_rows": _OptionSpec(int, "most messages of a partition in a micro-batch"),
    "cut": _OptionSpec(int, "number of the first load to undo"),
    "through": _OptionSpec(int, "number of the last load to take"),
    "names": _OptionSpec(lambda text: text.split(","), "POSTER[,POSTER...]"),
    "max_files": _OptionSpec(int, "most files in a micro-batch"),
    "seconds_apart": _OptionSpec(float, "least time between two appends"),
    "start": _OptionSpec(
        datetime.fromisoformat, "ISO time to start at, UTC unless it says otherwise"
    ),
    "days": _OptionSpec(
        lambda text: [*map(date.fromisoformat, text.split(","))], "DAY[,DAY...]"
    ),
}


def _docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "progress":
            parser.add_argument(
                "--checkpoint", required=True, help="folder for saved progress"
            )
            parser.add_argument(
                "--interval", help="keep running, at e.g. '1 second' a micro-batch"
            )
        elif name in _LOCATION_OPENERS:
            parser.add_argument(
                flag, required=True, help=_docstring_summary(_LOCATION_OPENERS[name])
            )
        elif name in _INPUT_TABLES:
            parser.add_argument(
                flag, required=True, help=f"Parquet like {_INPUT_TABLES[name]}"
            )
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif default is parameter.empty:
            spec = _OPTION_SPECS[name]
            parser.add_argument(flag, type=spec.convert, required=True, help=spec.help)
        else:
            help_text = f"{_OPTION_SPECS[name].help} (default: {default})"
            parser.add_argument(
                flag, type=_OPTION_SPECS[name].convert, default=default, help=help_text
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, NAME=VALUE"
    )
    common.add_argument(
        "--output", help="write the result to this new folder instead of a preview"
    )

    parser = argparse.ArgumentParser(
        prog="postflow", description="Jobs for post records."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        help_kwargs = {
            "help": _docstring_summary(job),
            "description": inspect.getdoc(job),
        }
        _add_job_options(
            commands.add_parser(name, parents=[common], **help_kwargs), job
        )

    query = commands.add_parser(
        "query", parents=[common], help="Run a query on a data folder."
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder with one Parquet table per stage"
    )
    commands.add_parser("queries", help="List the queries.")
    return parser


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    parameters = inspect.signature(JOBS[options.command]).parameters

    def resolve_argument(name: str) -> object:
        if name == "progress":
            return Progress(options.checkpoint, options.interval)
        value = getattr(options, name)
        if name in _LOCATION_OPENERS:
            return _LOCATION_OPENERS[name](spark, value)
        if name in _INPUT_TABLES and "progress" in parameters:
            return stream_parquet(spark, value, TABLES[_INPUT_TABLES[name]])
        if name in _INPUT_TABLES:
            return spark.read.schema(TABLES[_INPUT_TABLES[name]]).parquet(value)
        return value

    return {name: resolve_argument(name) for name in parameters}


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a parsed job or query to completion and return its result, if any."""
    if options.command == "query":
        return QUERIES[options.name](spark, options.data)
    arguments = _build_job_arguments(spark, options)
    result = JOBS[options.command](**arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    if options.command in RESULTS:
        return RESULTS[options.command](arguments["store"])
    return result if isinstance(result, DataFrame) else None


def session_settings(options: argparse.Namespace) -> dict[str, str]:
    """Return the Spark settings for a parsed command, with its `--conf` overrides applied."""
    store = getattr(options, "store", None)
    # Without a metastore, the next run would not find the tables that this one creates.
    uses_catalog = store is not None and not store.startswith("jdbc:")
    defaults = {"spark.sql.catalogImplementation": "hive"} if uses_catalog else {}
    return defaults | dict(setting.split("=", 1) for setting in options.conf)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, which defaults to the command-line arguments."""
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postflow").setLevel(logging.INFO)
    result = run(build_session(settings=session_settings(options)), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show()
