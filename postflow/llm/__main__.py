"""CLI entry point: `python -m postflow.llm QUERY --data FOLDER [--output FOLDER]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postflow.llm import queries
from postflow.session import build_session

QUERIES = (
    queries.secret_scan,
    queries.jaccard_join,
    queries.quality_rules,
    queries.lm_scoring,
    queries.token_files,
    queries.language_id,
    queries.decontamination,
    queries.source_mixing,
    queries.chat_formatting,
    queries.url_filter,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query given by `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="postflow.llm", description="Queries on a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        command.add_argument(
            "--data", required=True, help="folder with the corpus's tables"
        )
        command.add_argument("--output", help="write the result to this new folder")
        command.set_defaults(query=query)
    options = parser.parse_args(argv)
    result = options.query(spark or build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
