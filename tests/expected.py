"""Validate query results against a DuckDB reference query, a brute-force check, or both."""

from __future__ import annotations

import inspect
from functools import partial

import duckdb

from postflow.queries.catalog import QUERIES
from postflow.sources.dataset import TABLES, table_path
from tests import brute_force
from tests.helpers import to_multiset, stored


def assert_result(query_name, result_df, data_dir):
    """Assert that `result_df` is the expected output of `query_name` for the data in `data_dir`."""
    reference_sql = getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
    check = getattr(brute_force, query_name, None)
    assert reference_sql or check, f"{query_name} has no expected result"
    rows = result_df.collect()
    if check:
        check([row.asDict(recursive=True) for row in rows], partial(stored, data_dir))
    if reference_sql:
        with duckdb.connect() as conn:
            for table in TABLES:
                conn.sql(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
            expected = conn.sql(reference_sql)
            assert result_df.columns == list(expected.columns)
            assert to_multiset(rows) == to_multiset(expected.fetchall())
