"""Helpers for converting small tables between Python and Spark and comparing them."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.sources.dataset import table_path


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from `rows`; `schema` may be a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def stored(folder, name):
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(table_path(folder, name)).to_pylist()


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, list):
        return tuple(value)
    return value


def to_multiset(rows, columns=None):
    """Convert tuples, or the given columns of dicts, to a multiset for order-independent comparison."""
    projected_rows = (
        rows if columns is None else ([row[name] for name in columns] for row in rows)
    )
    return Counter(tuple(map(_to_comparable, row)) for row in projected_rows)


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
