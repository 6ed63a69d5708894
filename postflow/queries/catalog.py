"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postflow.queries import (
    audits,
    duplicates,
    feed,
    ingestion,
    lake,
    loads,
    monitors,
    reports,
    topic,
    values,
)

MODULES = (
    ingestion,
    topic,
    lake,
    loads,
    values,
    duplicates,
    audits,
    feed,
    reports,
    monitors,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
