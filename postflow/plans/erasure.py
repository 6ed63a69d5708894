"""Erasure of all posts by the given posters, even though most stored records lack a poster name.

The posters' keys are collected from every dataset that has both a name and a key. A raw record
matches if it is a JSON object with one of those keys or names. A corrupt record matches if one
appears between double quotes, or between a quote and the start or end of the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    rtrim,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from postflow.functions.digests import content_digest
from postflow.functions.json_text import is_json, json_members, get_string_member
from postflow.operators.joins import salted_join
from postflow.schemas import INCREMENTAL_TABLE, KEY, LAKE_TABLE, SNAPSHOT_TABLE
from postflow.session import materialize
from postflow.sources.store import TableStore

_LINE_WITH_TERMINATOR = r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]++"
_NOT_BLANK = r"[^ \t\r\n]"


def erase_posters(
    names: Sequence[str], source: DataFrame, arrivals: DataFrame, store: TableStore
) -> DataFrame:
    """Delete the posters' records from the store's lake, snapshot and incremental tables.

    Returns `(store, item_name, erased, remaining)` for each lake object and table. Erased records
    are not backed up. The incremental table is also a source of keys, so it is overwritten last to
    let a rerun find all keys after an interruption. Stop the tables' writers first.
    """
    matches_name = col("poster_name").isin(list(names)).eqNullSafe(True)
    incremental_df = store.read(INCREMENTAL_TABLE, "batch_id")
    key_dfs = [
        df.filter(matches_name).select(KEY) for df in (source, arrivals, incremental_df)
    ]
    keys_df = materialize(
        reduce(DataFrame.union, key_dfs).filter(col(KEY) != "").distinct()
    )
    name_markers = explode(
        lit([f"name {name}" for name in set(names)]).cast("array<string>")
    )
    markers_df = keys_df.select(_build_marker("key", col(KEY))).union(
        store.spark.range(1).select(name_markers)
    )

    report_df = _erase_from_lake(store, markers_df)
    snapshot_df = store.read(SNAPSHOT_TABLE, "index")
    hashed_df = snapshot_df.withColumn("digest", content_digest(["corrupt_record"]))
    matches_df = _filter_by_markers(
        hashed_df.select("digest", col("corrupt_record").alias("text")), markers_df
    )
    unmatched_df = salted_join(hashed_df, matches_df, ["digest"], "left_anti").select(
        *snapshot_df.columns
    )
    for table, df in (
        (SNAPSHOT_TABLE, unmatched_df),
        (INCREMENTAL_TABLE, incremental_df.filter(~matches_name)),
    ):
        retained_df = salted_join(df, keys_df, [KEY], "left_anti").select(*df.columns)
        report_df = report_df.union(_replace(store, table, retained_df))
    return report_df


def _build_marker(kind: str, value: Column) -> Column:
    return concat(lit(f"{kind} "), value).alias("mark")


def _filter_by_markers(df: DataFrame, markers_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose `text` matches a marker, without the `text` column."""

    def build_json_markers(members: Column) -> Column:
        key = get_string_member(members, KEY)
        name = get_string_member(members, "poster_name")
        return array(_build_marker("key", key), _build_marker("name", name))

    def build_token_markers(token: Column) -> Column:
        return array(_build_marker("key", token), _build_marker("name", token))

    token_markers = flatten(
        transform(array_distinct(split("text", '"')), build_token_markers)
    )
    marker = explode(
        coalesce(json_members(col("text"), build_json_markers), token_markers)
    )
    candidates_df = materialize(
        df.withColumn("mark", marker).drop("text").dropna(subset=["mark"])
    )
    return (
        salted_join(candidates_df, markers_df, ["mark"], "left_semi")
        .drop("mark")
        .distinct()
    )


def _pieces() -> Column:
    """Split `body` into lines with their terminators, or keep it whole if it is one JSON object."""
    body = col("body")
    is_object = body.rlike(r"\A\s*\{") & is_json(body)
    return when(is_object, array(body)).otherwise(_split_body_lines())


def _split_body_lines() -> Column:
    return regexp_extract_all("body", lit(_LINE_WITH_TERMINATOR), 0)


def _erase_from_lake(store: TableStore, markers_df: DataFrame) -> DataFrame:
    objects_df = store.read(LAKE_TABLE)
    records_df = (
        objects_df.select("object_name", posexplode(_pieces()).alias("place", "text"))
        .filter(_is_record(col("text")))
        .withColumn("text", rtrim("text", lit("\r\n")))
    )
    matches_df = materialize(
        _filter_by_markers(records_df, markers_df)
        .groupBy("object_name")
        .agg(collect_list("place").alias("places"))
    )
    if not matches_df.isEmpty():
        retained_lines = F.filter(
            _pieces(), lambda _, position: ~array_contains("places", position)
        )
        body = when(col("places").isNull(), col("body")).otherwise(
            array_join(retained_lines, "")
        )
        redacted_df = objects_df.join(matches_df, "object_name", "left").withColumn(
            "body", body
        )
        store.overwrite(redacted_df.select(*objects_df.columns), LAKE_TABLE)
    # Count a modified object's records by line, even if the remaining lines now form one JSON object.
    remaining_records = when(col("places").isNull(), _pieces()).otherwise(
        _split_body_lines()
    )
    return (
        store.read(LAKE_TABLE)
        .join(matches_df, "object_name", "left")
        .select(
            lit("lake").alias("store"),
            col("object_name").alias("item_name"),
            zeroifnull(array_size("places")).cast("bigint").alias("erased"),
            size(F.filter(remaining_records, _is_record))
            .cast("bigint")
            .alias("remaining"),
        )
    )


def _is_record(text: Column) -> Column:
    return text.rlike(_NOT_BLANK)


def _replace(store: TableStore, table: str, retained_df: DataFrame) -> DataFrame:
    """Overwrite a table and return a report row with its erased and remaining row counts."""
    count_before = store.read(table).count()
    store.overwrite(retained_df, table)
    count_after = store.read(table).count()
    return store.spark.range(1).select(
        *map(lit, ("table", table, count_before - count_after, count_after))
    )
