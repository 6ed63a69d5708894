"""Post, poster, tag and post-tag reporting tables, refreshed from the incremental table.

Surrogate keys are sequential from 1 and never change. Each step inserts only missing rows, and the
high-water mark is recorded last, so a refresh is safe to interrupt or rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
)

from postflow.functions.text import tag_array
from postflow.operators.joins import anti_join_existing, salted_join
from postflow.operators.ordered import with_preceding_aggregates
from postflow.operators.rows import dedup_by_key
from postflow.plans.incremental import insert_if_absent
from postflow.schemas import INCREMENTAL_TABLE, KEY
from postflow.session import materialize
from postflow.sources.files import set_aside
from postflow.sources.store import TableStore

POSTS = "report_posts"
POSTERS = "report_posters"
TAGS = "report_tags"
POST_TAGS = "report_post_tags"
REFRESHES = "report_refreshes"


def refresh_reporting_tables(
    store: TableStore,
    rejects: str,
    through: int | None = None,
    table: str = INCREMENTAL_TABLE,
) -> None:
    """Load the batches added since the last refresh, up to and including batch id `through`.

    Posts are deduplicated by key, keeping the first row by batch id, poster and tags. Rows with a
    null key are quarantined. If a loader is running, set `through` to its last completed batch id.
    """
    df = store.read(table, "batch_id")
    batch_id = col("batch_id")
    last_batch_id = _get_max_value(store, REFRESHES, "last_batch_id")
    df = df if last_batch_id is None else df.filter(batch_id > last_batch_id)
    df = df if through is None else df.filter(batch_id <= through)
    high_water_mark_df = materialize(
        df.agg(F.max(batch_id).alias("last_batch_id")).dropna()
    )
    if last_batch_id is not None and high_water_mark_df.isEmpty():
        return
    set_aside(df.filter(col(KEY).isNull()), rejects, f"after-load-{last_batch_id}")

    precedence = struct(
        batch_id, isnull("poster_name"), "poster_name", isnull("tag_list")
    )
    keyed_df = df.dropna(subset=[KEY]).withColumn("precedence", precedence)
    deduped_df = dedup_by_key(keyed_df, [KEY], ["precedence", "tag_list"]).drop(
        "precedence"
    )
    new_posts_df = materialize(_filter_new_rows(deduped_df, store, POSTS, KEY))
    _append_with_surrogate_keys(
        new_posts_df.select("poster_name").dropna().distinct(),
        store,
        POSTERS,
        "poster_id",
    )
    with_posters_df = salted_join(
        new_posts_df, store.read(POSTERS), ["poster_name"], "left"
    )
    _append_with_surrogate_keys(
        with_posters_df.drop("poster_name"), store, POSTS, "post_id", KEY
    )

    inserted_df = store.read(POSTS, "post_id")
    inserted_df = (
        inserted_df
        if last_batch_id is None
        else inserted_df.filter(batch_id > last_batch_id)
    )
    exploded_df = inserted_df.select(
        "post_id", explode(tag_array(col("tag_list"))).alias("tag")
    )
    _append_with_surrogate_keys(
        exploded_df.select("tag").distinct(), store, TAGS, "tag_id"
    )
    post_tags_df = salted_join(exploded_df, store.read(TAGS), ["tag"], "inner").select(
        "post_id", "tag_id"
    )
    insert_if_absent(post_tags_df, store, POST_TAGS, post_tags_df.columns, "post_id")
    store.append(high_water_mark_df, REFRESHES)


def read_reporting_posts(store: TableStore) -> DataFrame:
    """Return a denormalized view of each post with its poster and sorted tags."""
    post_tags_df = salted_join(
        store.read(POST_TAGS, "post_id"), store.read(TAGS), ["tag_id"], "inner"
    )
    tags_df = post_tags_df.groupBy("post_id").agg(
        sort_array(collect_list(struct("tag", "tag_id"))).alias("tags")
    )
    posts_df = store.read(POSTS, "post_id").select(
        KEY, "post_id", "poster_id", "batch_id"
    )
    return (
        salted_join(posts_df, store.read(POSTERS), ["poster_id"], "left")
        .join(tags_df, "post_id", "left")
        .select(
            KEY,
            "post_id",
            "poster_name",
            "poster_id",
            coalesce("tags.tag", array()).alias("tags"),
            coalesce("tags.tag_id", array()).alias("tag_ids"),
            "batch_id",
        )
    )


def _get_max_value(store: TableStore, table: str, column: str) -> int | None:
    return (
        store.read(table).agg(F.max(column)).first()[0] if store.exists(table) else None
    )


def _filter_new_rows(
    df: DataFrame, store: TableStore, table: str, key: str
) -> DataFrame:
    return (
        anti_join_existing(df, store.read(table), [key]) if store.exists(table) else df
    )


def _append_with_surrogate_keys(
    df: DataFrame, store: TableStore, table: str, id_column: str, key: str | None = None
) -> None:
    """Append rows with the next sequential surrogate keys in `id_column`.

    If `key` is given, `df` must contain only new keys. Otherwise it must have a single column, and
    values already in the table are skipped.
    """
    if key is None:
        (key,) = df.columns
        df = _filter_new_rows(df, store, table, key)
    next_id = (_get_max_value(store, table, id_column) or 0) + 1
    ranked_df = with_preceding_aggregates(
        df.withColumn(id_column, lit(next_id)),
        id_column,
        [key],
        sums={"earlier": lit(1)},
    )
    with_ids_df = ranked_df.withColumn(id_column, col(id_column) + col("earlier"))
    store.append(with_ids_df.select(id_column, *df.columns), table)
