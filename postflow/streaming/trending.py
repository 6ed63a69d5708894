"""Rank tags over a 24-hour sliding window, counting each post once per window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import tag_array
from postflow.functions.times import (
    epoch_micros,
    from_epoch_micros,
    to_micros,
    count_whole_intervals,
)
from postflow.operators.joins import prefilter_by_keys
from postflow.operators.rows import top_per_group
from postflow.schemas import KEY
from postflow.session import cached
from postflow.sources.store import TableStore
from postflow.streaming.runner import MicroBatch, Progress, micro_batch_sink
from postflow.streaming.tables import AppendTable, UpsertTable

SLIDE = timedelta(hours=6)
SLIDES_PER_WINDOW = 4


def _get_tag_counts_table(store: TableStore) -> UpsertTable:
    return UpsertTable(
        store, "window_tag_counts", ["window_start", "tag"], {"posts": F.sum}
    )


def count_tags(
    arrivals: DataFrame, store: TableStore, progress: Progress
) -> StreamingQuery:
    """Maintain an exact count of distinct posts per event-time window and tag.

    Each micro-batch adds only the posts not yet counted for that window and tag. To deduplicate
    across micro-batches, the job stores the `SLIDE`-sized time slots in which each post occurred.
    """
    history = AppendTable(store, "tag_sightings")
    tag_counts = _get_tag_counts_table(store)
    overlap_slots = SLIDES_PER_WINDOW - 1

    def update_counts(df: DataFrame, batch: MicroBatch) -> None:
        with cached(df.distinct()) as occurrences:
            row_count, min_slot, max_slot = occurrences.agg(
                F.count("*"), F.min("slot"), F.max("slot")
            ).first()
            candidates = occurrences.withColumn("is_new", lit(True))
            if row_count and (history_df := history.before(batch)) is not None:
                nearby_df = history_df.filter(
                    col("slot").between(
                        min_slot - overlap_slots, max_slot + overlap_slots
                    )
                )
                nearby_df = prefilter_by_keys(nearby_df, occurrences, [KEY], row_count)
                candidates = candidates.unionByName(
                    nearby_df.withColumn("is_new", lit(False))
                )
            tag_counts.upsert(_find_first_occurrences(candidates), batch)
            history.append(occurrences, batch)

    slot = count_whole_intervals(epoch_micros(col("sent_at")), SLIDE).alias("slot")
    tagged_posts = arrivals.dropna(subset=[KEY, "sent_at", "tag_list"]).select(
        KEY, slot, "tag_list"
    )
    return micro_batch_sink(tagged_posts, update_counts, progress)


def trending_tags(store: TableStore, count: int = 5) -> DataFrame:
    """Return the top `count` tags by post count for each window, including incomplete windows."""
    order = [desc("posts"), "tag"]
    top_tags = top_per_group(
        _get_tag_counts_table(store).read(), ["window_start"], order, count, "tag_rank"
    )
    return top_tags.select("window_start", "tag_rank", "tag", "posts")


def _find_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the number of posts not previously counted for each window and tag.

    Occurrences are shuffled before being exploded into windows. Each (post, tag) pair collects at
    most one slot number per `SLIDE`, regardless of how often the post is resent.
    """

    def expand_to_windows(slots: Column) -> Column:
        window_ranges = transform(
            slots, lambda slot: sequence(slot - (SLIDES_PER_WINDOW - 1), slot)
        )
        return flatten(window_ranges)

    new_slots = collect_set(when(col("is_new"), col("slot")))
    old_slots = collect_set(when(~col("is_new"), col("slot")))
    window_start = from_epoch_micros(col("window_no") * to_micros(SLIDE))
    return (
        occurrences.withColumn("tag", explode(tag_array(col("tag_list"))))
        .groupBy(KEY, "tag")
        .agg(
            array_except(
                expand_to_windows(new_slots), expand_to_windows(old_slots)
            ).alias("windows")
        )
        .select("tag", explode("windows").alias("window_no"))
        .groupBy("window_no", "tag")
        .agg(F.count("*").alias("posts"))
        .select(window_start.alias("window_start"), "tag", "posts")
    )
