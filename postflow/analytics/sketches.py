"""Approximate analytics using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
)

from postflow.analytics.posts import drop_null_keys
from postflow.functions.times import micros_between, week_start, count_whole_intervals
from postflow.operators.key_screen import BloomFilter
from postflow.operators.rows import top_per_group
from postflow.schemas import KEY
from postflow.sources.files import set_aside
from postflow.sources.store import TableStore

KEY_FILTER_TABLE = "loaded_key_screen"

# 2^14 registers take 8 kB and give a standard error of 0.8%.
_HLL_PRECISION = 14
_DAY_SUMMARY = (
    "arrivals bigint, key_sketch binary, poster_sketch binary, arrival_day date"
)

# A KLL sketch of this size takes about 100 kB and has a rank error below 0.1%.
_KLL_SIZE = 4_096

# This many counters keeps the frequency error below 0.1% of the total row count.
_TRACKED_VALUES = 3_000

_NUM_MERGE_GROUPS = 256


def _arrival_day() -> Column:
    return col("arrived_at").cast("date").alias("arrival_day")


def _merge_group() -> Column:
    """Bucket partitions for a two-level merge, so that no single task receives every sketch."""
    return pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS))


def summarise_days(arrivals: DataFrame, path: str) -> None:
    """Append a row count and HyperLogLog sketches for each day to `path`.

    Days can be summarised incrementally and reprocessed. The latest summary for each day is used.
    """

    def build_sketch(name: str) -> Column:
        # Add a prefix because sketches skip empty strings, which are valid keys and names.
        return hll_sketch_agg(concat(lit(":"), name), _HLL_PRECISION).alias(name)

    summaries = (
        arrivals.groupBy(_arrival_day(), _merge_group())
        .agg(count("*").alias("rows"), build_sketch(KEY), build_sketch("poster_name"))
        .groupBy("arrival_day")
        .agg(
            F.sum("rows").alias("arrivals"),
            hll_union_agg(KEY).alias("key_sketch"),
            hll_union_agg("poster_name").alias("poster_sketch"),
        )
    )
    set_aside(summaries, path)


def estimate_distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct posts and posters from the stored sketches."""

    def estimate(sketch_column: str) -> Column:
        # A sketch's estimate depends on insertion order until it is merged with another full
        # sketch. A self-union makes the estimate deterministic for a given set of values.
        merged = hll_union_agg(sketch_column)
        return hll_sketch_estimate(hll_union(merged, merged))

    day = col("arrival_day")
    summaries = spark.read.schema(f"{_DAY_SUMMARY}, run string").parquet(path)
    starts = {
        "day": day,
        "week": week_start(day),
        "all": summaries.agg(F.min(day)).scalar(),
    }
    return (
        top_per_group(summaries, ["arrival_day"], [desc("run")], 1, "age")
        .withColumns(starts)
        .unpivot(
            ["arrivals", "key_sketch", "poster_sketch"],
            list(starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            estimate("key_sketch").alias("post_keys"),
            estimate("poster_sketch").alias("posters"),
        )
    )


def delay_quantiles(
    arrivals: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of send-to-arrival latency per day."""
    micros = micros_between(col("sent_at"), col("arrived_at"))
    delay = count_whole_intervals(micros, timedelta(milliseconds=1)).alias("delay")
    ranks = lit([percent / 100 for percent in percentiles])
    quantiles = kll_sketch_get_quantile_bigint(kll_merge_agg_bigint("sketch"), ranks)
    return (
        arrivals.filter(col("sent_at").isNotNull())
        .select(_arrival_day(), delay)
        .groupBy("arrival_day", _merge_group())
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint("delay", _KLL_SIZE).alias("sketch"),
            F.max("delay").alias("longest"),
        )
        .groupBy("arrival_day")
        .agg(
            F.sum("rows").alias("arrivals"),
            *[
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percentiles)
            ],
            F.max("longest").alias("max_ms"),
        )
    )


def find_heavy_hitters(
    arrivals: DataFrame,
    fields: Sequence[str] = (KEY, "poster_name", "image_src"),
    min_share: float = 0.0075,
) -> DataFrame:
    """Find each field's values estimated to occur in at least `min_share` of rows, in one pass.

    The default is midway between 0.5% and 1%, a margin well above the sketch's error either way.
    """
    max_tracked = lit(_TRACKED_VALUES)
    sketches = [
        call_function("approx_top_k_accumulate", name, max_tracked) for name in fields
    ]
    partial_sketches = arrivals.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        *[sketch.alias(name) for name, sketch in zip(fields, sketches)],
    )

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", name, max_tracked)
        return call_function("approx_top_k_estimate", merged, max_tracked).alias(name)

    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("rows").alias("rows"), *map(estimate_top_k, fields))
        .unpivot("rows", list(fields), "field_name", "frequent")
        .select(
            "field_name",
            "rows",
            inline("frequent").alias("field_value", "estimated_rows"),
        )
        .filter(col("field_value").isNotNull())
        .filter(col("estimated_rows") >= col("rows") * min_share)
        .drop("rows")
    )


def save_key_filter(
    loaded: DataFrame, store: TableStore, table: str = KEY_FILTER_TABLE
) -> None:
    """Save a Bloom filter of the loaded keys, using about two bytes per key."""
    store.overwrite(BloomFilter.of(loaded, KEY).blocks, table)


def probe_key_filter(
    arrivals: DataFrame, store: TableStore, table: str = KEY_FILTER_TABLE
) -> DataFrame:
    """Flag each key in `arrivals` with `maybe_loaded`, using only the stored Bloom filter."""
    keys = drop_null_keys(arrivals).groupBy(KEY).agg(count("*").alias("arrivals"))
    return BloomFilter(store.read(table, "block_no")).probe(keys, KEY, "maybe_loaded")
