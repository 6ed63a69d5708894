"""Per-key running aggregates for skewed keys that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from postflow.session import materialize

_SLICE_COLUMN = "slice_no"


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums, maxima and latest non-null values over the strictly preceding rows of each key.

    `order_by` must be unique within a key. With no preceding row, sums are 0 and the rest are null.

    A plain window would send all rows of a key to one task. Instead, rows are range-partitioned by
    `(key, order_by)`, so a hot key spans many partitions. Running aggregates are computed within
    each partition and then combined with the key's totals from the preceding partitions.
    """
    sums, maxima, latest = sums or {}, maxima or {}, latest or {}
    exprs = {**sums, **maxima, **latest}

    def running_agg(
        name: str, expr: Column, partition_by: Sequence[str], sort_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        if name in latest:
            return last(expr, ignorenulls=True).over(preceding_window)
        return aggregate(name, expr).over(preceding_window)

    def aggregate(name: str, expr: Column) -> Column:
        if name in latest:
            return max_by(expr, when(expr.isNotNull(), struct(*order_by)))
        return F.sum(expr) if name in sums else F.max(expr)

    # Range bounds are sampled, so materialize to keep the partitioning stable across reads.
    partitioned_df = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )

    # Only a partition's minimum key can start in an earlier one, so each needs one carry-over row.
    min_keys_df = broadcast(
        partitioned_df.groupBy(_SLICE_COLUMN)
        .agg(F.min(key))
        .toDF("opened_slice", "opener")
    )
    matches_min_key = col(key).eqNullSafe(col("opener"))
    is_partition_min_key = matches_min_key & (col(_SLICE_COLUMN) == col("opened_slice"))
    carryover_cols = {
        f"carried_{name}": running_agg(name, col(name), [key], [_SLICE_COLUMN])
        for name in exprs
    }
    carryover_df = (
        partitioned_df.join(min_keys_df, matches_min_key, "left_semi")
        .groupBy(key, _SLICE_COLUMN)
        .agg(*[aggregate(name, expr).alias(name) for name, expr in exprs.items()])
        .withColumns(carryover_cols)
        .join(min_keys_df, is_partition_min_key)
        .drop(key, _SLICE_COLUMN, *exprs)
    )

    local_df = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), _SLICE_COLUMN
    ).withColumns(
        {
            name: running_agg(name, expr, [_SLICE_COLUMN, key], order_by)
            for name, expr in exprs.items()
        }
    )
    return local_df.join(broadcast(carryover_df), is_partition_min_key, "left").select(
        *df.columns,
        *[
            (zeroifnull(name) + zeroifnull(f"carried_{name}")).alias(name)
            for name in sums
        ],
        *[greatest(name, f"carried_{name}").alias(name) for name in maxima],
        *[coalesce(name, f"carried_{name}").alias(name) for name in latest],
    )
