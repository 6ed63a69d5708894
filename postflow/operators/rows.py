"""Flattening, deduplicating and ranking rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, row_number


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, evaluating it once per row.

    The optimizer would inline a plain projection into every filter on its fields, parsing the same
    JSON several times. Wrapping the expression in a generator prevents that.
    """
    return df.select("*", inline_outer(array(struct)))


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys form one group.

    The remaining columns break ties, so the result is deterministic across task retries. Partial
    aggregation shuffles at most one row per key from each task, regardless of skew.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first_row = F.min(F.struct(*order_by, *tiebreak_cols)).alias("first_row")
    return (
        df.groupBy(*keys)
        .agg(first_row)
        .select(*keys, "first_row.*")
        .select(*df.columns)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1 in `rank_column`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps at most
    `limit` rows per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)
