"""Preview, pagination and sampling for tables with non-contiguous integer ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

_HISTOGRAM_BITS = 12
_ROWS_PER_BUCKET = 10_000
_MAX_BUCKETS = 100_000


def preview_rows(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str], limit: int = 20
) -> DataFrame:
    """Return the first `limit` rows, ranked in `preview_rank`, without a global sort.

    The top ids are found from the sort columns alone. Filtering on those ids then enables data
    skipping when the remaining columns are read.
    """
    top_ids = [
        row_id for (row_id,) in df.orderBy(*order_by).select(id_column).take(limit)
    ]
    top_df = df.filter(col(id_column).isin(top_ids)).orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("preview_rank"), "*"
    )


def paginate(df: DataFrame, id_column: str, offset: int, size: int) -> DataFrame:
    """Return `size` rows starting at `offset` in id order, with their `row_position`.

    `orderBy().offset()` would send all skipped rows to one task. Instead, successive histograms of
    the id column locate the page's first and last id. Each has a few thousand bins and narrows the
    range by that factor. Only the page itself is read in full.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    row_id = col(id_column)
    id_stats = (F.min(row_id), F.max(row_id), F.count(row_id))
    min_id, max_id, row_count = df.agg(*id_stats).first()

    @cache
    def compute_histogram(low: int, high: int) -> list[tuple[int, int, int]]:
        bin_id = shiftright(row_id, max((high - low).bit_length() - _HISTOGRAM_BITS, 0))
        bins_df = df.filter(row_id.between(low, high)).groupBy(bin_id).agg(*id_stats)
        return sorted(row[1:] for row in bins_df.collect())

    def find_id_at(position: int) -> int:
        low, high = min_id, max_id
        while low < high:
            for low, high, count in compute_histogram(low, high):
                if position < count:
                    break
                position -= count
        return low

    end = min(offset + size, row_count)
    is_on_page = (
        row_id.between(find_id_at(offset), find_id_at(end - 1))
        if offset < end
        else lit(False)
    )
    page_df = df.filter(is_on_page).orderBy(row_id).limit(size)
    position_in_page = row_number().over(Window.orderBy(row_id)).cast("bigint") - 1
    return page_df.select((position_in_page + offset).alias("row_position"), "*")


def sample_with_replacement(
    df: DataFrame, id_column: str, seed: int, draws: int | None = None
) -> DataFrame:
    """Sample exactly `draws` rows uniformly and independently, numbered in `draw_no`.

    `draws` defaults to the row count. The sample depends only on the seed and the ids, not on row
    order or partitioning. Rows are hashed into buckets and numbered within them, which gives
    contiguous positions without a global sort. Each draw number is hashed to one of those positions.
    """
    row_count = df.count()
    if draws is None or row_count == 0:
        draws = row_count
    num_buckets = min(row_count // _ROWS_PER_BUCKET + 1, _MAX_BUCKETS)
    bucketed_df = df.withColumn("bucket", pmod(xxhash64(id_column), lit(num_buckets)))

    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets_df = (
        bucketed_df.groupBy("bucket")
        .count()
        .select("bucket", bucket_offset.alias("bucket_start"))
    )
    position_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy(id_column)) - 1
    )
    indexed_df = bucketed_df.join(broadcast(offsets_df), "bucket").select(
        (col("bucket_start") + position_in_bucket).alias("position"), *df.columns
    )

    sampled_position = pmod(xxhash64(lit(seed), "draw_no"), lit(max(row_count, 1)))
    draws_df = (
        df.sparkSession.range(draws)
        .toDF("draw_no")
        .withColumn("position", sampled_position)
    )
    return draws_df.join(indexed_df, "position").drop("position")
