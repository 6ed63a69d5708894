"""Mix sources to target weights by sampling whole documents to exact word budgets.

A source whose target exceeds its size is first repeated in full. To fill the remaining budget, its
documents are counted by exact length, a knapsack solver sets a quota for each length (see
`subset_sum`), and a seeded hash selects the documents. Only counts are gathered: one row per source
and one per source and distinct length. A source of `n` words has under `sqrt(2 n)` such lengths.

The sample is defined by a cutoff for each source and length: the highest hash that is selected.
When the cutoff table is small enough it is broadcast, which avoids shuffling the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from postflow.llm.subset_sum import fit_budget
from postflow.llm.words import text_or_empty, word_count
from postflow.operators.joins import salted_join
from postflow.session import materialize, materialize_as_parquet

_LENGTH_KEY = ["source", "size"]
_ROWS_PER_SALT = 50

# Hash prefix lengths used to refine a cutoff step by step. For each source and length, a step ranks
# 64 bucket counts, except the last, which ranks about 1/2^18 of the documents.
_PREFIX_BITS = (6, 12, 18, 64)

# Estimated broadcast size of one cutoff row, excluding the source name.
_CUTOFF_BYTES = 128


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `scale` times the corpus word count, split across sources by weight.

    `weights` is either a mapping from source to weight, where missing sources get 0, or a sequence
    assigned cyclically to the sources in code point order, nulls last. Each source is capped at
    `max_repeats` times its size, and any shortfall is redistributed to the others by weight.

    A cutoff table larger than `broadcast_bytes` uses a salted shuffle join, with the same result.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: int = 1
    seed: int = 0
    broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.scale < 0 or self.max_repeats < 1:
            raise ValueError(
                "Weights and scale must be 0 or more, and max_repeats 1 or more"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `(doc_id, size, source_size, target, copies)` for each row; `target` is per source.

    Sizes are word counts. Null is treated as its own source, and null text has size 0. Rows of size
    0 are included only in full repeats of their source. Duplicate rows and null ids are treated as
    ordinary documents. The result depends on the seed, but not on the input partitioning.
    """
    rows_df = materialize_as_parquet(_with_size_and_draw(docs, config, col("doc_id")))
    return _plan_copies(rows_df, rows_df, config).withColumnRenamed("row", "doc_id")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, repeated `copies` times according to `plan_mix`.

    `docs` is read more than once, so it must be deterministic.
    """
    rows_df = _with_size_and_draw(docs, config, struct("*"))
    plan_df = _plan_copies(rows_df, materialize_as_parquet(rows_df.drop("row")), config)
    return plan_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def _with_size_and_draw(
    docs: DataFrame, config: MixConfig, payload: Column
) -> DataFrame:
    return docs.select(
        payload.alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").alias("name")).alias("source"),
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )


def _plan_copies(
    rows_df: DataFrame, hashes_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Add copy counts to `rows_df`. `hashes_df` has the same rows without text, for cheap scans."""
    length_counts_df = materialize(hashes_df.groupBy(*_LENGTH_KEY).count())
    quotas_df = materialize(
        _compute_quotas(length_counts_df, _compute_targets(length_counts_df, config))
    )
    return _with_copies(
        rows_df, _find_cutoffs(hashes_df, quotas_df), config.broadcast_bytes
    )


def _find_cutoffs(hashes_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Add `last_draw`, the highest selected hash, to `quotas_df`. It is null for a quota of 0.

    The output `quota` is the number of rows to select among those tied at the cutoff, or null if
    no tie-break is needed.
    """
    keys, boundary_df = _LENGTH_KEY, quotas_df
    for bits in _PREFIX_BITS:
        prefix_col = f"prefix_{bits}"
        hashes_df = hashes_df.withColumn(prefix_col, shiftright("draw", 64 - bits))
        boundary_df = _find_quota_boundary(
            hashes_df.groupBy(*keys, prefix_col).count(), boundary_df, keys, prefix_col
        )
        keys = [*keys, prefix_col]
    cutoffs_df = boundary_df.select(
        *_LENGTH_KEY,
        col(keys[-1]).alias("last_draw"),
        nullif("quota", "count").alias("quota"),
    )
    return materialize(
        quotas_df.drop("quota", "last_draw").join(cutoffs_df, _LENGTH_KEY, "left")
    )


def _find_quota_boundary(
    counts_df: DataFrame, quotas_df: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Return the row where each key's running count reaches its quota, with the `quota` left."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - col("count")
    return (
        counts_df.join(quotas_df.select(*keys, "quota"), keys)
        .withColumn("quota", col("quota") - preceding_count)
        .filter(col("quota").between(1, col("count")))
    )


def _with_copies(
    rows_df: DataFrame, cutoffs_df: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return `(row, size, source_size, target, copies)`, rehashing rows to break cutoff ties."""
    name_bytes = zeroifnull(octet_length(col("source.name").cast("string")))
    total_bytes, num_tied_cutoffs = cutoffs_df.agg(
        F.sum(name_bytes + _CUTOFF_BYTES), count("quota")
    ).first()
    if (total_bytes or 0) <= broadcast_bytes:
        joined_df = rows_df.join(broadcast(cutoffs_df), _LENGTH_KEY)
    else:
        joined_df = salted_join(
            rows_df, cutoffs_df, _LENGTH_KEY, "inner", _ROWS_PER_SALT
        )

    sample_hash = col("draw")
    cutoff_hash = col("last_draw")
    copies = col("whole_repeats") + when(sample_hash <= cutoff_hash, 1).otherwise(0)
    output_cols = ["row", "size", "source_size", "target", copies.alias("copies")]
    if not num_tied_cutoffs:
        return joined_df.select(*output_cols)

    is_tied = col("quota").isNotNull() & (sample_hash == cutoff_hash)
    # Distinct 64-bit integers have distinct hashes, so the second pass has no ties.
    tiebreak_hash = xxhash64(monotonically_increasing_id()).alias("draw")
    tied_df = materialize(
        joined_df.filter(is_tied).select("row", *_LENGTH_KEY, tiebreak_hash)
    )
    tiebreak_cutoffs_df = _find_cutoffs(tied_df, cutoffs_df.dropna(subset=["quota"]))
    resolved_df = _with_copies(tied_df, tiebreak_cutoffs_df, broadcast_bytes)
    return joined_df.filter(~is_tied).select(*output_cols).union(resolved_df)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source_name = col("source.name")
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(source_name.eqNullSafe(key), float(value))
            for key, value in weights.items()
        ]
        return coalesce(*weight_exprs, lit(0.0))
    source_index = row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_targets(length_counts_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return `(source, source_size, target, whole_repeats)`, allocating words by water-filling.

    Sources reach their cap in order of cap per unit weight. Each gives a candidate level (`offer`):
    the words per unit weight if only the preceding sources were capped. The highest candidate is
    the actual level.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * config.max_repeats
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum(size).over(full_window) * config.scale - zeroifnull(
        F.sum(cap).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(full_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    return (
        length_counts_df.groupBy("source")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .withColumn("weight", _source_weight(config.weights))
        .withColumn(
            "offer", when(weight > 0, try_divide(remaining_words, remaining_weight))
        )
        .withColumn(
            "target", least(cap, weight * zeroifnull(F.max("offer").over(full_window)))
        )
        .withColumn("whole_repeats", zeroifnull(floor(try_divide("target", size))))
        .drop("weight", "offer")
    )


def _compute_quotas(length_counts_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return, per source and size, the source's targets and a `quota` beyond its full repeats."""

    def allocate_quotas(source_table: pa.Table) -> pa.Table:
        source_table = source_table.sort_by("size")
        first_nonzero = int(source_table["size"][0].as_py() == 0)
        sizes, counts = (
            source_table[name].to_pylist()[first_nonzero:] for name in ("size", "count")
        )
        quotas = [0] * first_nonzero + fit_budget(
            sizes, counts, source_table["budget"][0].as_py()
        )
        return source_table.append_column("quota", pa.array(quotas, pa.int64()))

    budget = F.round("target").cast("bigint") - col("whole_repeats") * col(
        "source_size"
    )
    budgets_df = length_counts_df.join(
        targets_df.withColumn("budget", budget), "source"
    )
    output_schema = budgets_df.withColumn("quota", lit(0).cast("bigint")).schema
    return (
        budgets_df.groupBy("source")
        .applyInArrow(allocate_quotas, output_schema)
        .drop("count", "budget")
    )
