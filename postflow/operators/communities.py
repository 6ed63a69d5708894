"""Scalable community detection for co-occurrence graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from postflow.operators.components import connected_components
from postflow.operators.joins import salted_join
from postflow.session import materialize


def detect_communities(
    pairs: DataFrame, min_internal_ratio: float = 2 / 3
) -> DataFrame:
    """Return `(node, community)` for the graph produced by `count_co_occurrences`.

    Every node starts in its own community. In each iteration, a community whose internal share of
    edge weight is below `min_internal_ratio` merges with the neighbour whose co-occurrence count
    most exceeds the count expected by chance, if any. This at least halves the number of merging
    communities, so few iterations are needed. Each community is labelled with its smallest node.
    """
    both_directions = array(
        struct(col("first").alias("own"), col("second").alias("other")),
        struct(col("second").alias("own"), col("first").alias("other")),
    )
    graph = materialize(pairs.select(inline(both_directions), "together"))
    total_weight = graph.agg(F.sum("together")).first()[0] or 1
    assignments = graph.selectExpr("own AS node", "own AS community").distinct()
    while not (
        merges := materialize(
            _select_merge_targets(graph, total_weight, min_internal_ratio)
        )
    ).isEmpty():
        label_mapping = materialize(connected_components(merges))
        assignments = materialize(
            _remap_values(assignments, "community", label_mapping)
        )
        merged = _remap_values(
            _remap_values(graph, "own", label_mapping), "other", label_mapping
        )
        graph = materialize(
            merged.groupBy("own", "other").agg(F.sum("together").alias("together"))
        )
    return assignments


def _select_merge_targets(
    graph: DataFrame, total_weight: int, min_internal_ratio: float
) -> DataFrame:
    """Return `(own, other)`, pairing each community to be merged with its merge target."""
    is_internal = col("own") == col("other")
    weights = graph.groupBy("own").agg(
        F.sum("together").alias("weight"),
        F.sum(when(is_internal, col("together")).otherwise(0)).alias("inner_weight"),
    )
    weak_communities = weights.filter(
        col("inner_weight") < min_internal_ratio * col("weight")
    )
    shares = weights.select(
        col("own").alias("other"), (col("weight") / total_weight).alias("share")
    )
    candidates = salted_join(
        graph.filter(~is_internal), weak_communities, ["own"], "inner"
    )
    excess_weight = col("together") - col("weight") * col("share")
    return (
        salted_join(candidates, shares, ["other"], "inner")
        .filter(excess_weight > 0)
        .groupBy("own")
        .agg(F.max(struct(excess_weight, "other"))["other"].alias("other"))
    )


def _remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap `column` using a table of `(old, new)` values, leaving unmatched values unchanged."""
    joined = salted_join(df, mapping.toDF(column, "new_name"), [column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
