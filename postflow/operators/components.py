"""Connected components for graphs with long paths and high-degree nodes.

The algorithm alternates large-star and small-star steps, which preserve components and never
increase the edge count (Kiveris et al., "Connected components in MapReduce and beyond"). Each pair
of steps roughly halves every path, until each component is a star centred on its smallest node.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from postflow.operators.joins import salted_join
from postflow.operators.skew import HOT_KEY_ROWS
from postflow.session import materialize


def connected_components(edges: DataFrame, hub_edges: int = HOT_KEY_ROWS) -> DataFrame:
    """Return `(node, component)` for every node linked to another in a two-column edge list.

    Each component is labelled with its smallest node. Edges with a null endpoint are ignored. A
    node with at most `hub_edges` edges is never split across tasks.
    """
    graph = _distinct_links(edges)
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(graph):
        graph = _distinct_links(next(steps)(graph, hub_edges))
    roots = graph.select("low").distinct()
    return graph.union(roots.select("low", "low")).toDF("node", "component")


def _distinct_links(edges: DataFrame) -> DataFrame:
    left, right = edges.columns
    return materialize(
        edges.filter(col(left) != col(right))
        .select(greatest(left, right).alias("high"), least(left, right).alias("low"))
        .distinct()
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        graph.select(explode(array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), count("*").alias("neighbours"))
        .filter("lowest < node AND neighbours > 1")
        .isEmpty()
    )


def _large_star(graph: DataFrame, hub_edges: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = graph.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_join(graph, min_neighbours, ["low"], "left", hub_edges)
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(graph: DataFrame, hub_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = graph.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_join(graph, min_neighbours, ["high"], "inner", hub_edges)
    return joined.select(new_high.alias("high"), "lowest")
