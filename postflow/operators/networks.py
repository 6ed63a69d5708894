"""Build weighted co-occurrence graphs and compute node centrality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from postflow.operators.joins import salted_join
from postflow.session import cached, materialize

ITEMS_PER_BLOCK = 64
MAX_BROADCAST_BYTES = 64 << 20
EDGES_PER_SALT = 100_000

_BYTES_PER_SCORE = 32
_EDGES_PER_TASK = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 5


def count_co_occurrences(
    df: DataFrame,
    items_column: str,
    block_size: int = ITEMS_PER_BLOCK,
    weight: Column | int = 1,
) -> DataFrame:
    """Count the rows in which each pair of items co-occurs in the array column `items_column`.

    Returns `(first, second, together)` with `first < second`. Arrays must not contain duplicates.
    They are split into blocks, and identical block pairs are aggregated before being exploded, so
    an item set shared by many rows is exploded once and a very large one is distributed across
    tasks. Each row contributes its integer `weight` to the count.
    """

    def slice_block(start_column: str) -> Column:
        return F.slice("sorted", col(start_column), block_size)

    def explode_block_starts(first_start: Column) -> Column:
        return explode(sequence(first_start, size("sorted"), lit(block_size)))

    other_block = when(col("later_start") > col("start"), slice_block("later_start"))
    return (
        df.select(explode(array(sort_array(items_column))), lit(weight))
        .toDF("sorted", "weight")
        .filter(size("sorted") > 1)
        .withColumn("start", explode_block_starts(lit(1)))
        .withColumn("later_start", explode_block_starts(col("start")))
        .groupBy(slice_block("start").alias("block"), other_block.alias("other_block"))
        .agg(F.sum("weight").alias("count"))
        .withColumn("first", explode("block"))
        .withColumn("second", explode(coalesce("other_block", "block")))
        .filter(col("first") < col("second"))
        .groupBy("first", "second")
        .agg(F.sum("count").alias("together"))
    )


def page_rank(
    pairs: DataFrame,
    iterations: int,
    damping: float = 0.85,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Run PageRank on the undirected graph produced by `count_co_occurrences`.

    Returns `(node, neighbours, score)`. Scores start uniform and always sum to 1. Edges are
    partitioned once, with the partition count based on the edge count and high-degree nodes salted.
    Each iteration transfers only the scores: they are broadcast if their measured size is within
    `max_broadcast_bytes`, and shuffled otherwise.
    """
    both_directions = array(
        struct(col("first").alias("source"), col("second").alias("node")),
        struct(col("second").alias("source"), col("first").alias("node")),
    )
    directed_edges = materialize(pairs).select(inline(both_directions), "together")
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("together").alias("weight")
        )
    )
    salt_count = ceil(col("neighbours") / edges_per_salt)
    node_count, edge_count, score_bytes = nodes.agg(
        count("*"),
        zeroifnull(F.sum("neighbours")),
        zeroifnull(F.sum((octet_length("node") + _BYTES_PER_SCORE) * salt_count)),
    ).first()
    uniform_score = 1 / max(node_count, 1)
    join_strategy = (
        "broadcast" if score_bytes <= max_broadcast_bytes else "shuffle_hash"
    )
    source_degrees = nodes.select(col("node").alias("source"), "neighbours")
    partitioned_edges = (
        salted_join(directed_edges, source_degrees, ["source"], "inner")
        .select(
            "source",
            pmod(xxhash64("node"), salt_count).alias("salt"),
            "node",
            "together",
        )
        .repartition(edge_count // _EDGES_PER_TASK + 1, "source", "salt")
    )

    scores = nodes.withColumn("score", lit(uniform_score))
    with cached(partitioned_edges, keep_partitioning=True) as edges:
        for iteration in range(1, iterations + 1):
            contributions = scores.select(
                col("node").alias("source"),
                explode(sequence(lit(0), salt_count - 1)).alias("salt"),
                (col("score") / col("weight")).alias("offer"),
            )
            edge_contributions = edges.join(
                contributions.hint(join_strategy), ["source", "salt"]
            )
            incoming_score = F.sum(col("offer") * col("together"))
            scores = edge_contributions.groupBy("node").agg(
                count("*").alias("neighbours"),
                F.sum("together").alias("weight"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.drop("weight")
