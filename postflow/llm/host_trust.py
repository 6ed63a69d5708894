"""Propagate trust and distrust scores over the host link graph using only Spark SQL.

Trust is a personalised PageRank that restarts at trusted hosts and follows links (Gyongyi et al.,
"Combating web spam with TrustRank"). Distrust restarts at blocked hosts and follows reversed links,
since linking to spam is suspicious but being linked from it is not (Krishnan and Raj, "Web spam
detection with anti-trust rank"). Both are computed in one random walk over two copies of the graph.

The edges are partitioned once, and each iteration shuffles only scores. The edges of high-degree
hosts are salted across tasks, with the host's score replicated to each salt. Incoming contributions
are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from postflow.operators.joins import salted_join
from postflow.session import cached, materialize

EDGES_PER_SALT = 10_000

_NODE_KEY = ["is_trust", "host"]
_STEPS_PER_CHECKPOINT = 5

# Sum scores as decimals so that a host's classification never depends on summation order.
_SCORE_TYPE = "decimal(28, 15)"


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute `(host, trust, distrust)` from `links (source, target)` and `seeds (host, is_trust)`.

    Each seed starts with a score of 1, so scores do not shrink as the graph grows. In each step, a
    host splits `damping` times its score evenly among its neighbours, and each seed receives a
    restart score of `1 - damping`. Links and seeds are deduplicated. Null hosts and self-links are
    ignored.
    """
    distinct_links = (
        links.filter("source != target").select("source", "target").distinct()
    )
    edges = materialize(
        distinct_links.select(
            inline(
                array(_edge(True, "source", "target"), _edge(False, "target", "source"))
            )
        )
    )
    node_flags = edges.select(*_NODE_KEY, lit(False).alias("is_seed")).union(
        seeds.dropna(subset=_NODE_KEY).select(*_NODE_KEY, lit(True))
    )
    nodes = materialize(
        node_flags.groupBy(*_NODE_KEY).agg(
            count_if(~col("is_seed")).alias("degree"),
            F.max("is_seed").cast("double").alias("score"),
        )
    )
    n_salts = ceil(col("degree") / edges_per_salt)
    salted_edges = salted_join(edges, nodes, _NODE_KEY, "inner", edges_per_salt).select(
        *_NODE_KEY, pmod(xxhash64("neighbour"), n_salts).alias("salt"), "neighbour"
    )
    restart_scores = nodes.withColumn("score", col("score") * (1 - damping))

    scores = nodes
    with cached(
        salted_edges.repartition(*_NODE_KEY, "salt"), keep_partitioning=True
    ) as partitioned_edges:
        for step_no in range(1, steps + 1):
            outgoing = scores.filter("degree > 0 AND score > 0").select(
                *_NODE_KEY,
                explode(sequence(lit(0), n_salts - 1)).alias("salt"),
                (damping * col("score") / col("degree")).alias("score"),
            )
            incoming = partitioned_edges.join(
                outgoing.hint("shuffle_hash"), [*_NODE_KEY, "salt"]
            ).select(
                "is_trust",
                col("neighbour").alias("host"),
                lit(0).alias("degree"),
                "score",
            )
            total_score = F.sum(col("score").cast(_SCORE_TYPE)).cast("double")
            scores = (
                restart_scores.unionByName(incoming)
                .groupBy(*_NODE_KEY)
                .agg(F.max("degree").alias("degree"), total_score.alias("score"))
            )
            if step_no % _STEPS_PER_CHECKPOINT == 0 or step_no == steps:
                scores = materialize(scores)
    return scores.groupBy("host").agg(
        F.sum(when(col("is_trust"), col("score")).otherwise(0.0)).alias("trust"),
        F.sum(when(~col("is_trust"), col("score")).otherwise(0.0)).alias("distrust"),
    )


def _edge(is_trust: bool, host_col: str, neighbour_col: str) -> Column:
    return struct(
        lit(is_trust).alias("is_trust"),
        col(host_col).alias("host"),
        col(neighbour_col).alias("neighbour"),
    )
