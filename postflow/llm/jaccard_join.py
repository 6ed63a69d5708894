"""Exact Jaccard self-join on word shingles, and near-duplicate clustering based on it.

1. Documents whose rarest shingles appear in no other document are pruned (see `shingles`).
2. Identical shingle sets are deduplicated, with the smallest id as their representative.
3. Documents that share a prefix shingle form a candidate group keyed by one of them, the anchor.
   Every similar pair shares at least one group. Near duplicates get the same anchor for most
   shingles, so each text is replicated to only a few groups.
4. Each group is split into blocks of bounded size, and each block is indexed and searched with
   DivideSkip. Documents already known to be connected are not compared.
5. In groups with several blocks, the residual documents outside the largest component are queried
   against all of the group's blocks. No link is missed, and the cost stays linear for very large
   groups of near duplicates.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from postflow.llm.divide_skip import InvertedIndex
from postflow.llm.shingles import (
    FAN_OUT,
    SHARD_BYTES,
    compute_rare_prefixes,
    build_shingle_sets,
)
from postflow.operators.components import connected_components
from postflow.operators.joins import salted_join
from postflow.session import materialize, get_shuffle_partitions, materialize_as_parquet

_ROWS_PER_SALT = 50
_REPEATS_PER_CHUNK = 10_000

# Fixed overhead added to each document's shingle count to bound the number of documents per block.
_DOCUMENT_WEIGHT = 200

# Within a block, two documents are compared only if both `component` and `side` differ.
_MEMBER_COLUMNS = ("doc_id", "component", "side")

_PAIR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `width`-word shingle sets meet a Jaccard `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. The threshold is exact to six decimal
    places. The other fields limit the data a task holds and sends at once and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = 200_000
    shard_bytes: int = SHARD_BYTES
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )
        if min(self.block_shingles, self.shard_bytes) < 1 or self.fan_out < 2:
            raise ValueError(
                "Blocks and shards need a positive size, and a fan-out of 2 or more"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def overlap_share(self) -> Fraction:
        """The minimum overlap needed to link two sets, as a fraction of the sum of their sizes."""
        return self.ratio / (1 + self.ratio)


def cluster_similar_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `(doc_id, n_shingles, component_id)` for each row.

    `component_id` is the smallest id in the row's connected component. A text shorter than the
    shingle width is a single shingle. Null texts and texts without words match nothing. Rows with a
    null id also match nothing and get a null component. Rows with the same id share a component.
    Texts are compared in full regardless of length, and other columns are ignored.
    """
    prefixed_docs, duplicates, members, texts = _prepare_candidates(docs, config)
    links = _find_component_links(_assign_member_blocks(members), texts, config)
    components = connected_components(links.unionByName(duplicates), _ROWS_PER_SALT)
    residual_blocks = _pair_residual_blocks(members, components, config)
    if residual_blocks is not None:
        residual_links = _find_component_links(residual_blocks, texts, config)
        components = connected_components(
            components.union(residual_links), _ROWS_PER_SALT
        )
    labelled = _with_components(
        prefixed_docs.select("doc_id", "n_shingles", "repeats"), components
    )
    return _explode_repeats(labelled).withColumnRenamed("component", "component_id")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, other_id, jaccard)` for similar pairs, where `other_id` is the smaller id.

    A document with a duplicate shingle set is paired only with that set's representative (its
    smallest id). Pairs across different sets are reported between representatives. The output can
    grow quadratically with the size of a near-duplicate group, which `cluster_similar_documents`
    avoids. Nulls, duplicate ids and short texts are handled as in that function.
    """

    def find_block_pairs(block: pa.Table) -> pa.Table:
        index = InvertedIndex(build_shingle_sets(block["text"], config.width))
        ids, pairs = block["doc_id"].to_numpy(), []
        for query in np.flatnonzero(block["is_query"]):
            doc_mask = (ids < ids[query]) & ~block["is_query"].to_numpy()
            min_overlaps = _min_overlaps(index, query, config.overlap_share)
            for other, overlap in index.search(query, doc_mask, min_overlaps).items():
                union_size = index.sizes[query] + index.sizes[other] - overlap
                pairs.append((ids[query], ids[other], overlap / union_size))
        return pa.Table.from_struct_array(pa.array(pairs, _PAIR_TYPE))

    _, duplicates, members, texts = _prepare_candidates(docs, config)
    assigned_block = _assign_block("blocks")
    all_blocks = _explode_blocks("blocks")
    return (
        members.select("doc_id", "anchor", assigned_block, all_blocks, lit(True))
        .union(
            members.select("doc_id", "anchor", all_blocks, assigned_block, lit(False))
        )
        .toDF("doc_id", "anchor", "query_block", "block", "is_query")
        .join(texts, "doc_id")
        .groupBy("anchor", "query_block", "block")
        .applyInArrow(
            find_block_pairs, "doc_id bigint, other_id bigint, jaccard double"
        )
        .union(duplicates.filter("doc_id != component").select("*", lit(1.0)))
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster, preserving all columns.

    Ties on `doc_id` are broken by keeping the smallest text. Rows with a null id or without words
    are not clustered with other documents and are all kept.
    """
    representative_ids = (
        cluster_similar_documents(docs, config)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    # Rank before joining so Spark can prune rows with duplicate ids before the shuffle. Avoid a
    # semi-join, which the optimizer would push below the window.
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
        .withColumn("rank", rank)
        .filter("rank = 1")
        .join(representative_ids.distinct(), "doc_id")
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _prepare_candidates(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return all rows, the duplicate-to-representative mapping, candidate groups and texts."""
    limits = config.shard_bytes, config.fan_out
    prefixed_docs = materialize_as_parquet(
        compute_rare_prefixes(docs, config.width, config.ratio, *limits)
    )
    candidates = prefixed_docs.dropna(subset=["doc_id", "fingerprint"])
    distinct_sets = materialize(
        candidates.groupBy("fingerprint")
        .agg(F.min(struct("doc_id", "n_shingles", "n_unique", "prefix")).alias("first"))
        .select("fingerprint", "first.*")
    )
    representatives = distinct_sets.select(
        "fingerprint", col("doc_id").alias("component")
    )
    duplicates = _salted_inner_join(
        candidates.select("doc_id", "fingerprint"), representatives, "fingerprint"
    )
    members = _build_candidate_groups(distinct_sets, config)
    return (
        prefixed_docs,
        duplicates.drop("fingerprint"),
        members,
        candidates.select("doc_id", "text"),
    )


def _salted_inner_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    return salted_join(df, lookup, [join_key], "inner", _ROWS_PER_SALT)


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _explode_repeats(df: DataFrame) -> DataFrame:
    """Replicate each row `repeats` times, exploding in chunks to bound the array size."""
    chunks = explode(sequence("repeats", lit(1), lit(-_REPEATS_PER_CHUNK)))
    chunk_rows = explode(sequence(lit(1), least("repeats", lit(_REPEATS_PER_CHUNK))))
    return (
        df.withColumn("repeats", chunks)
        .withColumn("repeats", chunk_rows)
        .drop("repeats")
    )


def _block_count(config: SimilarityConfig) -> Column:
    total_weight = F.sum(col("n_shingles") + _DOCUMENT_WEIGHT)
    return least(ceil(total_weight / config.block_shingles), count("*"))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _explode_blocks(block_count_col: str) -> Column:
    return explode(sequence(lit(0), col(block_count_col) - 1))


def _build_candidate_groups(
    distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(anchor, doc_id, n_shingles, blocks)` for groups of two or more documents."""
    size = col("n_shingles")
    overlap_share = config.overlap_share
    postings = distinct_sets.select(
        "doc_id", size, "n_unique", posexplode("prefix").alias("position", "shingle")
    )
    least_unique_doc = F.min(struct(col("n_unique") / size, "doc_id"))["doc_id"]
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(
            least_unique_doc.alias("anchor"),
            F.min(size).alias("smallest"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    # Positional filter: if this is a pair's first shared shingle, no earlier shingle can overlap.
    max_overlap = size - col("n_unique") - col("position")
    members = materialize(
        _salted_inner_join(postings, shingle_stats, "shingle")
        .filter(
            max_overlap * overlap_share.denominator
            >= (size + col("smallest")) * overlap_share.numerator
        )
        .select("anchor", "doc_id", size)
        .distinct()
    )
    groups = (
        members.groupBy("anchor")
        .agg(_block_count(config).alias("blocks"), count("*").alias("n"))
        .filter("n > 1")
    )
    return materialize(_salted_inner_join(members, groups.drop("n"), "anchor"))


def _assign_member_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block and the anchor to all, so components merge across blocks."""
    blocks = when(
        col("doc_id") == col("anchor"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(array(_assign_block("blocks")))
    singleton_cols = [col("doc_id").alias(name) for name in _MEMBER_COLUMNS]
    return members.select(*singleton_cols, "anchor", explode(blocks).alias("block"))


def _pair_residual_blocks(
    members: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame | None:
    """Pair blocks of members outside a group's largest component with all blocks of that group."""
    multiblock_members = materialize(
        _with_components(members.filter("blocks > 1"), components)
    )
    largest_components = (
        multiblock_members.groupBy("anchor", "component")
        .count()
        .groupBy("anchor")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    residuals = materialize(
        _salted_inner_join(multiblock_members, largest_components, "anchor").filter(
            "component != largest"
        )
    )
    if residuals.isEmpty():
        return None
    block_counts = residuals.groupBy("anchor").agg(
        _block_count(config).alias("stray_blocks")
    )

    def assign_block_pairs(
        df: DataFrame, side: int, block: Column, residual_block: Column
    ) -> DataFrame:
        block_cols = (
            block.alias("block"),
            residual_block.alias("stray_block"),
            lit(side).alias("side"),
        )
        return _salted_inner_join(df, block_counts, "anchor").select("*", *block_cols)

    indexed = assign_block_pairs(
        multiblock_members, 0, _assign_block("blocks"), _explode_blocks("stray_blocks")
    )
    queries = assign_block_pairs(
        residuals, 1, _explode_blocks("blocks"), _assign_block("stray_blocks")
    )
    cross_block_queries = queries.filter(col("block") != _assign_block("blocks")).drop(
        "largest"
    )
    return indexed.unionByName(cross_block_queries).select(
        *_MEMBER_COLUMNS, "anchor", "block", "stray_block"
    )


def _find_component_links(
    block_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(doc_id, component)` links between components with similar documents in a block."""

    def find_block_links(block: pa.Table) -> pa.Table:
        original = block["component"].to_numpy()
        index = InvertedIndex(build_shingle_sets(block["text"], config.width))
        merged = _merge_components(
            index, original, block["side"].to_numpy(), config.overlap_share
        )
        return pa.table({"doc_id": original, "component": merged}).filter(
            original != merged
        )

    block_keys = [name for name in block_members.columns if name not in _MEMBER_COLUMNS]
    # Near duplicates compress so well that AQE would coalesce too many of them into one partition.
    n_partitions = get_shuffle_partitions(block_members.sparkSession)
    blocks = (
        _salted_inner_join(block_members, texts, "doc_id")
        .repartition(n_partitions, *block_keys)
        .groupBy(*block_keys)
    )
    return blocks.applyInArrow(find_block_links, "doc_id bigint, component bigint")


def _merge_components(
    index: InvertedIndex,
    components: np.ndarray,
    sides: np.ndarray,
    overlap_share: Fraction,
) -> np.ndarray:
    """Merge components of similar documents, skipping repeat, same-component and same-side pairs."""
    components, unvisited = components.copy(), np.ones(len(components), bool)
    for query in _query_order(index, components):
        unvisited[query] = False
        doc_mask = (
            unvisited & (components != components[query]) & (sides != sides[query])
        )
        if doc_mask.any():
            min_overlaps = _min_overlaps(index, query, overlap_share)
            linked = components[[query, *index.search(query, doc_mask, min_overlaps)]]
            components[np.isin(components, linked)] = linked.min()
    return components


def _min_overlaps(
    index: InvertedIndex, query: int, overlap_share: Fraction
) -> np.ndarray:
    return -(
        -(index.sizes + index.sizes[query])
        * overlap_share.numerator
        // overlap_share.denominator
    )


def _query_order(index: InvertedIndex, components: np.ndarray) -> Sequence[int]:
    """Order queries with the document likely to have the most matches first, then the cheapest."""
    shared_fraction = index.shared / np.maximum(index.sizes, 1)
    _, component_indices, component_sizes = np.unique(
        components, return_inverse=True, return_counts=True
    )
    return np.roll(
        np.lexsort((shared_fraction, component_sizes[component_indices])), 1
    ).tolist()
