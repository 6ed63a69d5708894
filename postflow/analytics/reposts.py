"""Detect duplicate posts that have different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, lower, trim

from postflow.analytics.posts import drop_null_keys
from postflow.operators.components import connected_components
from postflow.operators.joins import salted_join
from postflow.schemas import KEY
from postflow.session import materialize


def find_key_variants(records: DataFrame) -> DataFrame:
    """Find keys that differ only in case or padding and are therefore loaded as duplicates."""
    return (
        drop_null_keys(records)
        .groupBy(lower(trim(KEY)).alias("plain_key"))
        .agg(count_distinct(KEY).alias("spellings"), count("*").alias("arrivals"))
        .filter("spellings > 1")
    )


def image_clusters(arrivals: DataFrame) -> DataFrame:
    """Cluster keys that share an image, either directly or transitively through edits.

    An image's keys are linked to its smallest key rather than pairwise, so there is at most one
    edge per (key, image) pair. Most images have a single key and are excluded from the graph.
    """
    image = col("image_src")
    key_images = materialize(
        drop_null_keys(arrivals)
        .filter(image.startswith("https://"))
        .select(KEY, image)
        .distinct()
    )
    shared_images = (
        key_images.groupBy(image)
        .agg(F.min(KEY).alias("smallest_key"), count("*").alias("keys"))
        .filter("keys > 1")
    )
    edges = salted_join(key_images, shared_images, ["image_src"], "inner").select(
        KEY, "smallest_key"
    )
    members = materialize(connected_components(edges).toDF(KEY, "cluster_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    clustered = salted_join(members, cluster_sizes, ["cluster_id"], "inner")
    all_keys = drop_null_keys(arrivals).select(KEY).distinct()
    return all_keys.join(clustered, KEY, "left").select(
        KEY,
        coalesce("cluster_id", KEY).alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
