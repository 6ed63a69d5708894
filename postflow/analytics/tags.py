"""Tag frequency and co-occurrence reports. Posts are deduplicated to their first arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    size,
)

from postflow.analytics.posts import first_arrivals
from postflow.functions.text import tag_array
from postflow.operators.joins import salted_join
from postflow.operators.networks import ITEMS_PER_BLOCK, count_co_occurrences, page_rank
from postflow.operators.rows import top_per_group
from postflow.plans.cleaning import has_allowed_category
from postflow.schemas import KEY
from postflow.session import cached, materialize


def _tag_sets(arrivals: DataFrame, *columns: str) -> DataFrame:
    posts = first_arrivals(arrivals, "tag_list", *columns)
    return posts.select(KEY, *columns, tag_array(col("tag_list")).alias("tags"))


def _count_posts_per_tag(tag_sets: DataFrame, *group_columns: str) -> DataFrame:
    """Count `posts` per group and `tag`. A null tag added to every post gives the group total."""
    tag = explode(array_append("tags", None)).alias("tag")
    grouped = tag_sets.select(*group_columns, tag).groupBy(*group_columns, "tag")
    return materialize(grouped.agg(count("*").alias("posts")))


def _prune_large_tag_sets(tag_sets: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Prune large tag sets to `frequent_tags`. For small sets the join costs more than it saves."""
    is_large = size("tags") > ITEMS_PER_BLOCK
    post_tags = tag_sets.filter(is_large).select(KEY, explode("tags").alias("tag"))
    matched_tags = salted_join(
        post_tags, frequent_tags.select("tag"), ["tag"], "left_semi"
    )
    pruned = matched_tags.groupBy(KEY).agg(collect_list("tag").alias("tags"))
    return tag_sets.filter(~is_large).unionByName(pruned)


def top_tags(arrivals: DataFrame, n: int = 20) -> DataFrame:
    """Return each allowed category's top `n` tags by post count, with their share of its posts."""
    tag_counts = _count_posts_per_tag(
        _tag_sets(arrivals, "category").filter(has_allowed_category()), "category"
    )
    category_totals = tag_counts.filter("tag IS NULL").select(
        "category", col("posts").alias("category_posts")
    )
    order = [desc("posts"), "tag"]
    top = top_per_group(
        tag_counts.filter("tag IS NOT NULL"), ["category"], order, n, "tag_rank"
    )
    share = col("posts") / col("category_posts")
    # Safe to broadcast: one row for each of the few allowed categories.
    return top.join(broadcast(category_totals), "category").select(
        "category", "tag_rank", "tag", "posts", share.alias("post_share")
    )


def tag_affinity(arrivals: DataFrame, min_posts: int = 3) -> DataFrame:
    """Find tag pairs that co-occur in at least `min_posts` posts. A `lift` of 1 means independence.

    Tags on fewer than `min_posts` posts cannot qualify, so they are pruned from large sets first.
    """
    with cached(_tag_sets(arrivals)) as tag_sets:
        tag_counts = _count_posts_per_tag(tag_sets)
        candidates = _prune_large_tag_sets(
            tag_sets, tag_counts.filter(col("posts") >= min_posts)
        )
        pairs = count_co_occurrences(candidates, "tags").filter(
            col("together") >= min_posts
        )
        pairs = materialize(pairs.toDF("tag_a", "tag_b", "posts_both"))
    total_posts = tag_counts.agg(F.max("posts")).scalar()
    with_a = materialize(
        salted_join(pairs, tag_counts.toDF("tag_a", "posts_a"), ["tag_a"], "inner")
    )
    with_both = salted_join(
        with_a, tag_counts.toDF("tag_b", "posts_b"), ["tag_b"], "inner"
    )
    observed = col("posts_both").cast("double") * total_posts
    lift = observed / (col("posts_a").cast("double") * col("posts_b"))
    return with_both.select(*pairs.columns, "posts_a", "posts_b", lift.alias("lift"))


def tag_centrality(arrivals: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the tag co-occurrence graph, weighting edges by shared post count."""
    ranks = page_rank(count_co_occurrences(_tag_sets(arrivals), "tags"), iterations)
    return ranks.withColumnRenamed("node", "tag")
