"""Cluster posts with an unlisted category into themes, as candidates for the category list.

Posts are clustered by their words and tags only. The submitted category text is used only
afterwards, to label each theme and measure its coherence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    lower,
    size,
    sort_array,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
)

from postflow.analytics.categories import post_terms
from postflow.analytics.posts import first_arrivals
from postflow.functions.text import find_normalized_matches
from postflow.operators.communities import detect_communities
from postflow.operators.joins import salted_join
from postflow.operators.networks import count_co_occurrences
from postflow.operators.ordered import with_preceding_aggregates
from postflow.operators.rows import top_per_group
from postflow.plans.cleaning import has_allowed_category
from postflow.schemas import CATEGORIES, KEY
from postflow.session import cached, materialize

NO_THEME = 0

# Minimum lift and z-score for a term to be distinctive. Both compare its count in unlisted posts
# with the count expected from listed posts.
_MIN_LIFT = 2
_MIN_Z_SCORE = 4

# Co-occurrence weight per term, split across the post's other terms so that a long post does not
# link all themes together.
_TERM_WEIGHT = 100_000

# Minimum sum of term log-lifts required to assign a post to a theme.
_MIN_EVIDENCE = 2.0


def assign_themes(arrivals: DataFrame) -> DataFrame:
    """Return `unique_id`, `category`, `theme_no` and distinctive `terms` for each unlisted post.

    Terms that are rare in listed posts are clustered by co-occurrence, and each post is assigned
    to its highest-scoring cluster. A post that only misspells a listed category has no such terms
    and gets `NO_THEME`. The number of themes is inferred from the data.
    """
    tokenized = first_arrivals(
        arrivals, "category", "title", "description", "tag_list"
    ).select(
        KEY,
        "category",
        has_allowed_category().eqNullSafe(True).alias("is_listed"),
        post_terms(),
    )
    with cached(tokenized) as posts:
        unlisted = materialize(posts.filter(~col("is_listed")))
        # Deduplicate the training data so that a frequently reposted text does not become a theme.
        examples = materialize(unlisted.select("is_listed", "terms").distinct())
        background = posts.filter("is_listed").select(*examples.columns)
        vocabulary = materialize(_find_distinctive_terms(background.union(examples)))
    model = _cluster_terms(vocabulary, examples)
    candidate = when(
        col("evidence") >= _MIN_EVIDENCE, struct("evidence", "theme_no", "terms")
    )
    exploded_terms = unlisted.select(
        KEY, "category", explode_outer("terms").alias("term")
    )
    return (
        salted_join(exploded_terms, model, ["term"], "left")
        .groupBy(KEY, "category", "theme_no")
        .agg(
            F.sum("weight").alias("evidence"),
            sort_array(collect_list("term")).alias("terms"),
        )
        .groupBy(KEY, "category")
        .agg(
            coalesce(F.max(candidate)["theme_no"], lit(NO_THEME)).alias("theme_no"),
            coalesce(F.max(candidate)["terms"], array()).alias("terms"),
        )
    )


def describe_themes(
    assignments: DataFrame, term_count: int = 8, min_posts: int = 5
) -> DataFrame:
    """Summarize each theme: size, top terms, most common category text and its share of posts.

    `proposed_category` is that text if the theme has at least `min_posts` posts, a majority of
    them use it, and it does not match an already listed category after normalization.
    """
    assignments = materialize(assignments)

    def get_most_common(values: DataFrame, limit: int) -> DataFrame:
        value_counts = values.filter("value != ''").groupBy("theme_no", "value").count()
        return top_per_group(
            value_counts, ["theme_no"], [desc("count"), "value"], limit, "rank"
        )

    sizes = assignments.groupBy("theme_no").agg(count("*").alias("posts"))
    labels = get_most_common(
        assignments.select("theme_no", lower(trim("category")).alias("value")), 1
    )
    top_terms = (
        get_most_common(
            assignments.select("theme_no", explode("terms").alias("value")), term_count
        )
        .groupBy("theme_no")
        .agg(
            sort_array(collect_list(struct("rank", "value")))["value"].alias(
                "top_terms"
            )
        )
    )
    label = col("value")
    share = col("count") / col("posts")
    is_new = size(find_normalized_matches(label, CATEGORIES)) == 0
    is_eligible = (
        (col("theme_no") != NO_THEME) & (col("posts") >= min_posts) & (share > 0.5)
    )
    return (
        sizes.join(labels, "theme_no", "left")
        .join(top_terms, "theme_no", "left")
        .select(
            "theme_no",
            "posts",
            coalesce("top_terms", array()).alias("top_terms"),
            label.alias("common_category"),
            share.alias("common_share"),
            when(is_eligible & is_new, label).alias("proposed_category"),
        )
    )


def _find_distinctive_terms(posts: DataFrame) -> DataFrame:
    """Return `(term, weight)` for each term that is overrepresented in unlisted posts."""
    is_listed = col("is_listed")
    observed = col("unlisted")
    counts = [
        count_if(is_listed).alias("listed"),
        count_if(~is_listed).alias("unlisted"),
    ]
    listed_count, unlisted_count = posts.agg(*counts).first()
    expected = (col("listed") + 1) * (max(unlisted_count, 1) / max(listed_count, 1))
    return (
        posts.select(is_listed, explode("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
        .filter(observed >= expected * _MIN_LIFT)
        .filter(observed >= expected + sqrt(expected) * _MIN_Z_SCORE + 1)
        .select("term", log(observed / expected).alias("weight"))
    )


def _cluster_terms(vocabulary: DataFrame, posts: DataFrame) -> DataFrame:
    """Add a 1-based `theme_no` identifying each term's community in the co-occurrence graph."""
    exploded_terms = posts.withColumn("post", xxhash64("terms")).select(
        "post", explode("terms")
    )
    term_sets = (
        salted_join(
            exploded_terms.toDF("post", "term"), vocabulary, ["term"], "left_semi"
        )
        .groupBy("post")
        .agg(collect_set("term").alias("terms"))
    )
    weight = ceil(_TERM_WEIGHT / greatest(size("terms") - 1, lit(1)))
    communities = detect_communities(
        count_co_occurrences(term_sets, "terms", weight=weight)
    ).toDF("term", "theme")
    term_themes = materialize(
        vocabulary.join(communities, "term", "left").withColumn(
            "theme", coalesce("theme", "term")
        )
    )
    themes = term_themes.select("theme", lit(1).alias("first")).distinct()
    theme_numbers = with_preceding_aggregates(
        themes, "first", ["theme"], sums={"earlier": lit(1)}
    ).selectExpr("theme", "int(first + earlier) AS theme_no")
    return salted_join(term_themes, theme_numbers, ["theme"], "inner").drop("theme")
