"""Category suggestions and predictions for posts whose category fails validation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    log,
    when,
)

from postflow.functions.digests import content_digest
from postflow.functions.text import find_normalized_matches, extract_terms
from postflow.operators.joins import salted_join
from postflow.plans.cleaning import has_allowed_category
from postflow.schemas import CATEGORIES, INCREMENTAL_TABLE, KEY
from postflow.session import cached, materialize
from postflow.sources.store import TableStore

logger = logging.getLogger(__name__)

# Bias term added to every post. Its weights are the categories' log priors.
_ALL_POSTS_TERM = ""

# Fixed-point scale: weights are stored as integers so that their sums are exact.
_UNITS_PER_NAT = 1_000_000

_SMOOTHING = 0.3
_HOLDOUT_MODULUS = 5


def category_outliers(records: DataFrame) -> DataFrame:
    """Count each invalid category value and suggest allowed ones that match after normalization."""
    category = col("category")
    return (
        records.filter(~has_allowed_category())
        .groupBy(category)
        .agg(count("*").alias("arrivals"), count_distinct(KEY).alias("post_keys"))
        .withColumn("suggested", find_normalized_matches(category, CATEGORIES))
        .withColumnRenamed("category", "category_outlier")
    )


def post_terms() -> Column:
    """Extract a post's terms. `save_location` is excluded because it only repeats the category."""
    return extract_terms([col("title"), col("description")], col("tag_list")).alias(
        "terms"
    )


@dataclass(frozen=True)
class CategoryModel:
    """Multinomial naive Bayes over `post_terms`, held in a DataFrame to avoid a vocabulary limit.

    `weights` has one row per `term` and one column per category seen in training.
    """

    weights: DataFrame

    @classmethod
    def train(cls, posts: DataFrame) -> CategoryModel | None:
        """Train on posts with an allowed category. Return `None` if there are none."""
        counts = materialize(
            posts.filter(has_allowed_category())
            .select("category", _explode_terms())
            .groupBy("term")
            .agg(
                *[count_if(col("category") == name).alias(name) for name in CATEGORIES]
            )
        )
        vocab_size, *sums = counts.agg(count("*"), *map(F.sum, CATEGORIES)).first()
        totals = {name: total for name, total in zip(CATEGORIES, sums) if total}

        def weight(name: str) -> Column:
            likelihood = (col(name) + _SMOOTHING) / (
                totals[name] + _SMOOTHING * vocab_size
            )
            factor = when(col("term") == _ALL_POSTS_TERM, col(name)).otherwise(
                likelihood
            )
            return F.round(log(factor) * _UNITS_PER_NAT).cast("bigint").alias(name)

        return cls(counts.select("term", *map(weight, totals))) if totals else None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load a model written by `save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model to `path`, which must not already exist."""
        self.weights.write.parquet(path)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add a `predicted_category` column. Posts with identical text are scored only once."""
        labels = self.weights.columns[1:]
        hashed = posts.withColumn(
            "texts", content_digest(["title", "description", "tag_list"])
        )
        terms = materialize(
            hashed.dropDuplicates(["texts"]).select("texts", _explode_terms())
        )
        scores = array(*map(F.sum, labels))
        best_label = lit(labels)[array_position(scores, array_max(scores)) - 1]
        predictions = (
            salted_join(terms, self.weights, ["term"], "inner")
            .groupBy("texts")
            .agg(best_label.alias("predicted_category"))
        )
        scored_posts = salted_join(hashed, predictions, ["texts"], "inner")
        return scored_posts.select(*posts.columns, "predicted_category")


def _explode_terms() -> Column:
    return explode(array_append(post_terms(), _ALL_POSTS_TERM)).alias("term")


def learn_categories(source: DataFrame, folder: str) -> DataFrame:
    """Train on 80% of the rows with an allowed category, then score the whole upstream table.

    Saves the model to `folder/model` and its accuracy on the 20% holdout to `folder/accuracy`.
    Returns `row_id`, `row_role` (`train`, `held_out` or `unlisted`) and `predicted_category`.
    """
    is_held_out = col("row_id") % _HOLDOUT_MODULUS == 0
    split = when(is_held_out, "held_out").otherwise("train")
    dataset = source.withColumn(
        "row_role", when(has_allowed_category(), split).otherwise("unlisted")
    )
    model = CategoryModel.train(dataset.filter("row_role = 'train'"))
    if model is None:
        return dataset.selectExpr(
            "row_id", "row_role", "CAST(NULL AS STRING) AS predicted_category"
        )
    model.save(f"{folder}/model")

    is_correct = col("predicted_category") == col("category")
    output_columns = ["row_id", "row_role", "predicted_category"]
    predictions = materialize(
        model.predict(dataset).select(*output_columns, "category")
    )
    metrics = predictions.filter("row_role = 'held_out'").agg(
        avg(is_correct.cast("int")).alias("accuracy"), count("*").alias("held_out_rows")
    )
    with cached(metrics) as accuracy:
        accuracy.write.json(f"{folder}/accuracy")
        logger.info(
            "Category model: accuracy %s on %d held-out rows", *accuracy.first()
        )
    return predictions.select(*output_columns)


def propose_categories(
    store: TableStore, folder: str, table: str = INCREMENTAL_TABLE
) -> DataFrame:
    """Predict a category for each uncategorised loaded post, using the model saved in `folder`."""
    uncategorised = store.read(table, "batch_id").filter(col("category").isNull())
    predictions = CategoryModel.load(store.spark, f"{folder}/model").predict(
        uncategorised
    )
    return predictions.select(KEY, "batch_id", "category_outlier", "predicted_category")
