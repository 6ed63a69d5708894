"""Tests for the category classifier and theme discovery."""

import random
from collections import Counter

import pytest

from postflow.analytics.categories import (
    CategoryModel,
    learn_categories,
    propose_categories,
)
from postflow.analytics.themes import NO_THEME, assign_themes, describe_themes
from postflow.sources.dataset import TABLES, read_table
from tests.helpers import to_multiset, collect_dicts, make_df
from tests.made_up import START


def test_saved_model_reproduces_predictions_and_reports_accuracy(
    spark, tmp_path, large_data
):
    source_df = read_table(spark, large_data, "source_posts")
    predictions_df = learn_categories(source_df, str(tmp_path))
    unlabeled_df = source_df.select("row_id", "title", "description", "tag_list")
    rescored_df = CategoryModel.load(spark, str(tmp_path / "model")).predict(
        unlabeled_df
    )
    columns = ["row_id", "predicted_category"]
    assert to_multiset(rescored_df[columns].collect()) == to_multiset(
        predictions_df[columns].collect()
    )

    holdout_df = predictions_df.filter("row_role = 'held_out'").join(
        source_df, "row_id"
    )
    accuracy = holdout_df.selectExpr("avg(int(predicted_category = category))").first()[
        0
    ]
    assert accuracy > 0.85
    assert spark.read.json(
        str(tmp_path / "accuracy")
    ).first().accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize(("row_id", "expected"), [(1, "travel"), (5, None)])
def test_training_with_minimal_data(spark, tmp_path, row_id, expected):
    rows = [
        {"row_id": row_id, "category": "travel"},
        {"row_id": 2, "title": "unheard of"},
    ]
    predictions_df = learn_categories(
        make_df(spark, rows, TABLES["source_posts"]), str(tmp_path)
    )
    assert [row.predicted_category for row in predictions_df.collect()] == [
        expected
    ] * 2


def test_saved_model_proposes_categories_for_loaded_posts(spark, store, tmp_path):
    training_rows = [
        {"row_id": 1, "title": "oil on canvas", "category": "art"},
        {"row_id": 2, "title": "night train", "category": "travel"},
    ]
    loaded_rows = [
        {"unique_id": "a", "title": "Canvas", "category_outlier": "painting"},
        {"unique_id": "b", "description": "by train"},
        {"unique_id": "c", "title": "train", "category": ["art"]},
    ]
    learn_categories(
        make_df(spark, training_rows, TABLES["source_posts"]), str(tmp_path)
    )
    store.append(make_df(spark, loaded_rows, TABLES["loaded_posts"]), "loaded_posts")
    predictions_df = propose_categories(store, str(tmp_path)).select(
        "unique_id", "predicted_category"
    )
    assert dict(predictions_df.collect()) == {"a": "art", "b": "travel"}


def test_large_vocabulary_retains_rarest_term(spark):
    base_row = {"description": " ".join(f"w{i}" for i in range(140_000))}
    rows = [
        base_row | {"category": "art"},
        base_row | {"category": "travel", "title": "rare"},
    ]
    model = CategoryModel.train(make_df(spark, rows, TABLES["source_posts"]))
    unlabeled_df = make_df(spark, [{"title": "rare"}], TABLES["source_posts"])
    assert model.predict(unlabeled_df).first().predicted_category == "travel"


def test_discovers_all_200_themes(spark):
    rng = random.Random(3)
    subjects = ["art"] * 30_000 + [f"theme{i}x" for i in range(200)] * 30
    rows = [
        {
            "arrival_id": arrival_id,
            "arrived_at": START,
            "unique_id": str(arrival_id),
            "title": " ".join(f"{subject}{n}" for n in rng.sample(range(8), 4)),
            "category": subject,
        }
        for arrival_id, subject in enumerate(subjects)
    ]
    themes_df = describe_themes(
        assign_themes(make_df(spark, rows, TABLES["post_arrivals"]))
    )
    expected = [(subject, 30) for subject in set(subjects) - {"art"}]
    assert to_multiset(
        collect_dicts(themes_df), ["proposed_category", "posts"]
    ) == to_multiset(expected)


def test_themes_are_clustered_by_terms_not_category_labels(spark):
    rng = random.Random(2)
    subject_labels = [("art", "art")] * 600 + [("art", "Art")] * 20
    subject_labels += (
        [("dog", "pets")] * 30 + [("dog", None)] * 10 + [("soup", "recipes")] * 40
    )
    rows = [
        {
            "arrival_id": arrival_id,
            "arrived_at": START,
            "unique_id": f"{subject} {arrival_id}",
            "title": " ".join(f"{subject}{n}" for n in rng.sample(range(8), 4)),
            "description": "words that all posts share",
            "category": category,
        }
        for arrival_id, (subject, category) in enumerate(subject_labels)
    ]
    assigned_df = assign_themes(make_df(spark, rows, TABLES["post_arrivals"]))
    cluster_sizes = Counter(
        (row.unique_id.split()[0], row.theme_no) for row in assigned_df.collect()
    )
    assert (
        sorted(cluster_sizes.values()) == [20, 40, 40]
        and cluster_sizes["art", NO_THEME] == 20
    )
    themes = to_multiset(
        collect_dicts(describe_themes(assigned_df)),
        ["proposed_category", "common_share"],
    )
    assert themes == to_multiset([(None, 1.0), ("pets", 0.75), ("recipes", 1.0)])
