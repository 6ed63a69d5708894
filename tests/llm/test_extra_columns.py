"""Test that transformations preserve extra columns of any type and name. All rows are synthetic."""

import pytest
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    lit,
    parse_json,
    struct,
    to_json,
)

from postflow.llm.decontamination import cut_contamination, drop_contaminated
from postflow.llm.jaccard_join import drop_near_duplicates
from postflow.llm.language_id import keep_languages, train_language_id
from postflow.llm.mixing import MixConfig, mix_sources
from postflow.llm.quality import keep_good_quality, train_quality_model
from postflow.llm.secret_scan import redact_secrets
from postflow.llm.url_filter import UrlPolicy, keep_allowed
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, generate_text

ACTIONS = {
    "redact_secrets": lambda df, _: redact_secrets(df),
    "drop_near_duplicates": lambda df, _: drop_near_duplicates(df),
    "keep_good_quality": lambda df, _: keep_good_quality(
        df, train_quality_model(df, df)
    ),
    "keep_languages": lambda df, _: keep_languages(df, train_language_id(df)),
    "drop_contaminated": drop_contaminated,
    "cut_contamination": cut_contamination,
    "mix_by_broadcast": lambda df, _: mix_sources(df, MixConfig([1])),
    "mix_by_shuffle": lambda df, _: mix_sources(df, MixConfig([1], broadcast_bytes=0)),
    "keep_allowed": lambda df, _: keep_allowed(df, UrlPolicy(steps=1)),
}


def collect_json_rows(df):
    return to_multiset(df.select(to_json(struct("*"))).collect())


@pytest.mark.parametrize("action", ACTIONS)
def test_clean_rows_pass_through_unchanged(spark, many_tasks, action):
    clean_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 30), "aa", "web") for doc_id in range(60)],
    )
    input_df = clean_df.withColumns(
        {
            "url": lit("http://busy.test/"),
            "html": lit(""),
            "headers": create_map(lit("etag"), "doc_id"),
            "details": parse_json(lit('{"a": [1]}')),
            "crawl.id": col("doc_id"),
            "odd `name`": array(struct("lang")),
            "ROW": lit(None),
        }
    )
    benchmark_df = make_df(spark, [(1, "no such words")], "item_id int, text string")
    result_df = ACTIONS[action](input_df, benchmark_df)
    assert result_df.dtypes == input_df.dtypes
    assert collect_json_rows(result_df) == collect_json_rows(input_df)
