"""Test queries that have a full SQL equivalent against DuckDB. Edge-case texts are synthetic."""

import duckdb
import pytest

from postflow.llm import queries
from postflow.sources.dataset import table_path
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import make_numbered_documents, edge_case_documents, generate_text


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    passage = generate_text("leak", 40)
    texts = [
        *(row[1] for row in edge_case_documents()),
        passage,
        f"{passage.upper()} x",
        "a, ONE; b",
    ]
    make_numbered_documents(spark, texts).write.parquet(
        table_path(data_dir, "documents")
    )
    items = [
        (9, passage),
        (10, passage),
        (11, "one"),
        (12, None),
        (13, "?"),
        (None, "a one"),
    ]
    make_df(spark, items, "item_id int, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return data_dir


@pytest.mark.parametrize("data", ["usual_data", "odd_data"])
@pytest.mark.parametrize("name", ["jaccard_join", "decontamination"])
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    result = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, queries.read(spark, data_dir, table).toArrow())
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert result.columns == list(expected.columns)
        assert to_multiset(result.collect()) == to_multiset(expected.fetchall())
