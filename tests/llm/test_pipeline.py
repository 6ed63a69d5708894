"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from postflow.session import materialize_as_parquet
from tests.helpers import make_df
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LEAKED_TEXT = generate_text("benchmark", 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_df(spark, [(1, LEAKED_TEXT)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def ids_after_each_stage(spark, docs, data_dir):
    stage_id_counts, columns = [], docs.columns
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    return stage_id_counts


def test_each_stage_removes_expected_documents(spark, folder):
    clean_rows = [
        (100 + n, generate_text(f"clean {n}", 60 + n), "aa", f"s{n % 4}")
        for n in range(60)
    ]
    bad_rows = [
        (200, "12345 !!!", "aa", "s0"),
        (201, clean_rows[0][1].upper(), "aa", "s1"),
        (202, f"{clean_rows[1][1]} kalo", None, "s2"),
        (203, f"{generate_text(203, 50)} {LEAKED_TEXT}", "aa", "s3"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *bad_rows, *edge_case_documents()])
    )
    identified, deduplicated, decontaminated, mixed, exported = ids_after_each_stage(
        spark, docs, folder
    )
    input_ids = Counter(row.doc_id for row in docs.collect())
    assert input_ids - identified == Counter([1, 2, 3, None, -(2**63), 200])
    assert identified - deduplicated == Counter([7, 8, 201, 202])
    assert deduplicated - decontaminated == Counter([203])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert exported == mixed


def test_handles_empty_input(spark, no_docs, folder):
    assert not any(ids_after_each_stage(spark, no_docs, folder))


def test_run_produces_contiguous_token_stream(spark, usual_data):
    rows = corpus_pipeline.run(spark, usual_data).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    assert [row.start for row in rows] == [
        0,
        *[row.start + row.n_tokens for row in rows[:-1]],
    ]
