"""Tests for the corpus query CLI."""

import pytest

from postflow.llm.__main__ import QUERIES, main


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


def test_writes_result_to_parquet(spark, usual_data, usual_docs, tmp_path):
    main(["secret_scan", f"--data={usual_data}", f"--output={tmp_path}/found"], spark)
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(usual_docs)
