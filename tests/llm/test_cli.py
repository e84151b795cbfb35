"""Tests for the corpus operator CLI."""

import pytest
from pyspark.errors import AnalysisException

from flowsieve.llm import cli, queries_sql
from tests.compare import assert_matches_sql


def test_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(query.__name__ in help_text for query in cli.QUERIES)


def test_writes_output_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output = f"{tmp_path}/copies"
    cli.main(["exact_copies", sample_dir, output])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["document_shards", sample_dir, output])
    assert_matches_sql(
        spark.read.parquet(output), queries_sql.EXACT_DUPLICATES, sample_dir
    )
