"""Tests that queries expressible in SQL match their SQL definitions."""

import pytest

from tests.comparing import assert_matches_sql
from wardtally.cli import main
from wardtally.definitions import get_sql_definition
from wardtally.llm.__main__ import JOBS
from wardtally.llm.queries import (
    archived_pages,
    exact_copies,
    near_copies,
    nearest_embeddings,
    read_corpus_table,
)


@pytest.mark.parametrize(
    "query", [archived_pages, exact_copies, near_copies, nearest_embeddings]
)
def test_query_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, get_sql_definition(query))


def test_cli_saves_result(spark, small_dir, out_dir):
    assert main(["licence_summary", "--data", small_dir, "--save", out_dir], JOBS) == 0
    assert (
        spark.read.parquet(out_dir).count()
        == read_corpus_table(spark, small_dir).count()
    )
