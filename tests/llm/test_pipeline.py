"""Tests that every pipeline stage takes effect and handles edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.llm.test_exact_dedup import brute_force as exact_groups
from tests.llm.test_jaccard_join import brute_force as near_groups
from wardtally import files
from wardtally.llm.queries import quality_scores, read_corpus_table
from wardtally.scratch import materialise, get_checkpoint_folder


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    stage_dfs = [read_corpus_table(spark, small_dir)]
    for _, stage in STAGES[:-1]:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], small_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )

    def sorted_ids(rows) -> list[int]:
        return sorted(row[0] for row in rows)

    assert sorted_ids(filtered) == sorted_ids(
        collect_sorted_rows(quality_scores(spark, small_dir).filter("predicted = 1"))
    )
    assert sorted_ids(exact_deduped) == sorted_ids(
        row for row in exact_groups(filtered) if row[3]
    )
    assert sorted_ids(near_deduped) == sorted_ids(
        row for row in near_groups(exact_deduped) if row[0] == row[2]
    )
    assert len(raw) > len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)

    chunks = collect_sorted_rows(
        run(spark, small_dir), "doc_id", "start", "length", "doc_tokens"
    )
    first_chunks = [chunk for chunk in chunks if chunk[1] == 0]
    assert Counter(sorted_ids(first_chunks)) == Counter(sorted_ids(mixed))
    assert sum(chunk[2] for chunk in chunks) == sum(chunk[3] for chunk in first_chunks)


def test_checkpoint_is_deleted_once_next_is_written(spark, small_dir, monkeypatch):
    def list_checkpoints() -> set[str]:
        return set(files.list_folder(spark, get_checkpoint_folder(spark)))

    def record_checkpoint_count(spark, docs, sf_dir):
        checkpoint_counts.append(len(list_checkpoints() - preexisting))
        return docs

    preexisting = list_checkpoints()
    checkpoint_counts = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("counting", record_checkpoint_count)] * 4
    )
    assert run(spark, small_dir).count() == read_corpus_table(spark, small_dir).count()
    assert (
        checkpoint_counts == [0, 1, 1, 1] and len(list_checkpoints() - preexisting) == 1
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, prose(1, 300)), (None, prose(2, 300))] * 2,
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "source", lit(None).cast("string")
    )
    result = stage(spark, docs, small_dir)
    assert result.collect() and (name == "packing" or result.columns == docs.columns)
    assert stage(spark, docs.filter("doc_id < 0"), small_dir).isEmpty()
