"""Tests for versioned output tables and scratch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import collect_sorted_rows, create_df
from wardtally import files
from wardtally.scratch import materialise, scratch_scope, get_checkpoint_folder
from wardtally.sinks.merge import add_counts
from wardtally.sinks.table import Batch, Table


@pytest.fixture
def table(spark, out_dir) -> Table:
    return Table(spark, f"{out_dir}/numbers", ["part"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, list(values), "part string, n bigint")


def test_partitions_are_overwritten_independently_and_may_become_empty(table, rows):
    table.replace(rows(("007", 1), ("a/b: ñ", 2), ("c", 3)))
    table.replace(rows(("a/b: ñ", 4)), ["a/b: ñ", "c"])
    assert collect_sorted_rows(table.read()) == [("007", 1), ("a/b: ñ", 4)]
    assert collect_sorted_rows(table.read(["007"])) == [("007", 1)]
    assert collect_sorted_rows(table.read(["c"])) == []
    assert table.parts() == {"007", "a/b: ñ", "c"}


def test_rows_outside_target_partitions_are_rejected(table, rows):
    with pytest.raises(ValueError, match="outside the parts to replace: b"):
        table.replace(rows(("a", 1), ("b", 2)), ["a"])
    assert not table.exists()


def test_readers_have_snapshot_isolation(spark, table, rows):
    table.replace(rows(("a", 1)))
    reader = Table(spark, table.path)
    snapshot_df = reader.read()
    table.replace(snapshot_df.selectExpr("part", "n + 1 AS n"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(reader.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_batch_is_applied_exactly_once_after_interruption(
    table, rows, stop_before_commit
):
    table.append(rows(("a", 1)), Batch("stream", 0))
    stop_before_commit("numbers")
    with pytest.raises(InterruptedError):
        table.append(rows(("a", 2)), Batch("stream", 1))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    for batch_id in (1, 1, 0):
        table.append(rows(("a", 2)), Batch("stream", batch_id))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]


def test_new_reader_loads_latest_version(spark, table, rows):
    for version in range(1, 7):
        table.replace(rows(("a", version)))
        assert collect_sorted_rows(Table(spark, table.path).read()) == [("a", version)]


def test_second_writer_cannot_overwrite_commit(spark, out_dir):
    files.create_text(spark, f"{out_dir}/1.json", "first ñ")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{out_dir}/1.json", "second")
    assert files.read_text(spark, f"{out_dir}/1.json") == "first ñ"


def test_add_counts_deletes_rows_that_reach_zero(spark, out_dir, rows):
    counts_table = Table(spark, out_dir)
    add_counts(counts_table, rows(("a", 2), ("b", 1)), ["part"], Batch("first"))
    add_counts(counts_table, rows(("a", -2), ("b", 1)), ["part"], Batch("second"))
    assert collect_sorted_rows(counts_table.read()) == [("b", 2)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope():
        scoped_file = materialise(outer_df).inputFiles()[0]
        assert Path(get_checkpoint_folder(spark)).name in scoped_file and files.exists(
            spark, scoped_file
        )
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
    )
    assert get_checkpoint_folder(configured_spark) == "/shared"


def test_writer_expires_only_its_own_superseded_versions(spark, out_dir, monkeypatch):
    def list_versions() -> list[str]:
        folders = Path(out_dir).glob("table_version=*")
        return sorted(folder.name.split("-")[0][-2:] for folder in folders)

    Table(spark, out_dir).replace(spark.range(1))
    table = Table(spark, out_dir)
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    assert list_versions() == ["v1", "v2", "v3", "v4"]
    monkeypatch.setattr("wardtally.sinks.table.GRACE_SECONDS", 0)
    table.append(spark.range(1))
    assert list_versions() == ["v1", "v4", "v5"] and table.read().count() == 5
