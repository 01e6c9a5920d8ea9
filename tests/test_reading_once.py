"""Tests that incremental jobs scan new data once and limit reads of stored data."""

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows, collect_sorted_rows, create_df
from tests.made_up import START, make_catalog, make_extract
from wardtally.plans.maintenance.episodes import episode_upsert
from wardtally.plans.maintenance.refresh import incremental_report_refresh
from wardtally.plans.reports.publishing import all_services_report
from wardtally.sinks import ledger as ledgers
from wardtally.sinks.ledger import IDS_PER_RANGE, Ledger
from wardtally.sinks.table import Batch, Table
from wardtally.streaming.episodes import (
    stream_corrected_counts,
    stream_distinct_episodes,
)
from wardtally.streaming.patients import stream_care_spells


def corrupt_data_pages(directory: str | Path) -> Callable[[], None]:
    """Corrupt Parquet data pages so that row reads fail, leaving the footers intact.

    Returns a callback that restores the original files.
    """
    originals = {
        path: path.read_bytes() for path in Path(directory).rglob("part-*.parquet")
    }
    for path, content in originals.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
    assert originals
    return lambda: [path.write_bytes(content) for path, content in originals.items()]


@pytest.mark.parametrize(
    ("job", "table"),
    [(episode_upsert, "episodes"), (incremental_report_refresh, "reports")],
)
def test_source_is_scanned_once_for_all_batches(
    spark, make_data, out_dir, monkeypatch, job, table
):
    rows = [
        {"episode_id": 1, "loaded_at": datetime(2023, month, 1)} for month in (1, 5, 9)
    ]
    data_dir = make_data(**make_extract("surgery", rows))
    original_parquet = DataFrameWriter.parquet

    def write_then_corrupt_source(writer, path, **options):
        original_parquet(writer, path, **options)
        if "service" in writer._df.columns:
            corrupt_data_pages(f"{data_dir}/surgery_cases.parquet")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_corrupt_source)
    assert job(spark, data_dir, out_dir, batches=3).count() == 1
    assert len(list(Path(out_dir, table).glob("table_version=*"))) == 3


def test_refresh_reads_only_unprocessed_files_regardless_of_timestamp(
    spark, make_data, out_dir
):
    data_dir = make_data(
        **make_catalog(("J00X", "Respiratorio")), **make_extract("surgery", [{}, {}])
    )
    incremental_report_refresh(spark, data_dir, out_dir)
    restore = corrupt_data_pages(f"{data_dir}/surgery_cases.parquet")
    backdated_row = {"loaded_at": START - timedelta(days=400), "label": "Catarro"}
    make_data(
        **make_extract("emergency", [{}] * 3),
        **make_extract("surgery", [backdated_row], first_row=3),
    )
    os.utime(f"{data_dir}/surgery_cases.parquet/part-1.parquet", (0, START.timestamp()))
    refreshed_rows = collect_sorted_rows(
        incremental_report_refresh(spark, data_dir, out_dir).drop("last_loaded")
    )
    restore()
    assert_same_rows(
        refreshed_rows, collect_sorted_rows(all_services_report(spark, data_dir))
    )
    assert len(refreshed_rows) == 3


@pytest.mark.parametrize(
    "job", [stream_distinct_episodes, stream_corrected_counts, stream_care_spells]
)
def test_batch_with_old_and_recent_keys_reads_only_matching_shards(
    spark, make_data, out_dir, monkeypatch, job
):
    def make_visits(*range_indices: int) -> dict:
        ids = [index * IDS_PER_RANGE for index in range_indices]
        rows = [
            {"episode_id": key, "patient_id": key, "attended_at": START} for key in ids
        ]
        return make_extract("outpatient", rows, first_row=100 * len(range_indices))

    data_dir = make_data(
        **make_catalog(("J00X", "Respiratorio")), **make_visits(*range(12))
    )
    job(spark, data_dir, out_dir)
    make_data(**make_visits(1, 11))
    requested_shards, original_read = [], Table.read

    def spy_read(table, parts=None):
        if table.partition_by == ("shard",) and table.folder_counts()["11"] == 1:
            requested_shards.append(parts)
        return original_read(table, parts)

    monkeypatch.setattr(Table, "read", spy_read)
    job(spark, data_dir, out_dir)
    assert sorted(requested_shards[0]) == ["1", "11"]


def test_ledger_compacts_only_shards_over_folder_limit(spark, out_dir, monkeypatch):
    monkeypatch.setattr(ledgers, "MAX_FOLDERS_PER_SHARD", 2)
    ledger = Ledger(spark, out_dir, ["id"], lambda df: df.distinct())
    batches = [[1, IDS_PER_RANGE, None, -(2**63)], [1, 2], [3]]
    for batch_id, ids in enumerate(batches):
        ledger.append(
            create_df(spark, list(zip(ids)), "id bigint"), Batch("test", batch_id)
        )
    assert set(ledger.table.folder_counts().values()) == {1}
    assert sum("=v1-" in folder for folder in ledger.table.folders()) == 2
    assert ledger.table.read().count() == 6
    lookup_keys = create_df(
        spark, [(2,), (None,), (-(2**63),), (2**63 - 1,)], "id bigint"
    )
    assert collect_sorted_rows(ledger.matching(lookup_keys)) == [(-(2**63),), (2,)]
