"""Tests for table maintenance under replayed, out-of-order and interrupted updates."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, query, collect_sorted_rows
from tests.made_up import make_extract, write_tables
from wardtally.definitions import get_sql_definition, prepend_shared_terms
from wardtally.operators.batches import split_by_arrival
from wardtally.operators.corrections import correct_encounters, get_latest_corrections
from wardtally.plans.maintenance.episodes import (
    apply_corrections,
    get_episode_table,
    episode_upsert,
)
from wardtally.plans.maintenance.refresh import incremental_report_refresh
from wardtally.plans.maintenance.revisions import catalog_history_merge, merge_revisions
from wardtally.sinks.table import Table
from wardtally.sources.catalog import read_revisions
from wardtally.sources.tables import read_table

JANUARY, FEBRUARY, MARCH = (datetime(2023, month, 1) for month in (1, 2, 3))


@pytest.fixture
def delivery(tmp_path):
    """Return a factory for data directories that each hold a single delivery of emergency rows."""
    return lambda name, *rows: write_tables(
        tmp_path / name, **make_extract("emergency", list(rows))
    )


def test_refresh_fans_out_earlier_counts_for_late_label_and_ignores_replay(
    spark, delivery, out_dir
):
    first_dir = delivery("first", {"loaded_at": JANUARY}, {"loaded_at": JANUARY})
    second_dir = delivery("second", {"label": "Catarro", "loaded_at": MARCH})
    for name, data_dir in [
        ("first", first_dir),
        ("second", second_dir),
        ("first", first_dir),
    ]:
        report = incremental_report_refresh(spark, data_dir, out_dir, delivery=name)
    assert collect_sorted_rows(
        report, "label", "code_count", "total_count", "last_loaded"
    ) == [
        ("Catarro", 3, 6, MARCH.date()),
        ("Resfriado", 3, 6, JANUARY.date()),
    ]


def test_refresh_processes_only_appended_rows(spark, make_data, out_dir):
    data_dir = make_data()
    assert incremental_report_refresh(spark, data_dir, out_dir).isEmpty()
    make_data(
        **make_extract("surgery", [{"loaded_at": JANUARY}, {"loaded_at": FEBRUARY}])
    )
    incremental_report_refresh(spark, data_dir, out_dir, batches=1)
    make_data(**make_extract("surgery", [{"loaded_at": MARCH}], first_row=3))
    for num_batches in (2, 3):
        report = incremental_report_refresh(
            spark, data_dir, out_dir, batches=num_batches
        )
        assert collect_sorted_rows(report, "code_count", "last_loaded") == [
            (3, MARCH.date())
        ]


def test_refresh_resumes_after_failure_between_count_and_report_commits(
    spark, odd_dir, out_dir, stop_before_commit
):
    for num_batches in (3, 1):
        stop_before_commit("reports", skip=1)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            incremental_report_refresh(spark, odd_dir, out_dir, batches=num_batches)
    resumed = incremental_report_refresh(spark, odd_dir, out_dir)
    assert_matches_sql(resumed, odd_dir, get_sql_definition(incremental_report_refresh))


def test_upsert_keeps_latest_row_and_rewrites_only_affected_partitions(
    spark, delivery, out_dir, stop_before_commit
):
    initial_dir = delivery(
        "stored",
        {"episode_id": 1, "loaded_at": JANUARY},
        {"episode_id": 2, "loaded_at": MARCH},
    )
    older_dir = delivery(
        "older", {"episode_id": 2, "loaded_at": FEBRUARY, "code": "Z999"}
    )
    initial_rows = collect_sorted_rows(
        episode_upsert(spark, initial_dir, out_dir, batches=1)
    )
    table = get_episode_table(spark, out_dir)
    january_folder, _ = sorted(table.folders())

    stop_before_commit("episodes")
    with pytest.raises(InterruptedError):
        episode_upsert(spark, older_dir, out_dir, batches=1)
    assert (
        collect_sorted_rows(table.read().drop("loaded_at", "first_month"))
        == initial_rows
    )

    for _ in range(2):
        episodes = episode_upsert(spark, older_dir, out_dir, batches=1)
    assert collect_sorted_rows(episodes, "episode_id", "code", "first_loaded") == [
        (1, "J00X", JANUARY.date()),
        (2, "J00X", FEBRUARY.date()),
    ]
    assert january_folder in table.folders()


def test_corrections_are_idempotent_and_unmatched_ones_are_quarantined(
    spark, odd_dir, out_dir
):
    apply_corrections(spark, odd_dir, out_dir)
    corrected_df = Table(spark, f"{out_dir}/corrected_encounters").read()
    latest_corrections = get_latest_corrections(
        read_table(spark, odd_dir, "coding_corrections")
    )
    assert collect_sorted_rows(
        correct_encounters(corrected_df, latest_corrections)
    ) == collect_sorted_rows(corrected_df)

    unmatched_sql = """SELECT DISTINCT correction_id
        FROM coding_corrections ANTI JOIN extracts USING (service, episode_id)
        WHERE change_kind IN ('recode', 'void')"""
    expected = sorted(query(odd_dir, prepend_shared_terms(unmatched_sql)).fetchall())
    unmatched_df = Table(spark, f"{out_dir}/unmatched_corrections").read()
    assert expected and collect_sorted_rows(unmatched_df, "correction_id") == expected


def test_merge_revisions_is_idempotent(spark, odd_dir, out_dir):
    catalog_history_merge(spark, odd_dir, out_dir, batches=3)
    history = Table(spark, f"{out_dir}/catalog_history")
    first_batch, _ = split_by_arrival(
        read_revisions(spark, odd_dir), "revision_id", 2
    ).values()
    merge_revisions(history, first_batch)
    merged_df = history.read().drop("revision_id")
    assert_matches_sql(merged_df, odd_dir, get_sql_definition(catalog_history_merge))
