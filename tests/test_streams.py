"""Tests for streaming jobs with multiple micro-batches, out-of-order data and interrupted commits."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import collect_sorted_rows
from tests.made_up import START, make_catalog, make_extract
from tests.spreadsheets import HEADERS, WORKBOOK_NAME, VISIT_ROW, workbook
from wardtally.services import SERVICES
from wardtally.sinks.table import Batch, Table
from wardtally.streaming.inbox import stream_workbook_inbox
from wardtally.streaming.patients import stream_care_spells
from wardtally.streaming.reports import stream_rolling_week_counts

STREAMED_TABLES = ["coding_corrections", *(service.table for service in SERVICES)]


def test_late_arriving_visit_merges_two_care_spells(spark, make_data, out_dir):
    def make_visits(*days: int) -> dict:
        rows = [
            {"patient_id": 1, "attended_at": START + timedelta(days=day)}
            for day in days
        ]
        return make_extract("outpatient", rows, first_row=days[0] + 1)

    data_dir = make_data(
        **make_catalog(("J00X", "Respiratorio")), **make_visits(0, 60, 200)
    )
    assert stream_care_spells(spark, data_dir, out_dir).count() == 3
    unchanged_folder = max(Table(spark, f"{out_dir}/care_spells").folders())
    make_data(**make_visits(30))
    assert collect_sorted_rows(
        stream_care_spells(spark, data_dir, out_dir), "visits"
    ) == [(1,), (3,)]
    assert unchanged_folder in Table(spark, f"{out_dir}/care_spells").folders()


def test_inbox_stream_deduplicates_files_across_restarts(
    spark, tmp_path, out_dir, stop_before_commit
):
    inbox = tmp_path / "bandeja de entrada"
    inbox.mkdir()

    def write_to_inbox(folder: str, content: bytes) -> None:
        (inbox / folder).mkdir()
        (inbox / folder / WORKBOOK_NAME).write_bytes(content)

    def run_stream() -> list[tuple]:
        return collect_sorted_rows(
            stream_workbook_inbox(spark, "", out_dir, inbox=str(inbox))
        )

    assert run_stream() == []
    write_to_inbox("sede 1", workbook(HEADERS, VISIT_ROW))
    assert run_stream() == [("emergency", "J00X", 1, 1)]
    write_to_inbox("copia", workbook(HEADERS, VISIT_ROW))
    write_to_inbox("edición", workbook(HEADERS, VISIT_ROW, VISIT_ROW))
    write_to_inbox("rota", b"made-up damage")
    stop_before_commit("inbox_counts")
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert run_stream() == [("emergency", "J00X", 3, 2)]
    rejected_df = Table(spark, f"{out_dir}/inbox_rejected_files").read()
    assert collect_sorted_rows(rejected_df, "reason") == [("unreadable",)]


def test_running_stream_publishes_new_data(spark, make_data, out_dir):
    data_dir = make_data(**make_extract("emergency", [{"attended_at": START}]))
    table = Table(spark, f"{out_dir}/rolling_counts")

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not table.has_applied(Batch("rolling_counts", batch_id)):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_rolling_week_counts, spark, data_dir, out_dir, every="1 second"
        )
        try:
            wait_for_batch(0)
            make_data(
                **make_extract("emergency", [{"attended_at": START}], first_row=2)
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(table.read(), "encounters") == [(2,)] * 7
