"""Tests for report results against a small hand-computed example, and for report publishing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.made_up import make_catalog, make_extract
from tests.worked_example import CATALOG, INCLUSIVE, visits
from wardtally.definitions import get_sql_definition
from wardtally.plans.reports.details import service_source
from wardtally.plans.reports.publishing import (
    all_services_report,
    category_report,
    category_report_matched,
    category_report_regrouped,
    frequency_report,
    prepare_catalog,
    report_replace_service,
    reports_as_csv,
)
from wardtally.plans.reports.snapshots import stage_snapshots
from wardtally.plans.reports.views import (
    category_report_one_label,
    custom_source_report,
    run_spans,
    suppress_repeats,
)
from wardtally.services import SERVICE_NAMES
from wardtally.sinks.reports import get_report_table
from wardtally.sinks.table import Table


@pytest.fixture
def data(make_data) -> str:
    return make_data(**CATALOG, **visits("emergency"))


def stored_positions(folder: str) -> list[int]:
    part_files = sorted(Path(folder).glob("*.parquet"))
    return [
        pos
        for path in part_files
        for pos in pq.ParquetFile(path).read()["position"].to_pylist()
    ]


def drop_column(data_dir: str, table: str, column: str, part_index: int = 0) -> None:
    path = Path(data_dir, f"{table}.parquet", f"part-{part_index}.parquet")
    pq.write_table(pq.read_table(path).drop_columns(column), path)


@pytest.mark.parametrize("service", SERVICE_NAMES)
def test_inclusive_report(spark, make_data, service):
    report_df = category_report(
        spark, make_data(**CATALOG, **visits(service)), service=service
    )
    assert_same_rows(collect_sorted_rows(report_df), INCLUSIVE)


def test_matched_report_filters_before_aggregating_and_interleaves_ties(spark, data):
    report_df = category_report_matched(spark, data, service="emergency")
    codes = ["J00X", "J00X", "J189", "J189", "A09X", "I10X", "I219", "B349", "R51X"]
    assert collect_sorted_rows(report_df, "position", "code") == list(
        enumerate(codes, start=1)
    )
    assert set(collect_sorted_rows(report_df, "total_count")) == {(20,)}


def test_regrouped_report(spark, data):
    report_df = category_report_regrouped(spark, data, service="emergency")
    totals = {("Agudas", 18, 20), ("Crónicas", 2, 20), ("Otras", 0, 20)}
    assert (
        set(collect_sorted_rows(report_df, "category", "category_count", "total_count"))
        == totals
    )


def test_one_label_per_code_avoids_double_counting(spark, data):
    assert (
        collect_sorted_rows(category_report_one_label(spark, data), "total_count")
        == [(19,)] * 8
    )


def test_non_contiguous_category_has_no_span_and_is_not_suppressed(spark, data):
    assert collect_sorted_rows(
        run_spans(spark, data), "category", "first_position", "last_position"
    ) == [
        (None, 1, 9),
        ("Circulatorio", 6, 7),
        ("Respiratorio", 1, 4),
    ]
    suppressed_df = suppress_repeats(spark, data).filter("category IS NULL")
    assert collect_sorted_rows(suppressed_df, "position") == [(2,), (3,), (4,), (7,)]


def test_catalog_deduplication_keeps_first_row_even_with_null_category(
    spark, make_data
):
    catalog = make_catalog(
        ("J00X", None, "Vías altas"), ("J00X", "Respiratorio", "Otra")
    )
    report_df = category_report(
        spark, make_data(**catalog, **make_extract("outpatient", [{}]))
    )
    assert collect_sorted_rows(report_df) == [
        (1, "J00X", 1, "Resfriado", None, "Vías altas", None, None, 1, None)
    ]


def test_frequency_report_is_written_in_order_with_service_headers(
    spark, data, out_dir
):
    ranked_df = frequency_report(spark, data, out_dir)
    counts = [5, 4, 4, 3, 2, 2, 2, 2, 1, 0]
    assert collect_sorted_rows(ranked_df, "position", "code_count") == list(
        enumerate(counts, start=1)
    )
    table = Table(spark, f"{out_dir}/frequency_lists/emergency")
    assert table.read().columns == [
        "position",
        "Cod Diag Princl",
        "Count",
        "Diag.Princ",
    ]
    assert stored_positions(*table.folders()) == list(range(1, 11))


@pytest.mark.parametrize("heavy", [False, True])
def test_reports_are_written_in_position_order(spark, odd_dir, out_dir, request, heavy):
    if heavy:
        request.getfixturevalue("heavy_groups")
    all_services_report(spark, odd_dir, out_dir)
    folders = get_report_table(spark, out_dir).folders()
    assert len(folders) == 4
    for positions in map(stored_positions, folders):
        assert positions == list(range(1, len(positions) + 1))


def test_loading_prepared_catalog_does_not_require_raw_catalog(spark, data, out_dir):
    prepare_catalog(spark, data, out_dir)
    assert prepare_catalog(spark, data, out_dir).count() == 9
    drop_column(data, "diagnosis_catalog", "cod_4")
    report_df = all_services_report(spark, data, out_dir, load_catalog=True)
    assert_same_rows(collect_sorted_rows(report_df.drop("service")), INCLUSIVE)


def test_invalid_inputs_fail_before_any_write(spark, data, out_dir):
    with pytest.raises(ValueError, match="dental"):
        all_services_report(spark, data, out_dir, services=["emergency", "dental"])
    with pytest.raises(ValueError, match="chapter"):
        all_services_report(spark, data, out_dir, grouping="chapter")
    with pytest.raises(FileNotFoundError, match="clean_catalog"):
        all_services_report(spark, data, out_dir, load_catalog=True)
    with pytest.raises(ValueError, match="lineitem lacks the columns: state, text"):
        custom_source_report(spark, data, status="state", label="text")
    drop_column(data, "diagnosis_catalog", "subcategoria")
    with pytest.raises(
        ValueError, match="diagnosis_catalog lacks the columns: subcategoria"
    ):
        category_report(spark, data, out_dir)
    drop_column(data, "emergency_visits", "diag_princ")
    for job in (all_services_report, frequency_report, service_source):
        with pytest.raises(
            ValueError, match="emergency_visits lacks the columns: diag_princ"
        ):
            job(spark, data, out_dir)
    assert not Path(out_dir).exists()


@pytest.mark.parametrize(("files", "damaged"), [(2, 0), (2, 1), (40, 23)])
def test_column_missing_from_any_part_file_is_reported(
    spark, make_data, out_dir, files, damaged
):
    for file_index in range(files):
        data_dir = make_data(**make_extract("outpatient", [{}], first_row=file_index))
    assert collect_sorted_rows(category_report(spark, data_dir), "code_count") == [
        (files,)
    ]
    drop_column(data_dir, "outpatient_visits", "diag_princ", damaged)
    with pytest.raises(
        ValueError, match=f"lacks the columns: diag_princ .*part-{damaged}.parquet"
    ):
        category_report(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_regrouped_report_does_not_overwrite_prepared_catalog(spark, data, out_dir):
    prepare_catalog(spark, data, out_dir)
    category_report_regrouped(spark, data, out_dir)
    report_df = all_services_report(spark, data, out_dir, load_catalog=True)
    assert_same_rows(collect_sorted_rows(report_df.drop("service")), INCLUSIVE)


def test_unused_columns_are_not_required(spark, data):
    drop_column(data, "emergency_visits", "patient_id")
    assert frequency_report(spark, data).count() == 10


def test_empty_rerun_overwrites_only_its_service_partition(spark, make_data, out_dir):
    data_dir = make_data(
        **CATALOG, **visits("surgery"), **make_extract("emergency", [{"code": "Z999"}])
    )
    assert all_services_report(spark, data_dir, out_dir).count() == 11
    _, surgery_folder = sorted(get_report_table(spark, out_dir).folders())
    stored_df = report_replace_service(spark, data_dir, out_dir)
    assert (
        collect_sorted_rows(stored_df, "service", "variant")
        == [("surgery", "inclusive")] * 10
    )
    assert get_report_table(spark, out_dir).folders() == [surgery_folder]


def test_interrupted_run_preserves_previous_reports(
    spark, data, out_dir, stop_before_commit
):
    all_services_report(spark, data, out_dir)
    stop_before_commit("reports")
    with pytest.raises(InterruptedError):
        all_services_report(spark, data, out_dir, variant="matched")
    assert (
        collect_sorted_rows(get_report_table(spark, out_dir).read(), "variant")
        == [("inclusive",)] * 10
    )
    assert all_services_report(spark, data, out_dir, variant="matched").count() == 9


def test_snapshots_resume_after_interruption(
    spark, odd_dir, out_dir, stop_before_commit
):
    stop_before_commit("ordered")
    with pytest.raises(InterruptedError):
        stage_snapshots(spark, odd_dir, out_dir, services=["surgery"])
    counts_table = Table(spark, f"{out_dir}/snapshots/run-1/counted")
    (committed_folder,) = counts_table.folders()
    resumed_df = stage_snapshots(spark, odd_dir, out_dir)
    assert committed_folder in counts_table.folders()
    assert_matches_sql(resumed_df, odd_dir, get_sql_definition(stage_snapshots))


def test_completed_snapshot_run_is_not_reused(spark, make_data, out_dir):
    stage_snapshots(spark, make_data(), out_dir, services=["surgery"])
    data_dir = make_data(**make_extract("surgery", [{}]))
    assert stage_snapshots(spark, data_dir, out_dir, services=["surgery"]).count() == 4


def test_csv_export_uses_sheet_headers(spark, data, out_dir):
    assert_same_rows(
        collect_sorted_rows(reports_as_csv(spark, data, out_dir).drop("service")),
        INCLUSIVE,
    )
    (path,) = Path(out_dir).rglob("*.csv")
    header, first_row, *_ = path.read_text(encoding="utf-8").splitlines()
    assert header.startswith("position,Codigo_Diagnostico,Count,Diagnostico,CATEGORÍA,")
    assert first_row.startswith("1,J00X,4,Resfriado,Respiratorio,")


def test_text_resembling_null_marker_round_trips_through_csv(spark, make_data):
    labels = [None, "#N/A", "#N/A\n", "'#N/A", "''#N/A"]
    data_dir = make_data(
        **make_extract("surgery", [{"code": "#N/A", "label": text} for text in labels])
    )
    assert collect_sorted_rows(reports_as_csv(spark, data_dir), "code", "label") == [
        ("#N/A", t) for t in labels
    ]
