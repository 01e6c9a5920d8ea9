"""Tests for exporting report workbooks and reading them back."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_sql, collect_sorted_rows, create_df
from tests.made_up import make_extract, write_tables
from tests.spreadsheets import (
    HEADERS,
    WORKBOOK_NAME,
    VISIT_ROW,
    delivered,
    first_sheet,
    workbook,
)
from tests.worked_example import CATALOG, INCLUSIVE, visits
from wardtally.definitions import read_job_sql
from wardtally.plans.workbooks.exporting import (
    clean_catalog_workbook,
    combine_report_workbooks,
    frequency_workbook,
    matched_workbook_export,
    workbook_export,
    workbook_to_workbook_report,
)
from wardtally.sinks.table import Table
from wardtally.sinks.workbooks import (
    list_published_workbooks,
    write_report_workbooks,
    write_workbooks,
)
from wardtally.sources.reports import read_report_workbooks
from wardtally.sources.sheets import MergedRangeMode
from wardtally.sources.workbook_files import read_workbooks
from wardtally.task_files import creating

FACILITY_WORKBOOKS_DIR = "facility_workbooks/inclusive_by_category"
CATALOG_HEADERS = ("COD_4", "CATEGORÍA", "SUBCATEGORÍA", "AGRUPACIÓN SUGERIDA")
REPORT_HEADERS = (
    "Codigo_Diagnostico Count Diagnostico CATEGORÍA SUBCATEGORÍA "
    "SUM_COUNT PERCENTAGE_GROUP TOTAL_COUNT GROUP_PERCENTAGE"
).split()


def make_catalog_files(*contents: bytes) -> dict:
    files = [
        {"file_id": file_id, "file_name": f"{9 - file_id}.xlsx", "file_bytes": content}
        for file_id, content in enumerate(contents, start=1)
    ]
    return {"catalog_workbooks": files[::-1]}


def get_published_paths(spark, out_dir: str, folder: str) -> dict[str, Path]:
    listing_df = list_published_workbooks(spark, f"{out_dir}/{folder}")
    return {
        name: Path(path)
        for name, path in collect_sorted_rows(listing_df, "file_name", "file_path")
    }


def test_export_writes_expected_cells_and_merged_ranges(spark, make_data, out_dir):
    data_dir = make_data(**CATALOG, **visits("emergency"))
    (listing_row,) = workbook_export(spark, data_dir, out_dir).collect()
    assert listing_row[:5] == ("emergency", 1, 10, 9, 25)
    values, merged_ranges = first_sheet(Path(listing_row.file_path).read_bytes())
    spans = [(2, 5), (6, 7), (8, 9)]
    assert merged_ranges == {
        "H2:H11",
        *(f"{c}{start}:{c}{end}" for c in "DFI" for start, end in spans),
    }

    covered_cells = {
        (row, c)
        for c in "DFI"
        for start, end in spans
        for row in range(start + 1, end + 1)
    }
    covered_cells |= {(row, "H") for row in range(3, 12)}
    expected = {
        (position + 1, column): value
        for position, *cells in [(0, *REPORT_HEADERS), *INCLUSIVE]
        for column, value in zip("ABCDEFGHI", cells)
        if value is not None and (position + 1, column) not in covered_cells
    }
    assert values == pytest.approx(expected)


def test_export_listing_matches_sql(spark, odd_dir):
    listing_df = workbook_export(spark, odd_dir).drop("file_path")
    sql = read_job_sql(workbook_export, "workbook_export_listing")
    assert_matches_sql(listing_df, odd_dir, sql)


def test_arbitrary_text_round_trips_and_rerun_replaces_file(spark, make_data, out_dir):
    workbook_export(
        spark, make_data(**make_extract("surgery", [{"facility_id": 1}])), out_dir
    )
    texts = [
        "",
        " ",
        "N/A",
        "=1+1",
        "a\r\nb\t<&>]]>",
        "\x00\x1b\uffff",
        "_x0041_",
        "_x0041\x01",
    ]
    texts += ["😀", "largo " * 9000]
    data_dir = make_data(
        **make_extract("surgery", [{"facility_id": 1, "label": t} for t in texts], 2)
    )
    workbook_export(spark, data_dir, out_dir)
    (folder,) = (
        path.parent
        for path in get_published_paths(spark, out_dir, FACILITY_WORKBOOKS_DIR).values()
    )
    assert [path.name for path in folder.iterdir()] == ["Cirugia_facility_1.xlsx"]
    files_df = read_workbooks(spark, str(folder))
    report_df = read_report_workbooks(files_df, MergedRangeMode.FILLED).filter(
        "position > 0"
    )
    expected = [(text, 11, 11 * 11) for text in sorted([*texts, "Resfriado"])]
    assert (
        collect_sorted_rows(report_df, "label", "code_count", "total_count") == expected
    )


def test_invalid_reports_are_rejected_before_any_file_is_written(spark, out_dir):
    report_df = create_df(
        spark,
        [("a.xlsx", 1), ("b.xlsx", 1_048_576)],
        "file_name string, position bigint",
    ).withColumn("code", lit("J00X"))
    with pytest.raises(
        PySparkException, match="b.xlsx would have more than 1048575 rows"
    ):
        write_workbooks(report_df, out_dir, {"code": "Code"})
    with pytest.raises(ValueError, match="category_count.*total_count"):
        write_report_workbooks(report_df, out_dir)
    assert not list(Path(out_dir).rglob("*.xlsx"))


def test_interrupted_or_retried_write_preserves_existing_file(tmp_path):
    (tmp_path / "report.xlsx").write_bytes(b"earlier")
    with pytest.raises(InterruptedError), creating(
        f"file:{tmp_path}/report.xlsx"
    ) as target:
        target.write(b"half")
        raise InterruptedError
    with creating(f"file:{tmp_path}/report.xlsx") as target:
        target.write(b"again")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"earlier"]


def test_rerun_publishes_only_current_files(
    spark, tmp_path, out_dir, stop_before_commit
):
    old_data_dir, new_data_dir = (
        write_tables(
            tmp_path / str(facility_id),
            **make_extract("surgery", [{"facility_id": facility_id}] * 2),
        )
        for facility_id in (1, 2)
    )
    workbook_export(spark, old_data_dir, out_dir)
    stop_before_commit("listing")
    with pytest.raises(InterruptedError):
        workbook_export(spark, new_data_dir, out_dir)
    assert list(get_published_paths(spark, out_dir, FACILITY_WORKBOOKS_DIR)) == [
        "Cirugia_facility_1.xlsx"
    ]
    workbook_export(spark, new_data_dir, out_dir)
    (path,) = get_published_paths(spark, out_dir, FACILITY_WORKBOOKS_DIR).values()
    assert path.name == "Cirugia_facility_2.xlsx"
    assert collect_sorted_rows(
        combine_report_workbooks(spark, str(path.parent)), "encounters"
    ) == [(2,)]


def test_matched_export_merges_only_contiguous_category_rows(spark, make_data, out_dir):
    report_df = matched_workbook_export(
        spark, make_data(**CATALOG, **visits("emergency")), out_dir
    )
    # When grouped by category, the two infection rows (positions 5 and 8) are split by a tied category.
    ranges_by_grouping = {
        "category": [(1, "D2:D5|F2:F5|H2:H10|I2:I5"), (6, "D7:D8|F7:F8|I7:I8")],
        "suggested_group": [(1, "D2:D8|F2:F8|H2:H10|I2:I8")],
    }
    actual = collect_sorted_rows(
        report_df.filter("merged_ranges <> ''"),
        "grouped_by",
        "position",
        "merged_ranges",
    )
    assert actual == [
        (grouping, *row)
        for grouping, expected in ranges_by_grouping.items()
        for row in expected
    ]
    for grouping, expected in ranges_by_grouping.items():
        (path,) = get_published_paths(
            spark, out_dir, f"facility_workbooks/matched_by_{grouping}"
        ).values()
        _, merged_ranges = first_sheet(path.read_bytes())
        assert merged_ranges == {
            cell_range for _, ranges in expected for cell_range in ranges.split("|")
        }


def test_matched_export_unpublishes_workbook_when_report_becomes_empty(
    spark, make_data, tmp_path, out_dir
):
    options = {"out_dir": out_dir, "groupings": ["category"]}
    matched_workbook_export(spark, make_data(**CATALOG, **visits("surgery")), **options)
    no_catalog_dir = write_tables(tmp_path / "later", **visits("surgery"))
    assert matched_workbook_export(spark, no_catalog_dir, **options).isEmpty()
    assert not get_published_paths(
        spark, out_dir, "facility_workbooks/matched_by_category"
    )


def test_workbook_to_workbook_report_end_to_end(spark, make_data, out_dir):
    extract = workbook(
        HEADERS, VISIT_ROW, ("Urgencias", 123, "Otro"), ("Urgencias", "J189", "Tos")
    )
    main_catalog = workbook(
        CATALOG_HEADERS, ("J189", None, "Bajas"), (123, "Respiratorio"), ("123", "No")
    )
    annex = workbook(
        CATALOG_HEADERS[:3], ("J189", "Tarde"), ("J00X", "Respiratorio", "Altas")
    )
    data_dir = make_data(
        **delivered(extract, extract, b""), **make_catalog_files(main_catalog, annex)
    )
    assert collect_sorted_rows(
        workbook_to_workbook_report(spark, data_dir, out_dir).drop("service")
    ) == [
        (1, "123", 2, "Otro", "Respiratorio", None, 4, 50.0, 6, 4 / 6 * 100),
        (2, "J00X", 2, "Resfriado", None, "Altas", None, 50.0, None, None),
        (3, "J189", 2, "Tos", None, "Bajas", None, None, None, None),
    ]
    assert Table(spark, f"{out_dir}/rejected_files").read().count() == 1
    (folder,) = {
        path.parent
        for path in get_published_paths(spark, out_dir, "service_workbooks").values()
    }
    titles = ["Cirugia", "Consulta externa", "Internacion", "Urgencias"]
    assert sorted(folder.iterdir()) == [
        folder / f"{title}_processed.xlsx" for title in titles
    ]
    values, merged_ranges = first_sheet(
        (folder / "Cirugia_processed.xlsx").read_bytes()
    )
    assert (list(values.values()), merged_ranges) == (REPORT_HEADERS, set())

    workbook_to_workbook_report(
        spark, data_dir, out_dir, services=["surgery"], load_catalog=True
    )
    current_paths = get_published_paths(spark, out_dir, "service_workbooks").values()
    assert [path.parent == folder for path in current_paths] == [
        False,
        True,
        True,
        True,
    ]


def test_workbook_report_from_inbox_with_suggested_grouping(spark, tmp_path, out_dir):
    inbox = tmp_path / "extractos"
    catalog_path = tmp_path / "CIE10 AGRUPADO.xlsx"
    inbox.mkdir()
    (inbox / WORKBOOK_NAME).write_bytes(
        workbook(HEADERS, VISIT_ROW, ("Urgencias", "Z999", "Otro"))
    )
    catalog_path.write_bytes(
        workbook(CATALOG_HEADERS, ("J00X", "Respiratorio", "Altas", "Agudas"))
    )
    options = {
        "variant": "matched",
        "grouping": "suggested_group",
        "services": ["emergency"],
    }
    report_df = workbook_to_workbook_report(
        spark, "", out_dir, inbox=str(inbox), catalog_path=str(catalog_path), **options
    )
    assert collect_sorted_rows(report_df, "code", "category", "total_count") == [
        ("J00X", "Agudas", 1)
    ]


def test_frequency_workbook_uses_service_headers(spark, make_data, out_dir):
    extract = workbook(
        HEADERS, ("Urgencias", "A09X"), VISIT_ROW, VISIT_ROW, ("Control", "J00X", "Tos")
    )
    ranked_df = frequency_workbook(spark, make_data(**delivered(extract)), out_dir)
    assert collect_sorted_rows(ranked_df) == [
        (1, "J00X", 2, "Resfriado"),
        (2, "A09X", 0, None),
    ]
    path = get_published_paths(spark, out_dir, "emergency_frequency")["resultados.xlsx"]
    values, merged_ranges = first_sheet(path.read_bytes())
    assert [values[1, column] for column in "ABC"] == [
        "Cod Diag Princl",
        "Count",
        "Diag.Princ",
    ]
    assert not merged_ranges


def test_clean_catalog_workbook_is_reusable_as_report_input(spark, make_data, out_dir):
    main_catalog = workbook(
        CATALOG_HEADERS, ("J00X", "Respiratorio", "Altas", "Agudas")
    )
    annex = workbook(CATALOG_HEADERS[:3], ("J00X", "Tarde"))
    data_dir = make_data(
        **delivered(workbook(HEADERS, VISIT_ROW)),
        **make_catalog_files(main_catalog, annex),
    )
    cleaned_df = clean_catalog_workbook(spark, data_dir, out_dir)
    assert collect_sorted_rows(cleaned_df) == [
        (1, "J00X", "Respiratorio", "Altas"),
        (2, "J00X", "Tarde", None),
    ]
    path = get_published_paths(spark, out_dir, "catalog_workbook_by_category")[
        "CID10_clean.xlsx"
    ]
    options = {"catalog_path": str(path), "code_header": "Codigo_Diagnostico"}
    report_df = workbook_to_workbook_report(spark, data_dir, out_dir, **options)
    assert collect_sorted_rows(report_df, "category") == [("Respiratorio",)]


@pytest.mark.parametrize(
    ("annex", "message"),
    [(b"", "unreadable"), (workbook(CATALOG_HEADERS[:2]), "SUBCATEGORÍA")],
    ids=["unreadable", "missing header"],
)
def test_invalid_catalog_file_fails_job(spark, make_data, out_dir, annex, message):
    data_dir = make_data(**make_catalog_files(workbook(CATALOG_HEADERS), annex))
    with pytest.raises(ValueError, match=message):
        workbook_to_workbook_report(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_combine_fills_merged_cells_and_rejects_files_with_missing_headers(
    spark, tmp_path, out_dir
):
    input_files = {
        "Urgencias_facility_1.xlsx": workbook(
            REPORT_HEADERS,
            ("J00X", 4, "Resfriado", "NA"),
            ("J00X", 4, "Catarro"),
            ("J189", 1, "Tos", "left over under the merge"),
            ("Z999", 5, "Otro"),
            merged=["D2:D4"],
        ),
        "Urgencias_facility_2.xlsx": workbook(
            REPORT_HEADERS, ("J00X", 2, "NA"), merged=["C2:D2"]
        ),
        "Urgencias_facility_3.xlsx": workbook(
            REPORT_HEADERS[:-1], ("J00X", 100, "Tos", "NA")
        ),
    }
    (tmp_path / "sent").mkdir()
    for name, content in input_files.items():
        (tmp_path / "sent" / name).write_bytes(content)
    with pytest.warns(UserWarning, match="1 workbook"):
        totals_df = combine_report_workbooks(spark, f"{tmp_path}/sent", out_dir)
    assert collect_sorted_rows(totals_df) == [
        ("emergency", None, 1, 1, 5, 5),
        ("emergency", "NA", 2, 2, 11, 7),
    ]
    rejected_df = Table(spark, f"{out_dir}/rejected_reports").read()
    assert collect_sorted_rows(rejected_df, "file_name", "detail") == [
        ("Urgencias_facility_3.xlsx", "GROUP_PERCENTAGE")
    ]
