"""Tests for ingesting xlsx extracts. The corrupt files used here are synthetic."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.made_up import START
from tests.spreadsheets import (
    HEADERS,
    WORKBOOK_NAME,
    VISIT_ROW,
    RawCell,
    decoded_extracts,
    delivered,
    build_row_xml,
    workbook,
)
from wardtally.plans.workbooks.archive import get_archive_table, workbook_typed_archive
from wardtally.plans.workbooks.loading import (
    get_current_extracts_table,
    merge_workbooks,
    summarise_extracts,
    workbook_header_check,
    workbook_ingest,
    workbook_redelivery_merge,
)
from wardtally.services import get_service
from wardtally.sinks.table import Table
from wardtally.sources.workbook_files import read_extract_files
from wardtally.streaming.inbox import stream_workbook_inbox


@pytest.fixture(scope="module")
def sample_files(sample_dir) -> list[dict]:
    return decoded_extracts(sample_dir)


def get_counted_codes(file: dict) -> list[str]:
    required_status = get_service(file["service"]).kept_status
    return [
        code
        for status, code, label in file["rows"]
        if status == required_status and code and label
    ]


def test_ingest_on_sample_files(spark, sample_dir, sample_files):
    expected = [
        (file["file_id"], sheet_row, file["service"], *row)
        for file in sample_files
        for sheet_row, row in enumerate(file["rows"] or [], start=2)
    ]
    assert collect_sorted_rows(workbook_ingest(spark, sample_dir)) == sort_rows(
        expected
    )


@pytest.mark.filterwarnings("ignore:.*none of the wanted columns")
def test_header_check_on_sample_files(spark, sample_dir, sample_files):
    actual = collect_sorted_rows(
        workbook_header_check(spark, sample_dir), "file_id", "service", "verdict"
    )
    assert actual == sort_rows(
        (f["file_id"], f["service"], f["verdict"]) for f in sample_files
    )


def test_redelivery_merge_on_sample_files(spark, sample_dir, sample_files):
    versions_by_extract = defaultdict(list)
    for file in sorted(
        sample_files, key=lambda file: (file["loaded_at"], file["file_id"])
    ):
        versions_by_extract[file["folder"], file["file_name"]].append(file)
    expected = [
        (
            *key,
            f["file_id"],
            f["service"],
            len(versions),
            len(f["rows"]),
            len(get_counted_codes(f)),
        )
        for key, versions in versions_by_extract.items()
        for f in [file for file in versions if file["verdict"] == "ok"][-1:]
    ]
    assert collect_sorted_rows(
        workbook_redelivery_merge(spark, sample_dir)
    ) == sort_rows(expected)


def test_inbox_stream_on_sample_files(spark, sample_dir, sample_files):
    distinct_files = {
        (f["file_name"], f["file_bytes"]): f for f in sample_files if f["rows"]
    }.values()
    row_counts = Counter(
        (f["service"], code) for f in distinct_files for code in get_counted_codes(f)
    )
    file_counts = Counter(
        (f["service"], code)
        for f in distinct_files
        for code in set(get_counted_codes(f))
    )
    expected = [(*key, count, file_counts[key]) for key, count in row_counts.items()]
    assert collect_sorted_rows(stream_workbook_inbox(spark, sample_dir)) == sort_rows(
        expected
    )


def test_ingest_parses_all_cell_types(spark, make_data):
    rich_text = (
        "<r><rPr><b/></rPr><t>Neu</t></r><r><t>monía</t></r><rPh><t>sound</t></rPh>"
    )
    content = workbook(
        (
            "Diag.Princ",
            "Notas",
            "Cod Diag Princl",
            "Clase de consulta",
            "Cod Diag Princl",
        ),
        (RawCell('t="s"><v>0</v>'), None, "007", " Urgencias & ", "second column"),
        (
            RawCell(f't="inlineStr"><is>{rich_text}</is>'),
            None,
            123.0,
            RawCell("><v>1.50</v>"),
        ),
        (
            RawCell('t="str"><f>A2</f><v>cached</v>'),
            None,
            RawCell("><v>1E+3</v>"),
            RawCell("><f>A1</f>"),
        ),
        None,
        (RawCell('t="e"><v>#REF!</v>'), None, "N/A", "n/a "),
        ("line_x000D_break", None, RawCell('t="b"><v>1</v>'), ""),
        (None, "only a note"),
        ("", RawCell('s="1">'), RawCell("><f>A1</f>")),
        (),
        shared=f"<si>{rich_text}</si>",
    )
    ingested_df = workbook_ingest(spark, make_data(**delivered(content)))
    assert collect_sorted_rows(ingested_df, "sheet_row", "status", "code", "label") == [
        (2, " Urgencias & ", "007", "Neumonía"),
        (3, "1.50", "123", "Neumonía"),
        (4, None, "1000", "cached"),
        (5, None, None, None),
        (6, "n/a ", None, None),
        (7, None, "TRUE", "line\rbreak"),
        (8, None, None, None),
    ]


def test_missing_cell_and_row_references_are_inferred_from_position(spark, make_data):
    def build_row(*texts: str) -> str:
        cells = "".join(
            f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts
        )
        return f"<row>{'<c/>' * 25}{cells}</row>"

    last_row = '<row r="3"><c r="AA3"><v>5</v></c></row>'
    content = workbook(xml=build_row(*HEADERS) + build_row(*VISIT_ROW) + last_row)
    ingested_df = workbook_ingest(spark, make_data(**delivered(content)))
    assert collect_sorted_rows(ingested_df, "status", "code", "label") == [
        (None, "5", None),
        VISIT_ROW,
    ]


def test_invalid_files_are_recorded_as_rejected_and_yield_no_rows(
    spark, make_data, out_dir
):
    valid_xlsx = workbook(HEADERS, VISIT_ROW)
    valid_rows_xml = build_row_xml(1, HEADERS) + build_row_xml(2, VISIT_ROW)
    data_dir = make_data(
        **delivered(
            valid_xlsx,
            workbook(HEADERS),
            {"file_bytes": valid_xlsx, "file_name": "~$" + WORKBOOK_NAME},
            valid_xlsx[: len(valid_xlsx) // 2],
            b"",
            workbook(xml=valid_rows_xml + "<row><c>"),
            workbook(xml=valid_rows_xml + build_row_xml(9_999_999_999, VISIT_ROW)),
            workbook(
                ("Diag.Princ", "cod diag princl", "Clase de consulta", "Diag.Princ"),
                VISIT_ROW,
            ),
            workbook(("Edad", None, "", 7, "Edad", "NA"), VISIT_ROW),
            workbook(None, HEADERS, VISIT_ROW),
        )
    )
    all_headers = "|".join(HEADERS)
    expected = [
        (1, "ok", all_headers, ""),
        (2, "ok", all_headers, ""),
        (3, "unknown_name", None, None),
        *((file_id, "unreadable", None, None) for file_id in (4, 5, 6, 7)),
        (8, "missing_columns", "Clase de consulta|Diag.Princ", "Cod Diag Princl"),
        (9, "no_columns", "Edad|7|Edad|NA", all_headers),
        (10, "no_columns", "", all_headers),
    ]
    with pytest.warns(UserWarning, match="2 workbook"):
        assert (
            collect_sorted_rows(workbook_header_check(spark, data_dir).drop("service"))
            == expected
        )
    assert collect_sorted_rows(workbook_ingest(spark, data_dir, out_dir)) == [
        (1, 2, "emergency", *VISIT_ROW)
    ]
    rejected_df = Table(spark, f"{out_dir}/rejected_files").read()
    assert collect_sorted_rows(rejected_df, "file_id", "reason") == [
        row[:2] for row in expected[2:]
    ]


def test_ingest_handles_nested_paths_with_special_characters(spark, tmp_path, out_dir):
    surgery_xlsx = workbook(
        get_service("surgery").headers, ("NO REPETIDO", "K359", "Apendicitis")
    )
    files = {
        f"sede ñ/2024 + 50%/{WORKBOOK_NAME}": workbook(HEADERS, VISIT_ROW),
        "sede ñ/BD Cirugía.xlsx": surgery_xlsx,
        "vacío + 1%/BD Cirugía.xlsx": b"",
    }
    for name, content in files.items():
        path = Path(tmp_path, "bandeja", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    ingested_df = workbook_ingest(spark, "", out_dir, inbox=f"{tmp_path}/bandeja")
    assert collect_sorted_rows(ingested_df, "service", "code") == [
        ("emergency", "J00X"),
        ("surgery", "K359"),
    ]
    (rejected_row,) = Table(spark, f"{out_dir}/rejected_files").read().collect()
    assert (
        rejected_row.folder.endswith("/vacío + 1%")
        and rejected_row.reason == "unreadable"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (workbook_ingest, "rejected_files"),
        (stream_workbook_inbox, "inbox_rejected_files"),
    ],
)
def test_each_inbox_file_is_loaded_or_rejected_exactly_once(
    spark, tmp_path, out_dir, job, table
):
    valid_xlsx = workbook(HEADERS, VISIT_ROW)
    files = {
        WORKBOOK_NAME: valid_xlsx,
        f"_sede/{WORKBOOK_NAME}": valid_xlsx,
        f"vacía/{WORKBOOK_NAME}": b"",
    }
    files |= {"BD Urgencias.XLSX": valid_xlsx, "notas.txt": b"made-up notes"}
    for name, content in files.items():
        path = Path(tmp_path, "bandeja", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    for _ in range(2):
        assert job(spark, "", out_dir, inbox=f"{tmp_path}/bandeja").count() == 1
    assert collect_sorted_rows(
        Table(spark, f"{out_dir}/{table}").read(), "reason", "file_name"
    ) == [
        ("hidden", WORKBOOK_NAME),
        ("unknown_name", "BD Urgencias.XLSX"),
        ("unknown_name", "notas.txt"),
        ("unreadable", WORKBOOK_NAME),
    ]


@pytest.mark.parametrize("order", [[(1, 2), (3, 4, 5), (2, 3)], [(3, 5), (4, 1, 2)]])
def test_merge_keeps_latest_valid_version_regardless_of_batch_order(
    spark, make_data, out_dir, order
):
    redelivered_at = START + timedelta(days=40)
    data_dir = make_data(
        **delivered(
            workbook(HEADERS, VISIT_ROW, VISIT_ROW, VISIT_ROW),
            {"file_bytes": workbook(HEADERS, VISIT_ROW), "folder": "sede 2"},
            {
                "file_bytes": workbook(HEADERS, VISIT_ROW, ("Control",)),
                "loaded_at": redelivered_at,
            },
            {"file_bytes": b"cut off", "loaded_at": redelivered_at},
            {"file_bytes": workbook(HEADERS), "folder": "sede 2"},
        )
    )
    files_df = read_extract_files(spark, data_dir)
    table = get_current_extracts_table(spark, out_dir)
    for file_ids in order:
        merge_workbooks(table, files_df.filter(files_df.file_id.isin(*file_ids)))
    assert collect_sorted_rows(summarise_extracts(table.read())) == [
        ("sede 1", WORKBOOK_NAME, 3, "emergency", 3, 2, 1),
        ("sede 2", WORKBOOK_NAME, 5, "emergency", 2, 0, 0),
    ]


def test_archive_infers_types_and_evolves_schema(spark, make_data, out_dir):
    first_xlsx = workbook(
        ("Edad", "Fecha atención", "Peso", "Edad", "Alta"),
        (
            40,
            RawCell('s="1"><v>45455.5</v>'),
            70,
            "x",
            RawCell('t="b"><v>0</v>'),
            "stray",
        ),
        ("N/A", RawCell('s="2"><v>45456</v>'), RawCell('s="3"><v>3.25</v>')),
    )
    second_xlsx = workbook(
        ("Edad", "Fecha atención", "service"),
        ("cuarenta", RawCell('s="1"><v>1</v>'), "007"),
        (41,),
        from_1904=True,
    )
    later_delivery = {"file_bytes": second_xlsx, "loaded_at": START + timedelta(days=9)}
    data_dir = make_data(**delivered(first_xlsx, later_delivery, b"cut off"))
    archive_df = workbook_typed_archive(spark, data_dir, out_dir)
    columns = [
        "edad",
        "edad_2",
        "fecha_atencion",
        "peso",
        "edad_d",
        "alta",
        "f",
        "service_2",
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(archive_df, "file_id", "sheet_row", *columns)
    ] == [
        (40, None, datetime(2024, 6, 12, 12), 70.0, "x", False, "stray", None),
        (None, None, datetime(2024, 6, 13), 3.25, None, None, None, None),
        (None, "cuarenta", datetime(1904, 1, 2), None, None, None, None, "007"),
        (41, None, None, None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        workbook_typed_archive(spark, data_dir, out_dir, batches=1)
    ) == collect_sorted_rows(archive_df)
    errors_df = get_archive_table(spark, out_dir).read().filter("problem IS NOT NULL")
    assert collect_sorted_rows(errors_df, "file_id") == [(3,)]


def test_archive_infers_types_for_wide_sheets(spark, make_data):
    header_cells = "".join(
        f'<c t="inlineStr"><is><t>H{n}</t></is></c>' for n in range(600)
    )
    value_cells = "".join(f"<c><v>{n}</v></c>" for n in range(600))
    data_dir = make_data(
        **delivered(workbook(xml=f"<row>{header_cells}</row><row>{value_cells}</row>"))
    )
    (row,) = workbook_typed_archive(spark, data_dir).collect()
    assert [row[f"h{n}"] for n in range(600)] == list(range(600))


def test_archive_preserves_integer_precision(spark, make_data):
    data_dir = make_data(
        **delivered(workbook(("Peso",), (2**53 + 1,), (1.5,), (2**64 + 1,)))
    )
    archive_df = workbook_typed_archive(spark, data_dir)
    assert collect_sorted_rows(archive_df, "sheet_row", "peso", "peso_2", "peso_3") == [
        (2, 2**53 + 1, None, None),
        (3, None, 1.5, None),
        (4, None, None, str(2**64 + 1)),
    ]
