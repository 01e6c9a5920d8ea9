"""Builders for xlsx test files, and a reference reader that shares no code with the library."""

import io
import re
import string
import zipfile
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from tests.made_up import START
from wardtally.services import SERVICES
from wardtally.sources.sheets import NULL_MARKERS

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# An emergency extract's file name and headers, and a synthetic visit row.
WORKBOOK_NAME = "BD Urgencias.xlsx"
HEADERS = ("Clase de consulta", "Cod Diag Princl", "Diag.Princ")
VISIT_ROW = ("Urgencias", "J00X", "Resfriado")


class RawCell(str):
    """The XML of a cell after its address, such as ``t="e"><v>#REF!</v>``."""


def build_row_xml(row_number: int, values) -> str:
    """Build the XML for one row. Strings are stored inline and ``None`` cells are omitted."""

    def build_cell_xml(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
        return f"><v>{value}</v>"

    cells = (
        f'<c r="{letter}{row_number}" {build_cell_xml(value)}</c>'
        for letter, value in zip(string.ascii_uppercase, values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def workbook(
    *rows, shared: str = "", merged=(), xml: str = "", from_1904: bool = False
) -> bytes:
    """Build a workbook whose first sheet is stored as ``sheet2.xml``, omitting ``None`` rows."""
    xml = xml or "".join(
        build_row_xml(n, row) for n, row in enumerate(rows, 1) if row is not None
    )
    merge_cells_xml = "".join(
        f'<mergeCell ref="{cell_range}"/>' for cell_range in merged
    )

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="r{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return (
            f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'
        )

    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELS_NS}">
            <workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Datos" r:id="r1"/><sheet name="Borrador" r:id="r0"/></sheets>
        </workbook>""",
        "xl/styles.xml": f"""<styleSheet xmlns="{MAIN_NS}">
            <numFmts>
                <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
                <numFmt numFmtId="165" formatCode="[Red]0 &quot;días&quot;"/>
            </numFmts>
            <cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
        </styleSheet>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f"""<worksheet xmlns="{MAIN_NS}">
            <sheetData>{xml}</sheetData><mergeCells>{merge_cells_xml}</mergeCells>
        </worksheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part in parts.items():
            archive.writestr(zipfile.ZipInfo(name), part)
    return buffer.getvalue()


def delivered(*files: bytes | dict) -> dict:
    """Build the ``extract_workbooks`` table from file contents or dicts of column overrides."""
    defaults = {"folder": "sede 1", "file_name": WORKBOOK_NAME, "loaded_at": START}
    overrides = (
        file if isinstance(file, dict) else {"file_bytes": file} for file in files
    )
    rows = [
        defaults | {"file_id": file_id} | file
        for file_id, file in enumerate(overrides, start=1)
    ]
    return {"extract_workbooks": rows}


def first_sheet(content: bytes) -> tuple[dict[tuple[int, str], str | float], set[str]]:
    """Return the first sheet's values, keyed by (row, column letters), and its merged ranges."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    rel_id = (
        parts["xl/workbook.xml"].find(".//{*}sheet").get(f"{{{DOCUMENT_RELS_NS}}}id")
    )
    target = (
        parts["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{rel_id}']").get("Target")
    )
    sheet = parts["xl/" + target.removeprefix("/xl/")]
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    converters = {
        "s": lambda v: shared_strings[int(v)],
        "str": str,
        "e": lambda _: "#N/A",
        None: float,
    }
    values = {}
    for cell in sheet.iterfind(".//{*}c"):
        column, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
        if cell.get("t") == "inlineStr":
            values[int(row), column] = "".join(cell.itertext())
        elif raw_value := cell.findtext("{*}v"):
            values[int(row), column] = converters[cell.get("t")](raw_value)
    return values, {merge.get("ref") for merge in sheet.iterfind(".//{*}mergeCell")}


def read_sheet_rows(content: bytes, required_headers) -> tuple[str, list[tuple] | None]:
    """Return a file's parse status and, if ``ok``, each data row's required columns as text."""

    def to_text(value):
        if isinstance(value, float):
            return str(int(value) if value.is_integer() else value)
        return None if value in NULL_MARKERS else value

    try:
        values, _ = first_sheet(content)
    except zipfile.BadZipFile:
        return "unreadable", None
    headers = {
        value: column for (row, column), value in reversed(values.items()) if row == 1
    }
    columns = [headers[name] for name in required_headers if name in headers]
    if len(columns) < len(required_headers):
        return "missing_columns" if columns else "no_columns", None
    row_numbers = range(
        2, 1 + max(row for (row, _), value in values.items() if value != "")
    )
    return "ok", [
        tuple(to_text(values.get((row, column))) for column in columns)
        for row in row_numbers
    ]


def decoded_extracts(data_dir: str) -> list[dict]:
    """Parse the extract files in ``data_dir``, adding ``service``, ``verdict`` and ``rows``."""
    files = pq.read_table(f"{data_dir}/extract_workbooks.parquet").to_pylist()
    for file in files:
        file.update(service=None, verdict="unknown_name", rows=None)
        for service in SERVICES:
            if service.workbook == file["file_name"]:
                status, rows = read_sheet_rows(file["file_bytes"], service.headers)
                file.update(service=service.name, verdict=status, rows=rows)
    return files
