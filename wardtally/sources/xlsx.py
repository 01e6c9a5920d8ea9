"""Parse the first sheet of an xlsx file. No other part of workbook loading runs in Python."""

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_SHEET_ROWS = 1_048_576

# Exceptions raised when parsing bytes that are not a complete, valid xlsx file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

Cell = tuple[str, str]
"""A cell's type (text, whole, decimal, boolean, date or error) and its value as text."""


class Sheet(NamedTuple):
    """A parsed sheet. Columns are keyed by letter, and dates are days since ``day_zero``."""

    headers: dict[str, str]
    cells: dict[str, dict[int, Cell]]
    last_row: int
    merged_ranges: list[str]
    day_zero: datetime


def read_sheet(
    content: bytes, selected_headers: Collection[str] | None = None
) -> Sheet:
    """Read the first sheet in workbook order, pruning columns to ``selected_headers`` if given."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        headers, cells, merged_ranges, selected_columns = (
            {},
            defaultdict(dict),
            [],
            None,
        )
        row_number = last_row = 0
        for element in workbook.elements(workbook.first_sheet, "row", "mergeCell"):
            if "ref" in element.attrib:
                merged_ranges.append(element.get("ref"))
                continue
            prev_row_number, row_number = row_number, int(
                element.get("r", row_number + 1)
            )
            if not prev_row_number < row_number <= MAX_SHEET_ROWS:
                raise ValueError(
                    f"row {row_number} is out of order or outside the sheet"
                )
            row = workbook.cells(element, selected_columns)
            # Unselected columns are only parsed to check whether the row is blank.
            if _has_values(row) or _has_values(workbook.cells(element)):
                last_row = row_number
            if row_number == 1:
                headers = {
                    column: text
                    for column, (cell_type, text) in row.items()
                    if text and cell_type != "error"
                }
                selected_columns = selected_headers and {
                    column
                    for column, text in headers.items()
                    if text in selected_headers
                }
                continue
            for column, cell in row.items():
                if cell[0] != "error":
                    cells[column][row_number] = cell
        return Sheet(headers, cells, last_row, merged_ranges, workbook.day_zero)


def _next_column(letters: str) -> str:
    """Return the next column's letters, e.g. ``A`` for an empty string and ``AA`` for ``Z``."""
    if not letters:
        return "A"
    if letters[-1] == "Z":
        return _next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1)


class _Workbook:
    """An xlsx archive reader that resolves cells against shared strings and styles."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        path = self._links("")["officeDocument"]
        root = ElementTree.fromstring(archive.read(path))
        self._space = root.tag.removesuffix("workbook")
        rels = self._links(path)
        sheet = root.findall("{*}sheets/{*}sheet")[0]
        self.first_sheet = [
            rels[rel_id] for key, rel_id in sheet.items() if key.endswith("}id")
        ][0]

        uses_1904_epoch = any(child.get("date1904") in ("1", "true") for child in root)
        self.day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._date_styles = (
            self._find_date_styles(rels["styles"]) if "styles" in rels else set()
        )
        string_items = (
            self.elements(rels["sharedStrings"], "si")
            if "sharedStrings" in rels
            else ()
        )
        self._shared = [self._text(item) for item in string_items]

    def elements(self, path: str, *names: str) -> Iterator[Element]:
        """Stream the named elements of an archive part without loading its full XML into memory."""
        tags = {self._space + name for name in names}
        with self._archive.open(path) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag in tags:
                    yield element
                    element.clear()

    def cells(
        self, row: Element, columns: Collection[str] | None = None
    ) -> dict[str, Cell]:
        """Return a row's populated cells by column letter, limited to ``columns`` if given."""
        row_cells, column = {}, ""
        for node in row:
            column = node.get("r", "").rstrip(string.digits) or _next_column(column)
            if (columns is None or column in columns) and (cell := self._value(node)):
                row_cells[column] = cell
        return row_cells

    def _value(self, node: Element) -> Cell | None:
        """Parse a cell's type and value, using the cached result for formulas."""
        cell_type = node.get("t", "n")
        if cell_type == "inlineStr":
            item = node.find(self._space + "is")
            return None if item is None else ("text", self._text(item))
        raw_value = node.findtext(self._space + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return "text", self._shared[int(raw_value)]
        if cell_type == "n":
            cell_type, text = _number(raw_value)
            return ("date" if node.get("s") in self._date_styles else cell_type), text
        if cell_type == "b":
            return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE"
        return ("error" if cell_type == "e" else "text"), _unescape_cell_text(raw_value)

    def _text(self, item: Element) -> str:
        text = item.findtext(self._space + "t", "")
        for run in item.findall(self._space + "r"):
            text += run.findtext(self._space + "t", "")
        return _unescape_cell_text(text)

    def _links(self, path: str) -> dict[str, str]:
        """Return the relationship targets of ``path``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(path)
        rels_xml = self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        return {
            key: posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            for rel in ElementTree.fromstring(rels_xml)
            for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
        }

    def _find_date_styles(self, path: str) -> set[str]:
        styles = ElementTree.fromstring(self._archive.read(path))
        format_ids = _DATE_FORMAT_IDS | {
            num_fmt.get("numFmtId")
            for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[dmyhs]", _FORMAT_LITERAL.sub("", num_fmt.get("formatCode", "")), re.I
            )
        }
        indexed_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in indexed_styles
            if style.get("numFmtId") in format_ids
        }


def _has_values(row: dict[str, Cell]) -> bool:
    return any(text for _, text in row.values())


def _number(raw_value: str) -> Cell:
    if raw_value.isdecimal() and len(raw_value) < 19:
        return "whole", raw_value.lstrip("0") or "0"
    if (
        not float(raw_value).is_integer()
        or (value := Decimal(raw_value)) != value.to_integral_value()
    ):
        return "decimal", raw_value
    return ("whole" if abs(value) < 2**63 else "decimal"), str(int(value))


def _unescape_cell_text(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
