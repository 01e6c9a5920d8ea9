"""Single-sheet xlsx writer. Spark expressions serialise rows to XML, and Python only zips them."""

import zipfile
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase
from typing import BinaryIO
from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PATH = "xl/worksheets/sheet1.xml"

# All archive entries except the worksheet. Cell style 1 centres a value in its merged range.
_STATIC_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
        <Default Extension="rels"
            ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Default Extension="xml" ContentType="application/xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>
        <Override PartName="/{_SHEET_PATH}" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>
    </Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/>
    </Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">
        <sheets><sheet name="Sheet" sheetId="1" r:id="rId1"/></sheets>
    </workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/>
    </Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NAMESPACE}">
        <fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
        <fills count="2">
            <fill><patternFill patternType="none"/></fill>
            <fill><patternFill patternType="gray125"/></fill>
        </fills>
        <borders count="1"><border/></borders>
        <cellStyleXfs count="1"><xf/></cellStyleXfs>
        <cellXfs count="2">
            <xf xfId="0"/>
            <xf xfId="0" applyAlignment="1"><alignment horizontal="center" vertical="center"/></xf>
        </cellXfs>
        <cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>
    </styleSheet>""",
}

_TEXT_CELL_TAGS = (' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_NUMBER_CELL_TAGS = ("><v>", "</v></c>")
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ILLEGAL_XML_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"
_NEEDS_ESCAPE_PATTERN = r"[\x00-\x1f&<>_\x{fffe}\x{ffff}]"


def build_row_xml(
    row_number: Column, schema: StructType, row_spans: Mapping[str, Column]
) -> Column:
    """Build the XML for a sheet row of up to 26 columns, omitting cells with null values."""
    cells = []
    for index, field in enumerate(schema):
        is_numeric = isinstance(field.dataType, NumericType)
        opening_tags, closing_tags = (
            _NUMBER_CELL_TAGS if is_numeric else _TEXT_CELL_TAGS
        )
        value = col(field.name) if is_numeric else _escape_cell_text(col(field.name))
        style = (
            when(row_spans[field.name] > 0, ' s="1"').otherwise("")
            if field.name in row_spans
            else ""
        )
        cell_prefix = _concat_fragments(
            f'<c r="{ascii_uppercase[index]}', row_number, '"'
        )
        cells.append(
            _concat_fragments(cell_prefix, style, opening_tags, value, closing_tags)
        )
    return _concat_fragments(
        '<row r="', row_number, '">', concat_ws("", *cells), "</row>"
    )


def merged_ranges(
    row_number: Column, schema: StructType, row_spans: Mapping[str, Column]
) -> Column:
    """Build the merged ranges (e.g. ``D2:D5``) starting at a row, sized by ``row_spans``."""
    ranges = [
        _concat_fragments(
            letter, row_number, f":{letter}", row_number + row_spans[name] - 1
        )
        for letter, name in zip(ascii_uppercase, schema.names)
        if name in row_spans
    ]
    return array_compact(array(*ranges).cast("array<string>"))


def write_sheet(
    output_file: BinaryIO,
    headers: Sequence[str],
    chunks: Iterable[tuple[list[str], list[str]]],
) -> tuple[int, int]:
    """Stream chunks of row XML and merged ranges to a file, and return the row and range counts."""
    row_count, ranges = 0, []
    header_xml = "".join(
        f'<c r="{letter}1"{escape(header).join(_TEXT_CELL_TAGS)}'
        for letter, header in zip(ascii_uppercase, headers)
    )
    with zipfile.ZipFile(
        output_file, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for name, content in _STATIC_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + content)
        with archive.open(_SHEET_PATH, "w") as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'.encode()
            )
            sheet.write(f'<row r="1">{header_xml}</row>'.encode())
            for rows, chunk_ranges in chunks:
                sheet.write("".join(rows).encode())
                row_count += len(rows)
                ranges += chunk_ranges
            sheet.write(b"</sheetData>")
            if ranges:
                merge_xml = "".join(
                    f'<mergeCell ref="{cell_range}"/>' for cell_range in ranges
                )
                sheet.write(
                    f'<mergeCells count="{len(ranges)}">{merge_xml}</mergeCells>'.encode()
                )
            sheet.write(b"</worksheet>")
    return row_count, len(ranges)


def _escape_cell_text(text: Column) -> Column:
    """Escape cell text for XML, encoding illegal characters in the OOXML form ``_x001B_``."""
    escaped_text = regexp_replace(text, "_(?=x[0-9a-fA-F]{4})", "_x005F_")
    for character, entity in _XML_ENTITIES.items():
        escaped_text = replace(escaped_text, lit(character), lit(entity))

    def escape_illegal_character(character: Column) -> Column:
        hex_escape = format_string("_x%04X_", F.ascii(character))
        return when(character.rlike(_ILLEGAL_XML_PATTERN), hex_escape).otherwise(
            character
        )

    fully_escaped_text = array_join(
        transform(split(escaped_text, ""), escape_illegal_character), ""
    )
    return (
        when(~text.rlike(_NEEDS_ESCAPE_PATTERN), text)
        .when(text.rlike(_ILLEGAL_XML_PATTERN), fully_escaped_text)
        .otherwise(escaped_text)
    )


def _concat_fragments(*fragments: str | Column) -> Column:
    return concat(*map(lit, fragments))
