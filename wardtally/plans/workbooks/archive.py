"""A typed archive of all data in the xlsx extracts.

Each row is stored as a map from header to cell. A cell is a struct with one field per data type,
of which only the matching field is set. This supports any number of headers without coercing values
or rewriting existing rows. :func:`pivot_cells_to_columns` presents the archive as a wide table
whose schema evolves with the sheets.
"""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    struct,
    transform_values,
    when,
)

from wardtally.functions.text import normalise_words
from wardtally.operators.batches import split_by_arrival
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import resolve_output_folder
from wardtally.sinks.table import Table
from wardtally.sources.sheets import IS_DATA_ROW, IS_HEADER_ROW, read_typed_cells
from wardtally.sources.workbook_files import read_extract_files
from wardtally.sources.workbooks import with_service

_PROVENANCE_COLUMNS = (
    "file_id",
    "folder",
    "file_name",
    "loaded_at",
    "service",
    "sheet_row",
)

# The Spark SQL type used to store each kind of cell.
_SPARK_TYPES_BY_KIND = {
    "boolean": "boolean",
    "whole": "bigint",
    "decimal": "double",
    "date": "timestamp_ntz",
    "text": "string",
}
_MAX_EXACT_DOUBLE_INT = 2**53


def workbook_typed_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Load all columns of all xlsx extracts into one typed table with an evolving schema."""
    out_dir = resolve_output_folder(spark, out_dir)
    files = read_extract_files(spark, data_dir, inbox)
    archive = get_archive_table(spark, out_dir)
    for batch in split_by_arrival(files, "loaded_at", batches).values():
        archive_workbooks(archive, batch)
    return pivot_cells_to_columns(archive.read().filter(IS_DATA_ROW))


def get_archive_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the archive: each file's data rows, plus a header row with any read ``problem``."""
    return Table(spark, f"{out_dir}/typed_archive")


def archive_workbooks(archive: Table, files: DataFrame) -> None:
    """Append the files that have not been archived yet."""
    if archive.exists():
        files = files.join(archive.read().filter(IS_HEADER_ROW), "file_id", "left_anti")
    cells = transform_values("cells", lambda _, cell: _cast_cell(cell)).alias("cells")
    archive.append(
        read_typed_cells(with_service(files)).select(
            *_PROVENANCE_COLUMNS, "problem", cells
        )
    )


def pivot_cells_to_columns(
    df: DataFrame, headers: Sequence[str] | None = None
) -> DataFrame:
    """Pivot archived cells to one column per header and type, optionally limited to ``headers``.

    For example, text in the numeric column ``edad`` goes to ``edad_2``. Integers share a column
    with decimals only if they can all be cast to double without losing precision. Each column's
    comment holds its original header.
    """
    cells = df.selectExpr("explode(cells) AS (header, cell)")
    header_stats = aggregate_by(
        cells if headers is None else cells.filter(col("header").isin(*headers)),
        ["header", array_join(normalise_words("header"), "_").alias("name")],
        inexact=count_if(
            ~col("cell.whole").between(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT)
        ),
        **{kind: F.count(f"cell.{kind}") for kind in _SPARK_TYPES_BY_KIND},
    )
    columns = {name: col(name) for name in _PROVENANCE_COLUMNS}
    for stats in sorted(header_stats.collect()):
        cell = col("cells")[stats.header]
        values_by_kind = {
            kind: cell[kind] for kind in _SPARK_TYPES_BY_KIND if stats[kind]
        }
        if stats.whole and stats.decimal and not stats.inexact:
            values_by_kind["decimal"] = coalesce(
                values_by_kind["decimal"], values_by_kind.pop("whole").cast("double")
            )
        base_name = stats.name or "column"
        for value in values_by_kind.values():
            candidate_names = chain(
                [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
            )
            name = next(name for name in candidate_names if name not in columns)
            columns[name] = value.alias(name, metadata={"comment": stats.header})
    return df.select(*columns.values())


def _cast_cell(cell: Column) -> Column:
    # Integers that overflow 64 bits are read as decimals. Store them as text to keep every digit.
    overflows_bigint = (cell.kind == "decimal") & cell.text.rlike(r"^-?\d{19,}$")
    resolved_kind = when(overflows_bigint, "text").otherwise(cell.kind)
    return struct(
        *(
            when(resolved_kind == kind, cell.text).cast(spark_type).alias(kind)
            for kind, spark_type in _SPARK_TYPES_BY_KIND.items()
        )
    )
