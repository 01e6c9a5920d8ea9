"""Helpers that compare Spark results with expected rows or with a SQL statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples that may contain nulls. Floats are compared last because of rounding error."""

    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected) -> None:
    """Assert multiset equality with a float tolerance. ``actual`` must already be sorted."""
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def query(data_dir: str, sql: str):
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.execute(sql)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result matches the SQL query's column names, column order and rows."""
    expected = query(data_dir, sql)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def _close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
