"""Select, rename and validate columns whose names come from spreadsheets.

These names may contain spaces, accents and dots. Matching is exact and case-sensitive.
"""

import warnings
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a table or sheet is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str], file: str | None = None):
        location = f" (in {file})" if file else ""
        super().__init__(f"{source} lacks the columns: {', '.join(missing)}{location}")


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``. Only checks the schema."""
    if not isinstance(df, DataFrame):
        raise ValueError(f"{source} must be a DataFrame, not {type(df).__name__}")
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(source, missing)


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist, in the given order. If none do, warn and return ``df``."""
    existing = [name for name in columns if name in df.columns]
    if not existing:
        warnings.warn(
            f"None of these columns exists: {', '.join(columns)}", stacklevel=2
        )
        return df
    return df.select(*map(quoted, existing))


def select_as(
    df: DataFrame, column_map: Mapping[str, str], source: str = "The table"
) -> DataFrame:
    """Select and rename columns. ``column_map`` maps output names to required input columns."""
    require_columns(df, column_map.values(), source)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in column_map.items())
    )
