"""Split a backlog into consecutive batches so that a long load can commit incrementally."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

Arrival = date | int


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> dict[Arrival | None, DataFrame]:
    """Split ``df`` into up to ``num_batches`` batches covering equal ranges of ``arrival_col``.

    The column must hold non-null dates, timestamps or numbers. Each row belongs to exactly one
    batch, keyed by its inclusive upper bound. Empty input gives one empty batch keyed by ``None``.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    low, high = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if low is None:
        return {None: df}
    ends = sorted(
        {low + (high - low) * step // num_batches for step in range(1, num_batches + 1)}
    )
    return {
        end: filter_by_arrival(df, arrival_col, start, end)
        for start, end in zip([None, *ends], ends)
    }


def filter_by_arrival(
    df: DataFrame, arrival_col: str, after: Arrival | None, until: Arrival | None = None
) -> DataFrame:
    """Return rows with ``after < arrival_col <= until``. ``None`` leaves that side unbounded."""
    data_type = df.schema[arrival_col].dataType
    if after is not None:
        df = df.filter(col(arrival_col) > lit(str(after)).cast(data_type))
    if until is not None:
        df = df.filter(col(arrival_col) <= lit(str(until)).cast(data_type))
    return df
