"""Operations on small vectors stored as arrays of doubles."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    from_json,
    lit,
    sqrt,
    zip_with,
)


def array_literal(values: Sequence, data_type: str = "array<double>") -> Column:
    """Build an array literal from JSON, since ``F.lit`` sends elements to the JVM one at a time."""
    return from_json(lit(json.dumps(values)), data_type)


def mean_vector(vector: str, size: int) -> Column:
    """Aggregate a column of arrays of length ``size`` into their element-wise mean."""
    return expr(
        f"array({', '.join(f'avg({vector}[{index}])' for index in range(size))})"
    )


def scale_vector(vector: str | Column, factor: Column) -> Column:
    """Multiply a vector by a scalar."""
    return zip_with(vector, array_repeat(factor, F.size(vector)), lambda a, b: a * b)


def subtract_vectors(left: str | Column, right: str | Column) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return zip_with(left, right, lambda a, b: a - b)


def length(vector: str | Column) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
