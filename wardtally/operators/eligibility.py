"""Predicates that select encounters for reports. Nothing is trimmed, case-folded or deduplicated."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from wardtally.functions.lookups import kept_status


def is_eligible(eligible_status: str | None = None) -> Column:
    """Check whether the status equals ``eligible_status`` (default: the one for the row's service).

    The service is constant within an extract, so Spark pushes a simple predicate down to each scan.
    """
    return col("status").cast("string") == (
        kept_status() if eligible_status is None else eligible_status
    )


def has_diagnosis() -> Column:
    """Check whether the row has both a code and a label."""
    return expr("code IS NOT NULL AND label IS NOT NULL")


def is_counted() -> Column:
    """Check whether the row counts towards its code's total: it is eligible and has a diagnosis."""
    return is_eligible() & has_diagnosis()
