"""The category report: diagnosis counts with category totals and shares.

A report has one row per code and distinct label, and each of those rows shows the code's full
count. Totals sum over *rows*, so a code with three labels is counted three times. This is the
hospital's established convention; use ``frequency.collapse_labels`` to avoid double counting.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr

from wardtally.functions.shares import percent
from wardtally.operators.catalog import join_catalog
from wardtally.operators.columns import require_columns
from wardtally.operators.frequency import attach_labels, frequency_order
from wardtally.operators.groups import GroupedFrame, ShuffleStrategy
from wardtally.operators.joins import aggregate_by

# Report columns in sheet order, mapped to the headers that hospital staff use.
REPORT_HEADERS = {
    "code": "Codigo_Diagnostico",
    "code_count": "Count",
    "label": "Diagnostico",
    "category": "CATEGORÍA",
    "subcategory": "SUBCATEGORÍA",
    "category_count": "SUM_COUNT",
    "pct_of_category": "PERCENTAGE_GROUP",
    "total_count": "TOTAL_COUNT",
    "category_pct_of_total": "GROUP_PERCENTAGE",
}

REPORT_COLUMNS = ("position", *REPORT_HEADERS)


class ReportVariant(StrEnum):
    """How a report handles uncategorised codes."""

    INCLUSIVE = "inclusive"
    """Sort them last and include them in the grand total. Each category's rows stay together."""

    MATCHED = "matched"
    """Drop them before computing totals. Categories with equal totals may interleave."""


def get_report_sort_order(variant: ReportVariant) -> list[Column]:
    """Return the sort order: largest category first, then most frequent code."""
    category_tiebreaker = (
        [asc_nulls_last("category")] if variant == ReportVariant.INCLUSIVE else []
    )
    return [desc_nulls_last("category_count"), *category_tiebreaker, *frequency_order()]


def with_categories(rows: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Add ``category`` and ``subcategory`` from the catalog entries."""
    return join_catalog(rows, catalog_entries, ["category", "subcategory"])


def only_categorised(rows: DataFrame) -> DataFrame:
    """Drop rows whose code has no catalog entry, or an entry with a null category."""
    return rows.filter("category IS NOT NULL")


def compute_category_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate report rows to one row per category, with its ``category_count``."""
    require_columns(rows, [*by, "category", "code_count"], "The report")
    return aggregate_by(
        only_categorised(rows), [*by, "category"], category_count=F.sum("code_count")
    )


def with_category_count(report: GroupedFrame) -> GroupedFrame:
    """Add the category total to every row; null for uncategorised rows."""
    categorised_count = expr("CASE WHEN category IS NOT NULL THEN code_count END")
    return report.with_totals(
        within=["category"], category_count=F.sum(categorised_count)
    )


def with_total_count(report: GroupedFrame) -> GroupedFrame:
    """Add the report's grand total to every row."""
    return report.with_totals(total_count=F.sum("code_count"))


def with_code_share(rows: DataFrame) -> DataFrame:
    """Add ``pct_of_category``, the code's share of its category."""
    return rows.withColumn("pct_of_category", percent("code_count", "category_count"))


def with_category_share(rows: DataFrame) -> DataFrame:
    """Add ``category_pct_of_total``, the category's share of the report."""
    return rows.withColumn(
        "category_pct_of_total", percent("category_count", "total_count")
    )


def build_report(
    label_counts: DataFrame,
    catalog_entries: DataFrame,
    by: Sequence[str] = (),
    variant: ReportVariant = ReportVariant.INCLUSIVE,
    shuffle: ShuffleStrategy | None = None,
) -> GroupedFrame:
    """Build one category report per value of ``by``, each with its own totals and positions.

    Extra columns of ``label_counts`` are passed through. ``shuffle`` assigns reports to
    partitions, as in :meth:`GroupedFrame.of_stored`.
    """
    variant = ReportVariant(variant)
    labelled = attach_labels(label_counts, by, shuffle)
    report = labelled.transform(lambda rows: with_categories(rows, catalog_entries))
    if variant == ReportVariant.MATCHED:
        report = report.transform(only_categorised)
    return (
        with_total_count(with_category_count(report.store_heavy()))
        .with_position(get_report_sort_order(variant))
        .transform(with_code_share)
        .transform(with_category_share)
    )
