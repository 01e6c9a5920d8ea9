"""Report layout: values that repeat across consecutive rows are displayed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from wardtally.operators.groups import GroupedFrame

# Columns that are constant within a category run and within a whole report, respectively.
RUN_COLUMNS = ("category", "category_count", "category_pct_of_total")
REPORT_LEVEL_COLUMNS = ("total_count",)


def with_run_boundaries(report: GroupedFrame) -> GroupedFrame:
    """Add the first and last position of each row's run, and the report's last position.

    A run is a sequence of consecutive rows with the same category; an uncategorised row is its own
    run. Runs are found by gaps-and-islands: the position minus the row number within the category
    is constant in a run and differs between that category's runs.
    """
    run_id = expr(
        "CASE WHEN category IS NULL THEN position ELSE position - _number END"
    )
    return (
        report.with_totals(report_last=F.max("position"))
        .with_position(["position"], within=["category"], name="_number")
        .transform(lambda df: df.withColumn("_run", run_id))
        .with_totals(
            within=["category", "_run"],
            run_first=F.min("position"),
            run_last=F.max("position"),
        )
        .transform(lambda df: df.drop("_number", "_run"))
    )


def get_merge_ranges(report_with_runs: DataFrame, by: list[str]) -> DataFrame:
    """Return the row ranges to merge: every run of two or more rows, and every whole report."""
    candidate_ranges = """stack(
        2,
        'category', category, run_last, position = run_first AND run_last > run_first,
        'report', NULL, report_last, position = 1
    ) AS (span_kind, category, last_position, starts_here)"""
    return (
        report_with_runs.selectExpr(*by, "position AS first_position", candidate_ranges)
        .filter("starts_here")
        .select(*by, "span_kind", "category", "first_position", "last_position")
    )


def nullify_repeated_values(report_with_runs: DataFrame) -> DataFrame:
    """Set run values to null after a run's first row, and the grand total after the report's."""
    is_run_start = expr("position = run_first")
    is_report_start = expr("position = 1")
    return report_with_runs.withColumns(
        {name: when(is_run_start, col(name)) for name in RUN_COLUMNS}
        | {name: when(is_report_start, col(name)) for name in REPORT_LEVEL_COLUMNS}
    )
