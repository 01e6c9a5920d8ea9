"""Additional report views, returned as DataFrames without being published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from wardtally.operators.catalog import deduplicate_catalog, join_catalog
from wardtally.operators.columns import select_as
from wardtally.operators.eligibility import is_eligible
from wardtally.operators.frequency import (
    count_codes,
    count_labels,
    get_top_frequencies,
    collapse_labels,
)
from wardtally.operators.joins import aggregate_by
from wardtally.operators.layout import (
    nullify_repeated_values,
    with_run_boundaries,
    get_merge_ranges,
)
from wardtally.operators.picking import row_number_within
from wardtally.operators.report import REPORT_COLUMNS, ReportVariant, build_report
from wardtally.scratch import materialise_lookup
from wardtally.sources.catalog import read_catalog_entries, read_report_entries
from wardtally.sources.encounters import read_eligible
from wardtally.sources.footers import require_stored_columns
from wardtally.sources.tables import get_table_path


def top_codes(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top ``count`` rows of each service's frequency list."""
    label_counts = count_labels(read_eligible(spark, data_dir), ["service"])
    return get_top_frequencies(label_counts, ["service"], count)


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each service's categories by their report totals."""
    code_counts = count_codes(
        count_labels(read_eligible(spark, data_dir), ["service"]), ["service"]
    )
    category_totals = aggregate_by(
        join_catalog(code_counts, read_catalog_entries(spark, data_dir)).filter(
            "category IS NOT NULL"
        ),
        ["service", "category"],
        codes=F.count("*"),
        category_count=expr("sum(code_count * labels)"),
    )
    position = row_number_within(["service"], [desc("category_count"), "category"])
    return category_totals.select(
        "service", position, "category", "codes", "category_count"
    )


def category_report_one_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's report with one row per code, so that labels don't inflate totals."""
    group_cols = ["service"]
    label_counts = collapse_labels(
        count_labels(read_eligible(spark, data_dir), group_cols), group_cols
    )
    report = build_report(
        label_counts, read_report_entries(spark, data_dir), group_cols
    )
    return report.rows().select(*group_cols, *REPORT_COLUMNS)


def run_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ranges to merge in each facility's matched-only report."""
    group_cols = ["service", "facility_id"]
    encounters = read_eligible(spark, data_dir, "facility_id").filter(
        "facility_id IS NOT NULL"
    )
    catalog_entries = read_report_entries(spark, data_dir)
    report = build_report(
        count_labels(encounters, group_cols),
        catalog_entries,
        group_cols,
        ReportVariant.MATCHED,
    )
    return get_merge_ranges(with_run_boundaries(report).rows(), group_cols)


def suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's matched-only report, nulling consecutive repeats of group values."""
    group_cols = ["service"]
    label_counts = count_labels(read_eligible(spark, data_dir), group_cols)
    catalog_entries = read_report_entries(spark, data_dir)
    report = build_report(
        label_counts, catalog_entries, group_cols, ReportVariant.MATCHED
    )
    return nullify_repeated_values(with_run_boundaries(report).rows()).select(
        *group_cols, *REPORT_COLUMNS
    )


def custom_source_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "lineitem",
    status: str = "l_returnflag",
    kept_status: str = "N",
    code: str = "l_partkey",
    label: str = "l_linestatus",
    catalog_table: str = "part",
    catalog_code: str = "p_partkey",
    category: str = "p_type",
    subcategory: str = "p_brand",
    catalog_order: str | None = None,
) -> DataFrame:
    """Build the category report for any table of coded events, given its column mapping.

    Codes keep their data type. The catalog is deduplicated by code, keeping the row with the lowest
    value in the ``catalog_order`` column. The defaults report on order line items by part type.
    """

    def read(table_name: str, **column_mapping: str) -> DataFrame:
        path = get_table_path(data_dir, table_name)
        require_stored_columns(
            spark, path, list(dict.fromkeys(column_mapping.values())), table_name
        )
        return select_as(spark.read.parquet(path), column_mapping, table_name)

    events = read(table, status=status, code=code, label=label)
    catalog = read(
        catalog_table,
        source_row=catalog_order or catalog_code,
        code=catalog_code,
        category=category,
        subcategory=subcategory,
    )
    label_counts = count_labels(events.filter(is_eligible(kept_status)))
    catalog_entries = materialise_lookup(deduplicate_catalog(catalog))
    return build_report(label_counts, catalog_entries).rows().select(*REPORT_COLUMNS)
