"""Intermediate steps of the category report, for all services.

Each function returns the output of one step, for auditing or debugging a reported figure.
"""

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators.catalog import deduplicate_catalog
from wardtally.operators.columns import select_existing
from wardtally.operators.frequency import (
    attach_labels,
    build_frequency_list,
    count_codes,
    count_labels,
)
from wardtally.operators.groups import GroupedFrame
from wardtally.operators.picking import keep_first_per_key
from wardtally.operators.report import (
    ReportVariant,
    compute_category_totals,
    only_categorised,
    get_report_sort_order,
    with_categories,
    with_category_count,
    with_category_share,
    with_code_share,
    with_total_count,
)
from wardtally.plans.reports.publishing import prepare_catalog
from wardtally.services import SERVICES, get_service
from wardtally.sources.catalog import read_report_entries
from wardtally.sources.encounters import read_eligible, read_encounters
from wardtally.sources.tables import get_table_path

_GROUP_KEYS = ["service"]
_ROW_COLUMNS = ["service", "code", "code_count", "label"]


def diagnosis_columns(
    spark: SparkSession, data_dir: str, *, service: str = "emergency"
) -> DataFrame:
    """Select the known status, code and label columns that exist in an extract."""
    extract = spark.read.parquet(get_table_path(data_dir, get_service(service).table))
    columns_by_role = zip(*(svc.columns for svc in SERVICES))
    known_columns = dict.fromkeys(name for names in columns_by_role for name in names)
    return select_existing(extract, ["source_row", *known_columns])


def renamed_extract(
    spark: SparkSession, data_dir: str, *, service: str = "surgery"
) -> DataFrame:
    """Return one service's extract with standardised column names."""
    return read_encounters(spark, data_dir, "source_row", services=[service])


def eligible_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters that have their service's eligible status."""
    return read_eligible(spark, data_dir, "source_row")


def first_rows_of_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate episodes by keeping the first row in file order, as is done for the catalog."""
    encounters = read_encounters(spark, data_dir, "episode_id", "source_row")
    episode_rows = encounters.filter("episode_id IS NOT NULL")
    return keep_first_per_key(episode_rows, ["service", "episode_id"], ["source_row"])


def counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible rows with a non-null label for each code."""
    return count_codes(_read_label_counts(spark, data_dir), _GROUP_KEYS).drop("labels")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels of each code, including null."""
    return _read_label_counts(spark, data_dir).drop("label_count")


def labelled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's count, repeated for each of its labels."""
    return (
        attach_labels(_read_label_counts(spark, data_dir), _GROUP_KEYS)
        .rows()
        .select(*_ROW_COLUMNS)
    )


def counts_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each service's labelled counts by descending code frequency."""
    ranked = build_frequency_list(_read_label_counts(spark, data_dir), _GROUP_KEYS)
    return ranked.rows().select(*_ROW_COLUMNS, "position")


def clean_catalog_use(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and reload the clean catalog, then count the encounters classified by each row."""
    code_counts = count_codes(count_labels(read_eligible(spark, data_dir)))
    catalog = prepare_catalog(spark, data_dir, out_dir)
    usage_counts = (
        deduplicate_catalog(catalog)
        .join(code_counts, "code")
        .select("source_row", "code_count")
    )
    return catalog.join(usage_counts, "source_row", "left").fillna({"code_count": 0})


def classified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add category and subcategory to the labelled counts."""
    return (
        _read_classified_counts(spark, data_dir)
        .rows()
        .select(*_ROW_COLUMNS, "category", "subcategory")
    )


def totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts in the report rows by category."""
    return compute_category_totals(classified_counts(spark, data_dir), _GROUP_KEYS)


def matched_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the category totals to the report rows, dropping uncategorised rows."""
    df = classified_counts(spark, data_dir)
    matched = df.join(
        compute_category_totals(df, _GROUP_KEYS), [*_GROUP_KEYS, "category"]
    )
    return matched.select(*df.columns, "category_count")


def inclusive_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the category total to every row, with null for uncategorised rows."""
    df = with_category_count(_read_classified_counts(spark, data_dir)).rows()
    return df.select(*_ROW_COLUMNS, "category", "category_count")


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the service's grand total to every row."""
    df = with_total_count(
        attach_labels(_read_label_counts(spark, data_dir), _GROUP_KEYS)
    ).rows()
    return df.select(*_ROW_COLUMNS, "total_count")


def code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's percentage of its category total."""
    return with_code_share(inclusive_category_counts(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's percentage of its service's grand total."""
    df = with_total_count(
        with_category_count(_read_classified_counts(spark, data_dir))
    ).rows()
    totals = df.select(
        *_GROUP_KEYS, "category", "category_count", "total_count"
    ).distinct()
    return with_category_share(totals)


def inclusive_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows in inclusive report order: by category, with uncategorised rows last."""
    return _with_report_position(
        _read_classified_counts(spark, data_dir), ReportVariant.INCLUSIVE
    )


def matched_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows in matched-only report order: by category total, then by code count."""
    return _with_report_position(
        _read_classified_counts(spark, data_dir).transform(only_categorised),
        ReportVariant.MATCHED,
    )


def _read_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_labels(read_eligible(spark, data_dir), _GROUP_KEYS)


def _read_classified_counts(spark: SparkSession, data_dir: str) -> GroupedFrame:
    entries = read_report_entries(spark, data_dir)
    labelled = attach_labels(_read_label_counts(spark, data_dir), _GROUP_KEYS)
    return labelled.transform(lambda df: with_categories(df, entries))


def _with_report_position(
    classified: GroupedFrame, variant: ReportVariant
) -> DataFrame:
    df = (
        with_category_count(classified)
        .with_position(get_report_sort_order(variant))
        .rows()
    )
    return df.select(*_ROW_COLUMNS, "category", "position")
