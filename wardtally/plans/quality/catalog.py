"""Catalog audits: duplicate codes, coverage and changes between editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from wardtally.functions.shares import percent
from wardtally.operators.catalog import deduplicate_catalog
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import aggregate_by
from wardtally.services import SERVICE_NAMES
from wardtally.sources.catalog import read_catalog, read_catalog_entries
from wardtally.sources.encounters import read_counted
from wardtally.sources.workbooks import read_workbook_catalog


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate catalog codes with counts of conflicting rows and affected encounters."""
    code_mappings = aggregate_by(
        read_catalog(spark, data_dir, "category", "subcategory").filter(
            "code IS NOT NULL"
        ),
        ["code", "category", "subcategory"],
        copies=count("*"),
        first_row=F.min("source_row"),
    )
    codes = aggregate_by(
        code_mappings,
        ["code"],
        catalog_rows=F.sum("copies"),
        winning_row=F.min("first_row"),
        category=min_by("category", "first_row"),
        conflicting_rows=F.sum("copies") - min_by("copies", "first_row"),
    )
    code_counts = count_encounters(read_counted(spark, data_dir), "code")
    return (
        codes.filter("catalog_rows > 1")
        .join(code_counts, "code", "left")
        .fillna({"encounters": 0})
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog codes used per service and category, including unused ones."""
    code_services = read_counted(spark, data_dir).select("code", "service").distinct()
    codes = (
        read_catalog_entries(spark, data_dir)
        .filter("category IS NOT NULL")
        .join(
            aggregate_by(code_services, ["code"], used_by=collect_list("service")),
            "code",
            "left",
        )
    )
    return aggregate_by(
        codes.withColumn("service", explode(lit(list(SERVICE_NAMES)))),
        ["service", "category"],
        catalog_codes=count("*"),
        used_codes=expr("count_if(array_contains(used_by, service))"),
        exclusive_codes=expr("count_if(used_by = array(service))"),
    ).withColumn("pct_used", percent("used_codes", "catalog_codes"))


def catalog_edition_changes(
    spark: SparkSession, data_dir: str, *, catalog_path: str | None = None
) -> DataFrame:
    """List codes added, dropped or regrouped in a new xlsx catalog edition, with encounter counts.

    The edition is read from ``catalog_path`` if given, otherwise from ``catalog_workbooks``.
    """

    def nest_categories(entries: DataFrame, alias: str) -> DataFrame:
        return entries.select("code", struct("category", "subcategory").alias(alias))

    code_counts = count_encounters(read_counted(spark, data_dir), "code")
    old = nest_categories(read_catalog_entries(spark, data_dir, "subcategory"), "old")
    new = nest_categories(
        deduplicate_catalog(read_workbook_catalog(spark, data_dir, catalog_path)), "new"
    )
    diff = old.join(new, "code", "full").selectExpr(
        "code",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'dropped'
                WHEN NOT old.category <=> new.category THEN 'category'
                WHEN NOT old.subcategory <=> new.subcategory THEN 'subcategory' END AS change""",
        "old.category AS old_category",
        "old.subcategory AS old_subcategory",
        "new.category AS new_category",
        "new.subcategory AS new_subcategory",
    )
    changes = diff.filter("change IS NOT NULL")
    return changes.join(code_counts, "code", "left").fillna({"encounters": 0})
