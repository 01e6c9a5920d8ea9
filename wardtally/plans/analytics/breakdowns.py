"""Breakdowns of counted encounters by category, district and facility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    when,
    year,
    zeroifnull,
)

from wardtally.functions.demographics import age_band
from wardtally.functions.shares import percent, percent_of_group
from wardtally.operators.catalog import join_catalog
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import join_null_safe, aggregate_by
from wardtally.scratch import materialise
from wardtally.services import SERVICE_NAMES
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_categorised, read_classified, read_counted
from wardtally.sources.tables import read_table

_LEVELS = ("service", "category", "subcategory", "code")


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up encounters by service, category, subcategory and code, with a network-wide total.

    ``depth`` is the number of columns a row is grouped by, which distinguishes a subtotal from a
    null group.
    """
    depth = len(_LEVELS) - bit_count(grouping_id())
    subtotals = materialise(
        _count_classified_codes(spark, data_dir, "subcategory")
        .withColumn("codes", col("code"))
        .rollup(*_LEVELS)
        .agg(
            depth.alias("depth"),
            F.sum("encounters").alias("encounters"),
            count_distinct("codes").alias("codes"),
        )
    )
    path = array(*_LEVELS)
    parent_totals = subtotals.filter(col("depth") < len(_LEVELS)).select(
        F.slice(path, 1, "depth").alias("parent"),
        col("encounters").alias("parent_encounters"),
    )
    parent_path = when(col("depth") > 0, F.slice(path, 1, col("depth") - 1))
    return (
        subtotals.withColumn("parent", parent_path)
        .join(parent_totals, "parent", "left")
        .withColumn("pct_of_parent", percent("encounters", "parent_encounters"))
        .select("depth", *_LEVELS, "encounters", "codes", "pct_of_parent")
    )


def service_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per district and category, pivoted to one column per service."""
    districts = read_table(spark, data_dir, "facilities", ["facility_id", "district"])
    counts = aggregate_by(
        read_classified(spark, data_dir, "facility_id").join(
            districts, "facility_id", "left"
        ),
        ["district", "category"],
        **{name: count_if(col("service") == name) for name in SERVICE_NAMES},
        encounters=count("*"),
    )
    return counts.withColumn(
        "pct_of_district", percent_of_group("encounters", "district")
    )


def publishable_counts(
    spark: SparkSession, data_dir: str, *, min_count: int = 5
) -> DataFrame:
    """Count yearly encounters per district and category, with small-cell suppression.

    A count under ``min_count`` could identify someone, so it is set to null. The district total is
    also suppressed if it is that small, or if it would reveal a suppressed count by subtraction:
    when there is only one, or when all equal 1 or all equal ``min_count - 1``. Every suppressed
    count therefore has at least two possible values, even to someone who knows this rule.
    """
    if min_count < 3:
        raise ValueError("With a min_count under 3, a hidden count could only be 1")
    districts = read_table(spark, data_dir, "facilities", ["facility_id", "district"])
    encounters = read_classified(spark, data_dir, "facility_id", "attended_at")
    counts = count_encounters(
        encounters.join(districts, "facility_id", "left"),
        "district",
        year("attended_at").alias("year"),
        "category",
    )
    window = Window.partitionBy("district", "year")
    is_suppressed = col("encounters") < min_count
    suppressed_value = when(is_suppressed, col("encounters"))
    total = F.sum("encounters").over(window)
    is_total_suppressed = (
        (total < min_count)
        | (count(suppressed_value).over(window) == 1)
        | F.max(suppressed_value).over(window).eqNullSafe(1)
        | F.min(suppressed_value).over(window).eqNullSafe(min_count - 1)
    )
    return counts.select(
        "district",
        "year",
        "category",
        when(~is_suppressed, col("encounters")).alias("encounters"),
        when(~is_total_suppressed, total).alias("district_encounters"),
    )


def regrouping_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how encounters move if reports switch from categories to the suggested grouping."""
    counts = aggregate_by(
        _count_classified_codes(spark, data_dir, "suggested_group"),
        ["service", "category", "suggested_group"],
        encounters=F.sum("encounters"),
        codes=count("*"),
    )
    return counts.select(
        "*",
        percent_of_group("encounters", "service", "category").alias("pct_of_category"),
        percent_of_group("encounters", "service", "suggested_group").alias(
            "pct_of_group"
        ),
    )


def facility_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's diagnosis mix with that of its care level, adjusted for age.

    ``expected`` is the count the facility would have for a category if each of its age bands had
    the mix that all facilities of its level have in that band (indirect standardisation).
    """
    stratum_keys = ["service", "care_level", "age_band"]
    output_keys = ["service", "facility_id", "category"]
    encounters = read_categorised(spark, data_dir, "facility_id", "age")
    care_levels = read_table(
        spark, data_dir, "facilities", ["facility_id", "care_level"]
    )
    counts = materialise(
        count_encounters(encounters, *output_keys, age_band().alias("age_band")).join(
            care_levels, "facility_id"
        )
    )
    rates = aggregate_by(
        counts, [*stratum_keys, "category"], cases=F.sum("encounters")
    ).withColumn(
        "rate", col("cases") / F.sum("cases").over(Window.partitionBy(*stratum_keys))
    )
    caseloads = aggregate_by(
        counts, [*stratum_keys, "facility_id"], load=F.sum("encounters")
    )
    expected = join_null_safe(caseloads, rates, stratum_keys).selectExpr(
        *output_keys, "load * rate AS expected"
    )
    return aggregate_by(
        expected.unionByName(counts, allowMissingColumns=True),
        output_keys,
        observed=zeroifnull(F.sum("encounters")),
        expected=F.sum("expected"),
    ).withColumn("ratio", expr("observed / expected"))


def _count_classified_codes(
    spark: SparkSession, data_dir: str, group_column: str
) -> DataFrame:
    """Count encounters per service and code, adding the catalog's category and ``group_column``."""
    code_counts = count_encounters(read_counted(spark, data_dir), "service", "code")
    return join_catalog(
        code_counts,
        read_catalog_entries(spark, data_dir, group_column),
        ["category", group_column],
    )
