"""Patient-level morbidity analyses: incident cases, code co-occurrence and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, get, lit, size

from wardtally.functions.dates import month_start
from wardtally.functions.shares import percent
from wardtally.operators.catalog import join_catalog, number_categories
from wardtally.operators.frequency import count_encounters
from wardtally.operators.itemsets import (
    collect_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import materialise_lookup
from wardtally.sources.catalog import read_catalog, read_catalog_entries
from wardtally.sources.encounters import read_counted


def new_and_repeat_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new cases, repeat encounters and distinct patients per category and month.

    A case is a (patient, code) pair. It is new in the month of its first encounter in any service.
    """
    encounters = read_counted(spark, data_dir, "patient_id", "attended_at")
    case_months = count_encounters(
        encounters.filter("patient_id IS NOT NULL AND attended_at IS NOT NULL"),
        "patient_id",
        "code",
        month_start("attended_at").alias("month"),
    )
    # After aggregation, each case has one row per month regardless of its encounter count.
    first_month = F.min("month").over(Window.partitionBy("patient_id", "code"))
    flagged_cases = case_months.withColumn("is_new", col("month") == first_month)
    return aggregate_by(
        join_catalog(flagged_cases, read_catalog_entries(spark, data_dir)),
        ["category", "month"],
        encounters=F.sum("encounters"),
        patients=count_distinct("patient_id"),
        new_cases=count_if("is_new"),
    ).withColumn("repeat_encounters", expr("encounters - new_cases"))


def code_cooccurrence(
    spark: SparkSession, data_dir: str, *, min_patients: int = 5
) -> DataFrame:
    """Find pairs of catalog codes that co-occur in the same patients and compute their lift."""
    encounters = read_counted(spark, data_dir, "patient_id")
    baskets = collect_baskets(
        encounters.join(read_catalog(spark, data_dir), "code", "semi"), "code"
    )
    lift = expr(
        f"double(patients) * {baskets.count()} / (double(patients_a) * patients_b)"
    )
    return (
        find_frequent_pairs(baskets, min_patients)
        .withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})
        .withColumn("lift", lift)
    )


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.002,
    min_patients: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more categories, using one basket per patient."""
    entries = read_catalog_entries(spark, data_dir)
    # Encode categories as integers, which makes itemsets much cheaper to build and compare.
    category_ids = number_categories(entries)
    code_lookup = materialise_lookup(
        entries.join(category_ids, "category").select("code", "number")
    )
    encounters = read_counted(spark, data_dir, "patient_id").join(code_lookup, "code")
    baskets = collect_baskets(encounters, "number")
    total_patients = baskets.count()
    min_support = max(
        min_patients, math.ceil(total_patients * Fraction(str(min_share)))
    )
    itemsets = find_frequent_itemsets(baskets, min_support, max_size).filter(
        "size(members) > 1"
    )
    category_columns = [f"category_{index + 1}" for index in range(max_size)]
    for index, name in enumerate(category_columns):
        itemsets = itemsets.withColumn("number", get("members", index))
        itemsets = itemsets.join(
            category_ids.withColumnRenamed("category", name), "number", "left"
        )
    share = percent("patients", lit(total_patients)).alias("pct_of_patients")
    return itemsets.select(
        *category_columns, size("members").alias("set_size"), "patients", share
    )
