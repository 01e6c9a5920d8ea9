"""Approximate aggregates from bounded-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from wardtally.functions.dates import SECONDS_PER_HOUR, seconds_between
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import resolve_output_folder
from wardtally.sinks.table import Table
from wardtally.sources.encounters import read_categorised, read_counted, read_eligible

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# With this many counters, a code's estimation error is at most about 0.02% of all rows.
_MAX_TRACKED_CODES = 10_000
_SKETCH_MERGE_BUCKETS = 1_000

# A percentile's relative rank error is about 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

_LAG_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def approx_patient_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct patients in each category, per service and across services.

    One HyperLogLog sketch per service and category is stored in ``patient_sketches``. Distinct
    counts are not additive, but sketches can be merged, so wider scopes need no rescan.
    """
    encounters = read_categorised(spark, data_dir, "patient_id").filter(
        "patient_id IS NOT NULL"
    )
    sketch = hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K)
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/patient_sketches")
    table.replace(count_encounters(encounters, "category", "service", sketch=sketch))
    return estimate_patients_by_scope(table.read())


def estimate_patients_by_scope(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate patients by (service, category), service, category and overall."""
    scope = get(lit(["service_category", "service", "category", "all"]), col("level"))
    return (
        sketches.cube("service", "category")
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("encounters").alias("encounters"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
        .select(scope.alias("scope"), "service", "category", "encounters", "patients")
    )


def approx_frequent_codes(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """List the diagnoses with at least ``min_share`` of a service's encounters, in one pass.

    The threshold is 10% below ``min_share``, so that estimation error drops no qualifying code.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(2 / threshold)
    max_tracked = max(_MAX_TRACKED_CODES, 20 * top_k)
    # With so few groups, all map-side sketches would be shuffled to four tasks; merge in two stages.
    bucket = spark_partition_id() % _SKETCH_MERGE_BUCKETS
    partial_sketches = count_encounters(
        read_counted(spark, data_dir).withColumn("lane", bucket),
        "service",
        "lane",
        summary=expr(f"approx_top_k_accumulate(code, {max_tracked})"),
    )
    top_codes_by_service = aggregate_by(
        partial_sketches,
        ["service"],
        leaders=expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {top_k})"
        ),
        service_encounters=F.sum("encounters"),
    )
    code_counts = top_codes_by_service.selectExpr(
        "service", "inline(leaders) AS (code, encounters)", "service_encounters"
    )
    return code_counts.filter(
        col("encounters") >= col("service_encounters") * threshold
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's delivery lag percentiles, to decide when a period can be closed."""
    encounters = read_eligible(
        spark, data_dir, "facility_id", "attended_at", "loaded_at"
    )
    lag_hours = (
        seconds_between("attended_at", "loaded_at").cast("double") / SECONDS_PER_HOUR
    )
    lag_stats = aggregate_by(
        encounters.filter("attended_at <= loaded_at"),
        ["facility_id", "service"],
        row_count=count("*"),
        hours=percentile_approx(
            lag_hours, list(_LAG_PERCENTILES.values()), _RANK_ACCURACY
        ),
    )
    percentile_columns = [
        col("hours")[index].alias(name) for index, name in enumerate(_LAG_PERCENTILES)
    ]
    return lag_stats.select("service", "facility_id", "row_count", *percentile_columns)
