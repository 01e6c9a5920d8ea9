"""Diagnosis rankings. Unlike in the reports, a code with several labels is counted only once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when, year

from wardtally.functions.demographics import age_band, normalise_sex
from wardtally.functions.shares import percent
from wardtally.operators.frequency import count_encounters
from wardtally.operators.groups import SUM, GroupedFrame
from wardtally.operators.joins import aggregate_by
from wardtally.operators.picking import keep_top_n_per_key
from wardtally.sources.encounters import read_counted


def top_codes_by_age_sex(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List the ``count`` most frequent diagnoses per service, age band and sex."""
    group_keys = ["service", "age_band", "sex"]
    encounters = read_counted(spark, data_dir, "age", "sex")
    code_counts = count_encounters(
        encounters.withColumns({"age_band": age_band(), "sex": normalise_sex()}),
        *group_keys,
        "code"
    )
    return (
        keep_top_n_per_key(code_counts, group_keys, [desc("encounters"), "code"], count)
        .join(
            aggregate_by(code_counts, group_keys, total=F.sum("encounters")), group_keys
        )
        .withColumn("pct_of_group", percent("encounters", "total"))
        .select(*group_keys, "position", "code", "encounters", "pct_of_group")
    )


def pareto_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which codes account for 80% (tier A) and 95% (tier B) of a service's encounters."""
    order = [desc("encounters"), "code"]
    ranked = (
        GroupedFrame.of(
            count_encounters(read_counted(spark, data_dir), "service", "code"),
            ["service"],
        )
        .with_position(order)
        .with_running("running_encounters", SUM, "encounters", order)
        .with_totals(total=F.sum("encounters"))
    )
    scaled_prior_total = expr("(running_encounters - encounters) * 100")
    total = col("total")
    tier = (
        when(scaled_prior_total < total * 80, "A")
        .when(scaled_prior_total < total * 95, "B")
        .otherwise("C")
    )
    return ranked.rows().select(
        "service",
        "position",
        "code",
        "encounters",
        "running_encounters",
        percent("running_encounters", "total").alias("running_pct"),
        tier.alias("tier"),
    )


def code_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year rank change of each diagnosis within its service."""
    group_keys = ["service", "year"]
    encounters = read_counted(spark, data_dir, "attended_at").filter(
        "attended_at IS NOT NULL"
    )
    code_counts = count_encounters(
        encounters.withColumn("year", year("attended_at")), *group_keys, "code"
    )
    ranked = (
        GroupedFrame.of(code_counts, group_keys)
        .with_position([desc("encounters"), "code"])
        .with_totals(within=["encounters"], code_rank=F.min("position"))
    )
    previous_year_window = (
        Window.partitionBy("code", "service").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        ranked.rows()
        .withColumn("previous_rank", F.max("code_rank").over(previous_year_window))
        .withColumn("places_gained", expr("previous_rank - code_rank"))
        .drop("position")
    )
