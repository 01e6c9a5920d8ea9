"""Coding audit jobs: stratified sampling and correction rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from wardtally.functions.shares import percent
from wardtally.operators.catalog import join_catalog
from wardtally.operators.corrections import get_latest_corrections
from wardtally.operators.episodes import EPISODE_KEYS
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import join_null_safe, aggregate_by
from wardtally.operators.picking import keep_top_n_per_key
from wardtally.scratch import materialise_lookup
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_classified
from wardtally.sources.tables import read_table

_STRATUM_KEYS = ["service", "category"]


def coding_audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample stratified by service and category, with sampling weights.

    Each encounter's key is hashed with ``seed``, and the ``size`` lowest hashes per stratum are
    selected. This makes the sample independent of row order and task retries.
    """
    encounters = read_classified(spark, data_dir, "source_row")
    hashed = encounters.withColumn("lot", xxhash64(lit(seed), "service", "source_row"))
    sample = keep_top_n_per_key(hashed, _STRATUM_KEYS, ["lot", "source_row"], size)
    stratum_sizes = aggregate_by(encounters, _STRATUM_KEYS, stratum_rows=count("*"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_null_safe(sample, stratum_sizes, _STRATUM_KEYS).select(
        "service",
        "source_row",
        "code",
        "label",
        "category",
        "stratum_rows",
        weight.alias("weight"),
    )


def correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many counted encounters auditors voided or recoded, per service and facility.

    ``blanked`` counts encounters recoded to a null code or label, which are excluded from the
    reports like voided ones. ``recoded`` counts those retained under a different code.
    ``recategorised`` is the subset of those that change category and so affect report shares.
    """
    latest_corrections = get_latest_corrections(
        read_table(spark, data_dir, "coding_corrections")
    )
    classified_corrections = join_catalog(
        latest_corrections.withColumnRenamed("new_code", "code"),
        read_catalog_entries(spark, data_dir),
    ).withColumnsRenamed({"code": "new_code", "category": "new_category"})
    encounters = read_classified(spark, data_dir, "facility_id", "episode_id")
    is_recode = col("change_kind") == "recode"
    is_retained = is_recode & isnotnull("new_code") & isnotnull("new_label")
    return count_encounters(
        encounters.join(
            materialise_lookup(classified_corrections), EPISODE_KEYS, "left"
        ),
        "service",
        "facility_id",
        voided=count_if(col("change_kind") == "void"),
        blanked=count_if(is_recode & ~is_retained),
        recoded=count_if(is_retained & expr("code IS DISTINCT FROM new_code")),
        recategorised=count_if(
            is_retained & expr("category IS DISTINCT FROM new_category")
        ),
    ).withColumn(
        "pct_corrected", percent(expr("voided + blanked + recoded"), "encounters")
    )
