"""Apply the coding auditors' corrections, which recode or void episodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from wardtally.operators.episodes import EPISODE_KEYS
from wardtally.operators.joins import join_null_safe
from wardtally.operators.picking import keep_last
from wardtally.scratch import materialise


def filter_effective_corrections(corrections: DataFrame) -> DataFrame:
    """Keep recodes and voids. Other log entries, such as queries, are informational only."""
    return corrections.filter("change_kind IN ('recode', 'void')")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest effective correction for each episode, breaking ties by highest ID.

    The result is materialised because Spark only splits a skewed key when the join itself
    shuffles both sides.
    """
    latest = keep_last(
        filter_effective_corrections(corrections),
        EPISODE_KEYS,
        ["corrected_at", "correction_id"],
    )
    return materialise(latest)


def correct_encounters(
    encounters: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Drop the rows of voided episodes, apply recodes, and record the ``correction_id``."""
    is_recode = expr("change_kind = 'recode'")
    original = encounters.drop("correction_id")
    return (
        original.join(latest_corrections, EPISODE_KEYS, "left")
        .filter("change_kind IS DISTINCT FROM 'void'")
        .withColumn("code", when(is_recode, col("new_code")).otherwise(col("code")))
        .withColumn("label", when(is_recode, col("new_label")).otherwise(col("label")))
        .select(*original.columns, "correction_id")
    )


def unmatched_corrections(
    corrections: DataFrame, latest_corrections: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return the distinct effective corrections that match no known episode."""
    matched_keys = (
        encounters.select(*EPISODE_KEYS)
        .distinct()
        .join(latest_corrections, EPISODE_KEYS, "semi")
    )
    return join_null_safe(
        filter_effective_corrections(corrections),
        matched_keys,
        EPISODE_KEYS,
        "left_anti",
    ).distinct()
