"""Maintain episode and encounter tables from redelivered rows and auditor corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wardtally.functions.dates import to_day, month_start
from wardtally.operators.batches import split_by_arrival
from wardtally.operators.corrections import (
    correct_encounters,
    get_latest_corrections,
    unmatched_corrections,
)
from wardtally.operators.episodes import EPISODE_KEYS, of_same_episodes
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import (
    materialise_partitioned,
    resolve_output_folder,
    scratch_scope,
)
from wardtally.sinks.merge import repartition_for_write, merge_into
from wardtally.sinks.table import Table
from wardtally.sources.encounters import read_eligible, read_encounters
from wardtally.sources.tables import read_table

_CURRENT_ROW_COLUMNS = ("source_row", "patient_id", "code", "label")


def episode_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Upsert new, redelivered and changed rows into a table of the latest row per episode.

    The extracts are scanned once and deduplicated to one row per episode and arrival month. Each of
    the ``batches`` then reads only its own month partitions.
    """
    table = get_episode_table(spark, resolve_output_folder(spark, out_dir))
    eligible = read_eligible(
        spark, data_dir, "episode_id", "source_row", "patient_id", "loaded_at"
    )
    changes = eligible.filter("episode_id IS NOT NULL").withColumns(
        {"first_loaded": to_day("loaded_at"), "first_month": month_start("loaded_at")}
    )
    latest_by_month = _get_latest_episode_rows(
        changes, col("first_month").alias("month")
    )
    staged = materialise_partitioned(
        repartition_for_write(latest_by_month, table), "first_month"
    )
    for batch in split_by_arrival(staged, "first_month", batches).values():
        upsert_episodes(table, batch)
    return table.read().select(*EPISODE_KEYS, *_CURRENT_ROW_COLUMNS, "first_loaded")


def get_episode_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the episode table: one row per episode, partitioned by month of first arrival."""
    return Table(spark, f"{out_dir}/episodes", ["first_month"])


def upsert_episodes(table: Table, changes: DataFrame) -> None:
    """Insert new episodes and update existing ones.

    Keeps the row with the latest ``loaded_at``, breaking ties by highest ``source_row``, so the
    upsert is idempotent and independent of batch order.
    """
    with scratch_scope():
        merge_into(
            table, changes, affected=of_same_episodes, combine=_get_latest_episode_rows
        )


def apply_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the coding auditors' recode and void corrections into the stored encounters.

    Corrections with no matching episode are written to ``unmatched_corrections``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    encounters = read_encounters(spark, data_dir, "source_row", "episode_id")
    corrections = read_table(spark, data_dir, "coding_corrections")
    latest_corrections = get_latest_corrections(corrections)
    corrected_table = Table(spark, f"{out_dir}/corrected_encounters", ["service"])
    corrected_table.replace(correct_encounters(encounters, latest_corrections))
    unmatched_table = Table(spark, f"{out_dir}/unmatched_corrections")
    unmatched_table.replace(
        unmatched_corrections(corrections, latest_corrections, encounters)
    )
    return corrected_table.read().select(
        "service", "source_row", "status", "code", "label", "correction_id"
    )


def _get_latest_episode_rows(rows: DataFrame, *within: Column) -> DataFrame:
    episodes = aggregate_by(
        rows,
        ["episode_id", "service", *within],
        latest=F.max(struct("loaded_at", *_CURRENT_ROW_COLUMNS)),
        first_loaded=F.min("first_loaded"),
        first_month=F.min("first_month"),
    )
    return episodes.select(*EPISODE_KEYS, "latest.*", "first_loaded", "first_month")
