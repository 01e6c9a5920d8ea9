"""Streaming jobs that maintain accurate counts when episodes are duplicated or corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardtally.operators.catalog import join_catalog
from wardtally.operators.corrections import (
    filter_effective_corrections,
    get_latest_corrections,
)
from wardtally.operators.episodes import EPISODE_KEYS
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import aggregate_by, union_all
from wardtally.scratch import materialise, resolve_output_folder
from wardtally.sinks.ledger import Ledger
from wardtally.sinks.merge import add_counts
from wardtally.sinks.table import Batch, Table
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_counted, read_eligible
from wardtally.sources.tables import read_table
from wardtally.streaming.runner import run_stream

_ENCOUNTER_KEYS = [*EPISODE_KEYS, "code"]
_IS_ENCOUNTER = "side = 'encounter'"
_IS_CORRECTION = "side = 'correction'"


def stream_distinct_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the outpatient stream and count each diagnosis once per episode.

    New encounters are appended to ``distinct_encounters``, which also serves as the deduplication
    state across batches. Each row with a null ``episode_id`` counts as a separate encounter.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    ledger = Ledger(spark, f"{out_dir}/distinct_encounters", EPISODE_KEYS)
    catalog_entries = read_catalog_entries(spark, data_dir)

    def process_batch(encounters: DataFrame, batch: Batch) -> None:
        if ledger.table.exists():
            encounters = encounters.join(
                ledger.matching(encounters), _ENCOUNTER_KEYS, "left_anti"
            )
        ledger.append(encounters, batch)

    rows = read_counted(
        spark,
        data_dir,
        "episode_id",
        "source_row",
        services=["outpatient"],
        stream=True,
    )
    run_stream(
        rows.drop("label"),
        process_batch,
        name="distinct_encounters",
        out_dir=out_dir,
        every=every,
        reduce=_deduplicate_encounters,
    )
    counts = join_catalog(count_encounters(ledger.read(), "code"), catalog_entries)
    return counts.select("code", "category", "encounters")


def stream_corrected_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update diagnosis counts from the encounter and audit correction streams.

    Both streams are written to an append-only ledger. Each micro-batch looks up the existing rows
    it affects, retracts their previous contribution to the counts, and adds the updated one.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    counts_table = Table(spark, f"{out_dir}/corrected_counts")
    ledger = Ledger(spark, f"{out_dir}/correction_ledger", EPISODE_KEYS)

    def process_batch(batch_rows: DataFrame, batch: Batch) -> None:
        if ledger.table.exists():
            affected_rows = _read_affected_ledger_rows(ledger, batch_rows)
            deltas = _compute_count_deltas(
                batch_rows.unionByName(affected_rows), 1
            ).unionByName(_compute_count_deltas(affected_rows, -1))
        else:
            deltas = _compute_count_deltas(batch_rows, 1)
        # Update counts before appending, so a retried batch never counts its own rows as history.
        add_counts(counts_table, deltas, ["service", "code"], batch)
        ledger.append(batch_rows, batch)

    # Codes without a label cannot be counted, so the ledger stores them as null.
    encounters = read_eligible(spark, data_dir, "episode_id", stream=True).selectExpr(
        "'encounter' AS side", *EPISODE_KEYS, "IF(label IS NULL, NULL, code) AS code"
    )
    corrections = filter_effective_corrections(
        read_table(spark, data_dir, "coding_corrections", stream=True)
    )
    corrections = corrections.selectExpr(
        "'correction' AS side",
        *EPISODE_KEYS,
        "IF(new_label IS NULL OR change_kind = 'void', NULL, new_code) AS code",
        "change_kind",
        "corrected_at",
        "correction_id",
    )
    ledger_rows = union_all([encounters, corrections])
    run_stream(
        ledger_rows,
        process_batch,
        name="corrected_counts",
        out_dir=out_dir,
        every=every,
    )
    return counts_table.read()


def _deduplicate_encounters(rows: DataFrame) -> DataFrame:
    fallback_key = expr("IF(episode_id IS NULL, source_row, NULL) AS lone_row")
    return aggregate_by(
        rows, [*_ENCOUNTER_KEYS, fallback_key], source_row=F.min("source_row")
    ).drop("lone_row")


def _read_affected_ledger_rows(ledger: Ledger, batch_rows: DataFrame) -> DataFrame:
    """Read prior corrections for the batch's episodes and prior encounters for those it corrects."""
    corrections = ledger.matching(batch_rows).filter(_IS_CORRECTION)
    encounters = ledger.matching(batch_rows.filter(_IS_CORRECTION)).filter(
        _IS_ENCOUNTER
    )
    return materialise(corrections.unionByName(encounters))


def _compute_count_deltas(ledger_rows: DataFrame, sign: int) -> DataFrame:
    """Apply the latest corrections in ``ledger_rows`` to its encounters and return count deltas."""
    latest_corrections = get_latest_corrections(ledger_rows).selectExpr(
        *EPISODE_KEYS, "struct(code) AS correction"
    )
    return (
        ledger_rows.filter(_IS_ENCOUNTER)
        .join(latest_corrections, EPISODE_KEYS, "left")
        .selectExpr(
            "service",
            "IF(correction IS NULL, code, correction.code) AS code",
            f"{sign}L AS encounters",
            f"IF(correction IS NULL, 0, {sign}L) AS recoded",
        )
        .filter("code IS NOT NULL")
    )
