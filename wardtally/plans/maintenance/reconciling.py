"""Reconcile the delivered extracts into a final diagnoses table, with an audit trail of changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when

from wardtally.functions.shares import percent_of_group
from wardtally.operators.catalog import join_catalog, repair_codes
from wardtally.operators.corrections import get_latest_corrections
from wardtally.operators.episodes import EPISODE_KEYS
from wardtally.operators.joins import aggregate_by
from wardtally.plans.maintenance.revisions import follow_retirements
from wardtally.scratch import (
    keeping_only_result,
    materialise,
    materialise_lookup,
    resolve_output_folder,
)
from wardtally.sinks.table import Table
from wardtally.sources.catalog import read_catalog_entries, read_revisions
from wardtally.sources.encounters import read_eligible
from wardtally.sources.tables import read_table

STAGES = ("delivered", "deduplicated", "corrected", "repaired", "resolved")


@keeping_only_result
def reconcile_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each encounter's final diagnosis and return the counts after each cleaning stage.

    Eligible rows are deduplicated to the latest row per episode. Auditor corrections are then
    applied, mistyped codes are repaired, and retired codes are mapped to their final successor.

    Retained rows are written to ``final_diagnoses``. Every excluded or recoded row is written to
    ``reconciliation_trail``, with the exclusion reason and the stages that changed its code.
    """
    eligible = read_eligible(spark, data_dir, "source_row", "episode_id", "loaded_at")
    corrections = read_table(spark, data_dir, "coding_corrections")
    revisions = read_revisions(spark, data_dir)
    catalog = read_catalog_entries(spark, data_dir)
    lineage = materialise(
        _trace_row_lineage(_resolve_episodes(eligible, corrections), catalog, revisions)
    )

    out_dir = resolve_output_folder(spark, out_dir)
    source_columns = ["service", "source_row", "delivered_code"]
    final_diagnoses = join_catalog(lineage.filter("left_out IS NULL"), catalog)
    Table(spark, f"{out_dir}/final_diagnoses", ["service"]).replace(
        final_diagnoses.selectExpr(
            *source_columns, "code AS final_code", "label", "category"
        )
    )
    audit_trail = lineage.filter("left_out IS NOT NULL OR size(recoded_by) > 0")
    Table(spark, f"{out_dir}/reconciliation_trail", ["service"]).replace(
        audit_trail.selectExpr(
            *source_columns,
            "code AS final_code",
            "left_out",
            "recoded_by",
            "correction_id",
        )
    )
    return _count_by_stage(lineage, catalog)


def _resolve_episodes(encounters: DataFrame, corrections: DataFrame) -> DataFrame:
    """Flag ``superseded`` rows and attach each episode's latest correction to the other rows."""
    latest_row = max_by("source_row", struct("loaded_at", "source_row"))
    episodes = aggregate_by(
        encounters.dropna(subset=EPISODE_KEYS),
        EPISODE_KEYS,
        latest=latest_row,
        size=count("*"),
    )
    # Materialise both in one lookup, so the encounters need a single join that Spark can split.
    lookup = episodes.filter("size > 1").join(
        get_latest_corrections(corrections), EPISODE_KEYS, "full"
    )
    joined = encounters.join(materialise_lookup(lookup), EPISODE_KEYS, "left")
    is_superseded = expr("coalesce(source_row <> latest, false)")
    correction_columns = {
        name: when(~is_superseded, col(name))
        for name in ("change_kind", "correction_id")
    }
    return joined.withColumns({"superseded": is_superseded, **correction_columns})


def _trace_row_lineage(
    encounters: DataFrame, catalog: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return each row's outcome, with a column per stage holding its code (null if not counted)."""
    corrected = encounters.selectExpr(
        "service",
        "source_row",
        "superseded",
        "change_kind",
        "correction_id",
        "code AS delivered_code",
        "IF(label IS NULL, NULL, code) AS delivered",
        """CASE WHEN change_kind = 'recode' THEN new_code
                WHEN change_kind IS NULL AND NOT superseded THEN code END AS code""",
        "IF(change_kind = 'recode', new_label, label) AS label",
    )
    successors = follow_retirements(revisions).filter("NOT loops")
    successors = materialise_lookup(successors.selectExpr("node AS code", "target"))
    return (
        repair_codes(corrected, catalog)
        .join(successors, "code", "left")
        .selectExpr(
            "service",
            "source_row",
            "delivered_code",
            "coalesce(target, code) AS code",
            "label",
            "correction_id",
            """CASE WHEN superseded THEN 'superseded'
                    WHEN change_kind = 'void' THEN 'voided'
                    WHEN code IS NULL THEN 'no_code'
                    WHEN label IS NULL THEN 'no_label' END AS left_out""",
            """array_compact(array(IF(change_kind = 'recode', 'corrected', NULL),
                                   IF(code <> typed, 'repaired', NULL),
                                   IF(target <> code, 'resolved', NULL))) AS recoded_by""",
            "delivered",
            "IF(superseded, NULL, delivered) AS deduplicated",
            "IF(label IS NULL, NULL, typed) AS corrected",
            "IF(label IS NULL, NULL, code) AS repaired",
            "IF(label IS NULL, NULL, coalesce(target, code)) AS resolved",
        )
    )


def _count_by_stage(lineage: DataFrame, catalog: DataFrame) -> DataFrame:
    stage_codes = lineage.unpivot("service", list(STAGES), "stage", "code").filter(
        "code IS NOT NULL"
    )
    stage_aggs = {stage: count_if(col("stage") == stage) for stage in STAGES}
    code_counts = join_catalog(
        aggregate_by(stage_codes, ["service", "code"], **stage_aggs), catalog
    )
    category_counts = aggregate_by(
        code_counts,
        ["service", "category"],
        **{stage: F.sum(stage) for stage in STAGES},
    )
    return category_counts.withColumn(
        "pct_of_service", percent_of_group("resolved", "service")
    )
