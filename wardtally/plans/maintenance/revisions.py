"""Catalog version history, point-in-time classification and retired code resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    count_distinct,
    expr,
    lead,
    row_number,
)

from wardtally.functions.dates import to_day
from wardtally.operators.batches import split_by_arrival
from wardtally.operators.catalog import join_catalog
from wardtally.operators.frequency import count_encounters
from wardtally.operators.graph import resolve_links
from wardtally.operators.joins import aggregate_by, union_all, with_totals
from wardtally.operators.picking import keep_last
from wardtally.scratch import materialise, resolve_output_folder
from wardtally.sinks.table import Table
from wardtally.sources.catalog import read_catalog_entries, read_revisions
from wardtally.sources.encounters import read_counted

_VERSION_COLUMNS = (
    "code",
    "valid_from",
    "revision_id",
    "category",
    "subcategory",
    "retired",
)


def catalog_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Merge effective-dated revisions into the catalog's SCD Type 2 history table.

    A new table is initialised from the catalog entries, with a null (unbounded) ``valid_from``.
    """
    history = Table(spark, f"{resolve_output_folder(spark, out_dir)}/catalog_history")
    revisions = read_revisions(spark, data_dir)
    if not history.exists():
        initial_versions = read_catalog_entries(
            spark, data_dir, "subcategory"
        ).selectExpr(
            "*",
            "date(NULL) AS valid_from",
            "bigint(NULL) AS revision_id",
            "false AS retired",
        )
        history.replace(build_version_history(initial_versions))
    for batch in split_by_arrival(revisions, "revision_id", batches).values():
        merge_revisions(history, batch)
    return history.read().drop("revision_id")


def merge_revisions(history: Table, revisions: DataFrame) -> None:
    """Merge revisions into a history table. They may be back-dated, out of order or duplicated."""
    history.replace(build_version_history(union_all([history.read(), revisions])))


def build_version_history(changes: DataFrame) -> DataFrame:
    """Number each code's versions and set ``valid_to`` to the next version's ``valid_from``.

    Only the latest revision per code and effective date is kept.
    """
    versions = keep_last(
        changes.select(*_VERSION_COLUMNS), ["code", "valid_from"], ["revision_id"]
    )
    version_window = Window.partitionBy("code").orderBy(asc_nulls_first("valid_from"))
    return versions.select(
        "code",
        row_number().over(version_window).alias("version"),
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        "category",
        "subcategory",
        "retired",
        "revision_id",
    )


def category_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by their unrevised category and their category as of the encounter date."""
    encounters = read_counted(spark, data_dir, "attended_at").filter(
        "attended_at IS NOT NULL"
    )
    daily_counts = count_encounters(
        encounters, "service", "code", to_day("attended_at").alias("day")
    )
    versions = build_version_history(read_revisions(spark, data_dir)).selectExpr(
        "code AS revised_code", "valid_from", "valid_to", "category AS revised_category"
    )
    as_of_condition = "code = revised_code AND day >= valid_from AND (day < valid_to OR valid_to IS NULL)"
    classified = (
        join_catalog(daily_counts, read_catalog_entries(spark, data_dir))
        .join(versions, expr(as_of_condition), "left")
        .selectExpr(
            "*",
            "category AS base_category",
            "IF(revised_code IS NULL, category, revised_category) AS dated_category",
        )
    )
    return aggregate_by(
        classified,
        ["service", "base_category", "dated_category"],
        encounters=F.sum("encounters"),
        codes=count_distinct("code"),
    )


def follow_retirements(revisions: DataFrame) -> DataFrame:
    """Return the final successor of each currently retired code, in ``resolve_links`` format."""
    retired = keep_last(revisions, ["code"], ["valid_from", "revision_id"]).filter(
        "retired"
    )
    return resolve_links(retired.selectExpr("code AS node", "replaced_by AS target"))


def resolve_retired_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map retired codes to their final successors and count encounters under the current code.

    ``outcome`` is ``current``, ``replaced``, ``withdrawn`` (no final successor) or ``loop``.
    """
    successors = follow_retirements(read_revisions(spark, data_dir))
    outcome_sql = """CASE WHEN node IS NULL THEN 'current'
                      WHEN loops THEN 'loop'
                      WHEN target IS NULL THEN 'withdrawn'
                      ELSE 'replaced' END"""
    code_counts = (
        count_encounters(read_counted(spark, data_dir), "code")
        .join(successors, expr("code = node"), "left")
        .withColumn("outcome", expr(outcome_sql))
        .selectExpr(
            "code",
            "encounters",
            "outcome",
            "CASE outcome WHEN 'current' THEN code WHEN 'replaced' THEN target END AS final_code",
            "CASE outcome WHEN 'current' THEN 0 WHEN 'replaced' THEN int(hops) END AS hops",
        )
    )
    resolved_total = expr("sum(encounters) FILTER (WHERE final_code IS NOT NULL)")
    return with_totals(
        materialise(code_counts), ["final_code"], final_encounters=resolved_total
    )
