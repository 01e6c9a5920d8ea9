"""Inpatient stay analyses: length of stay, readmissions, emergency admissions and transfers.

The events immediately before and after a stay are found with running aggregates over each
patient's timeline. This avoids a self-join that pairs each stay with all of the patient's rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, when

from wardtally.functions.dates import SECONDS_PER_DAY, to_day, hours, seconds_between
from wardtally.functions.shares import percent, percent_of_group
from wardtally.operators.catalog import join_catalog
from wardtally.operators.eligibility import is_counted
from wardtally.operators.graph import resolve_links
from wardtally.operators.groups import MAX, MIN, GroupedFrame
from wardtally.operators.joins import aggregate_by
from wardtally.operators.percentiles import summarise_values
from wardtally.operators.picking import keep_last
from wardtally.scratch import materialise
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_classified, read_counted, read_encounters

_INPATIENT_SERVICES = ["inpatient"]
_STAY_COLUMNS = (
    "episode_id",
    "source_row",
    "attended_at",
    "discharged_at",
    "previous_episode_id",
)


def stay_length_by_category(
    spark: SparkSession, data_dir: str, *, max_days: int = 365
) -> DataFrame:
    """Summarise stay counts, bed days and length of stay per discharge diagnosis category.

    Stays with a negative duration or longer than ``max_days`` are counted, but excluded from the
    duration metrics.
    """
    stays = read_classified(
        spark, data_dir, "attended_at", "discharged_at", services=_INPATIENT_SERVICES
    )
    seconds = seconds_between("attended_at", "discharged_at")
    is_valid_duration = seconds.between(0, max_days * SECONDS_PER_DAY)
    durations = stays.withColumn("seconds", when(is_valid_duration, seconds))
    summary = summarise_values(
        durations, ["category"], "seconds", {"median": 0.5, "p90": 0.9}
    )
    category_stats = summary.selectExpr(
        "category",
        "row_count AS stays",
        "value_count AS timed_stays",
        f"double(coalesce(value_sum, 0)) / {SECONDS_PER_DAY} AS bed_days",
        f"median / {SECONDS_PER_DAY} AS median_days",
        f"p90 / {SECONDS_PER_DAY} AS p90_days",
    )
    with_total = (
        GroupedFrame.of(category_stats).with_totals(total=F.sum("bed_days")).rows()
    )
    return with_total.withColumn("pct_of_bed_days", percent("bed_days", "total")).drop(
        "total"
    )


def readmissions_by_category(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute the rate of readmission within ``days`` of discharge for each category.

    Stays are deduplicated to the last row per episode. Transfers do not count as readmissions.
    """
    encounters = read_counted(
        spark, data_dir, "patient_id", *_STAY_COLUMNS, services=_INPATIENT_SERVICES
    )
    valid_rows = encounters.drop("service", "label").dropna(
        subset=["episode_id", "patient_id", "attended_at"]
    )
    events_expr = """stack(
        2,
        true, discharged_at, discharged_at >= attended_at,
        false, attended_at, previous_episode_id IS NULL
    ) AS (is_discharge, moment, counts)"""
    stays = keep_last(valid_rows, ["episode_id"], ["source_row"])
    timeline = stays.selectExpr("patient_id", "code", "source_row", events_expr).filter(
        "counts"
    )

    # Sort latest first. Discharges sort first on ties, so an admission with the same timestamp
    # falls outside their running window.
    latest_first = [desc("moment"), desc("is_discharge"), "source_row"]
    admitted_at = expr("IF(is_discharge, NULL, moment)")
    discharges = (
        GroupedFrame.of(timeline, ["patient_id"])
        .with_running("next_admission", MIN, admitted_at, latest_first)
        .with_running("next_with_code", MIN, admitted_at, latest_first, within=["code"])
        .rows()
        .filter("is_discharge")
    )
    cutoff = col("moment") + hours(24 * days)
    return aggregate_by(
        join_catalog(discharges, read_catalog_entries(spark, data_dir)),
        ["category"],
        discharges=count("*"),
        readmitted=count_if(col("next_admission") <= cutoff),
        same_code=count_if(col("next_with_code") <= cutoff),
    ).withColumn("pct_readmitted", percent("readmitted", "discharges"))


def emergency_discharge_agreement(
    spark: SparkSession, data_dir: str, *, max_hours: int = 48
) -> DataFrame:
    """Compare each stay's discharge diagnosis with that of the preceding emergency visit.

    A stay is matched to the patient's latest visit in the ``max_hours`` up to admission.
    """
    columns = ("patient_id", "attended_at", "source_row")
    timeline = (
        read_counted(spark, data_dir, *columns, services=["emergency", "inpatient"])
        .filter("patient_id IS NOT NULL AND attended_at IS NOT NULL")
        .selectExpr(*columns, "code", "service = 'inpatient' AS is_stay")
    )
    emergency_visit = expr("IF(is_stay, NULL, struct(attended_at, source_row, code))")
    matched = (
        GroupedFrame.of(timeline, ["patient_id"])
        .with_running(
            "visit", MAX, emergency_visit, ["attended_at", "is_stay", "source_row"]
        )
        .rows()
        .filter("is_stay")
        .filter(col("visit.attended_at") >= col("attended_at") - hours(max_hours))
        .selectExpr("visit.code AS emergency_code", "code AS discharge_code")
    )
    entries = read_catalog_entries(spark, data_dir).select("code", "category")
    for prefix in ("emergency", "discharge"):
        matched = matched.join(
            entries.toDF(f"{prefix}_code", f"{prefix}_category"),
            f"{prefix}_code",
            "left",
        )
    return aggregate_by(
        matched,
        ["emergency_category", "discharge_category"],
        stays=count("*"),
        same_code=expr("count_if(emergency_code = discharge_code)"),
    ).withColumn(
        "pct_of_emergency_category", percent_of_group("stays", "emergency_category")
    )


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays linked by transfers into hospitalisations, each with its final diagnosis.

    Chains may contain branches or cycles. Links to unknown episodes are ignored.
    """
    encounters = read_encounters(
        spark, data_dir, *_STAY_COLUMNS, services=_INPATIENT_SERVICES
    )
    valid_rows = encounters.filter("episode_id IS NOT NULL").select(
        *_STAY_COLUMNS, when(is_counted(), col("code")).alias("code")
    )
    stays = materialise(keep_last(valid_rows, ["episode_id"], ["source_row"]))
    links = stays.selectExpr(
        "episode_id AS node", "previous_episode_id AS target"
    ).join(stays.selectExpr("episode_id AS target"), "target", "semi")
    origins = resolve_links(links).selectExpr("node AS episode_id", "target AS origin")
    return aggregate_by(
        stays.join(origins, "episode_id", "left"),
        [coalesce("origin", "episode_id").alias("origin")],
        chain_id=F.min("episode_id"),
        stays=count("*"),
        first_day=to_day(F.min("attended_at")),
        last_day=to_day(F.max("discharged_at")),
        final_code=expr(
            "max_by(code, struct(attended_at, episode_id)) FILTER (WHERE code IS NOT NULL)"
        ),
    ).drop("origin")
