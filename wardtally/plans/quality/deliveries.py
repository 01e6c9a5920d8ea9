"""Audits of facility deliveries for excluded, duplicate and missing rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from wardtally.functions.dates import month_index, month_start
from wardtally.functions.lookups import kept_status
from wardtally.functions.text import normalise_text
from wardtally.operators.catalog import join_catalog
from wardtally.operators.eligibility import has_diagnosis, is_eligible
from wardtally.operators.episodes import EPISODE_KEYS
from wardtally.operators.groups import GroupedFrame
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import materialise, materialise_lookup, resolve_output_folder
from wardtally.services import SERVICE_NAMES, get_service
from wardtally.sinks.table import Table
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_eligible, read_encounters
from wardtally.sources.tables import read_table

_ROW_OUTCOMES = ("wrong_status", "no_code", "no_label", "uncategorised", "categorised")

# Status that staff enter on every row of an operation after the first.
_DUPLICATE_FLAG = "REPETIDO"


def eligibility_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count all delivered rows by outcome, per service and facility.

    Rejected rows are also written to the ``quarantine`` table with the rejection reason.
    """
    null_reason = when(isnull("code"), "no_code").when(isnull("label"), "no_label")
    encounters = read_encounters(
        spark, data_dir, "source_row", "facility_id"
    ).withColumn("reason", when(is_eligible(), null_reason).otherwise("wrong_status"))
    entries = read_catalog_entries(spark, data_dir)
    quarantine = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/quarantine", ["service"]
    )
    quarantine.replace(encounters.filter("reason IS NOT NULL"))

    outcome = expr(
        "coalesce(reason, IF(category IS NULL, 'uncategorised', 'categorised'))"
    )
    return aggregate_by(
        join_catalog(encounters, entries).withColumn("fate", outcome),
        ["service", "facility_id"],
        rows_read=count("*"),
        **{name: count_if(col("fate") == name) for name in _ROW_OUTCOMES},
    )


def status_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses that match the eligible value only when normalised, and count the rows lost."""
    ineligible = read_encounters(spark, data_dir, "facility_id").filter(~is_eligible())
    status_counts = aggregate_by(
        ineligible,
        ["service", "status"],
        row_count=count("*"),
        lost_encounters=count_if(has_diagnosis()),
        facilities=count_distinct("facility_id"),
    )
    # Materialise first, or Spark pushes the filter below the aggregation and normalises every row.
    return materialise(status_counts).filter(
        normalise_text("status") == normalise_text(kept_status())
    )


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List episodes with multiple eligible rows, classified as ``resent`` or ``changed``."""
    encounters = read_eligible(spark, data_dir, "episode_id", "source_row", "loaded_at")
    # Duplicates are rare, so find their keys first and run the distinct counts only on those.
    episode_counts = (
        encounters.filter("episode_id IS NOT NULL").groupBy(*EPISODE_KEYS).count()
    )
    duplicate_keys = materialise_lookup(
        episode_counts.filter("count > 1").drop("count")
    )
    return aggregate_by(
        encounters.join(duplicate_keys, EPISODE_KEYS, "semi"),
        EPISODE_KEYS,
        row_count=count("*"),
        first_row=F.min("source_row"),
        deliveries=count_distinct("loaded_at"),
        versions=count_distinct(struct("code", "label")),
    ).withColumn("kind", expr("IF(versions = 1, 'resent', 'changed')"))


def surgery_repeat_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List surgery rows whose manually entered duplicate flag is wrong, and the effect on counts.

    Only an operation's first row should be counted. ``effect`` is ``missed`` if that row is
    excluded, ``extra`` if a later row is counted, and ``none`` if counts are unaffected.
    """
    eligible_status = get_service("surgery").kept_status
    encounters = read_encounters(
        spark, data_dir, "source_row", "episode_id", services=["surgery"]
    )
    operations = GroupedFrame.of_stored(
        encounters.filter("episode_id IS NOT NULL"), ["episode_id"]
    )
    is_first = expr("source_row = first_row")
    return (
        operations.with_totals(first_row=F.min("source_row"), episode_rows=count("*"))
        .rows()
        .select(
            "source_row",
            "episode_id",
            "status",
            when(is_first, eligible_status)
            .otherwise(_DUPLICATE_FLAG)
            .alias("expected_status"),
            when(is_first, "missed")
            .when(is_eligible(eligible_status), "extra")
            .otherwise("none")
            .alias("effect"),
            "episode_rows",
        )
        .filter("status IS DISTINCT FROM expected_status")
    )


def delivery_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Find ranges of consecutive months with no delivered data, per service and facility."""
    period_start = month_start(lit(first_month))
    period_end = month_start(lit(last_month))
    facilities = read_table(spark, data_dir, "facilities", ["facility_id"])
    delivered_months = (
        read_encounters(spark, data_dir, "facility_id", "attended_at")
        .select("service", "facility_id", month_start("attended_at").alias("month"))
        .filter(col("month").between(period_start, period_end))
        .distinct()
        .join(facilities, "facility_id", "semi")
    )
    # Gaps are detected by looking back from each delivered month, so add a sentinel month after
    # the period to catch trailing gaps.
    sentinel_months = facilities.select(
        explode(lit(list(SERVICE_NAMES))).alias("service"),
        "facility_id",
        add_months(period_end, 1).alias("month"),
    )
    month_window = Window.partitionBy("service", "facility_id").orderBy("month")
    gap_start = coalesce(add_months(lag("month").over(month_window), 1), period_start)
    return (
        delivered_months.unionByName(sentinel_months)
        .withColumns({"first_month": gap_start, "last_month": add_months("month", -1)})
        .withColumn("months", month_index("month") - month_index("first_month"))
        .filter("months > 0")
        .select("service", "facility_id", "first_month", "last_month", "months")
    )
