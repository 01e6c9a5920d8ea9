"""Streaming report jobs. State holds only aggregated counts, regardless of input volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, date_sub, explode, sequence

from wardtally.functions.dates import to_day, hours
from wardtally.operators.frequency import count_encounters, count_labels
from wardtally.operators.joins import aggregate_by
from wardtally.operators.report import build_report
from wardtally.scratch import resolve_output_folder
from wardtally.services import SERVICE_NAMES
from wardtally.sinks.reports import publish_reports, get_report_table
from wardtally.sinks.table import Batch, Table
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_classified, read_eligible
from wardtally.streaming.runner import run_stream


def stream_category_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain each service's category report from the encounter stream."""
    out_dir = resolve_output_folder(spark, out_dir)
    report_table = get_report_table(spark, out_dir)
    catalog_df = read_catalog_entries(spark, data_dir, "subcategory")

    def write_batch(label_counts_df: DataFrame, batch: Batch) -> None:
        report_df = build_report(label_counts_df, catalog_df, ["service"])
        publish_reports(report_table, report_df, SERVICE_NAMES, batch=batch)

    counts_df = count_labels(read_eligible(spark, data_dir, stream=True), ["service"])
    run_stream(
        counts_df,
        write_batch,
        name="reports",
        out_dir=out_dir,
        every=every,
        mode="complete",
    )
    return report_table.read().drop("variant")


def stream_rolling_week_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    days: int = 7,
    late_hours: int = 168,
) -> DataFrame:
    """Maintain sliding-window emergency counts per category, updated as late rows arrive.

    Windows are ``days`` long and slide by one day. They are summed from daily counts held in
    state, so each row is aggregated once instead of once per overlapping window.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = Table(spark, f"{out_dir}/rolling_counts")

    def write_batch(daily_df: DataFrame, batch: Batch) -> None:
        first_day = explode(sequence(date_sub("day", days - 1), "day"))
        rolling_df = aggregate_by(
            daily_df.withColumn("first_day", first_day),
            [
                "first_day",
                date_add("first_day", days - 1).alias("last_day"),
                "category",
            ],
            encounters=F.sum("encounters"),
            late_encounters=F.sum("late_encounters"),
        )
        table.replace(rolling_df, batch=batch)

    visits_df = read_classified(
        spark, data_dir, "attended_at", "loaded_at", services=["emergency"], stream=True
    ).filter("attended_at IS NOT NULL")
    is_late = col("loaded_at") > col("attended_at") + hours(late_hours)
    daily_df = count_encounters(
        visits_df,
        to_day("attended_at").alias("day"),
        "category",
        late_encounters=count_if(is_late),
    )
    run_stream(
        daily_df,
        write_batch,
        name="rolling_counts",
        out_dir=out_dir,
        every=every,
        mode="complete",
    )
    return table.read()
