"""Snapshots of intermediate report stages, used to inspect or resume a run."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardtally.operators.frequency import build_frequency_list, count_labels
from wardtally.operators.groups import GroupedFrame
from wardtally.operators.joins import union_all, with_totals
from wardtally.operators.report import (
    REPORT_COLUMNS,
    ReportVariant,
    get_report_sort_order,
    with_categories,
    with_category_count,
    with_code_share,
)
from wardtally.scratch import resolve_output_folder
from wardtally.services import SERVICE_NAMES
from wardtally.sinks.table import Table
from wardtally.sources.catalog import read_report_entries
from wardtally.sources.encounters import read_eligible


def stage_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    services: Sequence[str] = SERVICE_NAMES,
) -> DataFrame:
    """Snapshot each service's report after counting, classifying, ordering and totalling.

    Each stage reads the previous stage's snapshot. Runs are stored under ``snapshots/run-<n>``.
    If the last run was interrupted, it is resumed and only its missing snapshots are written.
    """
    run_dir = _find_pending_run_folder(spark, resolve_output_folder(spark, out_dir))
    df = read_eligible(spark, data_dir, services=services)
    entries = read_report_entries(spark, data_dir)
    stages = {
        "counted": _count_code_frequencies,
        "classified": lambda counts: with_categories(counts, entries),
        "ordered": _with_report_position,
        "totalled": _with_total_and_code_share,
    }
    snapshots = []
    for stage, transform in stages.items():
        table = Table(spark, f"{run_dir}/{stage}", ["service"])
        if pending := sorted(set(services) - table.parts()):
            table.replace(transform(df.filter(col("service").isin(pending))), pending)
        df = table.read(services)
        snapshots.append(df.withColumn("stage", lit(stage)))
    output_columns = [name for name in REPORT_COLUMNS if name in df.columns]
    return union_all(snapshots).select("service", "stage", *output_columns)


def _find_pending_run_folder(spark: SparkSession, out_dir: str) -> str:
    """Return the folder of the first run that is new or has a started but unfinished service."""
    for run_number in count(1):
        run_dir = f"{out_dir}/snapshots/run-{run_number}"
        started_services = Table(spark, f"{run_dir}/counted").parts()
        if (
            not started_services
            or started_services != Table(spark, f"{run_dir}/totalled").parts()
        ):
            return run_dir


def _count_code_frequencies(eligible: DataFrame) -> DataFrame:
    return build_frequency_list(count_labels(eligible, ["service"]), ["service"]).rows()


def _with_report_position(classified: DataFrame) -> DataFrame:
    report = with_category_count(GroupedFrame.of_stored(classified, ["service"]))
    return report.with_position(get_report_sort_order(ReportVariant.INCLUSIVE)).rows()


def _with_total_and_code_share(ordered: DataFrame) -> DataFrame:
    return with_code_share(
        with_totals(ordered, ["service"], total_count=F.sum("code_count"))
    )
