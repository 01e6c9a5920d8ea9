"""Refresh the published reports incrementally, without rereading earlier deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.dates import to_day
from wardtally.operators.batches import filter_by_arrival, split_by_arrival
from wardtally.operators.frequency import count_labels
from wardtally.operators.joins import aggregate_by
from wardtally.operators.report import build_report
from wardtally.scratch import resolve_output_folder, scratch_scope
from wardtally.services import SERVICE_NAMES
from wardtally.sinks.reports import publish_reports, get_report_table
from wardtally.sinks.table import Batch, Table
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_eligible
from wardtally.streaming.runner import run_stream

_DAY_ORDINAL_LIMIT = date.max.toordinal() + 1


def incremental_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivery: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge deliveries into the stored counts, refreshing the published reports after each.

    By default, ingests all unprocessed source files, regardless of their ``loaded_at`` values. The
    files are scanned once and their counts are merged in ``batches`` successive batches. If each
    delivery has its own folder instead, pass it as ``data_dir`` with a ``delivery`` name; each name
    is applied only once.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    counts_table = Table(spark, f"{out_dir}/label_counts")
    report_table = get_report_table(spark, out_dir)
    eligible = read_eligible(spark, data_dir, "loaded_at", stream=not delivery)
    catalog = read_catalog_entries(spark, data_dir, "subcategory")

    def apply_batch(daily_counts: DataFrame, batch: Batch) -> None:
        _merge_daily_counts(counts_table, daily_counts, batch)
        _refresh_reports(report_table, counts_table, catalog, batch)

    def process_micro_batch(daily_counts: DataFrame, micro_batch: Batch) -> None:
        if last_batch := counts_table.last_batch(micro_batch.source):
            # The previous run may have stopped between writing the counts and the reports.
            _refresh_reports(report_table, counts_table, catalog, last_batch)
        for batch, batch_counts in _split_pending_batches(
            daily_counts, micro_batch, last_batch, batches
        ).items():
            apply_batch(batch_counts, batch)

    if delivery:
        apply_batch(_count_daily_labels(eligible), Batch(f"delivery {delivery}"))
    else:
        run_stream(
            eligible,
            process_micro_batch,
            name="new_files",
            out_dir=out_dir,
            every=None,
            reduce=_count_daily_labels,
        )
    return report_table.read().drop("variant")


def _count_daily_labels(eligible: DataFrame) -> DataFrame:
    with_load_date = eligible.withColumn("last_loaded", to_day("loaded_at"))
    return count_labels(with_load_date, ["service", "last_loaded"])


def _split_pending_batches(
    daily_counts: DataFrame,
    micro_batch: Batch,
    last_batch: Batch | None,
    num_batches: int,
) -> dict[Batch, DataFrame]:
    """Split a micro-batch's unapplied counts into batches, numbered by micro-batch and end date."""
    base_number = micro_batch.number * _DAY_ORDINAL_LIMIT
    if last_batch and last_batch.number > base_number:
        daily_counts = filter_by_arrival(
            daily_counts,
            "last_loaded",
            date.fromordinal(last_batch.number - base_number),
        )
    return {
        Batch(
            micro_batch.source, base_number + (end_date.toordinal() if end_date else 0)
        ): batch_counts
        for end_date, batch_counts in split_by_arrival(
            daily_counts, "last_loaded", num_batches
        ).items()
    }


def _merge_daily_counts(
    counts_table: Table, daily_counts: DataFrame, batch: Batch
) -> None:
    merged = aggregate_by(
        (
            counts_table.read().unionByName(daily_counts)
            if counts_table.exists()
            else daily_counts
        ),
        ["service", "code", "label"],
        label_count=F.sum("label_count"),
        last_loaded=F.max("last_loaded"),
    )
    counts_table.replace(merged, batch=batch)


def _refresh_reports(
    report_table: Table, counts_table: Table, catalog: DataFrame, batch: Batch
) -> None:
    if not report_table.has_applied(batch):
        with scratch_scope():
            report = build_report(counts_table.read(), catalog, ["service"])
            publish_reports(report_table, report, SERVICE_NAMES, batch=batch)
