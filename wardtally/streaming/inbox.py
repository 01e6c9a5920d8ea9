"""Streaming ingestion of xlsx extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, pmod, sha2, xxhash64

from wardtally.operators.eligibility import is_counted
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import (
    materialise,
    materialise_lookup,
    resolve_output_folder,
    scratch_scope,
)
from wardtally.sinks.ledger import IDS_PER_RANGE, Ledger
from wardtally.sinks.merge import add_counts
from wardtally.sinks.table import Batch, Table
from wardtally.sources.sheets import rejected_files
from wardtally.sources.workbook_files import (
    list_skipped_files,
    read_extract_files,
    repartition_files,
)
from wardtally.sources.workbooks import decode_extracts
from wardtally.streaming.runner import run_stream

_CONTENT_KEYS = ["file_name", "digest", "content_id"]
_CONTENT_SHARDS = 16


def stream_workbook_inbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain diagnosis counts from xlsx extracts, deduplicated by file name and content hash.

    Streams the ``inbox`` folder if given, else the ``extract_workbooks`` table. Files must be
    moved into the inbox fully written and under new paths. Invalid files are recorded in
    ``inbox_rejected_files``, as are empty, hidden and non-xlsx files, which trigger no batch.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    counts_table = Table(spark, f"{out_dir}/inbox_counts")
    rejected_table = Table(spark, f"{out_dir}/inbox_rejected_files")
    ledger = Ledger(spark, f"{out_dir}/inbox_contents", _CONTENT_KEYS)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_files_df = aggregate_by(batch_df, _CONTENT_KEYS, file_id=F.min("file_id"))
        if ledger.table.exists():
            new_files_df = new_files_df.join(
                ledger.matching(batch_df), _CONTENT_KEYS, "left_anti"
            )
        new_files_df = materialise_lookup(new_files_df)
        rows_df = materialise(
            decode_extracts(
                repartition_files(batch_df).join(new_files_df, "file_id", "left_semi")
            )
        )
        rejected_table.append(rejected_files(rows_df), batch)
        file_count = count_distinct("file_id")
        deltas_df = count_encounters(
            rows_df.filter(is_counted()), "service", "code", files=file_count
        )
        add_counts(counts_table, deltas_df, ["service", "code"], batch)
        # Append to the ledger last, so a replayed batch doesn't treat its own files as duplicates.
        ledger.append(new_files_df, batch)
        if inbox and every:
            _record_skipped_files(rejected_table, inbox)

    if inbox:
        _record_skipped_files(rejected_table, inbox)
    files_df = (
        read_extract_files(spark, data_dir, inbox, stream=True)
        .withColumn("digest", sha2("file_bytes", 256))
        .withColumn(
            "content_id", pmod(xxhash64("digest"), _CONTENT_SHARDS * IDS_PER_RANGE)
        )
    )
    run_stream(files_df, write_batch, name="inbox_files", out_dir=out_dir, every=every)
    return counts_table.read()


def _record_skipped_files(rejected_table: Table, inbox: str) -> None:
    with scratch_scope():
        skipped_df = list_skipped_files(rejected_table.spark, inbox)
        if rejected_table.exists():
            skipped_df = skipped_df.join(rejected_table.read(), "file_id", "left_anti")
        if not skipped_df.isEmpty():
            rejected_table.append(rejected_files(decode_extracts(skipped_df)))
