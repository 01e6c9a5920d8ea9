"""Jobs that load xlsx extracts.

Each job reads the ``extract_workbooks`` table, or the folder tree at ``inbox`` if one is given.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    when,
)

from wardtally.functions.dates import month_start
from wardtally.operators.batches import split_by_arrival
from wardtally.operators.eligibility import is_counted, is_eligible
from wardtally.operators.joins import aggregate_by
from wardtally.operators.picking import keep_last
from wardtally.scratch import materialise, resolve_output_folder, scratch_scope
from wardtally.services import SERVICE_NAMES, SERVICES, get_services
from wardtally.sinks.merge import merge_into
from wardtally.sinks.table import Table
from wardtally.sources.sheets import IS_DATA_ROW, IS_HEADER_ROW, rejected_files
from wardtally.sources.workbook_files import read_extract_files
from wardtally.sources.workbooks import decode_extracts, get_required_headers

_EXTRACT_KEYS = ["folder", "file_name"]
_VERSION_ORDER = ["loaded_at", "file_id"]


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    services: Sequence[str] = SERVICE_NAMES,
) -> DataFrame:
    """Load xlsx extracts into one table of service, status, code and label, with row provenance.

    Invalid files don't fail the job; they are recorded in ``rejected_files`` with the reason.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    files = _filter_by_services(read_extract_files(spark, data_dir, inbox), services)
    decoded_table = Table(spark, f"{out_dir}/decoded_extracts")
    decoded_table.replace(decode_extracts(files))
    decoded_rows = decoded_table.read()
    Table(spark, f"{out_dir}/rejected_files").replace(rejected_files(decoded_rows))
    return decoded_rows.filter(IS_DATA_ROW).select(
        "file_id", "sheet_row", "service", "status", "code", "label"
    )


def count_workbook_labels(
    files: DataFrame, out_dir: str, services: Sequence[str]
) -> DataFrame:
    """Count the labels in xlsx extracts by service, without persisting the decoded rows.

    Invalid files are detected in the same pass and recorded in ``rejected_files``.
    """
    decoded_rows = decode_extracts(_filter_by_services(files, services))
    is_rejected = col("verdict") != "ok"
    file_metadata = struct(
        "file_id", *_EXTRACT_KEYS, "verdict", "problem", "missing_headers"
    )
    group_keys = [
        "service",
        "code",
        "label",
        when(is_rejected, file_metadata).alias("head"),
    ]
    label_counts = aggregate_by(
        decoded_rows.filter(is_eligible() | is_rejected),
        group_keys,
        label_count=count("label"),
    )
    label_counts = materialise(label_counts)
    rejected_table = Table(files.sparkSession, f"{out_dir}/rejected_files")
    rejected_table.replace(rejected_files(label_counts.select("head.*")))
    return label_counts.filter("code IS NOT NULL").drop("head")


def workbook_header_check(
    spark: SparkSession, data_dir: str, *, inbox: str | None = None
) -> DataFrame:
    """Check each workbook for its service's required columns, and list those that would be selected.

    Selection is lenient: if none of the required columns exist, it warns and keeps all columns.
    """
    header_rows = materialise(
        decode_extracts(read_extract_files(spark, data_dir, inbox), head_only=True)
    )
    if unmatched_count := header_rows.filter("verdict = 'no_columns'").count():
        warnings.warn(
            f"{unmatched_count} workbook(s) have none of the wanted columns",
            stacklevel=2,
        )
    matched_headers = array_intersect(get_required_headers(), "headers")
    selected_headers = when(expr("verdict = 'no_columns'"), col("headers")).otherwise(
        matched_headers
    )
    return header_rows.select(
        "file_id",
        "service",
        "verdict",
        array_join(selected_headers, "|").alias("kept_headers"),
        array_join("missing_headers", "|").alias("missing_headers"),
    )


def workbook_redelivery_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Merge redelivered extracts, keeping only the current version's rows to avoid double counting.

    Returns one row per extract that has a valid version.
    """
    table = get_current_extracts_table(spark, resolve_output_folder(spark, out_dir))
    files = read_extract_files(spark, data_dir, inbox)
    for batch in split_by_arrival(files, "loaded_at", batches).values():
        merge_workbooks(table, batch)
    return summarise_extracts(table.read())


def get_current_extracts_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the table holding every loaded file's header row and the current versions' data."""
    return Table(spark, f"{out_dir}/current_extracts", ["loaded_month"])


def merge_workbooks(table: Table, files: DataFrame) -> None:
    """Merge files into ``table`` in any arrival order, skipping those already loaded.

    Files with the same folder and name are versions of one extract. The latest valid version is
    current, and its rows fully replace those of the previous version.
    """
    if table.exists():
        files = files.join(table.read().filter(IS_HEADER_ROW), "file_id", "left_anti")
    with scratch_scope():
        new_rows = materialise(
            decode_extracts(files).withColumn("loaded_month", month_start("loaded_at"))
        )
        merge_into(
            table,
            new_rows,
            affected=_get_stored_versions,
            combine=_drop_superseded_rows,
        )


def summarise_extracts(rows: DataFrame) -> DataFrame:
    """Return each extract's current file and its version, stored row and encounter counts."""
    versions = aggregate_by(
        rows,
        [*_EXTRACT_KEYS, *_VERSION_ORDER, "service", "verdict"],
        stored_rows=count_if(expr(IS_DATA_ROW)),
        encounters=count_if(is_counted()),
    )
    extracts = aggregate_by(
        versions,
        _EXTRACT_KEYS,
        file_id=max_by(
            "file_id", when(expr("verdict = 'ok'"), struct(*_VERSION_ORDER))
        ),
        service=F.max("service"),
        versions=count("*"),
        stored_rows=F.sum("stored_rows"),
        encounters=F.sum("encounters"),
    )
    return extracts.filter("file_id IS NOT NULL")


def _filter_by_services(files: DataFrame, services: Sequence[str]) -> DataFrame:
    """Filter out other services' files. Keep unrecognised files so they are recorded as rejected."""
    excluded_file_names = [
        service.workbook for service in set(SERVICES) - set(get_services(services))
    ]
    return files.filter(~col("file_name").isin(excluded_file_names))


def _get_stored_versions(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.filter(IS_HEADER_ROW).join(
        new.filter(IS_HEADER_ROW).select(*_EXTRACT_KEYS).distinct(),
        _EXTRACT_KEYS,
        "semi",
    )


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    header_rows = rows.filter(IS_HEADER_ROW)
    valid_versions = header_rows.filter("verdict = 'ok'").select(
        *_EXTRACT_KEYS, *_VERSION_ORDER
    )
    current_versions = keep_last(valid_versions, _EXTRACT_KEYS, _VERSION_ORDER)
    return header_rows.unionByName(
        rows.filter(IS_DATA_ROW).join(current_versions, "file_id", "semi")
    )
