"""Write WARC files, normalise their compression, and read records through an index.

An archive compressed as a single gzip stream is compact but not splittable: one task must read it
from the start. Normalisation decompresses it once and rewrites each record as a separate gzip
member, with a sidecar index of member offsets. This allows random access to records and lets any
number of tasks read the same archive.

Tasks stream the files, holding one record in memory at a time. Files are written atomically.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from io import BufferedReader
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardtally import files
from wardtally.operators.columns import require_columns
from wardtally.scratch import materialise
from wardtally.session import get_shuffle_partitions
from wardtally.task_files import creating, open_file

ARCHIVE_BYTES = 1 << 30
STREAM_LEVEL, MEMBER_LEVEL = 1, 4
INDEX_SUFFIX = ".index.jsonl"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 21

# Index columns stored alongside each record's location, mapped to their WARC header fields.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_RECORDS_SCHEMA = (
    "record_type string, fields map<string, string>, http_head string, payload binary"
)
_LISTING_SCHEMA = "source_path string, path string, records bigint, error string"


def write_archives(
    records: DataFrame, folder: str, max_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write each partition's ``record`` column to single-stream gzip files and return each ``path``.

    A file is closed after the batch that brings it to ``max_bytes``. Null records are skipped, and
    empty input produces no files. Use the returned paths rather than listing the folder, because
    a failed task may leave orphan files.
    """
    require_columns(records, ["record"], "The records")
    write = partial(
        _write_streams, _create_output_folder(records.sparkSession, folder), max_bytes
    )
    return materialise(records.select("record").mapInArrow(write, "path string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archive at each ``path`` into a new ``folder``, with one gzip member per record.

    Inputs may be single-stream gzip, multi-stream gzip or uncompressed. Record bytes are preserved.
    For a truncated or corrupt archive, the complete records before the failure are kept and the
    error is reported. A missing archive is also reported and produces no file. Paths without a
    scheme resolve against the session's default file system. Null and duplicate paths are ignored.

    Returns:
        One row per archive: ``source_path``, the output ``path``, the number of ``records``, and
        ``error`` (null on success).
    """
    require_columns(archives, ["path"], "The archives")
    spark = archives.sparkSession
    paths = (
        archives.select(_qualify_path_column(spark, col("path")).alias("path"))
        .dropna()
        .distinct()
    )
    normalise = partial(
        _normalise_files,
        _create_output_folder(spark, folder),
        _ddl_to_arrow_schema(_LISTING_SCHEMA),
    )
    # Repartition round-robin: hashing would give some tasks several archives and others none.
    return materialise(
        paths.repartition(get_shuffle_partitions(spark)).mapInArrow(
            normalise, _LISTING_SCHEMA
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives.

    Returns:
        One row per record: ``path``, ``offset``, ``length``, ``record_type``, ``record_id`` and
        ``url``.
    """
    metadata_ddl = ", ".join(f"{name} string" for name in _INDEXED_FIELDS)
    reader = spark.read.schema(
        f"file string, offset bigint, length bigint, {metadata_ddl}"
    )
    entries = reader.json(folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}")
    path = concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    return entries.select(path.alias("path"), "offset", "length", *_INDEXED_FIELDS)


def read_records(index: DataFrame) -> DataFrame:
    """Read only the records referenced by the given index rows.

    Returns:
        One row per index row: ``record_type``, the WARC ``fields`` keyed by lowercase name,
        ``http_head`` if the record contains an HTTP message, and the remaining ``payload``.
    """
    read = partial(_read_members, _ddl_to_arrow_schema(_RECORDS_SCHEMA))
    return index.select("path", "offset", "length").mapInArrow(read, _RECORDS_SCHEMA)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _qualify_path_column(spark: SparkSession, path: Column) -> Column:
    root, working_dir = (
        files.qualify_path(spark, folder).rstrip("/") for folder in ("/", ".")
    )
    prefix = when(path.rlike(r"^[\w+.-]+:/"), "").when(path.startswith("/"), root)
    return concat(prefix.otherwise(f"{working_dir}/"), path)


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, folder) and files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _write_streams(
    folder: str, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        compressor = zlib.compressobj(STREAM_LEVEL, wbits=_GZIP_WBITS)
        with creating(path) as target:
            for batch in chain([first_batch], batches):
                for record in batch["record"].drop_null():
                    target.write(compressor.compress(record.as_buffer()))
                if target.tell() >= max_bytes:
                    break
            target.write(compressor.flush())
        yield pa.record_batch({"path": [path]})


def _normalise_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source_path in (
        path for batch in batches for path in batch["path"].to_pylist()
    ):
        listing_row = source_path, *_normalise_file(folder, source_path)
        yield pa.record_batch([[value] for value in listing_row], schema=schema)


def _normalise_file(
    folder: str, source_path: str
) -> tuple[str | None, int, str | None]:
    """Normalise one archive and return the output path, record count and read error, if any."""
    try:
        source = open_file(source_path)
    except FileNotFoundError:
        return None, 0, "There is no such file"
    # Derive the file name from the source path so that task retries are idempotent.
    name = f"{sha256(source_path.encode()).hexdigest()[:32]}.warc.gz"
    path = f"{folder}/{name}"
    record_count = 0
    error = None
    with source, creating(path + INDEX_SUFFIX) as index, creating(path) as target:
        is_gzip = source.read(2) == b"\x1f\x8b"
        source.seek(0)
        decompressed = (
            gzip.GzipFile(fileobj=source) if is_gzip else BufferedReader(source)
        )
        try:
            for fields, member in _iter_gzip_members(decompressed):
                entry = {"file": name, "offset": target.tell(), "length": len(member)}
                entry |= {
                    key: fields.get(field) for key, field in _INDEXED_FIELDS.items()
                }
                target.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return path, record_count, error


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Only Content-Length delimits records."""
    while header := _read_header(stream):
        fields = _fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record has no valid Content-Length")
        compressor = zlib.compressobj(MEMBER_LEVEL, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _READ_BYTES))):
                raise EOFError("The archive ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytearray:
    """Read the next record's header, including the closing blank line. The result is empty at EOF."""
    while (line := stream.readline(_READ_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("A record does not start with a WARC version")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise EOFError("A record's fields do not end")
        header += line
    return header


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def _read_members(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for path, file_entries in groupby(entries, itemgetter(0)):
        with open_file(path) as archive:
            records = (
                zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS)
                for _, offset, length in file_entries
            )
            while rows := _parse_next_batch(records):
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=schema
                )


def _parse_next_batch(records: Iterator[bytes]) -> list[tuple]:
    rows, buffered_bytes = [], 0
    while buffered_bytes < _BATCH_BYTES and (record := next(records, None)):
        header_ends = (
            record.find(sep) + len(sep) for sep in (b"\n\r\n", b"\n\n") if sep in record
        )
        block_start = min(header_ends)
        fields = _fields(record[:block_start])
        payload = record[block_start:-4]
        http_head = None
        if fields.get("content-type", "").startswith("application/http"):
            http_head, _, payload = payload.partition(b"\r\n\r\n")
            http_head = http_head.decode("latin-1")
        rows.append((fields.get("warc-type"), fields, http_head, payload))
        buffered_bytes += len(record)
    return rows
