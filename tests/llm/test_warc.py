"""Test that WARC archives round-trip and that normalisation preserves each record's bytes."""

import gzip
from hashlib import sha256
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from wardtally.llm.warc_archives import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from wardtally.llm.warc_records import parse_page_captures, build_page_records
from wardtally.session import get_shuffle_partitions


def record(record_type: str, block: bytes) -> bytes:
    """Build a synthetic WARC record with one folded header and one with nonstandard casing."""
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nNote: a\r\n b\r\ncontent-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    record("warcinfo", b""),
    record("resource", record("response", b"a record inside a record")),
    record("metadata", bytes(range(256)) * 2000),
]


def run_normalisation(spark, tmp_path, archives: dict[str, bytes]) -> dict:
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    paths = [(f"file:{tmp_path / name}",) for name in archives]
    paths_df = create_df(spark, [*paths, *paths, (None,)], "path string")
    manifest = normalise_archives(paths_df, f"{tmp_path}/warc").collect()
    assert len(manifest) == len(archives)
    return {Path(row.source_path).name: row for row in manifest}


def round_trip(spark, rows, out_dir: str):
    pages_df = create_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)
    archives_df = write_archives(
        build_page_records(with_conflicting_columns(pages_df)), f"{out_dir}/streams", 1
    )
    assert (
        normalise_archives(archives_df, f"{out_dir}/warc")
        .filter("error IS NOT NULL")
        .isEmpty()
    )
    return archives_df, parse_page_captures(
        read_records(read_index(spark, f"{out_dir}/warc"))
    )


def test_distributes_archives_evenly_across_tasks(spark, tmp_path):
    paths = [tmp_path / f"{i}.warc.gz" for i in range(get_shuffle_partitions(spark))]
    for path in paths:
        path.write_bytes(gzip.compress(RECORDS[0]))
    paths_df = create_df(spark, [(f"file:{path}",) for path in paths], "path string")
    manifest_df = normalise_archives(paths_df, f"{tmp_path}/warc")
    assert manifest_df.select("_metadata.file_name").distinct().count() == len(paths)


def test_writes_each_record_as_an_indexed_gzip_member(spark, tmp_path):
    raw_warc = b"".join(RECORDS)
    two_member_gzip = gzip.compress(raw_warc[:99]) + gzip.compress(raw_warc[99:])
    archives = {
        "one.warc.gz": gzip.compress(raw_warc),
        "two.warc.gz": two_member_gzip,
        "plain.warc": raw_warc,
    }
    manifest = run_normalisation(spark, tmp_path, archives)
    index_df = read_index(spark, f"{tmp_path}/warc")
    for row in manifest.values():
        content = Path(row.path.removeprefix("file:")).read_bytes()
        byte_ranges = collect_sorted_rows(
            index_df.filter(index_df.path == row.path), "offset", "length"
        )
        assert [
            gzip.decompress(content[offset : offset + length])
            for offset, length in byte_ranges
        ] == RECORDS
        assert (gzip.decompress(content), row.records, row.error) == (raw_warc, 3, None)
    metadata_records = read_records(
        index_df.filter("record_type = 'metadata'")
    ).collect()
    assert [(row.fields["note"], row.payload) for row in metadata_records] == [
        ("a b", bytes(range(256)) * 2000)
    ] * 3


def test_reports_corruption_and_keeps_complete_records(spark, tmp_path):
    # These archives are deliberately corrupted for the test.
    archives = {
        "cut.gz": gzip.compress(b"".join(RECORDS))[:-200],
        "short.warc": b"".join(RECORDS)[:-200],
        "junk.gz": gzip.compress(RECORDS[0] + b"junk\r\n"),
        "no_length.warc": b"WARC/1.0\r\n\r\n",
        "empty.gz": b"",
    }
    manifest = run_normalisation(spark, tmp_path, archives)
    outcomes = [
        (manifest[name].records, bool(manifest[name].error)) for name in archives
    ]
    assert outcomes == [(2, True), (2, True), (1, True), (0, True), (0, False)]
    assert len(read_records(read_index(spark, f"{tmp_path}/warc")).collect()) == 5
    with pytest.raises(FileExistsError):
        run_normalisation(spark, tmp_path, archives)


def test_resolves_paths_without_a_scheme_like_spark(spark, tmp_path):
    archive = tmp_path / "rastreo del año 100%.warc.gz"
    archive.write_bytes(gzip.compress(b"".join(RECORDS)))
    paths_df = create_df(spark, [(str(archive),), (f"file:{archive}",)], "path string")
    manifest_df = normalise_archives(paths_df, f"{tmp_path}/warc")
    assert collect_sorted_rows(manifest_df, "source_path", "records", "error") == [
        (f"file:{archive}", 3, None)
    ]


def test_reports_missing_archive_and_processes_the_rest(spark, tmp_path):
    (tmp_path / "here.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    paths = [(f"file:{tmp_path}/{name}.warc.gz",) for name in ("gone", "here")]
    manifest_df = normalise_archives(
        create_df(spark, paths, "path string"), f"{tmp_path}/warc"
    )
    missing, existing = manifest_df.orderBy("source_path").collect()
    assert (missing.path, missing.records, missing.error) == (
        None,
        0,
        "There is no such file",
    )
    assert (
        collect_sorted_rows(read_index(spark, f"{tmp_path}/warc"), "path")
        == [(existing.path,)] * 3
    )


def test_round_trips_edge_case_pages_and_revisits(spark, configure, out_dir):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    long_page = prose(1, 50_000)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    cases = [
        (n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n"])
    ]
    cases += [
        (21, long_page, 20),
        (20, long_page, None),
        (20, long_page, None),
        (None, long_page, 20),
    ]
    cases += [(30, at_threshold, None), (31, at_threshold, 30), (None, "anon", None)]
    cases += [(40, below_threshold, None), (41, below_threshold, None)]
    urls = [None, "http://a.example/é\r\nContent-Length: 0"]
    rows = [(page_id, urls[n % 2], page) for n, (page_id, page, _) in enumerate(cases)]
    archives_df, captures_df = round_trip(spark, rows, out_dir)

    def make_expected_row(page_id, page, original_page_id):
        payload = (page or "").encode()
        record_type, stored_payload = (
            ("response", payload) if original_page_id is None else ("revisit", b"")
        )
        return (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            record_type,
            original_page_id,
            stored_payload,
        )

    assert_same_rows(
        collect_sorted_rows(captures_df.drop("url")),
        [make_expected_row(*case) for case in cases],
    )
    assert archives_df.count() > 2
    assert set(collect_sorted_rows(captures_df, "url")) == {
        ("about:blank",),
        ("http://a.example/é%20%20Content-Length:%200",),
    }


def test_round_trips_empty_table(spark, out_dir):
    archives_df, captures_df = round_trip(spark, [], out_dir)
    assert archives_df.isEmpty() and captures_df.isEmpty()
