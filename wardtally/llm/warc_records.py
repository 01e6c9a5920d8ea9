"""Serialise crawled pages as WARC 1.1 records, and parse records back into page captures."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from wardtally.llm.rows import text_or_empty
from wardtally.operators.columns import require_columns
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import materialise_lookup

# Below this size, a payload takes less space than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one binary WARC ``record`` for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: every row with the smallest page ID becomes a response.
    The rest, including rows with a null ID, become revisits that reference it and store no payload.

    A null URL is written as ``about:blank``, and control characters in a URL as ``%20``. All
    records are timestamped with ``captured_at`` (default: now). Extra columns are ignored, and
    empty input produces no records.
    """
    require_columns(pages, ["page_id", "url", "html"], "The pages")
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    candidates = payloads.filter(length("payload") >= min_revisit_bytes)
    digest_stats = aggregate_by(
        candidates, ["digest"], first_id=F.min("page_id"), pages=count("*")
    )
    originals = materialise_lookup(digest_stats.filter("pages > 1").drop("pages"))

    is_revisit = expr("first_id IS NOT NULL AND NOT page_id <=> first_id")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    target_uri = regexp_replace(
        coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit(_DIGEST_LABEL), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("first_id")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length("block"),
    }
    return (
        payloads.join(originals, "digest", "left")
        .withColumn(
            "block", concat(_format_header("HTTP/1.1 200 OK", http_headers), body)
        )
        .select(
            concat(_format_header("WARC/1.1", fields), "block", lit(b"\r\n\r\n")).alias(
                "record"
            )
        )
    )


def parse_page_captures(records: DataFrame) -> DataFrame:
    """Extract page captures from the output of ``warc_archives.read_records``.

    Payload size and digest are recomputed for responses. Revisits have no payload, so both values
    are read from their headers.

    Returns:
        ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
        page ID that a revisit references), ``url`` and the stored ``payload``.
    """
    declared_bytes = (
        r"bigint(regexp_extract(http_head, '(?im)^content-length: *(\\d+)', 1))"
    )
    declared_digest = (
        f"substring(fields['warc-payload-digest'], {len(_DIGEST_LABEL) + 1})"
    )
    return records.filter("record_type IN ('response', 'revisit')").selectExpr(
        "bigint(fields['page-id']) AS page_id",
        f"IF(record_type = 'revisit', {declared_bytes}, length(payload)) AS payload_bytes",
        f"IF(record_type = 'revisit', {declared_digest}, sha2(payload, 256)) AS payload_digest",
        "record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
        "fields['warc-target-uri'] AS url",
        "payload",
    )


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as a start line, one line per non-null field, and a closing blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _build_record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and payload digest, so revisits can recompute it."""
    md5_hex = md5(concat_ws(" ", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
