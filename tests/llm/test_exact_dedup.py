"""Tests that block-based exact deduplication groups texts if and only if they are equal."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose
from wardtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        content = re.sub("[ \t-\r]", "", text or "")
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return [
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


def test_handles_edge_cases_long_texts_duplicates_and_null_ids(spark):
    long_text = prose(1, 20_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text + " ",
                long_text + "!",
                "!" + long_text[1:],
            ]
        )
    ]
    rows += [
        (50, "a b"),
        (50, "a b"),
        (50, "other"),
        (None, "a\tb"),
        (None, "alone"),
        (49, "ab"),
    ]
    assert_same_rows(
        collect_sorted_rows(find_exact_duplicates(create_documents_df(spark, rows))),
        brute_force(rows),
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_handles_hot_blocks_spanning_batches_and_tasks(
    spark, configure, monkeypatch, colliding
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    if colliding:
        xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda *cols: (
                xxhash64(*cols) % 2 if cols == ("value",) else xxhash64(*cols)
            ),
        )
    texts = (
        ["abcdef"] * 60
        + ["ab" * n for n in range(5)]
        + ["abcd", "cdab", "abcde", "aé", "aè"]
    )
    rows = list(enumerate(texts * 2))
    result = find_exact_duplicates(create_documents_df(spark, rows), block_bytes=2)
    assert_same_rows(collect_sorted_rows(result), brute_force(rows))


def test_compares_invalid_utf8_as_raw_bytes(spark):
    # These texts are deliberately mis-encoded for the test.
    texts = [text.encode("cp1251") for text in ("да нет", "да\nнет", "он тут")]
    raw_df = create_df(spark, list(enumerate(texts)), "doc_id bigint, raw binary")
    result = find_exact_duplicates(raw_df.selectExpr("doc_id", "string(raw) AS text"))
    digests = [sha256(b"".join(text.split())).hexdigest() for text in texts]
    expected = list(zip(range(3), [0, 0, 2], digests))
    assert collect_sorted_rows(result, "doc_id", "keep_id", "text_sha256") == expected


def test_dedup_keeps_longest_text_and_preserves_columns(spark):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (2, "a b"),
        (3, "a\nb"),
        (3, "c"),
        (4, None),
        (None, "d"),
    ]
    documents = create_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "d"),
        (2, "a b"),
        (3, "c"),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
