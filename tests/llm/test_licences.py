"""Tests for detecting licence names at any position, and licence notices even when modified."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
)
from wardtally.llm.licence_templates import BASE_NAMES, NOTICES, Template
from wardtally.llm.licences import scan_licences
from wardtally.llm.queries import licence_summary, read_corpus_table
from wardtally.llm.suffix_automaton import SuffixAutomaton

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=8)
BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    names = [(label, name.encode().split()) for label, name, _ in BASE_NAMES]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, name in names
        if words[start : start + len(name)] == name
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first, last, labels


@settings(deadline=None)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_matching_statistics_equal_brute_force_search(sequences, tokens):
    automaton = SuffixAutomaton(sequences)
    text = bytes(tokens)
    patterns = list(map(bytes, sequences))
    for end, (state, length) in enumerate(
        zip(*automaton.matching_statistics(tokens)), 1
    ):
        match_lengths = [
            n
            for n in range(end + 1)
            for pattern in patterns
            if text[end - n : end] in pattern
        ]
        assert length == max(match_lengths)
        full_matches = [
            n for n in automaton.complete[state] if len(sequences[n]) <= length
        ]
        assert set(full_matches) == {
            n for n, pattern in enumerate(patterns) if text[:end].endswith(pattern)
        }
        for pattern_index, position in automaton.places[state]:
            assert patterns[pattern_index][:position].endswith(text[end - length : end])


def test_finds_base_names_in_edge_cases_and_sample_data(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by cc cc by by; MIT\nLicense, the GNU General Public License",
        "submit license, mit licensed, mité license, gnu general license",
        "it ends with apache",
        "license starts this one",
        f"{prose(1, 30_000)} Apache License",
    ]
    rows = [*enumerate(texts), (1, "cc by"), (1, "cc by"), (None, "mit license")]
    rows += collect_sorted_rows(read_corpus_table(spark, small_dir), "doc_id", "text")
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    summary = licence_summary(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(summary, *BASE_COLUMNS), [brute_force(*row) for row in rows]
    )
    for base_labels, labels, score in collect_sorted_rows(
        summary, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(labels) == bool(score)


def test_identifies_modified_notices_and_ignores_fragments(spark):
    texts = [
        f"{prose(n, 50)} {replace_random_words(notice.text, n, 2)} End"
        for n, notice in enumerate(NOTICES)
    ]
    texts.append(
        "You may obtain a copy of this software, in the hope that it will be useful."
    )
    scanned = (
        scan_licences(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    detected_labels = [
        [finding.label for finding in row.findings if finding.score > 0.5]
        for row in scanned
    ]
    assert detected_labels == [*([notice.label] for notice in NOTICES), []]
    assert all(0.7 < row.score < 1 for row in scanned[:-1]) and scanned[-1].score == 0


def test_match_chains_report_covered_spans_per_occurrence(spark):
    notice = Template("own", "a b c d e f g h i j", is_notice=True)
    texts = ["x a b c d y y f g h i j x a b c d e f g h i j", "g h i j a b c d"]
    scanned = scan_licences(
        create_documents_df(spark, enumerate(texts)), [notice]
    ).orderBy("doc_id")
    assert [row.findings for row in scanned.collect()] == [
        [(1, 11, 0, "own", 0.9, [(0, 4), (5, 10)]), (13, 22, 0, "own", 1.0, [(0, 10)])],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_documents_df(spark, [])).isEmpty()
