"""Tests that the tiled Jaccard join matches a brute-force all-pairs comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
)
from wardtally.llm import jaccard_join
from wardtally.llm.bitmap_tiles import compute_overlap_bounds
from wardtally.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from wardtally.llm.shingles import find_linkable_sets, assign_set_ids, iter_shingle_sets
from wardtally.operators.groups import MAX_GROUP_ROWS_SETTING


def build_shingle_set(text: str | None, size: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows, size: int = 5, percent: int = 80) -> list[tuple]:
    sets = [build_shingle_set(text, size) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    member_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (
            doc_id,
            len(sets[index]),
            min(member_ids[index], default=None),
            link_counts[index],
        )
        for index, (doc_id, _) in enumerate(rows)
    ]


def assert_join_matches_brute_force(
    spark, rows, size: int = 5, percent: int = 80
) -> None:
    result = find_near_duplicates(
        create_documents_df(spark, rows), size, percent, count_links=True
    )
    assert_same_rows(collect_sorted_rows(result), brute_force(rows, size, percent))


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build borderline near duplicates, a transitive chain, and texts sharing only a passage."""
    base_text = prose(1, 150)
    passage = prose(2, 60)
    words = prose(3, 400).split()
    texts = [replace_random_words(base_text, seed, seed % 5) for seed in range(90)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{passage} {prose(seed, seed - 100)}" for seed in range(100, 160)]
    return list(enumerate(reversed(texts)))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAÉé\x00 \n\u00a0", max_size=60)), st.integers(1, 5)
)
def test_shingle_hashing_preserves_overlap(texts, size):
    hashed_sets = [
        set(hashes) for hashes in iter_shingle_sets(pa.array(texts, pa.string()), size)
    ]
    raw_sets = [build_shingle_set(text, size) for text in texts]
    overlaps = [len(a & b) for a in raw_sets for b in raw_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == overlaps


@settings(deadline=None)
@given(
    st.sets(st.integers(-500, 500), min_size=1),
    st.sets(st.integers(-500, 500), min_size=1),
)
def test_bitmaps_never_underestimate_overlap(a, b):
    lengths = np.array([len(a), len(b)])
    assert compute_overlap_bounds(
        np.array([*a, *b]), lengths, np.array([[0], [1]])
    ) >= len(a & b)


def test_bitmaps_prune_unrelated_sets():
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    assert (
        compute_overlap_bounds(shingles, np.array([1000, 1000]), np.array([[0], [1]]))
        < 500
    )


def test_handles_edge_cases_long_texts_duplicates_and_null_ids(spark):
    long_text = prose(4, 30_000)
    short_text = prose(5, 80)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                replace_random_words(long_text, 1, 300),
            ]
        )
    ]
    rows += [
        (70, short_text),
        (70, short_text),
        (70, "other"),
        (None, replace_random_words(short_text, 2, 1)),
        (None, "alone"),
    ]
    assert_join_matches_brute_force(spark, rows)


def test_handles_set_sizes_exactly_at_threshold(spark):
    words = [f"w{index}" for index in range(130)]
    rows = [(count, " ".join(words[:count])) for count in range(130)]
    assert_join_matches_brute_force(spark, rows)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 50)])
def test_handles_clusters_spanning_many_tiles(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard_join, "SIDE_SETS", 8)
    assert_join_matches_brute_force(spark, make_near_duplicate_rows(), size, percent)


def test_empty_tile_side_does_not_duplicate_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_SIDE_SETS", 1)
    assert_join_matches_brute_force(spark, make_near_duplicate_rows())


def test_pages_sharing_a_template_are_compared_once(spark):
    def fill_template(template: str, num_slots: int, page_id: int) -> str:
        return " ".join(
            [template, *(f"own{page_id}x{slot}" for slot in range(num_slots))]
        )

    # Pages from the first template match each other, those from the second match only the
    # unfilled template, and those from the third match no other distinct text.
    first, second, third = (prose(seed, 100) for seed in (7, 8, 9))
    templates = [(first, 2), (second, 20), (third, 20)]
    texts = [
        fill_template(*templates[page_id % 3], page_id)
        for page_id in [*range(150), 1, 2]
    ] + [second]
    documents = create_documents_df(spark, enumerate(texts))
    sets = find_linkable_sets(documents, assign_set_ids(documents, 5), 5, 80)
    assert len(set(collect_sorted_rows(sets, "profile"))) == 4
    assert_join_matches_brute_force(spark, list(enumerate(texts)))


def test_handles_links_exceeding_task_row_limit(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 5)
    assert_join_matches_brute_force(spark, make_near_duplicate_rows())


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(6, 200)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (4, ""),
        (5, None),
        *[(6, "own")] * 2,
    ]
    documents = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [(2,), (4,), (5,), (6,)]


@pytest.mark.parametrize("side_sets", [1, 5])
def test_skipping_already_connected_pairs_preserves_groups(
    spark, monkeypatch, side_sets
):
    monkeypatch.setattr(jaccard_join, "MAX_SIDE_SETS", side_sets)
    # Pairs that match only each other, among many variants just below the similarity threshold.
    variants = [
        replace_random_words(prose(1, 150), seed, 4) for seed in range(500, 560)
    ]
    rows = [
        *make_near_duplicate_rows(),
        *enumerate(
            [*variants, *(replace_random_words(text, 1, 1) for text in variants)], 1000
        ),
    ]
    result = find_near_duplicates(create_documents_df(spark, rows))
    assert_same_rows(
        collect_sorted_rows(result), [row[:3] for row in brute_force(rows)]
    )


def test_texts_are_shuffled_once(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    sets = find_linkable_sets(documents, assign_set_ids(documents, 5), 5, 80)
    assert 0 < len(sets.collect()) < documents.count() / 2
    assert "ReusedExchange" in sets._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
