"""Tests that compare the operators with brute-force reference implementations."""

import random
import string
import unicodedata
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from tests.comparing import assert_same_rows, sort_rows, collect_sorted_rows, create_df
from wardtally.functions.text import normalise_text, normalise_code, extract_word_ngrams
from wardtally.operators.batches import split_by_arrival
from wardtally.operators.catalog import number_categories
from wardtally.operators.columns import require_columns, select_as, select_existing
from wardtally.operators.eligibility import is_eligible
from wardtally.operators.episodes import of_same_episodes
from wardtally.operators.graph import connected_components, resolve_links
from wardtally.operators.groups import MAX, SUM, GroupedFrame
from wardtally.operators.itemsets import (
    collect_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from wardtally.operators.percentiles import summarise_values
from wardtally.operators.spelling import match_codes_one_edit_apart


def test_select_keeps_existing_columns_in_requested_order(spark):
    schema = "`Diag.Princ` string, `Código` string, `x``y` string"
    df = create_df(spark, [("a", "b", "c")], schema)
    selected_df = select_existing(df, ["Código", "código", "Edad", "Diag.Princ"])
    assert (selected_df.columns, collect_sorted_rows(selected_df)) == (
        ["Código", "Diag.Princ"],
        [("b", "a")],
    )
    assert collect_sorted_rows(select_as(df, {"code": "x`y"}), "code") == [("c",)]
    with pytest.warns(UserWarning, match="Edad"):
        assert select_existing(df, ["Edad"]) is df


def test_required_columns_are_matched_exactly(spark):
    with pytest.raises(ValueError, match="lacks the columns: ID, code"):
        require_columns(spark.range(1), ["ID", "id", "code"], "The table")
    with pytest.raises(ValueError, match="must be a DataFrame"):
        require_columns([], ["id"], "The table")


def test_numeric_status_is_compared_as_string(spark):
    df = create_df(spark, [(1,), (2,), (None,)], "status int")
    assert collect_sorted_rows(
        df.filter(is_eligible("1") | is_eligible("Urgencias"))
    ) == [(1,)]


@pytest.mark.usefixtures("heavy_groups")
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, None, "a", "b"]), st.none() | st.integers(-9, 9)
        ),
        min_size=20,
        max_size=60,
    )
)
def test_window_aggregates_match_reference_for_skewed_and_small_groups(
    spark, key_values
):
    rows = [
        (key, step, value)
        for step, (key, value) in enumerate([*key_values, ("light", 1)])
    ]
    groups = GroupedFrame.of(
        create_df(spark, rows, "key string, step int, value int"), ["key"]
    )
    assert groups.heavy is not None
    result = (
        groups.with_totals(size=count("*"))
        .with_running("sum", SUM, "value", ["step"])
        .with_running("max", MAX, "value", ["step"])
    )

    expected = []
    for key, step, value in rows:
        group = [row for row in rows if row[0] == key]
        window_values = [
            v for _, row_step, v in group if row_step <= step and v is not None
        ]
        aggregates = (
            (sum(window_values), max(window_values)) if window_values else (None, None)
        )
        expected.append((key, step, value, len(group), *aggregates))
    assert collect_sorted_rows(result.rows()) == sort_rows(expected)


@pytest.mark.usefixtures("heavy_groups")
def test_row_numbering_spreads_skewed_group_across_partitions(spark):
    numbered_df = GroupedFrame.of(spark.range(4000)).with_position([desc("id")]).rows()
    rows = collect_sorted_rows(numbered_df.withColumn("task", spark_partition_id()))
    assert [position for _, position, _ in rows] == list(range(4000, 0, -1))
    assert max(Counter(partition_id for *_, partition_id in rows).values()) <= 1000


def test_links_resolve_to_terminal_node_or_cycle(spark):
    rng = random.Random(1)
    links = {node: rng.choice([*range(70), None]) for node in range(60)}
    chain = rng.sample(range(100, 400), 300)
    cyclic_chain = rng.sample(range(500, 600), 100)
    links |= dict(zip(chain, chain[1:])) | dict(
        zip(cyclic_chain, [*cyclic_chain[1:], cyclic_chain[30]])
    )
    links |= {700: 700, -1: cyclic_chain[0]}

    def follow_links(node):
        path = []
        while node in links and node not in path:
            path.append(node)
            node = links[node]
        if node in path:
            return min(path[path.index(node) :]), None, True
        return node, len(path), False

    resolved_df = resolve_links(
        create_df(spark, list(links.items()), "node bigint, target bigint")
    )
    assert collect_sorted_rows(resolved_df) == sort_rows(
        (node, *follow_links(node)) for node in links
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        *((rng.randrange(150), rng.randrange(150, 200)) for _ in range(90)),
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = {}
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, edges, "a int, b int"))
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_fuzzy_match_returns_exactly_the_pairs_at_edit_distance_one(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("ab😀", repeat=size)
    ]
    raw_codes, known_codes = words[::2], words[::3]

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    dfs = [
        create_df(spark, list(zip(codes)), "code string")
        for codes in (raw_codes, known_codes)
    ]
    expected = [
        pair for pair in product(raw_codes, known_codes) if is_one_edit_apart(*pair)
    ]
    assert collect_sorted_rows(match_codes_one_edit_apart(*dfs)) == sort_rows(expected)


def test_itemset_support_counts_include_large_baskets(spark):
    rng = random.Random(3)
    items = [f"item {i:02}" for i in range(70)]
    baskets = [items] * 3 + [
        rng.sample(items, size) for size in [66, 40, 33, *range(12)] * 2
    ]
    rows = [
        (patient_id, item)
        for patient_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    baskets_df = collect_baskets(
        create_df(spark, rows, "patient_id bigint, item string"), "item"
    )
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )

    for min_support in (1, 8):
        pairs = [
            (*pair, n)
            for pair, n in counts.items()
            if len(pair) == 2 and n >= min_support
        ]
        expected = [(a, b, n, counts[a,], counts[b,]) for a, b, n in pairs]
        assert collect_sorted_rows(
            find_frequent_pairs(baskets_df, min_support)
        ) == sort_rows(expected)
    expected = [(list(itemset), n) for itemset, n in counts.items() if n >= 9]
    assert collect_sorted_rows(
        find_frequent_itemsets(baskets_df, 9, max_size=3)
    ) == sort_rows(expected)


def test_percentiles_interpolate_like_numpy(spark):
    rng = random.Random(4)
    groups = {None: [rng.randrange(30) for _ in range(101)], "one": [5], "two": [1, 2]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, [*rows, ("none", None)], "key string, value int")
    expected = [
        (
            key,
            len(values) + 1,
            len(values),
            sum(values),
            *np.quantile(values, [0.5, 0.937]),
        )
        for key, values in groups.items()
    ]
    summary = summarise_values(df, ["key"], "value", {"middle": 0.5, "high": 0.937})
    assert_same_rows(
        collect_sorted_rows(summary), [*expected, ("none", 1, 0, None, None, None)]
    )


@pytest.mark.parametrize("values", [[], [5, 5], [-3, 0, 1, 2, 9, 9]])
def test_every_row_is_in_exactly_one_batch(spark, values):
    batches = split_by_arrival(
        create_df(spark, list(zip(values)), "id bigint"), "id", 3
    )
    assert [
        value for batch in batches.values() for (value,) in collect_sorted_rows(batch)
    ] == values


def test_episode_lookup_handles_boundary_ids_and_null_keys(spark):
    schema = "service string, episode_id bigint"
    matching_rows = [
        ("surgery", episode_id) for episode_id in (-(2**63), -1, 255, 256, 2**63 - 1)
    ]
    unmatched_rows = [("surgery", 5000), ("surgery", None), ("emergency", 255)]
    batch = create_df(spark, [*matching_rows, ("surgery", None), (None, 5000)], schema)
    assert (
        collect_sorted_rows(
            of_same_episodes(
                create_df(spark, matching_rows + unmatched_rows, schema), batch
            )
        )
        == matching_rows
    )


def test_normalise_text_matches_unicode_decomposition_for_every_character(spark):
    characters = "".join(
        chr(codepoint)
        for codepoint in range(0x110000)
        if not 0xD800 <= codepoint < 0xE000
    )
    ascii_alnum = set(string.ascii_letters + string.digits)
    expected = "".join(
        filter(ascii_alnum.__contains__, unicodedata.normalize("NFD", characters))
    )
    normalised_df = create_df(spark, [(characters,)], "text string").select(
        normalise_text("text")
    )
    assert collect_sorted_rows(normalised_df) == [(expected.lower(),)]


def test_code_normalisation_and_ngram_extraction(spark):
    expected = {
        "j18.9": "J189",
        " j00": "J00X",
        "ß12": "12",
        "A1234": "A1234",
        "": "",
        None: None,
    }
    raw_df = create_df(spark, list(zip(expected)), "code string")
    assert (
        dict(collect_sorted_rows(raw_df.select("code", normalise_code("code"))))
        == expected
    )
    ngrams = (
        spark.range(1)
        .select(extract_word_ngrams(lit("Tós, OTI\u0301TIS"), 5))
        .first()[0]
    )
    assert ngrams == ["tos", "otitis", "otiti", "titis"]


def test_high_cardinality_categories_are_numbered_in_order(spark):
    entries = spark.range(150_000).selectExpr("format_string('%06d', id) AS category")
    assert (
        number_categories(entries).filter("int(category) + 1 = number").count()
        == 150_000
    )
