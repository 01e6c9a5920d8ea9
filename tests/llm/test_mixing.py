"""Tests for source mixing: target proportions, Poisson counts and a deterministic global order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows, collect_sorted_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from wardtally.llm.mixing import (
    mix_sources,
    build_poisson_cdf,
    compute_sampling_rates,
    replicate,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web"] * 6000 + ["books"] * 1500 + [None] * 500


@pytest.fixture
def corpus(spark):
    return create_df(
        spark, [(n, "made text", source) for n, source in enumerate(SOURCES)], SCHEMA
    )


def probability(count: int, rate: float) -> float:
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


@pytest.mark.parametrize("rate", [1e-6, 0.3, 1, 17.5, 900, 1e5])
def test_cdf_matches_poisson_distribution(rate):
    min_count, cdf = build_poisson_cdf(rate)
    expected = np.cumsum([probability(min_count + n, rate) for n in range(len(cdf))])
    assert np.allclose(cdf, expected, rtol=0, atol=1e-9) and cdf[-1] == 1


def test_sampling_rates_match_hand_computed_values(corpus):
    rates = compute_sampling_rates(corpus, {"books": 3, None: 1, "absent": 9}, epochs=2)
    expected = [
        ("web", 60_000, 0.0, 0.0),
        ("books", 15_000, 0.75, 8.0),
        (None, 5000, 0.25, 8.0),
    ]
    assert_same_rows(collect_sorted_rows(rates), expected)
    assert_same_rows(
        collect_sorted_rows(compute_sampling_rates(corpus, size_exponent=1), "rate"),
        [(1.0,)] * 3,
    )


def test_mix_matches_target_weights_with_poisson_counts(corpus):
    mixed_rows = collect_sorted_rows(
        mix_sources(corpus, {"web": 3, "books": 4, None: 1}), "source", "doc_id"
    )
    for source, expected in {"web": 3000, "books": 4000, None: 1000}.items():
        assert abs(
            sum(row[0] == source for row in mixed_rows) - expected
        ) < 4 * math.sqrt(expected)
    copy_counts = Counter(doc_id for _, doc_id in mixed_rows)
    for count, num_docs in Counter(
        copy_counts[doc_id] for doc_id in range(6000)
    ).items():
        assert num_docs / 6000 == pytest.approx(probability(count, 0.5), abs=0.02)


def test_order_is_global_and_depends_only_on_seed(corpus):
    rates = compute_sampling_rates(corpus)

    def collect_sample(documents, seed):
        copies = replicate(documents, rates, seed)
        return copies.select("shuffle_key", "document.doc_id", "copy").collect()

    rows = collect_sample(corpus, 1)
    assert (
        rows
        == sorted(rows)
        == collect_sample(corpus.repartition(5), 1)
        != collect_sample(corpus, 2)
    )
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.05


def test_sort_partition_count_scales_with_mix_size(corpus):
    copies = replicate(
        corpus, compute_sampling_rates(corpus, epochs=2.9), partition_chars=10_000
    )
    rows = copies.select("shuffle_key", spark_partition_id()).collect()
    partition_sizes = Counter(partition for _, partition in rows)
    assert (
        rows == sorted(rows)
        and len(partition_sizes) == 24
        and max(partition_sizes.values()) < 1150
    )


def test_preserves_columns_of_edge_case_rows(spark):
    rows = [(n, text, "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "anon", None),
        (40, None, "void"),
        (41, "twice", "web"),
        (41, "twice", "web"),
    ]
    documents = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(documents, epochs=20)
    assert mixed_df.columns == documents.columns
    assert set(collect_sorted_rows(mixed_df)) == set(collect_sorted_rows(documents))
    assert mixed_df.filter("doc_id = 41").count() % 2 == 0


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(
    spark, corpus
):
    assert mix_sources(create_df(spark, [], SCHEMA)).isEmpty()
    assert mix_sources(corpus, {}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus, {"web": -1})
