"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from tests.comparing import query, collect_sorted_rows
from tests.made_up import make_extract
from wardtally.definitions import prepend_shared_terms
from wardtally.plans.analytics.estimates import (
    approx_delivery_lag,
    approx_frequent_codes,
    approx_patient_counts,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    return query(data_dir, prepend_shared_terms(sql)).fetchall()


def test_patient_counts(spark, data):
    sql = """SELECT
            ['service_category', 'service', 'category', 'all'][grouping(service, category) + 1],
            service, category, count(*), count(DISTINCT patient_id)
        FROM classified WHERE patient_id IS NOT NULL AND category IS NOT NULL
        GROUP BY CUBE (service, category)"""
    exact_counts = {row[:4]: row[4] for row in run_reference_query(data, sql)}
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(approx_patient_counts(spark, data))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_codes(spark, data):
    exact_counts = Counter(
        run_reference_query(data, "SELECT service, code FROM counted")
    )
    totals = Counter(service for service, _ in exact_counts.elements())
    estimates = collect_sorted_rows(approx_frequent_codes(spark, data))
    for service, code, encounters, total in estimates:
        assert total == totals[service] and exact_counts[service, code] >= 0.004 * total
        assert abs(encounters - exact_counts[service, code]) <= math.ceil(0.001 * total)
    required_keys = {
        key for key, count in exact_counts.items() if count >= 0.005 * totals[key[0]]
    }
    assert required_keys <= {row[:2] for row in estimates}


def test_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark, make_data):
    codes = ["in"] * 500 + [f"junk {i}" for i in range(99_101)] + ["out"] * 399
    data_dir = make_data(**make_extract("surgery", [{"code": code} for code in codes]))
    ((_, code, encounters, total),) = collect_sorted_rows(
        approx_frequent_codes(spark, data_dir)
    )
    assert (code, total) == ("in", 100_000) and abs(encounters - 500) <= 100


def test_delivery_lag(spark, data):
    sql = """SELECT service, facility_id,
            list_sort(list((epoch_us(loaded_at) - epoch_us(attended_at)) / 3600e6))
        FROM eligible WHERE attended_at <= loaded_at GROUP BY ALL"""
    exact_lags = {
        (service, facility): lags
        for service, facility, lags in run_reference_query(data, sql)
    }
    estimates = collect_sorted_rows(approx_delivery_lag(spark, data))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(lags) for key, lags in exact_lags.items()
    }
    for service, facility, count, *percentiles in estimates:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert estimate in exact_lags[service, facility][min_rank - 1 : max_rank]
