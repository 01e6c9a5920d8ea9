"""Edge-case tests for trends and rankings, using synthetic data and hand-computed results."""

from datetime import date, datetime, timedelta

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import make_catalog, make_extract
from wardtally.plans.analytics.rankings import code_rank_changes, pareto_codes
from wardtally.plans.analytics.trends import (
    category_monthly_trend,
    late_row_restatement,
    weekly_excess_alerts,
)
from wardtally.plans.quality.deliveries import delivery_gaps

CATALOG = make_catalog(("J00X", "Lungs"), ("I10X", "Heart"), ("A09X", "Gut"))


def cases(*counts: tuple[datetime | None, str, int]) -> dict:
    """Return the catalog and a surgery extract built from (timestamp, code, row count) tuples."""
    rows = [
        {"attended_at": ts, "code": code}
        for ts, code, count in counts
        for _ in range(count)
    ]
    return CATALOG | make_extract("surgery", rows)


def test_monthly_trend_lags_by_calendar_month_not_by_row(spark, make_data):
    tables = cases(
        (datetime(2022, 3, 31, 23, 59), "J00X", 4),
        (datetime(2022, 12, 1), "J00X", 1),
        (datetime(2023, 1, 1), "J00X", 2),
        (datetime(2023, 3, 1), "J00X", 3),
        (datetime(2023, 3, 9), "Z999", 1),
        (None, "J00X", 7),
    )
    trend_df = category_monthly_trend(spark, make_data(**tables)).drop("service")
    expected = [
        ("Lungs", date(2022, 3, 1), 4, 100.0, 0, 0, 4, None),
        ("Lungs", date(2022, 12, 1), 1, 100.0, 0, 0, 5, None),
        ("Lungs", date(2023, 1, 1), 2, 100.0, 1, 0, 2, None),
        ("Lungs", date(2023, 3, 1), 3, 75.0, 0, 4, 5, 0.75),
        (None, date(2023, 3, 1), 1, 25.0, 0, 0, 1, None),
    ]
    assert_same_rows(collect_sorted_rows(trend_df), expected)


def test_alert_requires_five_cases_strict_excess_and_eight_reported_weeks(
    spark, make_data
):
    weeks = [datetime(2023, 1, 2) + timedelta(weeks=offset) for offset in range(11)]
    tables = cases(
        *((week, "J00X", 5) for week in weeks[:9]),
        (weeks[8] + timedelta(days=6, hours=23), "I10X", 5),
        (weeks[8], "A09X", 4),
        (weeks[8], "Z999", 50),
        (weeks[10], "J00X", 90),
    )
    alerts_df = weekly_excess_alerts(spark, make_data(**tables))
    assert collect_sorted_rows(alerts_df) == [
        ("surgery", "Heart", date(2023, 2, 27), 5, 0.0, 0.0)
    ]


def test_late_row_cutoff_is_start_of_sixth_day_of_next_month(spark, make_data):
    cutoff = datetime(2023, 1, 6)
    december = datetime(2022, 12, 31)
    rows = [
        {"attended_at": december, "loaded_at": cutoff - timedelta(microseconds=1)},
        {"attended_at": december, "loaded_at": cutoff},
        *[{"attended_at": december, "loaded_at": cutoff, "code": "I10X"}] * 2,
        {"attended_at": datetime(2022, 11, 1), "loaded_at": cutoff},
    ]
    restated_df = late_row_restatement(
        spark, make_data(**CATALOG, **make_extract("surgery", rows))
    )
    expected = [
        (date(2022, 11, 1), "Lungs", 0, 1, 1, None, 100.0),
        (date(2022, 12, 1), "Heart", 0, 2, 2, 0.0, 50.0),
        (date(2022, 12, 1), "Lungs", 1, 1, 2, 100.0, 50.0),
    ]
    assert_same_rows(collect_sorted_rows(restated_df.drop("service")), expected)


def test_tied_codes_share_rank_and_missing_year_gives_null_rank_change(
    spark, make_data
):
    by_year = {2021: {"A": 3, "B": 3, "C": 1}, 2022: {"A": 1, "C": 2}, 2023: {"B": 1}}
    counts = [
        (datetime(year, 6, 1), *code_count)
        for year in by_year
        for code_count in by_year[year].items()
    ]
    assert collect_sorted_rows(
        code_rank_changes(spark, make_data(**cases(*counts))).drop("service")
    ) == [
        (2021, "A", 3, 1, None, None),
        (2021, "B", 3, 1, None, None),
        (2021, "C", 1, 3, None, None),
        (2022, "A", 1, 2, 1, -1),
        (2022, "C", 2, 1, 3, 2),
        (2023, "B", 1, 1, None, None),
    ]


def test_pareto_tier_starts_exactly_at_cumulative_share_threshold(spark, make_data):
    tables = cases((None, "Z", 16), (None, "b", 2), (None, "a", 1), (None, "B", 1))
    expected = [
        (1, "Z", 16, 16, 80.0, "A"),
        (2, "b", 2, 18, 90.0, "B"),
        (3, "B", 1, 19, 95.0, "B"),
        (4, "a", 1, 20, 100.0, "C"),
    ]
    assert_same_rows(
        collect_sorted_rows(pareto_codes(spark, make_data(**tables)).drop("service")),
        expected,
    )


def test_any_row_counts_as_delivery_and_gaps_extend_to_period_boundaries(
    spark, make_data
):
    rows = [
        {"facility_id": 1, "attended_at": datetime(2022, 2, 28), "status": None},
        {"facility_id": 1, "attended_at": datetime(2022, 3, 1), "code": None},
        {"facility_id": 1, "attended_at": datetime(2024, 10, 5)},
        {"facility_id": 1, "attended_at": datetime(2025, 1, 1)},
        {"facility_id": 9, "attended_at": datetime(2023, 1, 1)},
    ]
    data_dir = make_data(
        facilities=[{"facility_id": 1}], **make_extract("surgery", rows)
    )
    empty_services = ("emergency", "inpatient", "outpatient")
    assert collect_sorted_rows(delivery_gaps(spark, data_dir)) == [
        *(
            (service, 1, date(2022, 1, 1), date(2024, 12, 1), 36)
            for service in empty_services
        ),
        ("surgery", 1, date(2022, 1, 1), date(2022, 1, 1), 1),
        ("surgery", 1, date(2022, 4, 1), date(2024, 9, 1), 30),
        ("surgery", 1, date(2024, 11, 1), date(2024, 12, 1), 2),
    ]
