"""Test that every job with a SQL definition returns the same result as that query."""

import random
from datetime import timedelta

import pytest

from tests.comparing import assert_matches_sql
from tests.made_up import START, make_catalog, make_extract
from wardtally.definitions import get_sql_definition
from wardtally.jobs import get_all_jobs

JOBS = {name: job for name, job in get_all_jobs().items() if get_sql_definition(job)}


def assert_job_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        JOBS[name](spark, data_dir), data_dir, get_sql_definition(JOBS[name])
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "all_services_report",
        "code_cooccurrence",
        "code_repair_candidates",
        "publishable_counts",
        "resolve_retired_codes",
        "run_spans",
        "transfer_chains",
        "weekly_excess_alerts",
    ],
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("heavy_groups")
@pytest.mark.parametrize(
    "name",
    [
        "all_services_report",
        "code_rank_changes",
        "emergency_discharge_agreement",
        "facility_monthly_reports",
        "pareto_codes",
        "readmissions_by_category",
        "run_spans",
        "stay_length_by_category",
        "surgery_repeat_flag_check",
    ],
)
def test_matches_sql_on_skewed_groups(spark, odd_dir, name):
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "all_services_report",
        "category_rollup",
        "code_cooccurrence",
        "daily_bed_census",
        "episode_upsert",
        "facility_monthly_reports",
        "frequency_report",
        "stage_snapshots",
        "stream_care_spells",
        "transfer_chains",
    ],
)
def test_matches_sql_on_empty_tables(spark, make_data, name):
    assert_job_matches_sql(spark, name, make_data())


def test_census_matches_sql_on_long_overlapping_stays(spark, make_data):
    choice = random.Random(7).choice

    def make_random_stay() -> dict:
        admitted_at = START + timedelta(hours=choice(range(0, 400 * 24, 12)))
        return {
            "patient_id": choice([*range(30), *[7] * 10, None]),
            "facility_id": choice([1, 2, None]),
            "code": choice(["A", "B", "C", "D", "E"]),
            "attended_at": admitted_at,
            "discharged_at": admitted_at
            + timedelta(days=choice([-1, 0, 1, 2, 5, 31, 70, 365, 366])),
        }

    catalog = make_catalog(
        ("A", "x"), ("A", "y"), ("B", ""), ("C", None), ("C", "x"), ("D", "x ")
    )
    stays = make_extract("inpatient", [make_random_stay() for _ in range(600)])
    assert_job_matches_sql(spark, "daily_bed_census", make_data(**catalog, **stays))
