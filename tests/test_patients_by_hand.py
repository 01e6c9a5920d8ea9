"""Boundary tests for patient and stay analyses, using synthetic data and hand-computed results."""

from datetime import date, datetime, timedelta

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import START, make_catalog, make_extract
from wardtally.plans.patients.morbidity import new_and_repeat_cases
from wardtally.plans.patients.stays import (
    emergency_discharge_agreement,
    readmissions_by_category,
    stay_length_by_category,
    transfer_chains,
)

CATALOG = make_catalog(("J00X", "Lungs"), ("J189", "Lungs"), ("I10X", "Heart"))


def day(offset: float | None) -> datetime | None:
    """Return the timestamp `offset` days after START (1 March), or None if `offset` is None."""
    return None if offset is None else START + timedelta(days=offset)


def make_encounter(
    patient_id: int | None,
    start_day: float | None,
    end_day: float | None = None,
    **overrides
) -> dict:
    return {
        "patient_id": patient_id,
        "attended_at": day(start_day),
        "discharged_at": day(end_day),
        **overrides,
    }


def stays(*rows: dict) -> dict:
    """Return the catalog and an inpatient extract, with episode IDs defaulting to 1, 2, 3, ..."""
    rows_with_ids = [
        {"episode_id": episode_id} | row for episode_id, row in enumerate(rows, 1)
    ]
    return CATALOG | make_extract("inpatient", rows_with_ids)


def test_case_counts_as_new_only_once_across_services(spark, make_data):
    visits = make_extract(
        "emergency",
        [
            make_encounter(1, 0),
            make_encounter(1, 0),
            make_encounter(None, 0),
            make_encounter(2, None),
        ],
    )
    later_stays = stays(
        make_encounter(1, 31), make_encounter(1, 32, code="J189"), make_encounter(2, 33)
    )
    assert collect_sorted_rows(
        new_and_repeat_cases(spark, make_data(**visits, **later_stays))
    ) == [
        ("Lungs", date(2023, 3, 1), 2, 1, 1, 1),
        ("Lungs", date(2023, 4, 1), 3, 2, 2, 1),
    ]


def test_length_of_stay_statistics_use_only_stays_of_0_to_365_days(spark, make_data):
    lung_stays = (
        make_encounter(1, 0, length) for length in (0, 1.5, 365, 365.01, -1, None)
    )
    tables = stays(
        *lung_stays,
        make_encounter(1, 0, code="I10X"),
        make_encounter(1, 0, 133.5, code="Z999"),
    )
    expected = [
        (None, 1, 1, 133.5, 133.5, 133.5, 26.7),
        ("Heart", 1, 0, 0.0, None, None, 0.0),
        ("Lungs", 6, 3, 366.5, 1.5, 292.3, 73.3),
    ]
    assert_same_rows(
        collect_sorted_rows(stay_length_by_category(spark, make_data(**tables))),
        expected,
    )


def test_readmissions_use_30_day_window_and_exclude_transfers(spark, make_data):
    tables = stays(
        *(
            make_encounter(1, 0, 2),
            make_encounter(1, 3, code="I10X"),
            make_encounter(1, 32),
        ),
        *(make_encounter(2, 0, 2), make_encounter(2, 32.001)),
        *(make_encounter(3, 0, 2), make_encounter(3, 2)),
        *(make_encounter(4, 0, 2), make_encounter(4, 5, previous_episode_id=8)),
        *(make_encounter(5, 0, 2), make_encounter(5, 9, 10, code="I10X")),
    )
    expected = [("Heart", 1, 0, 0, 0.0), ("Lungs", 5, 2, 1, 40.0)]
    assert_same_rows(
        collect_sorted_rows(readmissions_by_category(spark, make_data(**tables))),
        expected,
    )


def test_stay_matches_latest_emergency_visit_in_previous_two_days(spark, make_data):
    visits = [
        make_encounter(1, 0, code="I10X"),
        make_encounter(1, 0),
        make_encounter(2, 0),
        make_encounter(2, 3, code="I10X"),
        make_encounter(3, 0),
    ]
    admissions = stays(
        make_encounter(1, 0),
        make_encounter(1, 1, code="J189"),
        make_encounter(2, 2, code="I10X"),
        make_encounter(3, 2.001),
    )
    data_dir = make_data(**make_extract("emergency", visits), **admissions)
    expected = [("Lungs", "Heart", 1, 0, 100 / 3), ("Lungs", "Lungs", 2, 1, 200 / 3)]
    assert_same_rows(
        collect_sorted_rows(emergency_discharge_agreement(spark, data_dir)), expected
    )


def test_transfer_chains_handle_branches_cycles_and_dangling_references(
    spark, make_data
):
    tables = stays(
        make_encounter(1, 0, 1),
        make_encounter(1, 1, 3, previous_episode_id=1, code="J189"),
        make_encounter(1, 2, 9, previous_episode_id=1, code="I10X", status=None),
        make_encounter(2, 4, 5, previous_episode_id=5),
        make_encounter(2, 4, 6, previous_episode_id=4, code="I10X"),
        make_encounter(3, 0, 1, previous_episode_id=1),
        make_encounter(3, None, episode_id=6, previous_episode_id=99, label=None),
    )
    assert collect_sorted_rows(transfer_chains(spark, make_data(**tables))) == [
        (1, 3, date(2023, 3, 1), date(2023, 3, 10), "J189"),
        (4, 2, date(2023, 3, 5), date(2023, 3, 7), "I10X"),
        (6, 1, None, None, None),
    ]
