"""Test audits and analyses on synthetic data against manually calculated results."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations_with_replacement

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import START, make_catalog, make_extract
from tests.spreadsheets import workbook
from tests.worked_example import CATALOG, visits
from wardtally.jobs import get_all_jobs
from wardtally.plans.analytics.breakdowns import publishable_counts
from wardtally.plans.maintenance.reconciling import reconcile_encounters
from wardtally.plans.patients.census import daily_bed_census
from wardtally.plans.quality.auditors import correction_rates
from wardtally.plans.quality.catalog import catalog_edition_changes
from wardtally.sinks.table import Table


def make_corrections(*changes: tuple) -> dict:
    """Build emergency corrections from an episode, change kind and optional new code and label."""
    columns = ("episode_id", "change_kind", "new_code", "new_label")
    rows = [
        dict(
            zip(columns, change),
            correction_id=i,
            service="emergency",
            corrected_at=START,
        )
        for i, change in enumerate(changes)
    ]
    return {"coding_corrections": rows}


def assert_suppressed_counts_unrecoverable(published_df) -> None:
    """Assert by brute force that suppressed counts cannot be inferred from the published tables."""
    tables = defaultdict(list)
    cells = collect_sorted_rows(
        published_df, "district", "year", "district_encounters", "encounters"
    )
    for *table_key, count in cells:
        tables[tuple(table_key)].append(count)
    for (_, _, total), counts in tables.items():
        published_sum = sum(filter(None, counts))
        feasible_values = set()
        assert all(count is None or count >= 5 for count in counts)
        for candidate in combinations_with_replacement(range(1, 5), counts.count(None)):
            candidate_total = published_sum + sum(candidate)
            is_total_suppressed = (
                candidate_total < 5
                or len(candidate) == 1
                or set(candidate) in ({1}, {4})
            )
            if total == (None if is_total_suppressed else candidate_total):
                feasible_values |= set(candidate)
        assert None not in counts or len(feasible_values) > 1


def test_suppressed_counts_are_unrecoverable_on_boundary_cases(spark, make_data):
    cases = [(1, 5, 50), (1,) * 5, (4, 4), (1, 2, 9), (6, 7), (1, 2)]
    rows = [
        {"facility_id": facility_id, "attended_at": START, "code": f"C{cell}"}
        for facility_id, counts in enumerate(cases)
        for cell, count in enumerate(counts)
        for _ in range(count)
    ]
    data_dir = make_data(
        facilities=[{"facility_id": n, "district": str(n)} for n in range(len(cases))],
        **make_catalog(*((f"C{cell}", f"Category {cell}") for cell in range(5))),
        **make_extract("surgery", rows),
    )
    published_df = publishable_counts(spark, data_dir)
    assert_suppressed_counts_unrecoverable(published_df)
    totals = collect_sorted_rows(
        published_df.select("district", "district_encounters").distinct()
    )
    assert [total for _, total in totals] == [None, None, None, 12, 13, None]


def test_suppressed_counts_are_unrecoverable_on_sample_data(spark, sample_dir):
    assert_suppressed_counts_unrecoverable(publishable_counts(spark, sample_dir))


def test_correction_rates(spark, make_data):
    corrections = make_corrections(
        (1, "void"),
        (2, "recode", "J00X", None),
        (3, "recode", "J189", "Neumonía"),
        (4, "recode", "A09X", "Diarrea"),
        (5, "recode", "J00X", "Catarro"),
        (6, "query"),
    )
    extract = make_extract(
        "emergency", [{"episode_id": n, "facility_id": 1} for n in range(1, 9)]
    )
    rates_df = correction_rates(spark, make_data(**CATALOG, **extract, **corrections))
    assert collect_sorted_rows(rates_df) == [("emergency", 1, 8, 1, 1, 2, 1, 50.0)]


def test_census_counts_one_bed_per_patient_at_midnight(spark, make_data):
    def make_stay(
        patient: int, facility: int, start_hour: int, end_hour: int, code: str = "J00X"
    ) -> dict:
        timestamps = (START + timedelta(hours=hour) for hour in (start_hour, end_hour))
        fields = {"patient_id": patient, "facility_id": facility, "code": code}
        return dict(zip(("attended_at", "discharged_at"), timestamps), **fields)

    stays = [
        make_stay(1, 1, 0, 48),
        make_stay(1, 2, 20, 25),
        make_stay(2, 1, -1, 1, "Z999"),
        make_stay(3, 1, 1, 23),
    ]
    stays += [make_stay(4, 1, 30, 0), make_stay(5, 1, 0, 365 * 24 + 1)]
    data_dir = make_data(**CATALOG, **make_extract("inpatient", stays))
    assert collect_sorted_rows(daily_bed_census(spark, data_dir)) == [
        (1, date(2023, 3, 1), None, 1, 2, 50.0),
        (1, date(2023, 3, 1), "Respiratorio", 1, 2, 50.0),
        (2, date(2023, 3, 2), "Respiratorio", 1, 1, 100.0),
    ]


def test_census_resolves_overlaps_across_month_boundary(spark, make_data):
    def make_stay(
        patient: int, facility: int | None, start_day: int, end_day: int, **overrides
    ) -> dict:
        timestamps = (START + timedelta(days=day) for day in (start_day, end_day))
        fields = {"patient_id": patient, "facility_id": facility}
        return (
            dict(zip(("attended_at", "discharged_at"), timestamps), **fields)
            | overrides
        )

    interrupted = [make_stay(1, 1, -2, 2), make_stay(1, None, -1, 1, code="Z999")]
    duplicates = [make_stay(2, 1, 0, 2), make_stay(2, 1, 0, 2), make_stay(2, 2, 0, 1)]
    required_columns = ("patient_id", "code", "label", "attended_at", "discharged_at")
    incomplete = [
        make_stay(3, 1, 0, 2, **{column: None}) for column in required_columns
    ]
    stays = make_extract("inpatient", interrupted + duplicates + incomplete)
    make_data(**CATALOG, **stays)
    assert collect_sorted_rows(daily_bed_census(spark, make_data(**stays))) == [
        (None, date(2023, 2, 28), None, 1, 1, 100.0),
        (None, date(2023, 3, 1), None, 1, 1, 100.0),
        (1, date(2023, 2, 27), "Respiratorio", 1, 1, 100.0),
        (1, date(2023, 3, 2), "Respiratorio", 2, 2, 100.0),
        (2, date(2023, 3, 1), "Respiratorio", 1, 1, 100.0),
    ]


def test_detects_changes_between_catalog_editions(spark, make_data):
    old_catalog = make_catalog(
        ("A", "x", "y"), ("B", "x", "y"), ("C", None, "y"), ("D", "x"), ("E",)
    )
    headers = ("COD_4", "CATEGORÍA", "SUBCATEGORÍA")
    rows = [
        ("A", "x", "y"),
        ("A", "z"),
        ("B", "X", "z"),
        ("C", "N/A"),
        ("F",),
        (None, "x"),
        ("E",),
    ]
    new_edition = [
        {"file_id": 1, "file_name": "any", "file_bytes": workbook(headers, *rows)}
    ]
    data_dir = make_data(
        catalog_workbooks=new_edition,
        **old_catalog,
        **make_extract("surgery", [{"code": "B"}] * 2),
    )
    assert collect_sorted_rows(catalog_edition_changes(spark, data_dir)) == [
        ("B", "category", "x", "y", "X", "z", 2),
        ("C", "subcategory", None, "y", None, None, 0),
        ("D", "dropped", "x", None, None, None, 0),
        ("F", "added", None, None, None, None, 0),
    ]


def test_reconciliation_records_every_change_in_audit_trail(spark, make_data, out_dir):
    rows = [{"episode_id": 1, "code": "A09X"}, {"episode_id": 1}, {"episode_id": 2}]
    rows += [{"episode_id": 3, "label": None}, {"code": "a09"}, {"label": None}]
    retirement = {
        "revision_id": 1,
        "cod_4": "B349",
        "change_kind": "retire",
        "replaced_by": "J189",
    }
    data_dir = make_data(
        catalog_revisions=[retirement | {"valid_from": START.date()}],
        **make_corrections((2, "void"), (3, "recode", "b34.9", "Virosis")),
        **CATALOG,
        **make_extract("emergency", rows),
    )
    reconcile_encounters(spark, data_dir, out_dir)
    assert_same_rows(
        collect_sorted_rows(
            reconcile_encounters(spark, data_dir, out_dir).drop("service")
        ),
        [
            (None, 1, 1, 2, 0, 0, 0.0),
            ("Infecciosas", 1, 0, 0, 2, 1, 100 / 3),
            ("Respiratorio", 2, 2, 1, 1, 2, 200 / 3),
        ],
    )
    final_df = Table(spark, f"{out_dir}/final_diagnoses").read()
    assert collect_sorted_rows(
        final_df, "source_row", "delivered_code", "final_code", "category"
    ) == [
        (2, "J00X", "J00X", "Respiratorio"),
        (4, "J00X", "J189", "Respiratorio"),
        (5, "a09", "A09X", "Infecciosas"),
    ]
    audit_trail_df = Table(spark, f"{out_dir}/reconciliation_trail").read()
    assert collect_sorted_rows(
        audit_trail_df, "source_row", "left_out", "recoded_by"
    ) == [
        (1, "superseded", []),
        (3, "voided", []),
        (4, None, ["corrected", "repaired", "resolved"]),
        (5, None, ["repaired"]),
        (6, "no_label", []),
    ]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("label_fanout_audit", "code labels excess", [("J00X", 2, 4), ("J189", 2, 2)]),
        (
            "uncategorised_codes",
            "code reason encounters",
            [("Z999", "not_in_catalog", 5)],
        ),
        (
            "catalog_conflicts",
            "code winning_row conflicting_rows encounters",
            [("J00X", 1, 1, 4)],
        ),
        (
            "eligibility_funnel",
            "rows_read wrong_status no_code no_label uncategorised categorised",
            [(25, 3, 1, 2, 5, 14)],
        ),
        (
            "status_near_misses",
            "status lost_encounters",
            [("Urgencias ", 1), ("uRGENCIAS", 1)],
        ),
        (
            "regrouping_crosswalk",
            "category suggested_group encounters pct_of_group",
            [
                (None, None, 5, 100.0),
                ("Circulatorio", "Agudas", 2, 100 / 6),
                ("Circulatorio", "Crónicas", 2, 100.0),
                ("Infecciosas", "Agudas", 4, 100 / 3),
                ("Respiratorio", "Agudas", 6, 50.0),
            ],
        ),
    ],
)
def test_audits_on_worked_example(spark, make_data, name, columns, expected):
    result_df = get_all_jobs()[name](spark, make_data(**CATALOG, **visits("emergency")))
    assert_same_rows(collect_sorted_rows(result_df, *columns.split()), expected)
