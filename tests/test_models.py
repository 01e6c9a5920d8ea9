"""Tests that evaluate the models on held-out data."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, query, collect_sorted_rows
from tests.made_up import make_catalog, make_extract
from wardtally.definitions import prepend_shared_terms
from wardtally.plans.models.admission_risk import emergency_admission_risk
from wardtally.plans.models.code_grouping import learn_code_grouping
from wardtally.plans.models.forecast import forecast_category_volume
from wardtally.plans.models.label_classifier import learn_category_from_label
from wardtally.plans.models.peer_groups import facility_mix_clusters


def test_label_classifier_predicts_categories_of_held_out_codes(spark, sample_dir):
    result = learn_category_from_label(spark, sample_dir).toArrow().to_pandas()
    assert (
        result.predicted_category.notna().all()
        and result.confidence.between(0, 1).all()
    )
    assert (result.groupby("label").predicted_category.nunique() == 1).all()
    holdout = result.dropna(subset="known_category")
    assert (
        len(holdout) > 100
        and (holdout.predicted_category == holdout.known_category).mean() > 0.85
    )


def test_label_classifier_scores_uncategorised_and_held_out_codes(spark, odd_dir):
    sql = """SELECT code, label, count(*) AS encounters, category AS known_category
        FROM classified WHERE category IS NULL OR catalog_row % 5 = 0 GROUP BY ALL"""
    result = learn_category_from_label(spark, odd_dir).dropna(
        subset="predicted_category"
    )
    scored_labels = result.drop("predicted_category", "confidence")
    assert_matches_sql(scored_labels, odd_dir, prepend_shared_terms(sql))


def test_admission_risk_auc_and_calibration_on_later_visits(spark, sample_dir):
    scored = emergency_admission_risk(spark, sample_dir).dropna().toArrow().to_pandas()
    num_pos = scored.admitted.sum()
    num_neg = (~scored.admitted).sum()
    pos_ranks = scored.probability.rank()[scored.admitted]
    assert (pos_ranks.sum() - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg) > 0.76
    assert scored.probability.mean() == pytest.approx(scored.admitted.mean(), abs=0.02)


def test_admission_risk_scores_every_visit_outside_training_set(spark, odd_dir):
    sql = """SELECT source_row, outcome = 'HOSPITALIZACION' AS admitted FROM emergency_visits
        WHERE clase_de_consulta = 'Urgencias'
          AND (attended_at IS NULL OR year(attended_at) >= 2024 OR outcome IS NULL)"""
    scored = emergency_admission_risk(spark, odd_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(scored.drop("probability"), odd_dir, sql)


def test_admission_risk_without_training_data(spark, make_data):
    data_dir = make_data(**make_extract("emergency", [{}]))
    assert collect_sorted_rows(emergency_admission_risk(spark, data_dir)) == [
        (1, None, 0.5)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    result = (
        forecast_category_volume(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    assert result.forecast.between(0, 1e9).all()
    errors = result[["forecast", "year_before"]].sub(result.actual, axis=0).abs().sum()
    assert errors.forecast < 0.85 * errors.year_before


def test_forecast_has_no_leakage_from_forecast_horizon(spark, make_data):
    def make_visits(
        service: str, *months: tuple[int, int], code: str = "J00X", first_row: int = 1
    ):
        rows = [{"attended_at": datetime(*month, 15), "code": code} for month in months]
        return make_extract(service, rows, first_row)

    training_months = [
        (2022 + offset // 12, 1 + offset % 12) for offset in range(30)
    ] * 10
    catalog = make_catalog(("J00X", "Respiratorio"), ("K359", "Digestivo"))
    data_dir = make_data(**catalog, **make_visits("surgery", *training_months))
    before = collect_sorted_rows(
        forecast_category_volume(spark, data_dir), "month", "forecast"
    )
    assert [forecast for _, forecast in before] == [10] * 6
    make_data(
        **make_visits("surgery", *[(2024, 7)] * 99, (2035, 12), first_row=1000),
        **make_visits("emergency", (2024, 8)),
        **make_visits("inpatient", (2024, 8), code="K359"),
    )
    rerun_df = forecast_category_volume(spark, data_dir)
    after = collect_sorted_rows(rerun_df, "month", "forecast", "actual", "year_before")
    assert after == [
        (*row, actual, 10) for row, actual in zip(before, [99, 0, 0, 0, 0, 0])
    ]


@pytest.mark.parametrize(("folder", "clusters"), [("sample_dir", 5), ("odd_dir", 4)])
def test_facility_clusters_converge_and_fit_at_least_as_well_as_care_levels(
    spark, request, folder, clusters
):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT facility_id, coalesce(care_level, 0), category
        FROM classified JOIN facilities USING (facility_id) WHERE category IS NOT NULL"""
    encounters = pd.DataFrame(query(data_dir, prepend_shared_terms(sql)).fetchall())
    profiles = pd.crosstab(encounters[0], encounters[2], normalize="index")
    care_levels = encounters.groupby(0)[1].first()

    result = facility_mix_clusters(spark, data_dir).toArrow().to_pandas()
    result = result.set_index("facility_id").sort_index()
    assert result.encounters.to_dict() == encounters[0].value_counts().to_dict()
    assert set(result.cluster) == set(range(clusters))
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert np.allclose(result.distance, distances.min(axis=1))
    baseline_residuals = profiles - profiles.groupby(care_levels).transform("mean")
    assert (result.distance**2).sum() <= (baseline_residuals**2).to_numpy().sum()


def test_code_grouping_recovers_synthetic_clusters(spark, make_data):
    rng = random.Random(5)
    vocabulary = {
        "surgery": [
            "fractura",
            "luxación",
            "esguince",
            "clavícula",
            "tobillo",
            "muñeca",
        ],
        "outpatient": [
            "bronquitis",
            "neumonía",
            "faringitis",
            "viral",
            "alérgica",
            "laringe",
        ],
    }
    entries, tables = [], {}
    for cluster_id, (service, words) in enumerate(vocabulary.items()):
        codes = [f"{service} {i}" for i in range(12)]
        # The first code has no description, so it can only be clustered by patients and service.
        descriptions = [None, *(" de ".join(rng.sample(words, 3)) for _ in codes[1:])]
        entries += [
            (code, None, None, None, text) for code, text in zip(codes, descriptions)
        ]
        patient_ids = range(100 * cluster_id, 100 * cluster_id + 60)
        visits = [
            {"patient_id": p, "code": c}
            for p in patient_ids
            for c in rng.sample(codes, 4)
        ]
        tables |= make_extract(service, visits)
    code_groups = learn_code_grouping(
        spark, make_data(**make_catalog(*entries), **tables), groups=2
    )
    rows = collect_sorted_rows(code_groups, "code", "proposed_group", "group_codes")
    assert [(code.split()[0], 12) for code, *_ in rows] == [
        (g.split()[0], n) for _, g, n in rows
    ]
    assert len(rows) == 24


@pytest.mark.parametrize(
    "job", [facility_mix_clusters, forecast_category_volume, learn_category_from_label]
)
def test_empty_input_returns_empty_result(spark, make_data, job):
    assert job(spark, make_data()).isEmpty()


def test_code_grouping_with_fewer_codes_than_groups(spark, odd_dir):
    code_groups = learn_code_grouping(spark, odd_dir).where(
        "proposed_group IS NOT NULL"
    )
    all_codes_sql = prepend_shared_terms("SELECT code FROM entries")
    assert_matches_sql(code_groups.select("code"), odd_dir, all_codes_sql)
