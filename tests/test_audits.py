"""Test persisted audit output and the audits that cannot be expressed in SQL."""

import math
import random
from collections import Counter, defaultdict

from tests.comparing import assert_matches_sql, sort_rows, query, collect_sorted_rows
from tests.made_up import make_edge_case_tables
from wardtally.definitions import prepend_shared_terms
from wardtally.plans.quality.auditors import coding_audit_sample
from wardtally.plans.quality.codes import code_label_families
from wardtally.plans.quality.deliveries import eligibility_funnel
from wardtally.sinks.table import Table


def test_quarantine_contains_exactly_the_ineligible_rows(spark, odd_dir, out_dir):
    eligibility_funnel(spark, odd_dir, out_dir)
    quarantine_df = (
        Table(spark, f"{out_dir}/quarantine")
        .read()
        .select("service", "source_row", "reason")
    )
    sql = """SELECT service, source_row,
        CASE WHEN status IS DISTINCT FROM kept_status THEN 'wrong_status'
             WHEN code IS NULL THEN 'no_code' ELSE 'no_label' END AS reason
        FROM delivered ANTI JOIN counted USING (service, source_row)"""
    assert_matches_sql(quarantine_df, odd_dir, prepend_shared_terms(sql))


def test_code_families_match_connected_components_of_shared_labels(spark, sample_dir):
    rows = query(
        sample_dir, prepend_shared_terms("SELECT code, label FROM counted")
    ).fetchall()
    encounter_counts = Counter(code for code, _ in rows)
    labels_by_code = defaultdict(set)
    codes_by_label = defaultdict(set)
    for code, label in rows:
        labels_by_code[code].add(label)
        codes_by_label[label].add(code)
    expected, unvisited = [], set(encounter_counts)
    while unvisited:
        component = [unvisited.pop()]
        for code in component:
            neighbours = {
                other
                for label in labels_by_code[code]
                for other in codes_by_label[label]
            } & unvisited
            unvisited -= neighbours
            component += neighbours
        summary = (
            min(component),
            len(component),
            sum(encounter_counts[code] for code in component),
        )
        expected += [(code, encounter_counts[code], *summary) for code in component]
    assert collect_sorted_rows(code_label_families(spark, sample_dir)) == sort_rows(
        expected
    )


def test_audit_sample_fills_strata_and_is_weighted_and_unbiased(spark, sample_dir):
    sql = "SELECT service, category, source_row, code, label FROM classified"
    strata = defaultdict(list)
    for service, category, *row in sort_rows(
        query(sample_dir, prepend_shared_terms(sql)).fetchall()
    ):
        strata[service, category].append(row)

    sample = coding_audit_sample(spark, sample_dir).collect()
    assert len({(row.service, row.source_row) for row in sample}) == len(sample)
    sample_sizes = Counter((row.service, row.category) for row in sample)
    assert sample_sizes == {key: min(20, len(rows)) for key, rows in strata.items()}
    relative_ranks = []
    for row in sample:
        stratum = strata[row.service, row.category]
        assert (row.stratum_rows, row.weight) == (
            len(stratum),
            max(1, len(stratum) / 20),
        )
        relative_ranks.append(
            (stratum.index([row.source_row, row.code, row.label]) + 0.5) / len(stratum)
        )
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, odd_dir, make_data):
    shuffled_tables = {
        name: random.Random(0).sample(rows, len(rows))
        for name, rows in make_edge_case_tables().items()
    }
    sample = collect_sorted_rows(coding_audit_sample(spark, odd_dir))
    assert (
        collect_sorted_rows(coding_audit_sample(spark, make_data(**shuffled_tables)))
        == sample
    )
    assert collect_sorted_rows(coding_audit_sample(spark, odd_dir, seed=1)) != sample
