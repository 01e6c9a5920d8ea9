"""Tests for training the boosted-tree quality classifier and evaluating it on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose
from wardtally.llm import quality, queries
from wardtally.llm.boosting import fit_forest
from wardtally.llm.quality import (
    PRIOR_SCORE,
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from wardtally.llm.text_statistics import compute_text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_synthetic_text(seed: int) -> str:
    """Generate synthetic prose, deliberately corrupting it for every third seed."""
    text = prose(seed, 30 + seed % 90)
    return text if seed % 3 else text.replace(" ", "$$$ ") if seed % 2 else text.upper()


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(pa.array(["", "Go go go 12\ngo go", "go"]))
    assert all(np.isfinite(values).all() for values in statistics.values())
    doc_stats = {name: values[1] for name, values in statistics.items()}
    assert (
        doc_stats["bytes"],
        doc_stats["words"],
        doc_stats["words_per_line"],
        doc_stats["word_bytes"],
    ) == (17, 6, 3, 2)
    assert (doc_stats["digit_share"], doc_stats["upper_case_share"]) == (2 / 18, 1 / 18)
    assert (doc_stats["echoed_words"], doc_stats["repeated_1_grams"]) == (2 / 6, 3 / 6)
    assert doc_stats["repeated_2_grams"] == 1 / 6
    assert statistics["echoed_words"][2] == 0


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000])
    assert ((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    for row in rows[:5]:
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert forest.probabilities(row[None]) == pytest.approx(
            1 / (1 + np.exp(-margin))
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    label, predicted = np.array(
        collect_sorted_rows(scored_df, "quality", "predicted")
    ).T
    assert predicted[label == 1].mean() > 0.95 and predicted[label == 0].mean() < 0.2


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    queries.read_corpus_table(spark, small_dir).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = queries.read_corpus_table(spark, small_dir, "labels")
    flipped_df = labels.withColumn(
        "quality", (labels.quality + queries.is_held_out().cast("int")) % 2
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        queries.quality_scores(spark, str(data_dir))
        for data_dir in (small_dir, tmp_path)
    )
    assert collect_sorted_rows(before) == collect_sorted_rows(after)


def test_caps_training_rows_and_handles_edge_case_labels_and_documents(
    spark, monkeypatch
):
    training_sizes = []

    def fit_forest_spy(rows, *args, **kwargs):
        training_sizes.append(len(rows))
        return fit_forest(rows, *args, **kwargs)

    monkeypatch.setattr(quality, "fit_forest", fit_forest_spy)
    rows = [(seed, make_synthetic_text(seed)) for seed in [*range(300), 1]] + [
        (None, prose(7, 30_000))
    ]
    labels = [(seed, min(seed % 3, 1)) for seed in range(200)]
    labels += [(1, 1), (None, 0), (250, None), (999, 0)]
    documents = create_documents_df(spark, rows)
    model = fit_quality_model(
        documents, create_df(spark, labels, LABELS_SCHEMA), max_training_rows=120
    )
    filtered_df = drop_low_quality(documents, model)
    assert training_sizes == [120] and filtered_df.columns == documents.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        *((n,) for n in range(300) if n % 3),
    ]

    edge_case_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    scores = [
        score
        for _, score in collect_sorted_rows(
            edge_case_df.select("doc_id", quality_score(model))
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_model_without_labels_returns_prior_score(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_quality_model(empty_df, create_df(spark, [], LABELS_SCHEMA))
    scores = create_documents_df(spark, [(1, "text")]).select(quality_score(model))
    assert scores.first()[0] == pytest.approx(PRIOR_SCORE)
    assert drop_low_quality(empty_df, model).isEmpty()
