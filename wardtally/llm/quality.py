"""Score document quality with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from wardtally.llm.arrays import to_list_array, flatten_lists, make_text_udf
from wardtally.llm.boosting import Forest, fit_forest
from wardtally.llm.rows import bounded_sample
from wardtally.llm.text_statistics import compute_text_statistics
from wardtally.operators.columns import require_columns
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import materialise, scratch_scope

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.7

# Documents are assumed good by default, so missing labels cannot filter out the whole corpus.
PRIOR_SCORE = 0.9


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> Forest:
    """Train a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    At most ``max_training_rows`` labelled documents are sampled by a hash of their ids. Features
    are computed on the executors, from the text alone, and the trees are fitted to them.

    Labels that are null or match no document are ignored. A duplicate id counts once, and is bad if
    any of its labels is 0. With no valid labels, the model predicts ``PRIOR_SCORE`` for every text.
    """
    require_columns(documents, ["doc_id", "text"], "The corpus")
    require_columns(labels, ["doc_id", "quality"], "The labels")
    texts = documents.select("doc_id", "text")
    valid_labels = aggregate_by(
        labels.filter("quality IN (0, 1)"), ["doc_id"], label=F.min("quality")
    )
    with scratch_scope():
        valid_labels = materialise(valid_labels.join(texts, "doc_id", "left_semi"))
        sampled_labels = broadcast(
            bounded_sample(valid_labels, "doc_id", max_training_rows)
        )
        features_udf = make_text_udf(_build_feature_lists, "array<float>")
        features = texts.join(sampled_labels, "doc_id").withColumn(
            "statistics", features_udf("text")
        )
        sample = aggregate_by(
            features, ["doc_id", "label"], statistics=F.min("statistics")
        ).toArrow()
    sample = sample.sort_by("doc_id")
    values, lengths = flatten_lists(sample["statistics"])
    feature_matrix = values.reshape(len(sample), lengths.max(initial=0))
    return fit_forest(feature_matrix, sample["label"].to_numpy(), prior=PRIOR_SCORE)


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the probability that the full text is good. Null is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return make_text_udf(score_batch, "double")(text)


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns and without a shuffle.

    The score depends only on the text, so duplicate rows are kept or dropped together, and null ids
    have no effect.
    """
    require_columns(documents, ["text"], "The corpus")
    return documents.filter(quality_score(model) >= min_score)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack(
        list(compute_text_statistics(texts).values()), axis=1, dtype=np.float32
    )


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    features = _build_feature_matrix(texts)
    return to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )
