"""Predict categories from diagnosis labels with naive Bayes over words and character n-grams."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get, lit

from wardtally.functions.text import extract_word_ngrams
from wardtally.operators.catalog import join_catalog
from wardtally.operators.frequency import count_encounters
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_counted

_NGRAM_LENGTH = 6
_NUM_FEATURES = 2**15
_SMOOTHING = 0.02


def learn_category_from_label(
    spark: SparkSession, data_dir: str, *, hold_out_every: int = 5
) -> DataFrame:
    """Train on the catalog's descriptions and predict a category for each uncategorised label.

    Every ``hold_out_every``-th catalog row is held out from training. Held-out codes are also
    scored and returned with their ``known_category``, so that accuracy can be evaluated.
    """
    catalog = read_catalog_entries(spark, data_dir, "description")
    training_entries = catalog.filter("category IS NOT NULL").filter(
        col("source_row") % hold_out_every != 0
    )
    training_data = training_entries.selectExpr(
        "description AS label", "category"
    ).dropna()
    encounters_to_score = read_counted(spark, data_dir).join(
        training_entries, "code", "left_anti"
    )
    labels = join_catalog(
        count_encounters(encounters_to_score, "code", "label"), catalog
    )
    labels = labels.withColumnRenamed("category", "known_category")
    if not training_data.isEmpty():
        return predict_categories(train_label_model(training_data), labels)
    if not labels.isEmpty():
        raise ValueError(
            "The catalog has no entry with a description and a category to learn from"
        )
    return labels.selectExpr("*", "'' AS predicted_category", "0D AS confidence")


def train_label_model(training_data: DataFrame) -> PipelineModel:
    """Fit a pipeline that predicts ``category`` from the ``label`` text."""
    stages = [
        StringIndexer(
            inputCol="category", outputCol="class", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="fragments", outputCol="features", numFeatures=_NUM_FEATURES
        ),
        NaiveBayes(labelCol="class", smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(_with_ngrams(training_data))


def predict_categories(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``predicted_category`` of each ``label``, and its probability as ``confidence``."""
    indexer, *stages = model.stages
    scored = PipelineModel(stages).transform(_with_ngrams(df))
    return scored.select(
        *df.columns,
        get(lit(indexer.labels), col("prediction").cast("int")).alias(
            "predicted_category"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    return df.withColumn("fragments", extract_word_ngrams("label", _NGRAM_LENGTH))
