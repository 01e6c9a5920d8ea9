"""Predict the admission probability of emergency visits with logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardtally.functions.dates import to_day
from wardtally.functions.demographics import clean_age, normalise_sex
from wardtally.operators.catalog import join_catalog
from wardtally.operators.frequency import count_encounters
from wardtally.scratch import materialise
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_eligible

# The outcome value that indicates an admission.
_ADMITTED_OUTCOME = "HOSPITALIZACION"

_FEATURE_COLUMNS = ["triage", "category", "sex", "decades_from_midlife"]
_REFERENCE_AGE = 45
_NUM_FEATURES = 2**14

# Variance of the normal prior on each coefficient, in log odds. Regularises rare categories.
_PRIOR_VARIANCE = 0.5


def emergency_admission_risk(
    spark: SparkSession, data_dir: str, *, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Train an admission model on diagnosis, triage, age and sex, and score the remaining visits.

    Visits before ``train_before`` with a known outcome are used for training; the rest are scored.
    Identical visits are first aggregated into one weighted example, so the solver iterates over a
    table whose size stays bounded as the data grows.
    """
    columns = ("source_row", "attended_at", "age", "sex", "triage", "outcome")
    eligible = read_eligible(spark, data_dir, *columns, services=["emergency"])
    visits = join_catalog(eligible, read_catalog_entries(spark, data_dir)).withColumns(
        {
            "admitted": col("outcome") == _ADMITTED_OUTCOME,
            "sex": normalise_sex(),
            "decades_from_midlife": (clean_age() - _REFERENCE_AGE) / 10,
        }
    )
    is_before_cutoff = (to_day("attended_at") < train_before).eqNullSafe(True)
    is_training = is_before_cutoff & col("admitted").isNotNull()
    target = col("admitted").cast("double").alias("target")
    training_data = materialise(
        count_encounters(visits.filter(is_training), *_FEATURE_COLUMNS, target)
    )
    scored = _score(visits.filter(~is_training), training_data)
    return scored.select("source_row", "admitted", "probability")


def _score(visits: DataFrame, training_data: DataFrame) -> DataFrame:
    num_visits, num_admissions = training_data.selectExpr(
        "coalesce(sum(encounters), 0)", "coalesce(sum(encounters * target), 0)"
    ).first()
    if not 0 < num_admissions < num_visits:
        # A classifier needs both classes, so fall back to the Laplace-smoothed admission rate.
        return visits.withColumn(
            "probability", lit((num_admissions + 1) / (num_visits + 2))
        )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=["triage"],
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    model = LogisticRegression(
        labelCol="target",
        weightCol="encounters",
        regParam=1 / (_PRIOR_VARIANCE * num_visits),
        standardization=False,
        tol=1e-4,
    ).fit(hasher.transform(training_data))
    scored = model.transform(hasher.transform(visits))
    return scored.withColumn("probability", vector_to_array("probability")[1])
