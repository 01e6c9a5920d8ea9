"""Forecast monthly volumes with one small Poisson regression per category.

Within a category, each service has its own intercept but shares the seasonality and trend. Both are
shrunk towards a network-wide prior (no seasonality, overall growth) to stabilise sparse series.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardtally.functions.dates import month_index
from wardtally.operators.frequency import count_encounters
from wardtally.scratch import materialise
from wardtally.sources.encounters import read_categorised

_FORECAST_SCHEMA = (
    "service string, category string, month date, "
    "actual bigint, year_before bigint, forecast double"
)

# Log-scale prior standard deviations of a category's difference from the network, for the annual
# Fourier terms (cosine and sine), the semi-annual Fourier terms, and the annual growth rate.
_PRIOR_STDDEVS = (0.3, 0.3, 0.07, 0.07, 0.07)

# Months over this many standard deviations from the fit, such as outbreaks, are downweighted.
_OUTLIER_DEVIATIONS = 2.0
_NEWTON_ITERATIONS = 25


def forecast_category_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2022, 1, 1),
    history: int = 30,
    horizon: int = 6,
) -> DataFrame:
    """Forecast monthly encounters per service and category, alongside the actual counts.

    Trains on ``history`` months starting at ``first_month`` and forecasts the next ``horizon``
    months. The forecast is the median count, which minimises the expected absolute error.
    """
    if history <= 12:
        raise ValueError(
            "Season and growth can only be told apart in over a year of history"
        )
    encounters = read_categorised(spark, data_dir, "attended_at").withColumn(
        "step", month_index("attended_at") - month_index(lit(first_month))
    )
    in_period = encounters.where(col("step").between(0, history + horizon - 1))
    monthly_counts = materialise(
        count_encounters(in_period, "category", "service", "step")
    )
    log_growth = monthly_counts.selectExpr(
        f"""ln((1 + sum(IF(step >= 12 AND step < {history}, encounters, 0)))
               / (1 + sum(IF(step < {history} - 12, encounters, 0))))"""
    ).first()[0]
    calendar = pd.period_range(first_month, periods=history + horizon, freq="M")

    def forecast_group(category_counts: pd.DataFrame) -> pd.DataFrame:
        return _forecast_category(category_counts, calendar, history, log_growth)

    return monthly_counts.groupBy("category").applyInPandas(
        forecast_group, _FORECAST_SCHEMA
    )


def _forecast_category(
    monthly_counts: pd.DataFrame,
    calendar: pd.PeriodIndex,
    history: int,
    log_growth: float,
) -> pd.DataFrame:
    services = np.unique(monthly_counts.service[monthly_counts.step < history])
    if not len(services):
        return pd.DataFrame()
    with_history = monthly_counts[monthly_counts.service.isin(services)]
    counts = np.zeros((len(services), len(calendar)), dtype=np.int64)
    counts[services.searchsorted(with_history.service), with_history.step] = (
        with_history.encounters
    )
    expected = _fit_expected_counts(counts[:, :history], calendar, log_growth)
    return pd.DataFrame(
        {
            "service": services.repeat(len(calendar) - history),
            "category": monthly_counts.category.iloc[0],
            "month": np.tile(calendar[history:].start_time.date, len(services)),
            "actual": counts[:, history:].ravel(),
            "year_before": counts[:, history - 12 : -12].ravel(),
            "forecast": np.floor(expected[:, history:] + 1 / 3).ravel(),
        }
    )


def _fit_expected_counts(
    observed: np.ndarray, calendar: pd.PeriodIndex, log_growth: float
) -> np.ndarray:
    """Fit service-by-month counts with damped Newton steps and predict over the whole calendar."""
    history = observed.shape[1]
    years = (np.arange(len(calendar)) - (history - 1) / 2) / 12
    fourier_terms = [
        trig_fn(2 * np.pi * frequency * years)
        for frequency in (1, 2)
        for trig_fn in (np.cos, np.sin)
    ]
    design_matrix = np.column_stack([*fourier_terms, years])
    exposure = calendar.days_in_month.to_numpy() * np.exp(log_growth * years)
    penalty = np.diag(1 / np.square(_PRIOR_STDDEVS))

    coefficients = np.zeros(len(penalty))
    weights = np.ones(observed.shape)
    train_matrix = design_matrix[:history]
    for _ in range(_NEWTON_ITERATIONS):
        month_factors = exposure * np.exp(design_matrix @ coefficients)
        base_rates = (weights * observed).sum(axis=1) / (
            weights @ month_factors[:history]
        )
        fitted = np.outer(base_rates, month_factors[:history])
        gradient = (
            train_matrix.T @ (weights * (observed - fitted)).sum(axis=0)
            - penalty @ coefficients
        )
        neg_hessian = (
            train_matrix.T * (weights * fitted).sum(axis=0)
        ) @ train_matrix + penalty
        coefficients += np.linalg.solve(neg_hessian, gradient).clip(-0.5, 0.5)
        outlier_threshold = _OUTLIER_DEVIATIONS * np.sqrt(fitted + 1)
        weights = outlier_threshold / np.maximum(
            np.abs(observed - fitted), outlier_threshold
        )
    return np.outer(base_rates, month_factors)
