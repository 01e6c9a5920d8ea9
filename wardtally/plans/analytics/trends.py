"""Category trends over time.

Each job aggregates to one row per service, category and period first, so its windows are bounded
by the catalog size and the number of periods, not by the number of encounters.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    last_day,
    lit,
    size,
    sqrt,
    try_divide,
    unix_date,
    year,
)

from wardtally.functions.dates import to_day, month_index, month_start, week_start
from wardtally.functions.shares import percent_of_group
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import aggregate_by
from wardtally.sources.encounters import read_categorised, read_classified

_SERIES_KEYS = ["service", "category"]


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly category counts with prior-month, prior-year and year-to-date figures."""
    monthly_counts = count_encounters(
        _read_encounters_with_month(spark, data_dir), *_SERIES_KEYS, "month"
    )
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(month_index("month"))
    ytd_window = Window.partitionBy(*_SERIES_KEYS, year("month")).orderBy("month")

    def get_lagged_count(months: int) -> Column:
        return coalesce(
            F.sum("encounters").over(series_window.rangeBetween(-months, -months)),
            lit(0),
        )

    return monthly_counts.select(
        "*",
        percent_of_group("encounters", "service", "month").alias("pct_of_month"),
        get_lagged_count(1).alias("previous_month"),
        get_lagged_count(12).alias("previous_year"),
        F.sum("encounters").over(ytd_window).alias("year_to_date"),
    ).withColumn("year_ratio", try_divide("encounters", "previous_year"))


def late_row_restatement(
    spark: SparkSession, data_dir: str, *, closing_day: int = 6
) -> DataFrame:
    """Show how late-arriving rows change each month's category counts and shares after close.

    A month closes at the start of ``closing_day`` of the next month.
    """
    is_late = to_day("loaded_at") >= date_add(last_day("month"), closing_day)
    monthly_counts = aggregate_by(
        _read_encounters_with_month(spark, data_dir, "loaded_at"),
        ["service", "month", "category"],
        at_close=count_if(~is_late),
        late=count_if(is_late),
        encounters=F.count("*"),
    )
    return monthly_counts.select(
        "*",
        percent_of_group("at_close", "service", "month").alias("pct_at_close"),
        percent_of_group("encounters", "service", "month").alias("pct_final"),
    )


def weekly_excess_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_weeks: int = 8,
    deviations: int = 3,
    min_encounters: int = 5,
) -> DataFrame:
    """Flag the weeks in which a category's count spikes above its trailing baseline.

    A week is flagged if it exceeds the baseline mean by more than ``deviations`` standard
    deviations. It is skipped as unreliable if the service has no rows in one of the baseline weeks.
    """
    encounters = read_categorised(spark, data_dir, "attended_at").filter(
        "attended_at IS NOT NULL"
    )
    weekly_counts = count_encounters(
        encounters, *_SERIES_KEYS, week_start("attended_at").alias("week")
    )

    def build_baseline_window(*keys: str):
        window = Window.partitionBy(*keys).orderBy(unix_date("week"))
        return window.rangeBetween(-7 * baseline_weeks, -7)

    # Use exact integer arithmetic, so that a count exactly at the threshold is never flagged.
    count = col("encounters").cast("decimal(14, 0)")
    counts_with_baseline = weekly_counts.withColumns(
        {
            "total": F.sum(count)
            .over(build_baseline_window(*_SERIES_KEYS))
            .cast("decimal(15, 0)"),
            "squares": F.sum(count * count)
            .over(build_baseline_window(*_SERIES_KEYS))
            .cast("decimal(30, 0)"),
            "active_weeks": size(
                collect_set("week").over(build_baseline_window("service"))
            ),
        }
    ).fillna(0, ["total", "squares"])
    total, n = col("total"), baseline_weeks
    scaled_excess = count * n - total
    scaled_variance = col("squares") * n - total * total
    is_spike = (scaled_excess > 0) & (
        scaled_excess * scaled_excess * (n - 1) > scaled_variance * (deviations**2 * n)
    )
    return counts_with_baseline.filter(
        (col("encounters") >= min_encounters) & (col("active_weeks") == n) & is_spike
    ).select(
        *weekly_counts.columns,
        (total.cast("double") / n).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_sd"),
    )


def _read_encounters_with_month(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    encounters = read_classified(spark, data_dir, "attended_at", *columns)
    return encounters.filter("attended_at IS NOT NULL").withColumn(
        "month", month_start("attended_at")
    )
