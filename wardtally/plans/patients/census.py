"""Daily inpatient bed census.

Stays are shuffled as *spans*: a ``start`` date and a number of ``nights`` within a single month.
Only the last stage explodes them to one row per night. Identical spans are combined before
repartitioning by patient or facility and month, so the calendar and catalog bound a hot key's size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_union,
    broadcast,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from wardtally.functions.dates import (
    SECONDS_PER_DAY,
    month_index,
    month_start,
    seconds_between,
)
from wardtally.functions.shares import percent
from wardtally.operators.catalog import number_categories
from wardtally.operators.joins import aggregate_by
from wardtally.operators.picking import keep_last
from wardtally.session import get_shuffle_partitions
from wardtally.sources.catalog import read_catalog
from wardtally.sources.encounters import read_classified

_STAY_COLUMNS = (
    "source_row",
    "patient_id",
    "facility_id",
    "attended_at",
    "discharged_at",
)
_ADMISSION_ORDER = ("attended_at", "source_row")


def daily_bed_census(
    spark: SparkSession, data_dir: str, *, max_days: int = 365
) -> DataFrame:
    """Count each facility's inpatients at every midnight, by diagnosis category.

    A patient with overlapping stays is counted once, under the latest admission. Stays longer than
    ``max_days`` are excluded as date errors, which also bounds the nights generated per row.
    """
    stays = read_classified(spark, data_dir, *_STAY_COLUMNS, services=["inpatient"])
    is_plausible = (
        seconds_between("attended_at", "discharged_at") <= max_days * SECONDS_PER_DAY
    )
    spans = _split_stays_by_month(stays.filter(isnotnull("patient_id") & is_plausible))
    deduplicated = keep_last(spans, ["patient_id", "start", "nights"], _ADMISSION_ORDER)
    # Index categories to avoid shuffling their long names. The catalog bounds the broadcast size.
    category_index = broadcast(
        number_categories(read_catalog(spark, data_dir, "category"))
    )
    disjoint_spans = _resolve_overlaps(
        deduplicated.join(category_index, "category", "left").drop("category")
    )
    span_counts = aggregate_by(
        disjoint_spans,
        ["facility_id", "number", "start", "nights"],
        patients=count("*"),
    )
    # These tasks both aggregate the nights and sort the counts, so use twice the usual partitions.
    partitioned = _gather_months(
        span_counts, "facility_id", 2 * get_shuffle_partitions(spark)
    )
    exploded = partitioned.withColumn(
        "census_date", expr("explode(sequence(start, start + nights - 1))")
    )
    census_keys = ["facility_id", "month", "census_date"]
    return (
        aggregate_by(exploded, [*census_keys, "number"], patients=F.sum("patients"))
        .withColumn(
            "occupied_beds", F.sum("patients").over(Window.partitionBy(*census_keys))
        )
        .join(category_index, "number", "left")
        .select("facility_id", "census_date", "category", "patients", "occupied_beds")
        .withColumn("pct_of_beds", percent("patients", "occupied_beds"))
    )


def _split_stays_by_month(stays: DataFrame) -> DataFrame:
    """Split each stay into one span per month in which it covers a midnight."""
    first_date = expr("date(attended_at - INTERVAL 1 MICROSECOND) + 1")
    last_date = expr("date(discharged_at - INTERVAL 1 MICROSECOND)")
    offsets = sequence(lit(0), month_index(last_date) - month_index(first_date))
    stay_months = stays.filter(first_date <= last_date).withColumn(
        "offset", explode(offsets)
    )
    month = add_months(month_start(first_date), "offset")
    start = greatest(first_date, month)
    end = least(last_date, last_day(month))
    return stay_months.select(
        "patient_id",
        start.alias("start"),
        (datediff(end, start) + 1).alias("nights"),
        *_ADMISSION_ORDER,
        "facility_id",
        "category",
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Assign each of a patient's nights to the latest admission that covers it.

    Splitting a patient's spans at every start and end boundary yields segments that are either
    identical or disjoint, so they can be deduplicated.
    """
    patient_month_window = Window.partitionBy("patient_id", "month")
    starts = collect_set("start").over(patient_month_window)
    ends = collect_set(date_add("start", "nights")).over(patient_month_window)
    segments = (
        _gather_months(spans, "patient_id", get_shuffle_partitions(spans.sparkSession))
        .withColumn("cuts", sort_array(array_union(starts, ends)))
        .select("*", posexplode("cuts").alias("index", "cut"))
        .filter("start <= cut AND cut < start + nights")
        .withColumns(
            {"start": col("cut"), "nights": expr("datediff(cuts[index + 1], cut)")}
        )
        .drop("cuts", "index", "cut")
    )
    return keep_last(segments, ["patient_id", "month", "start"], _ADMISSION_ORDER)


def _gather_months(spans: DataFrame, key: str, tasks: int) -> DataFrame:
    """Repartition spans by ``key`` and ``month``, so later grouping on them needs no shuffle.

    ``tasks`` fixes the partition count. Otherwise Spark would size the partitions by the input
    spans rather than by the rows they explode into.
    """
    month = month_start("start")
    return spans.repartition(tasks, key, month).withColumn("month", month)
