"""Streaming jobs that link a patient's encounters, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    floor,
    inline,
    lit,
    struct,
    unix_date,
)

from wardtally.functions.dates import SECONDS_PER_DAY, to_day, hours, seconds_between
from wardtally.operators.joins import aggregate_by
from wardtally.operators.picking import keep_last
from wardtally.scratch import resolve_output_folder
from wardtally.sinks.ledger import Ledger
from wardtally.sinks.table import Batch, Table
from wardtally.sources.encounters import read_categorised, read_eligible
from wardtally.streaming.runner import run_stream

_SPELL_KEYS = ["patient_id", "category"]


def stream_care_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    gap_days: int = 30,
) -> DataFrame:
    """Sessionise outpatient visits into care spells by patient and category.

    A gap of more than ``gap_days`` starts a new spell. Spells are never finalised, so a
    late-arriving visit can still merge two of them. Each batch appends a new version of the
    spells to ``care_spells``, only for the patient and category pairs in that batch.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    keep_latest_version = partial(keep_last, keys=_SPELL_KEYS, order=["version"])
    ledger = Ledger(
        spark, f"{out_dir}/care_spells", ["category", "patient_id"], keep_latest_version
    )

    def write_batch(spells_df: DataFrame, batch: Batch) -> None:
        if ledger.table.exists():
            spells_df = spells_df.unionByName(
                _explode_spells(ledger.matching(spells_df))
            )
        spells = collect_list(struct("first_at", "last_at", "visits"))
        versions_df = aggregate_by(
            _merge_partial_spells(spells_df, gap_days), _SPELL_KEYS, spells=spells
        )
        ledger.append(
            versions_df.withColumn("version", lit(batch.number).cast("bigint")), batch
        )

    visits_df = read_categorised(
        spark,
        data_dir,
        "patient_id",
        "attended_at",
        services=["outpatient"],
        stream=True,
    )
    run_stream(
        visits_df.select(*_SPELL_KEYS, "attended_at").dropna(),
        write_batch,
        name="care_spells",
        out_dir=out_dir,
        every=every,
        reduce=partial(_build_partial_spells, gap_days=gap_days),
    )
    return _explode_spells(ledger.read()).select(
        *_SPELL_KEYS,
        to_day("first_at").alias("first_day"),
        to_day("last_at").alias("last_day"),
        "visits",
    )


def stream_emergency_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Join emergency visits to the inpatient admissions that follow within 24 hours.

    The stream-stream join is keyed on patient and visit day, which is the admission day or the
    day before. This limits matches to rows close in time and reduces skew by spreading a
    frequent patient's rows over one join key per day.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = Table(spark, f"{out_dir}/emergency_admissions")

    def read_service_stream(service: str) -> DataFrame:
        columns = ("patient_id", "source_row", "attended_at")
        return read_eligible(spark, data_dir, *columns, services=[service], stream=True)

    visits_df = read_service_stream("emergency").selectExpr(
        "patient_id",
        "date(attended_at) AS visit_day",
        "attended_at AS visited_at",
        "source_row AS emergency_row",
        "code AS emergency_code",
    )
    admissions_df = read_service_stream("inpatient").selectExpr(
        "patient_id",
        "explode(array(date(attended_at) - 1, date(attended_at))) AS visit_day",
        "attended_at AS admitted_at",
        "source_row AS inpatient_row",
        "code AS discharge_code",
    )
    wait_seconds = seconds_between("visited_at", "admitted_at")
    matched_df = (
        visits_df.join(admissions_df, ["patient_id", "visit_day"])
        .filter(wait_seconds.between(0, SECONDS_PER_DAY))
        .select(
            "emergency_row",
            "inpatient_row",
            "patient_id",
            floor(wait_seconds.cast("bigint") / 60).alias("wait_minutes"),
            "emergency_code",
            "discharge_code",
        )
    )
    run_stream(
        matched_df,
        table.append,
        name="admissions",
        out_dir=out_dir,
        every=every,
        state_on_disk=True,
    )
    return table.read()


def _build_partial_spells(visits: DataFrame, gap_days: int) -> DataFrame:
    """Pre-aggregate visits into partial spells, using time buckets of ``gap_days`` days.

    Visits with the same patient, category and bucket always belong to the same spell.
    """
    bucket = floor(unix_date(to_day("attended_at")) / gap_days)
    spell_exprs = ["attended_at AS first_at", "attended_at AS last_at", "1 AS visits"]
    return _aggregate_spans(
        visits.withColumn("span", bucket).selectExpr("*", *spell_exprs)
    )


def _merge_partial_spells(spells_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge partial and existing spells that are at most ``gap_days`` apart.

    The size of each window partition is bounded by the date range, not the number of visits.
    """
    window = Window.partitionBy(*_SPELL_KEYS).orderBy("first_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spells_df.withColumn(
        "starts", col("first_at") > max_prev_end + hours(24 * gap_days)
    )
    return _aggregate_spans(
        flagged_df.withColumn("span", count_if("starts").over(window))
    )


def _aggregate_spans(spells_df: DataFrame) -> DataFrame:
    return aggregate_by(
        spells_df,
        [*_SPELL_KEYS, "span"],
        first_at=F.min("first_at"),
        last_at=F.max("last_at"),
        visits=F.sum("visits"),
    ).drop("span")


def _explode_spells(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(*_SPELL_KEYS, inline("spells"))
