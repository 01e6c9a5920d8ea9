"""Count encounters by diagnosis code.

All results derive from *label counts*: one row per report, code and distinct label. They are
computed in one pass with partial aggregation and are additive across deliveries. ``by`` lists the
grouping columns that identify a report, such as ``service``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, count, desc, grouping

from wardtally.operators.columns import require_columns
from wardtally.operators.groups import GroupedFrame, ShuffleStrategy
from wardtally.operators.joins import aggregate_by
from wardtally.operators.picking import keep_top_n_per_key


def count_encounters(
    encounters: DataFrame, *keys: str | Column, **extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and return the row count as ``encounters``, plus any extra aggregates."""
    return aggregate_by(encounters, keys, encounters=count("*"), **extra_aggs)


def count_labels(
    encounters: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate eligible encounters into label counts.

    Rows with a null code are dropped. A null label produces a row with a ``label_count`` of 0.
    """
    keys = [*by, "code", "label"]
    require_columns(encounters, keys, "The encounter table")
    coded_encounters = encounters.filter("code IS NOT NULL")
    return aggregate_by(
        coded_encounters, keys, label_count=count("label"), **extra_aggs
    )


def count_codes(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each code's count of labelled encounters (``code_count``) and number of ``labels``."""
    return aggregate_by(
        label_counts, [*by, "code"], code_count=F.sum("label_count"), labels=count("*")
    )


def attach_labels(
    label_counts: DataFrame,
    by: Sequence[str] = (),
    shuffle: ShuffleStrategy | None = None,
) -> GroupedFrame:
    """Group by report and replace each row's ``label_count`` with its code's total ``code_count``."""
    return (
        GroupedFrame.of(label_counts, by, shuffle)
        .with_totals(within=["code"], code_count=F.sum("label_count"))
        .transform(lambda df: df.drop("label_count"))
    )


def collapse_labels(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each code's label counts into a single row with its minimum label."""
    return aggregate_by(
        label_counts,
        [*by, "code"],
        label=F.min("label"),
        label_count=F.sum("label_count"),
    )


def frequency_order() -> list[Column]:
    """Return a deterministic sort order: descending frequency, with code and label as tiebreakers."""
    return [desc("code_count"), asc("code"), asc_nulls_last("label")]


def build_frequency_list(
    label_counts: DataFrame, by: Sequence[str] = ()
) -> GroupedFrame:
    """Build the report of codes and labels ranked by frequency. No catalog is required."""
    return attach_labels(label_counts, by).with_position(frequency_order())


def get_top_frequencies(
    label_counts: DataFrame, by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each frequency list without a full sort.

    Each code's total is computed as a subtotal row that sorts before its labels. A code can
    contribute at most ``limit`` labels, so the rest are pruned before the total is propagated.
    """
    code_keys = [*by, "code"]
    counts = label_counts.groupingSets(
        [code_keys, [*code_keys, "label"]], *code_keys, "label"
    ).agg(F.sum("label_count").alias("code_count"), grouping("label").alias("is_total"))
    candidates = (
        keep_top_n_per_key(
            counts, code_keys, [desc("is_total"), asc_nulls_last("label")], limit + 1
        )
        .withColumn(
            "code_count", F.max("code_count").over(Window.partitionBy(*code_keys))
        )
        .filter("is_total = 0")
    )
    top_rows = keep_top_n_per_key(candidates, by, frequency_order(), limit)
    return top_rows.select(*by, "position", "code", "code_count", "label")
