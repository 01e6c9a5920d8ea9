"""Data quality audits and suggested repairs for diagnosis codes and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
)

from wardtally.functions.dates import to_day
from wardtally.functions.text import normalise_text
from wardtally.operators.catalog import join_catalog, repair_codes
from wardtally.operators.frequency import count_encounters, count_labels
from wardtally.operators.graph import connected_components
from wardtally.operators.groups import GroupedFrame
from wardtally.operators.joins import aggregate_by, with_totals
from wardtally.operators.picking import row_number_within
from wardtally.operators.spelling import match_codes_one_edit_apart
from wardtally.scratch import materialise
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_counted, read_eligible


def uncategorised_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uncategorised codes by encounter count for the catalog maintainers to review."""
    entries = read_catalog_entries(spark, data_dir).withColumn(
        "reason", lit("blank_category")
    )
    encounters = join_catalog(
        read_counted(spark, data_dir, "loaded_at"), entries, ["category", "reason"]
    )
    by_service = count_encounters(
        encounters.filter("category IS NULL").fillna({"reason": "not_in_catalog"}),
        *["code", "reason", "label", "service"],
        loaded_at=F.min("loaded_at"),
    )
    by_label = aggregate_by(
        by_service,
        ["code", "reason", "label"],
        encounters=F.sum("encounters"),
        services=collect_list("service"),
        loaded_at=F.min("loaded_at"),
    )
    by_code = aggregate_by(
        by_label,
        ["code", "reason"],
        encounters=F.sum("encounters"),
        services=expr("bigint(size(array_distinct(flatten(collect_set(services)))))"),
        usual_label=expr("min_by(label, struct(-encounters, label))"),
        first_loaded=to_day(F.min("loaded_at")),
    )
    ranked = GroupedFrame.of(by_code).with_position([desc("encounters"), "code"])
    return ranked.rows().select("position", *by_code.columns)


def label_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes with multiple labels and how much the fan-out inflates report totals.

    ``wordings`` counts distinct labels after normalising case, accents and punctuation.
    """
    codes = aggregate_by(
        count_labels(read_eligible(spark, data_dir), ["service"]),
        ["service", "code"],
        labels=count("*"),
        wordings=count_distinct(normalise_text("label")),
        code_count=F.sum("label_count"),
    )
    return codes.filter("labels > 1").withColumn(
        "excess", expr("(labels - 1) * code_count")
    )


def normalised_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses after repairing codes that differ from the catalog only in formatting."""
    entries = read_catalog_entries(spark, data_dir)
    raw_counts = count_encounters(read_counted(spark, data_dir), "service", "code")
    return aggregate_by(
        join_catalog(repair_codes(raw_counts, entries), entries),
        ["service", "code", "category"],
        encounters=F.sum("encounters"),
        repaired=expr("sum(IF(code = typed, 0, encounters))"),
        spellings=count("*"),
    )


def code_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each code missing from the catalog, rank the catalog codes at edit distance one.

    Candidates are ranked by the number of the code's encounters whose label matches the
    candidate's description.
    """
    entries = read_catalog_entries(spark, data_dir, "description")
    unmatched = read_counted(spark, data_dir).join(entries, "code", "left_anti")
    label_counts = materialise(count_encounters(unmatched, "code", "label"))
    code_counts = aggregate_by(label_counts, ["code"], encounters=F.sum("encounters"))
    candidates = (
        match_codes_one_edit_apart(code_counts, entries)
        .join(
            entries.selectExpr("code AS candidate", "description AS label"), "candidate"
        )
        .join(
            label_counts.withColumnRenamed("encounters", "label_matches"),
            ["code", "label"],
            "left",
        )
        .fillna({"label_matches": 0})
    )
    position = row_number_within(["code"], [desc("label_matches"), "candidate"])
    return candidates.select(
        "code", "candidate", "encounters", "label_matches", position
    )


def code_label_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes into connected components by shared labels, to identify easily confused codes."""
    label_counts = materialise(
        count_encounters(read_counted(spark, data_dir), "code", "label")
    )
    # Linking each code to its label's minimum code gives the same components as linking all pairs.
    edges = with_totals(label_counts, ["label"], b=F.min("code")).selectExpr(
        "code AS a", "b"
    )
    codes = (
        aggregate_by(label_counts, ["code"], encounters=F.sum("encounters"))
        .join(
            connected_components(edges).withColumnRenamed("node", "code"),
            "code",
            "left",
        )
        .withColumn("component", coalesce("component", "code"))
    )
    return with_totals(
        materialise(codes),
        ["component"],
        family=F.min("code"),
        family_codes=count("*"),
        family_encounters=F.sum("encounters"),
    ).drop("component")
