"""Exact frequent itemset mining over patients' items, such as codes or categories.

A *basket* is one patient's distinct items. Items must come from the catalog, which bounds a
basket's size however many encounters the patient has. No basket is truncated or dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, size, sort_array

from wardtally.operators.joins import aggregate_by, union_all
from wardtally.scratch import materialise
from wardtally.session import get_shuffle_partitions

_ITEMS_PER_SLICE = 32


def collect_baskets(df: DataFrame, item_column: str) -> DataFrame:
    """Materialise one row per patient, with ``patient_id`` and the sorted array ``items``.

    Rows are deduplicated first, in a shuffle that spreads a high-volume patient's rows by item.
    """
    patient_items = (
        df.select("patient_id", item_column).filter("patient_id IS NOT NULL").distinct()
    )
    sorted_items = sort_array(collect_list(item_column))
    return materialise(aggregate_by(patient_items, ["patient_id"], items=sorted_items))


def find_frequent_pairs(baskets: DataFrame, min_patients: int) -> DataFrame:
    """Return the item pairs in at least ``min_patients`` baskets, with each item's own count.

    A frequent pair cannot occur only in the ``min_patients - 1`` largest baskets. Those baskets,
    whose pairs could outnumber all the rest, are therefore excluded from candidate generation and
    only checked against candidates from the others. Infrequent items are pruned first. The rest
    are distributed across tasks in small slices, and pairs are counted as they are generated.
    """
    largest_baskets = materialise(
        baskets.orderBy(desc(size("items")), "patient_id")
        .limit(min_patients - 1)
        .selectExpr("patient_id", "patient_id AS set_aside")
    )
    flagged_baskets = baskets.join(largest_baskets, "patient_id", "left")
    item_counts = aggregate_by(
        flagged_baskets.selectExpr("explode(items) AS item", "set_aside"),
        ["item"],
        patients=count("*"),
        set_aside=collect_list("set_aside"),
    )
    item_counts = materialise(item_counts.filter(col("patients") >= min_patients))

    patient_items = flagged_baskets.filter("set_aside IS NULL").selectExpr(
        "patient_id", "explode(items) AS item"
    )
    sorted_items = sort_array(collect_list("item"))
    candidate_pairs = (
        aggregate_by(
            patient_items.join(item_counts, "item", "semi"),
            ["patient_id"],
            items=sorted_items,
        )
        .filter("size(items) > 1")
        .selectExpr(
            "items",
            f"explode(sequence(1, size(items) - 1, {_ITEMS_PER_SLICE})) AS start",
        )
        .selectExpr("slice(items, start, size(items)) AS items")
        .repartition(get_shuffle_partitions(baskets.sparkSession))
        .selectExpr(
            "items",
            f"posexplode(slice(items, 1, {_ITEMS_PER_SLICE})) AS (place, item_a)",
        )
        .selectExpr("item_a", "explode(slice(items, place + 2, size(items))) AS item_b")
    )
    return (
        aggregate_by(candidate_pairs, ["item_a", "item_b"], proposed=count("*"))
        .join(item_counts.toDF("item_a", "patients_a", "set_aside_a"), "item_a")
        .join(item_counts.toDF("item_b", "patients_b", "set_aside_b"), "item_b")
        .selectExpr(
            "item_a",
            "item_b",
            "proposed + size(array_intersect(set_aside_a, set_aside_b)) AS patients",
            "patients_a",
            "patients_b",
        )
        .filter(col("patients") >= min_patients)
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_patients: int, max_size: int
) -> DataFrame:
    """Return itemsets (``members``) up to ``max_size`` found in at least ``min_patients`` baskets.

    Each pass extends only the frequent itemsets by one item, so even for a basket with every item
    the cost is bounded by the result size. Identical baskets are processed once, weighted by count.
    Spark's FP-growth has no size limit, and a few full baskets would make it list every subset.
    """
    distinct_baskets = materialise(aggregate_by(baskets, ["items"], copies=count("*")))
    prefixes = distinct_baskets.selectExpr(
        "slice(items, 1, 0) AS members", "items AS rest", "copies"
    )
    frequent_itemsets = []
    for _ in range(max_size):
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "array_append(members, item) AS members",
            "slice(rest, place + 2, size(rest)) AS rest",
            "copies",
        )
        counts = aggregate_by(candidates, ["members"], patients=F.sum("copies"))
        frequent_itemsets.append(
            materialise(counts.filter(col("patients") >= min_patients))
        )
        prefixes = candidates.filter("size(rest) > 0").join(
            frequent_itemsets[-1], "members", "semi"
        )
    return union_all(frequent_itemsets)
