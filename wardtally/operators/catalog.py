"""Look up diagnosis codes in a manually maintained catalog that may contain duplicate codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wardtally.functions.text import normalise_code
from wardtally.operators.columns import require_columns
from wardtally.operators.groups import GroupedFrame
from wardtally.operators.picking import keep_first_per_key
from wardtally.scratch import materialise_lookup


def deduplicate_catalog(
    catalog: DataFrame, order: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Keep the first row for each code (its *entry*), even if a later row is more complete."""
    require_columns(catalog, ["code", *order], "The catalog")
    return keep_first_per_key(catalog.filter("code IS NOT NULL"), ["code"], order)


def number_categories(entries: DataFrame) -> DataFrame:
    """Assign each distinct ``category`` a 1-based ``number``, ordered by name."""
    categories = GroupedFrame.of(entries.select("category").dropna().distinct())
    numbered = categories.with_position(["category"]).rows()
    return materialise_lookup(
        numbered.selectExpr("category", "int(position) AS number")
    )


def join_catalog(
    df: DataFrame, entries: DataFrame, columns: Sequence[str] = ("category",)
) -> DataFrame:
    """Left-join ``columns`` from the deduplicated catalog on ``code``, preserving the row count."""
    require_columns(entries, ["code", *columns], "The catalog")
    return df.join(entries.select("code", *columns), "code", "left")


def repair_codes(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Normalise each ``code`` that matches the catalog only after normalisation.

    The original value is kept in ``typed``.
    """
    known_codes = entries.select("code", lit(True).alias("known"))
    candidate_code = when(col("known"), col("code")).otherwise(normalise_code("code"))
    normalised = join_catalog(df, known_codes, ["known"]).withColumns(
        {"typed": col("code"), "code": candidate_code}
    )
    joined = join_catalog(normalised.drop("known"), known_codes, ["known"])
    return joined.withColumn("code", expr("IF(known, code, typed)")).drop("known")
