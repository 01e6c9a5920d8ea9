"""Read the diagnosis catalog and its effective-dated revisions with standardised column names."""

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators.catalog import deduplicate_catalog
from wardtally.operators.columns import select_as
from wardtally.scratch import materialise_lookup
from wardtally.sources.tables import read_table

CATALOG_COLUMNS = {
    "source_row": "source_row",
    "code": "cod_4",
    "description": "descripcion",
    "category": "categoria",
    "subcategory": "subcategoria",
    "suggested_group": "agrupacion_sugerida",
}

REVISION_COLUMNS = {
    "revision_id": "revision_id",
    "code": "cod_4",
    "valid_from": "valid_from",
    "change_kind": "change_kind",
    "category": "categoria",
    "subcategory": "subcategoria",
    "replaced_by": "replaced_by",
}

GROUPINGS = ("category", "subcategory", "suggested_group")


def get_clean_catalog_mapping(grouping: str) -> dict[str, str]:
    """Map clean catalog columns to their source columns, using ``grouping`` as the category."""
    if grouping not in GROUPINGS:
        raise ValueError(
            f"Unknown grouping {grouping!r}; expected one of: {', '.join(GROUPINGS)}"
        )
    return {"code": "code", "category": grouping, "subcategory": "subcategory"}


def read_catalog(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all catalog rows with ``source_row``, ``code`` and the requested ``CATALOG_COLUMNS``."""
    column_mapping = {
        name: CATALOG_COLUMNS[name] for name in ("source_row", "code", *columns)
    }
    return select_as(
        read_table(spark, data_dir, "diagnosis_catalog", column_mapping.values()),
        column_mapping,
    )


def read_clean_catalog(
    spark: SparkSession, data_dir: str, grouping: str = "category"
) -> DataFrame:
    """Read all catalog rows, selecting only the columns needed for reports."""
    column_mapping = {"source_row": "source_row", **get_clean_catalog_mapping(grouping)}
    return select_as(
        read_catalog(spark, data_dir, *column_mapping.values()), column_mapping
    )


def read_catalog_entries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read one row per code, with ``source_row``, ``category`` and any extra ``columns``.

    The result is materialised because Spark only splits skewed keys when the join itself shuffles
    both sides.
    """
    return materialise_lookup(
        deduplicate_catalog(read_catalog(spark, data_dir, "category", *columns))
    )


def read_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated catalog entries used by reports.

    They are only joined to aggregated counts, so they do not need to be materialised.
    """
    return deduplicate_catalog(read_clean_catalog(spark, data_dir))


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revisions that set or retire a code and have an effective date."""
    revisions_df = select_as(
        read_table(spark, data_dir, "catalog_revisions"), REVISION_COLUMNS
    )
    return revisions_df.filter(
        "change_kind IN ('set', 'retire') AND code IS NOT NULL AND valid_from IS NOT NULL"
    ).selectExpr(
        "revision_id",
        "code",
        "valid_from",
        "CASE WHEN change_kind = 'set' THEN category END AS category",
        "CASE WHEN change_kind = 'set' THEN subcategory END AS subcategory",
        "change_kind = 'retire' AS retired",
        "replaced_by",
    )
