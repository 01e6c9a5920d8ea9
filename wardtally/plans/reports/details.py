"""Row-level detail tables for the reports. Neither job shuffles the encounters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardtally.operators.catalog import join_catalog
from wardtally.scratch import resolve_output_folder
from wardtally.services import SERVICE_NAMES
from wardtally.sinks.table import Table
from wardtally.sources.catalog import GROUPINGS, read_catalog_entries
from wardtally.sources.encounters import read_eligible, read_encounters


def service_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    services: Sequence[str] = SERVICE_NAMES,
) -> DataFrame:
    """Load the service extracts into one table with a common schema, partitioned by service."""
    encounters = read_encounters(spark, data_dir, "source_row", services=services)
    table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/encounters", ["service"]
    )
    table.replace(
        encounters.select("service", "source_row", "status", "code", "label"), services
    )
    return table.read(services)


def classify_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every eligible encounter, enriched with its code's category, subcategory and group."""
    catalog_columns = ["in_catalog", *GROUPINGS]
    entries = read_catalog_entries(spark, data_dir, *GROUPINGS).withColumn(
        "in_catalog", lit(True)
    )
    classified = join_catalog(
        read_eligible(spark, data_dir, "source_row"), entries, catalog_columns
    )
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/classified_encounters",
        ["service"],
    )
    table.replace(
        classified.fillna({"in_catalog": False}).select(
            "service", "source_row", "code", "label", *catalog_columns
        )
    )
    return table.read()
