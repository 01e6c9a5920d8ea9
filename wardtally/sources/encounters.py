"""Union the service extracts into one table of ``service``, ``status``, ``code`` and ``label``.

Each reader accepts the extra columns a job needs. Unrequested extra columns do not have to exist.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators.catalog import join_catalog
from wardtally.operators.columns import select_as
from wardtally.operators.eligibility import has_diagnosis, is_eligible
from wardtally.operators.joins import union_all
from wardtally.services import SERVICE_NAMES, Service, get_services
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.tables import read_table


def read_encounters(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    services: Sequence[str] = SERVICE_NAMES,
    stream: bool = False,
) -> DataFrame:
    """Read all encounters. An unknown service or a missing column raises ``ValueError``."""

    def read_extract(service: Service) -> DataFrame:
        column_mapping = service.columns._asdict() | {name: name for name in columns}
        extract_df = read_table(
            spark, data_dir, service.table, column_mapping.values(), stream=stream
        )
        return select_as(extract_df, column_mapping).selectExpr(
            f"'{service.name}' AS service", "*"
        )

    return union_all(map(read_extract, get_services(services)))


def read_eligible(
    spark: SparkSession, data_dir: str, *columns: str, **options
) -> DataFrame:
    """Read rows with their service's eligible status. See :func:`read_encounters` for options."""
    return (
        read_encounters(spark, data_dir, *columns, **options)
        .filter(is_eligible())
        .drop("status")
    )


def read_counted(
    spark: SparkSession, data_dir: str, *columns: str, **options
) -> DataFrame:
    """Read eligible encounters that have both a diagnosis code and a label."""
    return read_eligible(spark, data_dir, *columns, **options).filter(has_diagnosis())


def read_classified(
    spark: SparkSession, data_dir: str, *columns: str, **options
) -> DataFrame:
    """Read counted encounters with their ``category``, which is null for uncategorised codes."""
    counted_df = read_counted(spark, data_dir, *columns, **options)
    return join_catalog(counted_df, read_catalog_entries(spark, data_dir))


def read_categorised(
    spark: SparkSession, data_dir: str, *columns: str, **options
) -> DataFrame:
    """Read counted encounters with a non-null ``category``."""
    return read_classified(spark, data_dir, *columns, **options).filter(
        "category IS NOT NULL"
    )
