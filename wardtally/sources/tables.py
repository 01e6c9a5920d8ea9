"""Read the Parquet tables in a data directory with explicit schemas.

Each table is ``<data_dir>/<name>.parquet``, either a single file or a directory of files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators.columns import MissingColumnsError
from wardtally.sources.footers import require_stored_columns

BATCH_SIZE_SETTING = "spark.wardtally.maxBytesPerTrigger"
DEFAULT_BATCH_SIZE = str(256 * 2**30)

_COMMON_EXTRACT_SCHEMA = {
    "source_row": "bigint",
    "loaded_at": "timestamp_ntz",
    "facility_id": "bigint",
    "episode_id": "bigint",
    "patient_id": "bigint",
    "attended_at": "timestamp_ntz",
    "age": "int",
    "sex": "string",
    "notes": "string",
}

SCHEMAS = {
    "outpatient_visits": {
        **_COMMON_EXTRACT_SCHEMA,
        "validacion_junta_directiva": "string",
        "cod_diag_princl": "string",
        "diag_princ": "string",
        "specialty": "string",
    },
    "emergency_visits": {
        **_COMMON_EXTRACT_SCHEMA,
        "clase_de_consulta": "string",
        "cod_diag_princl": "string",
        "diag_princ": "string",
        "triage": "int",
        "outcome": "string",
    },
    "inpatient_stays": {
        **_COMMON_EXTRACT_SCHEMA,
        "validacion_internacion": "string",
        "codigo_diagnostico_alta": "string",
        "texto_diagnostico_alta": "string",
        "discharged_at": "timestamp_ntz",
        "previous_episode_id": "bigint",
    },
    "surgery_cases": {
        **_COMMON_EXTRACT_SCHEMA,
        "validar_repetidos": "string",
        "codigo_dx_principal": "string",
        "diagnostico_principal": "string",
        "procedure_code": "string",
    },
    "diagnosis_catalog": {
        "source_row": "bigint",
        "cod_4": "string",
        "descripcion": "string",
        "categoria": "string",
        "subcategoria": "string",
        "agrupacion_sugerida": "string",
    },
    "catalog_revisions": {
        "revision_id": "bigint",
        "cod_4": "string",
        "valid_from": "date",
        "change_kind": "string",
        "categoria": "string",
        "subcategoria": "string",
        "replaced_by": "string",
    },
    "coding_corrections": {
        "correction_id": "bigint",
        "service": "string",
        "episode_id": "bigint",
        "corrected_at": "timestamp_ntz",
        "change_kind": "string",
        "new_code": "string",
        "new_label": "string",
    },
    "extract_workbooks": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "facility_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "catalog_workbooks": {
        "file_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "facilities": {
        "facility_id": "bigint",
        "facility_name": "string",
        "district": "string",
        "care_level": "int",
    },
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def get_file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that cap the micro-batch size and accept files of any age.

    By default, Spark ignores files over a week older than the newest, which can skip copied files.
    """
    batch_size = spark.conf.get(BATCH_SIZE_SETTING, DEFAULT_BATCH_SIZE)
    return {"maxBytesPerTrigger": batch_size, "maxFileAge": "36500d"}


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Iterable[str] | None = None,
    *,
    stream: bool = False,
) -> DataFrame:
    """Read a table's ``columns`` (all by default) as a batch or streaming DataFrame.

    An explicit schema would silently fill a missing column with nulls, so every file's columns are
    validated first, raising a ``ValueError`` that names any missing ones.
    """
    column_types = SCHEMAS[table_name]
    required_columns = list(dict.fromkeys(columns or column_types))
    path = get_table_path(data_dir, table_name)
    if undeclared_columns := [
        column for column in required_columns if column not in column_types
    ]:
        raise MissingColumnsError(table_name, undeclared_columns)
    require_stored_columns(spark, path, required_columns, table_name)

    schema = ", ".join(
        f"{column} {column_types[column]}" for column in required_columns
    )
    if not stream:
        return spark.read.schema(schema).parquet(path)
    # The file stream source rejects a single-file path, but accepts a glob matching only that path.
    glob_path = get_table_path(data_dir, "{" + table_name + "}")
    return (
        spark.readStream.schema(schema)
        .options(**get_file_stream_options(spark))
        .parquet(glob_path)
    )
