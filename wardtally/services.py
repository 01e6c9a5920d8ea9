"""The four hospital services and their source tables, workbooks and column mappings."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class SourceColumns(NamedTuple):
    """The source columns that hold an encounter's status, diagnosis code and diagnosis label."""

    status: str
    code: str
    label: str


@dataclass(frozen=True)
class Service:
    """Source configuration for one hospital service's encounters.

    Attributes:
        name: The value of the ``service`` column.
        title: The file name prefix of its report workbooks.
        kept_status: The status that makes a row eligible for the reports.
        table: The Parquet table that holds its extract.
        columns: The status, code and label column names in that table.
        workbook: The file name of its xlsx extract.
        headers: The status, code and label headers in that workbook.
    """

    name: str
    title: str
    kept_status: str
    table: str
    columns: SourceColumns
    workbook: str
    headers: SourceColumns


# File names, sheet headers and status values must match the hospital's source systems exactly.
SERVICES = (
    Service(
        name="outpatient",
        title="Consulta externa",
        kept_status="TENER EN CUENTA J. DIRECTIVA",
        table="outpatient_visits",
        columns=SourceColumns(
            "validacion_junta_directiva", "cod_diag_princl", "diag_princ"
        ),
        workbook="BD Consulta externa.xlsx",
        headers=SourceColumns(
            "VALIDACIÓN JUNTA DIRECTIVA Y PRODUCCIÓN AMBULATORIO",
            "Cod Diag Princl",
            "Diag.Princ",
        ),
    ),
    Service(
        name="emergency",
        title="Urgencias",
        kept_status="Urgencias",
        table="emergency_visits",
        columns=SourceColumns("clase_de_consulta", "cod_diag_princl", "diag_princ"),
        workbook="BD Urgencias.xlsx",
        headers=SourceColumns("Clase de consulta", "Cod Diag Princl", "Diag.Princ"),
    ),
    Service(
        name="inpatient",
        title="Internacion",
        kept_status="INTERNACION",
        table="inpatient_stays",
        columns=SourceColumns(
            "validacion_internacion",
            "codigo_diagnostico_alta",
            "texto_diagnostico_alta",
        ),
        workbook="BD Internación.xlsx",
        headers=SourceColumns(
            "VALIDACION INTERNACION",
            "Código diagnóstico alta",
            "Texto diagnóstico alta",
        ),
    ),
    Service(
        name="surgery",
        title="Cirugia",
        kept_status="NO REPETIDO",
        table="surgery_cases",
        columns=SourceColumns(
            "validar_repetidos", "codigo_dx_principal", "diagnostico_principal"
        ),
        workbook="BD Cirugía.xlsx",
        headers=SourceColumns(
            "VALIDAR REPETIDOS", "Codigo DX Principal", "Diagnostico Principal"
        ),
    ),
)

SERVICE_NAMES = tuple(service.name for service in SERVICES)


def get_service(name: str) -> Service:
    """Look up a service by name, raising ``ValueError`` if it is unknown."""
    for service in SERVICES:
        if service.name == name:
            return service
    raise ValueError(
        f"Unknown service {name!r}; expected one of: {', '.join(SERVICE_NAMES)}"
    )


def get_services(names: Iterable[str]) -> list[Service]:
    """Look up services by name, ignoring duplicate names."""
    services = [get_service(name) for name in dict.fromkeys(names)]
    if not services:
        raise ValueError("Name at least one service")
    return services
