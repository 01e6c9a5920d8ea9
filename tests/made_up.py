"""Builders for test data directories. All patients, diagnoses and typos are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardtally.services import SERVICES, get_service
from wardtally.sources.tables import SCHEMAS

START = datetime(2023, 3, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_OTHER_SCHEMAS = {
    "lineitem": {
        "l_partkey": "bigint",
        "l_returnflag": "string",
        "l_linestatus": "string",
    },
    "part": {"p_partkey": "bigint", "p_type": "string", "p_brand": "string"},
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table, and create any other missing tables as empty."""
    for name, columns in (SCHEMAS | _OTHER_SCHEMAS).items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
            )
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            # Write to a temp file and rename atomically, as a stream may be watching the directory.
            target = path / f"part-{len(list(path.iterdir()))}.parquet"
            pq.write_table(arrow_table, path / ".draft")
            (path / ".draft").rename(target)
    return str(folder)


def make_extract(
    service: str, rows: list[dict], first_row: int = 1
) -> dict[str, list[dict]]:
    """Build a service's extract from rows with canonical column names, eligible by default."""
    spec = get_service(service)
    column_mapping = spec.columns._asdict()
    defaults = {
        "loaded_at": START,
        "status": spec.kept_status,
        "code": "J00X",
        "label": "Resfriado",
    }
    records = (
        defaults | {"source_row": row_number} | row
        for row_number, row in enumerate(rows, first_row)
    )
    return {
        spec.table: [
            {column_mapping.get(key, key): row[key] for key in row} for row in records
        ]
    }


def make_catalog(*rows: tuple) -> dict[str, list[dict]]:
    """Build the catalog from (code, category, subcategory, suggested group, description) rows."""
    columns = (
        "cod_4",
        "categoria",
        "subcategoria",
        "agrupacion_sugerida",
        "descripcion",
    )
    numbered_rows = enumerate(rows, start=1)
    return {
        "diagnosis_catalog": [
            dict(zip(columns, row), source_row=n) for n, row in numbered_rows
        ]
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values so ties and boundary cases are common."""
    choice = random.Random(seed).choice
    known_codes = [
        "A00X",
        "A001",
        "A002",
        "A012",
        "B10X",
        "B101",
        "C200",
        "C201",
        "D30X",
        "é1",
        "a00x",
    ]
    invalid_codes = [
        "A00",
        "a0.01",
        "A001 ",
        "A0011",
        "B1O1",
        "",
        " ",
        "N/A",
        "😀001",
        "Ｚ001",
        None,
    ]
    labels = [
        "Tos",
        "tos",
        "Tós",
        "To\u0301s",
        "Fiebre",
        "",
        "a\r\nb <&>",
        "😀",
        "Ｚ",
        None,
        None,
    ]
    categories = ["Zeta", "alfa", "Álgida", "Zeta ", "", "😀", "Ｚ", None]

    def make_timestamp() -> datetime | None:
        days = timedelta(
            days=choice([0, 1, 2, 3, 30, 31, 32, 60, 366, *range(0, 70, 7)])
        )
        jitter = timedelta(microseconds=choice([0, 0, 0, 0, 1, -1, 90_500_000]))
        timestamp = START + days + jitter
        return choice(
            [
                *[timestamp] * 20,
                None,
                datetime(1969, 12, 31, 23),
                datetime(2035, 12, 31),
            ]
        )

    def make_encounter(eligible_status: str) -> dict:
        attended_at = make_timestamp()
        offsets = [
            timedelta(hours=hours) for hours in (-1, 0, 24, 168, 169, 864, 8760, 8761)
        ]
        ineligible_statuses = [
            eligible_status.swapcase(),
            f"{eligible_status}.",
            f"NO {eligible_status}",
            "REPETIDO",
            None,
        ]
        return {
            "status": choice([*[eligible_status] * 12, *ineligible_statuses]),
            "code": choice([*known_codes * 3, *["A001"] * 15, *invalid_codes]),
            "label": choice([*labels, *["Tos"] * 12]),
            "loaded_at": (attended_at or START) + choice(offsets),
            "attended_at": attended_at,
            "discharged_at": choice(
                [None, *((attended_at or START) + offset for offset in offsets)]
            ),
            "facility_id": choice([1, 1, 1, 2, 3, 4, 99, None]),
            "episode_id": choice([*range(-5, 120), *[7] * 40, *[None] * 10]),
            "previous_episode_id": choice([*range(-5, 140), *[7] * 20, *[None] * 150]),
            "patient_id": choice([*range(25), *[999] * 12, None]),
            "age": choice([-1, 0, 4, 5, 14, 15, 44, 45, 59, 60, 120, 121, None]),
            "sex": choice(["F", "M", "f", "m", "I", "F ", None]),
            "triage": choice([1, 3, 5, None]),
            "outcome": choice(["HOSPITALIZACION", "ALTA", "ALTA", None]),
        }

    tables = make_catalog(
        *(
            (
                code,
                choice(categories),
                choice(["Altas", "Bajas", None]),
                choice(categories),
                choice(labels),
            )
            for code in [*known_codes, None, None, *known_codes[::2], "E999"]
        )
    )
    for service in SERVICES:
        tables |= make_extract(
            service.name, [make_encounter(service.kept_status) for _ in range(350)]
        )
    corrections = [
        {
            "correction_id": correction_id,
            "service": choice(
                [*(service.name for service in SERVICES), "dental", None]
            ),
            "episode_id": choice([*range(12), 500, None]),
            "corrected_at": START + timedelta(days=choice([0, 1])),
            "change_kind": choice(["recode", "recode", "void", "query", "Void", None]),
            "new_code": choice([*known_codes, None]),
            "new_label": choice(labels),
        }
        for correction_id in range(120)
    ]
    revisions = [
        {
            "revision_id": revision_id,
            "cod_4": choice([*known_codes, "A00", "N/A", "F000", None]),
            "valid_from": choice(
                [date(2023, 3, 1), date(2023, 3, 2), date(2023, 4, 1), None]
            ),
            "change_kind": choice(["set", "retire", "retire", "retire", "draft", None]),
            "categoria": choice(categories),
            "subcategoria": choice(["Altas", None]),
            "replaced_by": choice([*known_codes[:6], "F000", None]),
        }
        for revision_id in range(60)
    ]
    return tables | {
        "coding_corrections": corrections + corrections[::5],
        "catalog_revisions": revisions,
        "facilities": [
            {
                "facility_id": facility_id,
                "district": choice(["Norte", "Sur", None]),
                "care_level": level,
            }
            for facility_id, level in enumerate([1, 1, None, None, 3], start=1)
        ],
        "lineitem": [
            {
                "l_partkey": choice([*range(5, 15), None]),
                "l_returnflag": choice(["N", "N", "n", None]),
                "l_linestatus": choice(["O", "F", None]),
            }
            for _ in range(60)
        ],
        "part": [
            {"p_partkey": key, "p_type": choice(categories[-3:])} for key in range(13)
        ],
    }
