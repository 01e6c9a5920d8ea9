"""A small synthetic extract, its catalog and the hand-computed expected report."""

from tests.made_up import make_catalog, make_extract
from wardtally.services import get_service

CATALOG = make_catalog(
    ("J00X", "Respiratorio", "Vías altas", "Agudas"),
    ("J189", "Respiratorio", "Neumonías", "Agudas"),
    ("A09X", "Infecciosas", "Intestinales", "Agudas"),
    ("B349", "Infecciosas", "Virales", "Agudas"),
    ("I10X", "Circulatorio", "Hipertensivas", "Crónicas"),
    ("I219", "Circulatorio", "Isquémicas", "Agudas"),
    ("R51X", "Síntomas", "Generales", "Otras"),
    ("J00X", "Duplicada", "Duplicada", "Otras"),
    ("K359", "Digestivo", "Apéndice", "Agudas"),
)

INCLUSIVE = [
    (1, "J00X", 4, "Resfriado", "Respiratorio", "Vías altas", 12, 100 / 3, 25, 48.0),
    (
        2,
        "J00X",
        4,
        "Rinofaringitis",
        "Respiratorio",
        "Vías altas",
        12,
        100 / 3,
        25,
        48.0,
    ),
    (3, "J189", 2, "Neumonía", "Respiratorio", "Neumonías", 12, 100 / 6, 25, 48.0),
    (4, "J189", 2, None, "Respiratorio", "Neumonías", 12, 100 / 6, 25, 48.0),
    (5, "I10X", 2, "Hipertensión", "Circulatorio", "Hipertensivas", 4, 50.0, 25, 16.0),
    (6, "I219", 2, "Infarto", "Circulatorio", "Isquémicas", 4, 50.0, 25, 16.0),
    (7, "A09X", 3, "Diarrea", "Infecciosas", "Intestinales", 4, 75.0, 25, 16.0),
    (8, "B349", 1, "Virosis", "Infecciosas", "Virales", 4, 25.0, 25, 16.0),
    (9, "R51X", 0, None, "Síntomas", "Generales", 0, None, 25, 0.0),
    (10, "Z999", 5, "Sin catálogo", None, None, None, None, 25, None),
]


def visits(service: str) -> dict:
    """Build the example extract using the given service's table and column names."""
    required_status = get_service(service).kept_status
    row_specs = [
        (required_status, "J00X", "Resfriado", 3),
        (required_status, "J00X", "Rinofaringitis", 1),
        (required_status, "J189", "Neumonía", 2),
        (required_status, "J189", None, 1),
        (required_status, "A09X", "Diarrea", 3),
        (required_status, "B349", "Virosis", 1),
        (required_status, "I10X", "Hipertensión", 2),
        (required_status, "I219", "Infarto", 2),
        (required_status, "R51X", None, 1),
        (required_status, "Z999", "Sin catálogo", 5),
        (required_status, None, "Sin código", 1),
        (required_status.swapcase(), "J00X", "Resfriado", 1),
        (required_status + " ", "J00X", "Resfriado", 1),
        (None, "J00X", "Resfriado", 1),
    ]
    rows = [
        {"status": status, "code": code, "label": label, "facility_id": 1}
        for status, code, label, row_count in row_specs
        for _ in range(row_count)
    ]
    return make_extract(service, rows)
