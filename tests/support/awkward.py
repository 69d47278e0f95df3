"""Generate a dataset in which nearly every row is an edge case. All values, including corrupt ones, are synthetic.

Values are sampled from short lists, so ties, duplicate keys and nulls occur in every combination.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.inputs import write_tables

_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "nan",
    "\u00a0<NA>\t",
    "\u200b",
    "NaN",
    'a,"b"\\\r\nc',
    "😀",
]
_EDGE_CASE_DATES = [
    "31/02/2025",
    "16/05/25",
    "2025/01/13",
    "16/05/2025 10:00",
    "9999-12-31",
    "1677-12-31",
    "1678-01-01",
    "31/12/2261",
    "2025-03-09 24:00:00",
    "2025-3-9",
    "2025-03-09T02:30:00",
    "20250309",
    "20251309",
    "9 Mar 2025",
    "march 9, 2025",
    "31 June 2025",
    "9 Sept 2025",
    "45725",
    "00000",
    "٢٠٢٥-٠٣-٠٩",
    "0000-00-00",
    "2025-03-09 02:30:00",
    "today",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-3",
    "2.5",
    "1e999",
    "1e308",
    "12,5",
    "ZAR 100",
    "12d",
    "0x1p3",
    "inf",
    ".5",
    "5.",
    "R R",
    "३",
]

_TYPICAL_VALUES = {
    "property_id": ["P1", "P1", "P1", " P2", "P3", "P04", "P5", "P6", "nan!"],
    "check_in": [
        "2025-03-01",
        "1/3/2025",
        "03/01/2025",
        "2025-03-01 14:00:00",
        "2024-03-01",
        "2024-12-30",
    ],
    "check_out": [
        "2025-03-03",
        "2025-03-01 18:00:00",
        "2025-03-10 10:00:00",
        "2025-05-30",
        "31/5/2025",
        "2/3/2024",
    ],
    "num_guests": ["2", "2.0", "30", " 1\n"],
    "room_rate": ["100", "R 1,000", "50"],
    "currency": ["usd", "US$", "€", " R ", "£", "ZAR"],
    "revenue": ["200", "$200.00", "2E+02", "0.125", "1.015", "R 9\u00a0000"],
    "booking_channel": [
        "Direct",
        "WEBSITE",
        "o.t.a",
        "travel  agent",
        "travel   agent",
        "phone",
    ],
    "created_at": ["2025-01-30", "2024-09-02 23:59:59", "2025-03-02", "22/2/2025"],
    "updated_at": [
        "2025-02-01",
        "2025-02-01 10:00:00",
        "2025-02-01 10:00:01",
        "2/2/2025",
        "2025-03-08 02:30:00",
        None,
    ],
    "notes": [None],
}
_EDGE_CASE_VALUES = {
    "property_id": ["p1", "P-4", "P7", "P0", "X"],
    "num_guests": ["31", "99", *_EDGE_CASE_NUMBERS],
    "room_rate": _EDGE_CASE_NUMBERS,
    "revenue": _EDGE_CASE_NUMBERS,
    "currency": ["XYZ", "u s d"],
    **dict.fromkeys(
        ("check_in", "check_out", "created_at", "updated_at"), _EDGE_CASE_DATES
    ),
}

_PROPERTIES = [
    {"property_id": "P1", "country": "S.\u2003 Africa", "room_count": "2.5"},
    {
        "property_id": "P2\t",
        "country": "South Africa",
        "region": None,
        "room_count": "9",
    },
    {
        "property_id": "P2",
        "country": "South Africa",
        "region": None,
        "room_count": "1,200",
    },
    {"property_id": "P3", "property_name": None, "country": None, "room_count": "1"},
    {
        "property_id": "P3",
        "property_name": 'The "Old",\r\nHouse',
        "country": "s. africa",
        "room_count": " 3.0 ",
    },
    {"property_id": "P04", "property_name": "nan", "country": "", "room_count": "0"},
    {"property_id": "P5", "country": None, "room_count": "-1"},
    {"property_id": "P6", "region": ""},
    {"property_id": "Q07"},
    {"property_id": "R7"},
    {"property_id": " "},
    {"property_id": "nan"},
    {"property_id": "nan!"},
    {"property_id": None},
]
_RATES = [
    ("USD", "17"),
    (" usd\u00a0", "18.5 "),
    ("eur", "2.01E1"),
    ("Euro", "99"),
    ("GBP", "23"),
    ("gbp", "22,9"),
    ("ZAR", "1"),
    (None, "3"),
    (None, None),
    ("", "4"),
]
_RATE_HISTORY = [
    ("USD", "2025-01-30", "18"),
    ("usd", "30/1/2025", "18.25"),
    ("USD", "2025-01-30 09:00:00", "0"),
    ("USD", "2025-02-23", "19"),
    ("USD", "2025-03-02", "bad"),
    ("EUR", "1678-01-01", "20"),
    ("EUR", "2025-02-22", "-1"),
    ("GBP", "2024-09-03", "23.4"),
    ("GBP", "31/12/2261", "30"),
    (None, "2020-01-01", "5"),
    ("ZAR", None, "1"),
]


def write_awkward_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)

    def make_landed_at() -> datetime:
        return datetime(2025, 3, 7, 3) + timedelta(
            days=rng.randrange(12), seconds=rng.choice([-1800, -1, 0, 1])
        )

    def make_booking() -> dict:
        row = {
            name: rng.choice(
                _EDGE_CASE_VALUES.get(name, []) + _EDGE_CASE_TEXTS
                if rng.random() < 0.08
                else typical_values
            )
            for name, typical_values in _TYPICAL_VALUES.items()
        }
        number = rng.randrange(1500)
        edge_case_id = rng.choice(
            ["TBA", "TBA", "TBA", f"b{number}", f" B{number}\u3000", *_EDGE_CASE_TEXTS]
        )
        return row | {
            "booking_id": edge_case_id if rng.random() < 0.15 else f"B{number}",
            "landed_at": make_landed_at(),
        }

    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), 1800)]
    updates = [
        make_booking() | {"update_id": update_id}
        for update_id in rng.sample(range(-900, 9000), 1200)
    ]
    limits = [
        {
            "property_id": rng.choice(["P1", "P2", " P3", "P5", "P6", "P7", None]),
            "max_nights": rng.choice([None, -1, 0, 2, 400]),
            "max_guests": rng.choice([None, 1, 2, 100]),
            "reviewed_at": rng.choice(
                [None, datetime(2024, 1, 1), datetime(2025, 1, 1)]
            ),
        }
        for _ in range(25)
    ]
    return write_tables(
        folder,
        raw_bookings=[
            make_booking() | {"row_id": row_id, "file_id": rng.randrange(1, 7)}
            for row_id in row_ids
        ],
        booking_updates=updates + rng.sample(updates, 150),
        raw_properties=_PROPERTIES,
        raw_fx_rates=[
            {"currency": code, "exchange_rate": rate} for code, rate in _RATES
        ],
        fx_rate_history=[
            {"currency": code, "rate_date": day, "exchange_rate": rate}
            for code, day, rate in _RATE_HISTORY
        ],
        extract_files=[
            {"file_id": 1, "extract_kind": "full_season"},
            {"file_id": 2, "source_system": None, "extract_kind": None},
            {"file_id": 3, "source_system": " alpha"},
            {"file_id": 4},
            {"file_id": 99, "extract_kind": "full_season"},
        ],
        property_limits=limits,
    )
