"""Helpers for writing small test input tables. All bookings, properties and rates are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LANDED_AT = datetime(2025, 6, 1, 12)

VALID_BOOKING = {
    "booking_id": "B1",
    "property_id": "P1",
    "check_in": "2025-03-14",
    "check_out": "2025-03-16",
    "num_guests": "2",
    "room_rate": "100",
    "currency": "ZAR",
    "revenue": "200",
    "booking_channel": "Direct",
    "created_at": "2025-01-20",
}

PROPERTY = {
    "property_id": "P1",
    "property_name": "Lodge",
    "country": "Kenya",
    "region": "Coast",
    "room_count": "2",
}
RATE = {"currency": "ZAR", "exchange_rate": "1"}

_EXTRAS = {"updated_at": None, "notes": None}

# Table name -> (ID column, default values for the remaining columns). Tests can override any default.
_DEFAULTS = {
    "raw_bookings": (
        "row_id",
        {"file_id": 1, "landed_at": LANDED_AT, **VALID_BOOKING, **_EXTRAS},
    ),
    "booking_updates": (
        "update_id",
        {"landed_at": LANDED_AT, **VALID_BOOKING, **_EXTRAS},
    ),
    "raw_properties": ("row_id", PROPERTY),
    "raw_fx_rates": ("row_id", RATE),
    "fx_rate_history": (
        "row_id",
        {"currency": "ZAR", "rate_date": "2020-01-01", "exchange_rate": "1"},
    ),
    "extract_files": (
        "file_id",
        {
            "path": "in/bookings.xlsx",
            "source_system": "alpha",
            "extract_kind": "incremental",
            "landed_at": LANDED_AT,
        },
    ),
    "property_limits": (
        "row_id",
        {
            "property_id": "P1",
            "max_nights": None,
            "max_guests": None,
            "reviewed_at": None,
        },
    ),
    "raw_workbooks": (
        "workbook_id",
        {"path": "in/bookings.xlsx", "landed_at": LANDED_AT, "content": None},
    ),
    "raw_csv_files": (
        "csv_id",
        {"path": "in/bookings.csv", "landed_at": LANDED_AT, "content": None},
    ),
}
TABLES = tuple(_DEFAULTS)

_TYPES = {
    "file_id": pa.int64(),
    "landed_at": pa.timestamp("us"),
    "reviewed_at": pa.timestamp("us"),
    "max_nights": pa.int32(),
    "max_guests": pa.int32(),
}

_DEFAULT_TABLES = {
    "raw_properties": [{}],
    "raw_fx_rates": [{}, {"currency": "USD", "exchange_rate": "18.5"}],
    "fx_rate_history": [{}],
    "extract_files": [{}],
}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet, filling omitted columns with defaults. Generated IDs and booking IDs start at 1."""
    id_column, defaults = _DEFAULTS[table]
    types = _TYPES | ({"content": pa.binary()} if table == "raw_workbooks" else {})
    schema = pa.schema(
        [
            (id_column, pa.int64()),
            *((name, types.get(name, pa.string())) for name in defaults),
        ]
    )
    records = [
        {id_column: n, **defaults, "booking_id": f"B{row.get(id_column, n)}", **row}
        for n, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(
    folder: Path, as_folders: bool = False, **tables: Iterable[Mapping]
) -> str:
    """Write all input tables to ``folder`` and return its path. Defaults include property P1 and ZAR and USD rates.

    Each table is a single file or, with ``as_folders``, a directory with one file so that more can be appended.
    """
    for table in TABLES:
        path = folder / f"{table}.parquet" / ("first.parquet" if as_folders else "")
        write_rows(path, table, tables.get(table, _DEFAULT_TABLES.get(table, ())))
    return str(folder)
