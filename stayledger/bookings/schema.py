"""Column lists and schemas for the raw inputs and published tables."""

from collections.abc import Collection, Iterable

DATE_COLUMNS = ("check_in", "check_out", "created_at")

BOOKING_COLUMNS = (
    "booking_id",
    "property_id",
    "check_in",
    "check_out",
    "num_guests",
    "room_rate",
    "currency",
    "revenue",
    "booking_channel",
    "created_at",
)
OPTIONAL_BOOKING_COLUMNS = ("updated_at", "notes")
LISTING_COLUMNS = ("property_id", "property_name", "country", "region")
PROPERTY_COLUMNS = (*LISTING_COLUMNS, "room_count")
FX_RATE_COLUMNS = ("currency", "exchange_rate")

# Flag that CSV readers set on records whose fields do not match the header.
IS_MALFORMED = "_is_malformed"

# Columns that determine a booking's validity and are tracked in its change history.
RULE_COLUMNS = (
    "property_id",
    "check_in",
    "check_out",
    "num_guests",
    "currency",
    "revenue",
)
# Natural key of a stay: rows that match on all of these describe the same stay, regardless of their ids.
STAY_COLUMNS = (*RULE_COLUMNS, "created_at")

# Required columns for each of the three input types.
REQUIRED_COLUMNS = {
    "bookings": BOOKING_COLUMNS,
    "properties": PROPERTY_COLUMNS,
    "fx_rates": FX_RATE_COLUMNS,
}

# Column order of the published modelled table.
MODELLED_COLUMNS = (
    "booking_id",
    "property_id",
    "property_name",
    "country",
    "region",
    "check_in",
    "check_out",
    "num_nights",
    "num_guests",
    "booking_channel",
    "currency",
    "room_rate",
    "revenue",
    "fx_rate_to_zar",
    "revenue_zar",
    "created_at",
)
PRICED_COLUMNS = (*BOOKING_COLUMNS, "num_nights", "fx_rate_to_zar", "revenue_zar")

# Data types of the cleaned and derived columns that are not strings.
_TYPES = {
    **dict.fromkeys(DATE_COLUMNS, "timestamp_ntz"),
    **dict.fromkeys(("row_id", "num_nights"), "bigint"),
    **dict.fromkeys(
        ("num_guests", "room_rate", "revenue", "fx_rate_to_zar", "revenue_zar"),
        "double",
    ),
    **dict.fromkeys(("room_count", "exchange_rate"), "double"),
    "check_in_month": "date",
}

_BOOKING_STRING_FIELDS = ", ".join(
    f"{name} string" for name in BOOKING_COLUMNS + OPTIONAL_BOOKING_COLUMNS
)
RAW_BOOKINGS_SCHEMA = (
    f"row_id bigint, file_id bigint, landed_at timestamp_ntz, {_BOOKING_STRING_FIELDS}"
)
BOOKING_UPDATES_SCHEMA = (
    f"update_id bigint, landed_at timestamp_ntz, {_BOOKING_STRING_FIELDS}"
)
RAW_WORKBOOKS_SCHEMA = (
    "workbook_id bigint, path string, landed_at timestamp_ntz, content binary"
)


def get_column_types(columns: Iterable[str]) -> dict[str, str]:
    return {name: _TYPES.get(name, "string") for name in columns}


def build_schema_ddl(*columns: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in get_column_types(columns).items()
    )


def row_identity_sql(columns: Collection[str]) -> str:
    """Return a SQL list of the available columns that identify a booking row, for salting hot keys."""
    if "row_id" in columns:
        return "row_id"
    return ", ".join(
        name for name in ("booking_id", "update_id", "sheet_row") if name in columns
    )
