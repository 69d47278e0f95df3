"""Parse raw strings into typed values. Cleaning never drops rows: unparseable values become null."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stayledger.bookings.schema import (
    BOOKING_COLUMNS,
    DATE_COLUMNS,
    FX_RATE_COLUMNS,
    PROPERTY_COLUMNS,
)
from stayledger.functions.dates import parse_date, parse_date_leniently
from stayledger.functions.numbers import parse_amount, parse_number
from stayledger.functions.sql import with_columns, identifier, literal, unpivot, when
from stayledger.functions.text import clean_text, has_content, map_label, strip, trim
from stayledger.sources.tables import require_columns, nullify_na_text, text_columns

# Canonical currencies and channels, mapped to the aliases that client systems use.
CURRENCY_ALIASES = {
    "USD": ("usd", "us$", "$"),
    "EUR": ("eur", "euro", "€"),
    "GBP": ("gbp", "£"),
    "ZAR": ("zar", "r"),
}
CHANNEL_ALIASES = {
    "Direct": ("direct",),
    "Website": ("website",),
    "OTA": ("ota", "o.t.a"),
    "Travel Agent": ("travel agent", "travel  agent"),
}
CURRENCIES = tuple(CURRENCY_ALIASES)
CHANNELS = tuple(CHANNEL_ALIASES)
UNKNOWN_CHANNEL = "Unknown"

# The only country abbreviation that appears in property data.
_SOUTH_AFRICA_ABBREV_PATTERN = literal(r"(?U)^S\.\s*Africa\z")

# Maps each typed column to the parser for its raw string value.
_COLUMN_PARSERS = {
    **dict.fromkeys(DATE_COLUMNS, parse_date),
    **dict.fromkeys(("num_guests", "room_rate", "revenue"), parse_amount),
    "currency": partial(map_label, spellings=CURRENCY_ALIASES),
    "booking_channel": partial(map_label, spellings=CHANNEL_ALIASES),
}
TYPED_COLUMNS = tuple(_COLUMN_PARSERS)

HAS_BOOKING_ID = "coalesce(booking_id != '', false)"


def clean_bookings(
    raw_df: DataFrame, further_dates: Sequence[str] = (), lenient_dates: bool = False
) -> DataFrame:
    """Parse the booking columns and ``further_dates``. Other string columns are stripped, and the rest pass through.

    With ``lenient_dates``, month names, spreadsheet serial dates and other unambiguous formats are also accepted.
    """
    require_columns(raw_df, [*BOOKING_COLUMNS, *further_dates], "bookings")
    date_parsers = dict.fromkeys(
        [*DATE_COLUMNS, *further_dates],
        parse_date_leniently if lenient_dates else parse_date,
    )
    parsers = (
        dict.fromkeys(text_columns(raw_df), clean_text) | _COLUMN_PARSERS | date_parsers
    )
    return with_columns(
        raw_df, **{name: parse(identifier(name)) for name, parse in parsers.items()}
    )


def clean_ids(raw_df: DataFrame) -> DataFrame:
    """Clean only ``booking_id`` and ``property_id``, which is enough to detect duplicates and hot property keys."""
    return with_columns(
        raw_df,
        booking_id=clean_text("booking_id"),
        property_id=clean_text("property_id"),
    )


def clean_extra_cells(extras: str = "extras") -> str:
    """Return SQL that cleans the text values of an uploaded row's extra cells (``name``/``value`` structs)."""
    na_nullified = f"transform({extras}, cell -> struct(cell.name AS name, {nullify_na_text('cell.value')} AS value))"
    return f"transform({na_nullified}, cell -> struct(cell.name AS name, {clean_text('cell.value')} AS value))"


def clean_versions(raw_df: DataFrame) -> DataFrame:
    """Clean extract rows or change messages, also parsing ``updated_at`` so that versions can be ordered."""
    return clean_bookings(raw_df, further_dates=["updated_at"])


def find_unparseable_cells(
    raw_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return ``column_name`` and the stripped ``raw_value`` for each populated booking cell that parses to null."""
    unparsed_df = with_columns(
        raw_df,
        **{
            name: when(f"{_COLUMN_PARSERS[name](name)} IS NULL", name)
            for name in columns
        },
    )
    cells_df = unpivot(
        unparsed_df, keep, {name: name for name in columns}, value="raw_value"
    ).where("raw_value IS NOT NULL")
    return with_columns(cells_df, raw_value=strip("raw_value")).where(
        has_content("raw_value")
    )


def clean_properties(raw_df: DataFrame) -> DataFrame:
    """Strip all string columns, expand the South Africa abbreviation and parse ``room_count`` as a number."""
    require_columns(raw_df, PROPERTY_COLUMNS, "properties")
    country_expr = (
        f"if(country RLIKE {_SOUTH_AFRICA_ABBREV_PATTERN}, 'South Africa', country)"
    )
    stripped_df = with_columns(
        raw_df, **{name: strip(identifier(name)) for name in text_columns(raw_df)}
    )
    return with_columns(
        stripped_df, country=country_expr, room_count=parse_number("room_count")
    )


def clean_fx_rates(raw_df: DataFrame) -> DataFrame:
    """Uppercase currency codes and parse rates as numbers. Rate tables already use codes, so aliases are not mapped."""
    require_columns(raw_df, FX_RATE_COLUMNS, "exchange rates")
    return with_columns(
        raw_df,
        currency=f"upper({trim('currency')})",
        exchange_rate=parse_number(trim("exchange_rate")),
    )
