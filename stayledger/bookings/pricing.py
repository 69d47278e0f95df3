"""Convert revenue to ZAR using static or historical exchange rates.

Cleaned bookings use one of four currencies, so rate tables are filtered to those first. This bounds
their size regardless of the source, so they can be broadcast to avoid shuffling the bookings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.bookings.cleaning import CURRENCIES, clean_fx_rates
from stayledger.functions.dates import parse_date
from stayledger.functions.money import convert_currency
from stayledger.functions.sql import (
    with_columns,
    literals,
    aliased_columns,
    filter_without_pushdown,
)
from stayledger.operators.joins import join_as_of, explode_periods_by_month

_IS_SUPPORTED_CURRENCY = f"currency IN ({literals(CURRENCIES)})"
_LATEST_RATE_AGG = {"fx_rate_to_zar": "max_by(exchange_rate, row_id)"}


def apply_latest_fx_rates(bookings: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``fx_rate_to_zar`` and ``revenue_zar`` using the last cleaned rate row for each currency.

    If that row is missing or has no valid rate, both columns are null and the booking is kept.
    """
    latest_rates = (
        fx_rates.where(_IS_SUPPORTED_CURRENCY)
        .groupBy("currency")
        .agg(*aliased_columns(**_LATEST_RATE_AGG))
    )
    return _with_revenue_zar(
        bookings.join(F.broadcast(latest_rates), "currency", "left")
    )


def apply_scoped_fx_rates(
    bookings: DataFrame, fx_rates: DataFrame, scope_column: str
) -> DataFrame:
    """Convert revenue like :func:`apply_latest_fx_rates`, with separate rates for each value of ``scope_column``.

    This rate table is unbounded in size, so it has no broadcast hint.
    """
    latest_rates = (
        fx_rates.where(_IS_SUPPORTED_CURRENCY)
        .groupBy(scope_column, "currency")
        .agg(*aliased_columns(**_LATEST_RATE_AGG))
    )
    return _with_revenue_zar(
        bookings.join(latest_rates, [scope_column, "currency"], "left")
    )


def apply_historical_fx_rates(bookings: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``fx_rate_to_zar`` and ``revenue_zar`` using the rate as of the ``created_at`` date.

    Invalid history rows are ignored, and the last rate published for a day overrides earlier ones. This leaves
    at most one rate per currency and calendar day: under 900,000 narrow rows even for a full calendar.
    """
    history = with_columns(
        clean_fx_rates(raw_history), rate_date=f"date({parse_date('rate_date')})"
    )
    valid_rates = filter_without_pushdown(
        history,
        f"{_IS_SUPPORTED_CURRENCY} AND rate_date IS NOT NULL AND exchange_rate > 0",
    )
    daily_rates = valid_rates.groupBy("currency", "rate_date").agg(
        *aliased_columns(**_LATEST_RATE_AGG)
    )
    rate_periods = F.broadcast(
        explode_periods_by_month(daily_rates, "currency", "rate_date")
    )
    return _with_revenue_zar(
        join_as_of(
            bookings, rate_periods, "currency", "rate_date", day="date(created_at)"
        )
    )


def _with_revenue_zar(bookings: DataFrame) -> DataFrame:
    return with_columns(
        bookings, revenue_zar=convert_currency("revenue", "fx_rate_to_zar")
    )
