"""Batch pipeline stages as standalone jobs, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_historical_fx_rates
from stayledger.bookings.schema import (
    BOOKING_COLUMNS,
    FX_RATE_COLUMNS,
    PROPERTY_COLUMNS,
)
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.sql import aliased_columns
from stayledger.operators.joins import lookup


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings with trimmed IDs, parsed dates and amounts, and normalized currency and channel labels."""
    return BookingFlow.open(spark, data_dir).cleaned.selectExpr(
        "row_id", *BOOKING_COLUMNS
    )


def clean_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all property rows with trimmed strings, a normalized country name and a numeric room count."""
    return BookingFlow.open(spark, data_dir).properties.selectExpr(
        "row_id", *PROPERTY_COLUMNS
    )


def clean_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned static exchange rates. ``applies`` flags each currency's last row, used for conversion."""
    rates = BookingFlow.open(spark, data_dir).fx_rates
    last_row_ids = rates.groupBy("currency").agg(
        *aliased_columns(last_row_id="max(row_id)")
    )
    joined = lookup(rates, last_row_ids, "currency")
    return joined.selectExpr(
        "row_id", *FX_RATE_COLUMNS, "row_id <=> last_row_id AS applies"
    )


def validate_bookings(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each booking with the rejection reason from its first failed rule, or null if it is valid."""
    return BookingFlow.open(spark, data_dir, limits).judged.selectExpr(
        "row_id", "booking_id", "rejection_reason"
    )


def convert_revenue(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return valid bookings with their night count and revenue converted to ZAR at the static rate."""
    return BookingFlow.open(spark, data_dir, limits).priced


def fx_rate_at_booking_date(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return valid bookings with revenue converted to ZAR at the historical rate effective on the booking date."""
    flow = BookingFlow.open(spark, data_dir, limits)
    return apply_historical_fx_rates(
        flow.kept, flow.tables["fx_rate_history"]
    ).selectExpr(
        "row_id",
        "booking_id",
        "currency",
        "revenue",
        "rate_date",
        "fx_rate_to_zar",
        "revenue_zar",
    )
