"""Resolve conflicting booking versions across extracts and change messages."""

from pyspark.sql import DataFrame

from stayledger.bookings.cleaning import HAS_BOOKING_ID, clean_versions
from stayledger.bookings.schema import BOOKING_COLUMNS
from stayledger.operators.duplicates import keep_latest

VERSION_COLUMNS = (*BOOKING_COLUMNS, "updated_at", "update_id")

# Between extract rows, the lowest row_id breaks ties on updated_at; "~" reverses the order and cannot overflow.
EXTRACT_ROW_ORDERING = ("updated_at", "~row_id")
# Otherwise the highest update_id breaks ties. Extract rows have a null update_id, so any tied message takes precedence.
VERSION_ORDERING = ("updated_at", "update_id")


def get_latest_extract_versions(raw_bookings: DataFrame) -> DataFrame:
    """Return the latest extract row for each non-empty booking id."""
    versions_df = (
        clean_versions(raw_bookings)
        .where(HAS_BOOKING_ID)
        .selectExpr(*BOOKING_COLUMNS, "updated_at", "row_id")
    )
    latest_df = keep_latest(versions_df, ["booking_id"], EXTRACT_ROW_ORDERING)
    return latest_df.selectExpr(
        *BOOKING_COLUMNS, "updated_at", "bigint(NULL) AS update_id"
    )


def get_change_feed_versions(booking_updates: DataFrame) -> DataFrame:
    """Return every change message with a non-empty booking id."""
    return (
        clean_versions(booking_updates)
        .where(HAS_BOOKING_ID)
        .selectExpr(*VERSION_COLUMNS)
    )
