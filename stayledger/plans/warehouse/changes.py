"""Apply the source systems' change feed to maintain each booking's current version and version history."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import HAS_BOOKING_ID, clean_versions
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import RULE_COLUMNS
from stayledger.bookings.versions import (
    VERSION_ORDERING,
    VERSION_COLUMNS,
    get_latest_extract_versions,
    get_change_feed_versions,
)
from stayledger.functions.sql import with_columns, filter_without_pushdown
from stayledger.functions.text import has_content, strip
from stayledger.operators.duplicates import get_rows_to_upsert
from stayledger.operators.history import build_scd2_history
from stayledger.sinks.scratch import new_scratch_folder
from stayledger.sinks.store import Store

CURRENT_BOOKINGS = "current_bookings"
BOOKING_HISTORY = "booking_history"
ROWS_WITHOUT_ID = "rows_without_id"
MESSAGES_WITHOUT_ID = "messages_without_id"

_IS_MISSING_ID = f"NOT {has_content(strip('booking_id'))}"


def bootstrap_from_extracts(store: Store, raw_df: DataFrame) -> None:
    """Store each booking's latest extract row. Rows without a usable id go to a separate table unmodified."""
    with store.commit() as commit:
        commit.replace(
            CURRENT_BOOKINGS,
            with_columns(
                get_latest_extract_versions(raw_df), merge_action="'unchanged'"
            ),
        )
        commit.replace(ROWS_WITHOUT_ID, raw_df.where(_IS_MISSING_ID))


def upsert_change_feed(store: Store, updates_df: DataFrame) -> None:
    """Upsert the change feed, writing only new and updated bookings.

    A message only replaces an older version, so the merge is idempotent and the feed can be batched in any way.
    """
    incoming_df = get_change_feed_versions(updates_df)
    merge_keys = ["booking_id"]
    stored_df = store.read(
        CURRENT_BOOKINGS, matching=incoming_df.select(merge_keys)
    ).select(*merge_keys, *VERSION_ORDERING, "merge_action")
    upserts_df = get_rows_to_upsert(
        stored_df, incoming_df, merge_keys, VERSION_ORDERING
    )
    action_expr = "if(previous.merge_action IN ('unchanged', 'updated'), 'updated', 'inserted') AS merge_action"
    with store.commit() as commit:
        commit.upsert(
            CURRENT_BOOKINGS,
            upserts_df.selectExpr(*VERSION_COLUMNS, action_expr),
            merge_keys,
        )
        commit.upsert(
            MESSAGES_WITHOUT_ID,
            updates_df.where(_IS_MISSING_ID).distinct(),
            ["update_id"],
        )


def booking_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the current bookings table, bootstrapped from extracts if missing, and return it."""
    flow = BookingFlow.open(spark, data_dir)
    store = Store(spark, store_dir or new_scratch_folder(spark, "current"))
    if CURRENT_BOOKINGS not in store:
        bootstrap_from_extracts(store, flow.raw)
    upsert_change_feed(store, flow.raw_updates)
    return store.read(CURRENT_BOOKINGS)


def booking_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the SCD Type 2 history table: each booking's versions and their validity periods."""
    flow = BookingFlow.open(spark, data_dir)
    versions_df = clean_versions(
        flow.raw.unionByName(flow.raw_updates, allowMissingColumns=True)
    )
    timestamped_df = filter_without_pushdown(
        versions_df, f"{HAS_BOOKING_ID} AND updated_at IS NOT NULL"
    )
    # For equal timestamps, prefer the latest change feed message, falling back to the first extract row.
    tie_breakers = ["update_id", "~row_id"]
    history_df = build_scd2_history(
        timestamped_df,
        "booking_id",
        "updated_at",
        RULE_COLUMNS,
        tie_breakers,
        source=versions_df.where(HAS_BOOKING_ID),
    )
    store = Store(spark, store_dir or new_scratch_folder(spark, "history"))
    with store.commit() as commit:
        commit.replace(BOOKING_HISTORY, history_df)
    return store.read(BOOKING_HISTORY)
