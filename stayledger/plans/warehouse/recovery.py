"""Reprocess quarantined bookings using corrections from the source system."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings import ledger
from stayledger.bookings.cleaning import HAS_BOOKING_ID, clean_bookings
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    DUPLICATE_RULE,
    ValidationLimits,
    validate_without_duplicate_check,
    get_rejection_reason,
)
from stayledger.functions.sql import with_columns
from stayledger.operators.duplicates import keep_latest
from stayledger.sinks.scratch import checkpoint, new_scratch_folder
from stayledger.sinks.store import Store

RECOVERY_LOG = "recovery_log"

# Duplicates are not separate bookings, and rows without a booking ID cannot be joined to a correction.
_ELIGIBLE = (
    f"original_reason != {get_rejection_reason(DUPLICATE_RULE)} AND {HAS_BOOKING_ID}"
)


def recover_quarantined_rows(flow: BookingFlow, store: Store) -> None:
    """Validate the latest correction for each quarantined row and move valid bookings to the clean table.

    Both tables are updated in one atomic commit, so each row is always in exactly one of them.
    """
    quarantined_df = store.read(ledger.QUARANTINE_TABLE).selectExpr(
        "row_id",
        "file_id",
        "landed_at",
        "booking_id",
        "rejection_reason AS original_reason",
    )
    joined_df = quarantined_df.where(_ELIGIBLE).join(
        _validate_latest_corrections(flow), "booking_id", "left"
    )
    retried_df = checkpoint(
        with_columns(
            joined_df,
            status="""CASE
        WHEN update_id IS NULL THEN 'no_correction'
        WHEN rejection_reason IS NOT NULL THEN 'still_rejected'
        ELSE 'recovered'
    END""",
        )
    )
    recovered_df = retried_df.where("status = 'recovered'")
    log_columns = "row_id", "booking_id", "original_reason"
    outcomes_df = retried_df.selectExpr(
        *log_columns,
        "status",
        "update_id",
        "rejection_reason AS remaining_reason",
        "if(status = 'recovered', revenue_zar, NULL) AS revenue_zar",
    )
    ineligible_df = quarantined_df.where(f"NOT ({_ELIGIBLE})").selectExpr(
        *log_columns, "'not_eligible' AS status"
    )
    with store.commit() as commit:
        commit.append(ledger.CLEAN_TABLE, ledger.to_clean_rows(recovered_df))
        commit.remove(ledger.QUARANTINE_TABLE, recovered_df.select("row_id"))
        commit.upsert(
            RECOVERY_LOG,
            outcomes_df.unionByName(ineligible_df, allowMissingColumns=True),
            ["row_id"],
        )


def quarantine_recovery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Retry quarantined rows against the change feed and return each row's latest outcome across all runs.

    An empty store is first initialized with a full load of the bookings.
    """
    flow = BookingFlow.open(spark, data_dir, limits)
    store = Store(spark, store_dir or new_scratch_folder(spark, "ledger"))
    if ledger.QUARANTINE_TABLE not in store:
        with store.commit() as commit:
            ledger.route_rows(
                commit, checkpoint(apply_latest_fx_rates(flow.judged, flow.fx_rates))
            )
    recover_quarantined_rows(flow, store)
    return store.read(RECOVERY_LOG)


def _validate_latest_corrections(flow: BookingFlow) -> DataFrame:
    """Validate and price the latest change feed record for each booking."""
    raw_updates_df = with_columns(
        flow.raw_updates.drop("landed_at"), changed_at="updated_at"
    )
    updates_df = clean_bookings(raw_updates_df, further_dates=["changed_at"]).where(
        HAS_BOOKING_ID
    )
    latest_df = keep_latest(updates_df, ["booking_id"], ["changed_at", "update_id"])
    return apply_latest_fx_rates(
        validate_without_duplicate_check(
            latest_df, flow.properties, flow.limits, source=updates_df
        ),
        flow.fx_rates,
    )
