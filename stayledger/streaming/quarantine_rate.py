"""Quarantine rate per source system over a seven-day sliding window."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import clean_bookings
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import RAW_BOOKINGS_SCHEMA, RULE_COLUMNS
from stayledger.bookings.validation import apply_rules, build_booking_rules
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.joins import lookup
from stayledger.plans.quality.quarantine import rate_and_alert_columns
from stayledger.session import run_concurrently
from stayledger.sinks.scratch import checkpoint, new_scratch_folder
from stayledger.sinks.store import Commit, Store
from stayledger.streaming.repeats import (
    flag_duplicate_bookings,
    find_out_of_order_ids,
    with_id_history,
)
from stayledger.streaming.runner import read_file_stream, consume

QUARANTINE_WINDOWS = "quarantine_windows"
KEPT_ROWS = "kept_rows"

_WINDOW_START = "window(cast(day AS timestamp_ntz), '7 days', '1 day').start"


def track_quarantine_rate(stream: DataFrame, flow: BookingFlow, store: Store) -> None:
    """Incrementally update the seven-day window counts with each batch's deltas.

    The day and source system of each valid row are stored, so that its windows can be corrected if an earlier
    occurrence of its id arrives late and makes it a duplicate.
    """

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        flagged = flag_duplicate_bookings(batch)
        validated = apply_rules(
            flagged, flow.properties, build_booking_rules(flow.limits), source=batch
        )
        outcomes = lookup(
            validated, flow.source_systems, "file_id", spread_by="row_id", source=batch
        ).selectExpr(
            "booking_id",
            "date(landed_at) AS day",
            "source_system",
            "rejection_reason IS NULL AS kept",
        )
        checkpointed, out_of_order_ids = run_concurrently(
            store.spark,
            lambda: checkpoint(outcomes),
            lambda: find_out_of_order_ids(flagged),
        )
        commit.append(KEPT_ROWS, checkpointed.where("kept").drop("kept"))

        deltas = checkpointed.selectExpr(
            "day", "source_system", "1 AS raw_rows", "int(NOT kept) AS quarantined_rows"
        )
        if out_of_order_ids is not None:
            superseded = store.read(KEPT_ROWS, matching=out_of_order_ids)
            deltas = deltas.union(
                superseded.selectExpr("day", "source_system", "0", "1")
            )
            commit.remove(KEPT_ROWS, out_of_order_ids)
        window_counts = with_columns(
            _aggregate_counts(deltas, "day"), window_start=_WINDOW_START
        ).drop("day")
        if QUARANTINE_WINDOWS in store:
            window_counts = window_counts.union(
                store.read(QUARANTINE_WINDOWS).select(window_counts.columns)
            )
        commit.replace(
            QUARANTINE_WINDOWS,
            _aggregate_counts(window_counts, "window_start").selectExpr(
                "*", *rate_and_alert_columns()
            ),
        )

    bookings = clean_bookings(stream).select(
        "row_id", "file_id", "landed_at", "booking_id", *RULE_COLUMNS
    )
    consume(with_id_history(bookings), store, "quarantine_rate", apply_batch)


def stream_quarantine_rate(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Track each source system's weekly quarantine rate as rows land; return the stored windows with their alerts."""
    store = Store(spark, store_dir or new_scratch_folder(spark, "monitor"))
    stream = read_file_stream(
        spark, data_dir, "raw_bookings", RAW_BOOKINGS_SCHEMA, landing_dir
    )
    track_quarantine_rate(stream, BookingFlow.open(spark, data_dir), store)
    return store.read(QUARANTINE_WINDOWS)


def _aggregate_counts(counts: DataFrame, period_column: str) -> DataFrame:
    sums = aliased_columns(
        raw_rows="sum(raw_rows)", quarantined_rows="sum(quarantined_rows)"
    )
    return counts.groupBy(period_column, "source_system").agg(*sums)
