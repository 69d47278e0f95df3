"""Streaming ingestion of booking extracts."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings import ledger
from stayledger.bookings.cleaning import clean_bookings
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.schema import RAW_BOOKINGS_SCHEMA
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    ValidationLimits,
    apply_rules,
    build_booking_rules,
)
from stayledger.sinks.scratch import new_scratch_folder, stage
from stayledger.sinks.store import Commit, Store
from stayledger.streaming.repeats import (
    flag_duplicate_bookings,
    find_out_of_order_ids,
    with_id_history,
)
from stayledger.streaming.runner import read_file_stream, consume

_STREAM = "extract_arrivals"


def load_arrivals(stream: DataFrame, flow: BookingFlow, store: Store) -> None:
    """Route a stream of raw bookings to the clean and quarantine tables. ``flow`` provides properties, FX rates and limits.

    If an id's first occurrence arrives out of order, the row previously stored as first is quarantined as a duplicate
    in the same commit. This is the only case in which the stored tables are read.
    """
    ledger.check_ledger_ownership(store, _STREAM)

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        flagged = flag_duplicate_bookings(batch)
        validated = apply_rules(
            flagged, flow.properties, build_booking_rules(flow.limits), source=batch
        )
        ledger.route_rows(commit, apply_latest_fx_rates(validated, flow.fx_rates))
        if (out_of_order_ids := find_out_of_order_ids(flagged)) is not None:
            ledger.quarantine_duplicates(
                commit, stage(ledger.read_first_occurrences(store, out_of_order_ids))
            )

    consume(with_id_history(clean_bookings(stream)), store, _STREAM, apply_batch)


def read_routed_rows(store: Store) -> DataFrame:
    """Return all clean and quarantined rows, labelled with their destination table."""
    id_columns = "row_id", "booking_id", "property_id"
    clean = store.read(ledger.CLEAN_TABLE).selectExpr(
        *id_columns,
        "'clean' AS destination",
        "string(NULL) AS rejection_reason",
        "num_nights",
        "revenue_zar",
    )
    quarantined = store.read(ledger.QUARANTINE_TABLE).selectExpr(
        *id_columns, "'quarantine' AS destination", "rejection_reason"
    )
    return clean.unionByName(quarantined, allowMissingColumns=True)


def stream_file_arrival_load(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    store_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Clean, validate and price extracts as they land, and return each stored row with its destination table."""
    store = Store(spark, store_dir or new_scratch_folder(spark, "ledger"))
    stream = read_file_stream(
        spark, data_dir, "raw_bookings", RAW_BOOKINGS_SCHEMA, landing_dir
    )
    load_arrivals(stream, BookingFlow.open(spark, data_dir, limits), store)
    return read_routed_rows(store)
