"""Streaming ingestion of bookings and property lists, with properties as a late-arriving dimension."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings import ledger
from stayledger.bookings.cleaning import clean_bookings, clean_properties
from stayledger.bookings.outputs import kept_rows
from stayledger.bookings.schema import RAW_BOOKINGS_SCHEMA, RAW_WORKBOOKS_SCHEMA
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    ORPHAN_RULE,
    ValidationLimits,
    build_booking_rules,
    get_rejection_reason,
    with_nights,
)
from stayledger.functions.sql import with_columns
from stayledger.operators.duplicates import keep_latest
from stayledger.operators.joins import lookup
from stayledger.operators.rules import first_failure_reason
from stayledger.sinks.scratch import new_scratch_folder, stage
from stayledger.sinks.store import Commit, Store
from stayledger.sources.workbooks import (
    decode_workbooks,
    build_intake_report,
    get_sheet_rows,
)
from stayledger.streaming.repeats import (
    flag_duplicate_bookings,
    find_out_of_order_ids,
    with_id_history,
)
from stayledger.streaming.runner import read_file_stream, consume

LISTINGS = "listings"
PROPERTY_LIST_LOG = "property_list_log"

_BOOKING_STREAM = "bookings_awaiting_lists"
_POSITION_COLUMNS = ("workbook_id", "sheet_row")
_DETAIL_COLUMNS = ("property_name", "country", "region", "listed_at")


def ingest_property_lists(
    stream: DataFrame, store: Store, limits: ValidationLimits = DEFAULT_LIMITS
) -> None:
    """Upsert each property's latest listing from a stream of workbooks, and log every property list, even malformed ones.

    When a list adds a property or changes its details, that property's stored bookings are revalidated in
    the same commit. A list with no new or changed properties leaves all bookings untouched.
    """

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        sheets = stage(decode_workbooks(batch, kind="properties"))
        properties = clean_properties(get_sheet_rows(sheets, "properties")).where(
            "property_id IS NOT NULL"
        )
        timestamped = properties.join(
            batch.selectExpr("workbook_id", "landed_at AS listed_at"), "workbook_id"
        )
        incoming = timestamped.select(
            "property_id", *_POSITION_COLUMNS, *_DETAIL_COLUMNS
        )
        existing = (
            store.read(LISTINGS, matching=properties.select("property_id"))
            if LISTINGS in store
            else incoming.limit(0)
        )
        merged = keep_latest(
            incoming.unionByName(existing),
            ["property_id"],
            _POSITION_COLUMNS,
            earliest="min(listed_at)",
        )
        latest_listings = stage(
            with_columns(merged, listed_at="earliest").drop("earliest")
        )
        commit.upsert(LISTINGS, latest_listings, ["property_id"])
        commit.append(PROPERTY_LIST_LOG, build_intake_report(sheets))
        if ledger.CLEAN_TABLE in store:
            changed_listings = stage(
                latest_listings.drop(*_POSITION_COLUMNS).subtract(
                    existing.drop(*_POSITION_COLUMNS)
                )
            )
            affected = ledger.read_stored_rows(
                store, matching=changed_listings.select("property_id")
            )
            to_revalidate = stage(
                affected.where(
                    f"rejection_reason IS NULL OR rejection_reason = {get_rejection_reason(ORPHAN_RULE)}"
                )
            )
            if not to_revalidate.isEmpty():
                _validate_and_route(
                    commit,
                    _retract_rows(commit, to_revalidate, is_repeat=False),
                    changed_listings,
                    limits,
                )

    consume(stream, store, "property_lists", apply_batch)


def ingest_bookings(
    stream: DataFrame, store: Store, limits: ValidationLimits = DEFAULT_LIMITS
) -> None:
    """Validate a stream of raw bookings against the current listings and route them to the clean and quarantine tables."""

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        bookings = flag_duplicate_bookings(batch).select(
            *ledger.ROW_COLUMNS, "is_repeat"
        )
        if (
            out_of_order_ids := find_out_of_order_ids(flag_duplicate_bookings(batch))
        ) is not None:
            bookings = bookings.union(
                _retract_rows(
                    commit,
                    stage(ledger.read_first_occurrences(store, out_of_order_ids)),
                    is_repeat=True,
                )
            )
        _validate_and_route(
            commit,
            bookings,
            stage(store.read(LISTINGS, matching=batch.select("property_id"))),
            limits,
            source=batch,
        )

    consume(
        with_id_history(clean_bookings(stream)), store, _BOOKING_STREAM, apply_batch
    )


def stream_late_property_release(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    store_dir: str | None = None,
    workbook_landing_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Quarantine bookings until their property is listed, keep property details up to date, and return all stored rows."""
    store = Store(spark, store_dir or new_scratch_folder(spark, "releases"))
    ledger.check_ledger_ownership(store, _BOOKING_STREAM)
    # Either order gives the same tables, but ingesting lists first avoids quarantining bookings whose list has already landed.
    workbooks = read_file_stream(
        spark, data_dir, "raw_workbooks", RAW_WORKBOOKS_SCHEMA, workbook_landing_dir
    )
    ingest_property_lists(workbooks, store, limits)
    ingest_bookings(
        read_file_stream(
            spark, data_dir, "raw_bookings", RAW_BOOKINGS_SCHEMA, landing_dir
        ),
        store,
        limits,
    )
    return ledger.read_stored_rows(store).selectExpr(
        "row_id",
        "booking_id",
        "property_id",
        "rejection_reason",
        *_DETAIL_COLUMNS,
        "listed_at > landed_at AS listed_late",
    )


def _retract_rows(
    commit: Commit, stored_rows: DataFrame, *, is_repeat: bool
) -> DataFrame:
    """Delete rows from the clean and quarantine tables and return them for revalidation."""
    for table in (ledger.CLEAN_TABLE, ledger.QUARANTINE_TABLE):
        commit.remove(table, stored_rows.select("row_id"))
    return with_columns(ledger.to_cleaned_schema(stored_rows), is_repeat=str(is_repeat))


def _validate_and_route(
    commit: Commit,
    bookings: DataFrame,
    listings: DataFrame,
    limits: ValidationLimits,
    source: DataFrame | None = None,
) -> None:
    details = listings.selectExpr("property_id", *_DETAIL_COLUMNS, "1 AS num_listings")
    enriched = with_nights(
        lookup(bookings, details, "property_id", spread_by="row_id", source=source)
    )
    validated = with_columns(
        enriched, rejection_reason=first_failure_reason(build_booking_rules(limits))
    )
    commit.append(
        ledger.CLEAN_TABLE,
        kept_rows(validated).select(
            *ledger.ROW_COLUMNS, "num_nights", *_DETAIL_COLUMNS
        ),
    )
    commit.append(ledger.QUARANTINE_TABLE, ledger.to_quarantine_rows(validated))
