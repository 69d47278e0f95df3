"""Stage spreadsheet workbooks as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import clean_bookings
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import RAW_WORKBOOKS_SCHEMA
from stayledger.bookings.validation import build_booking_rules, validate_bookings
from stayledger.functions.sql import aliased_columns
from stayledger.sinks.scratch import checkpoint, new_scratch_folder
from stayledger.sinks.store import Commit, Store
from stayledger.sources.workbooks import (
    decode_workbooks,
    build_intake_report,
    get_sheet_rows,
)
from stayledger.streaming.runner import read_file_stream, consume

STAGED = "staged_bookings"
ARRIVAL_LOG = "arrival_log"


def stage_workbooks(stream: DataFrame, flow: BookingFlow, store: Store) -> None:
    """Append each incoming workbook's cleaned bookings to the staging table and log every file, even malformed ones.

    ``faulty_rows`` comes from validating each workbook in isolation, so the log does not depend on arrival order.
    """

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        sheets = checkpoint(decode_workbooks(batch))
        bookings = clean_bookings(checkpoint(get_sheet_rows(sheets, "bookings")))
        validated = validate_bookings(
            bookings,
            flow.properties,
            build_booking_rules(flow.limits),
            position="sheet_row",
            within=["workbook_id"],
        )
        workbook_stats = validated.groupBy("workbook_id").agg(
            *aliased_columns(
                staged_rows="count(*)",
                faulty_rows="count(rejection_reason)",
                first_check_in="min(check_in)",
                last_check_in="max(check_in)",
            )
        )
        file_statuses = build_intake_report(sheets).selectExpr(
            "workbook_id", "kind", "status"
        )
        commit.append(STAGED, bookings)
        commit.append(
            ARRIVAL_LOG,
            file_statuses.join(workbook_stats, "workbook_id", "left").fillna(
                0, ["staged_rows", "faulty_rows"]
            ),
        )

    consume(stream, store, "workbook_arrivals", apply_batch)


def stream_workbook_arrivals(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Decode and validate workbooks as they land, stage their bookings, and return the stored arrival log."""
    store = Store(spark, store_dir or new_scratch_folder(spark, "staging"))
    stream = read_file_stream(
        spark, data_dir, "raw_workbooks", RAW_WORKBOOKS_SCHEMA, landing_dir
    )
    stage_workbooks(stream, BookingFlow.open(spark, data_dir), store)
    return store.read(ARRIVAL_LOG)
