"""Repairs for dates that failed to parse or were parsed with day and month swapped."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import find_unparseable_cells
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import DATE_COLUMNS
from stayledger.functions.dates import (
    calendar_days,
    parse_lenient_formats,
    swap_day_and_month,
)
from stayledger.functions.money import HALF_A_CENT
from stayledger.functions.sql import (
    with_columns,
    case_when,
    literal,
    filter_without_pushdown,
)


def _matches_revenue(start: str, end: str) -> str:
    return f"(abs({calendar_days(start, end)} * room_rate - revenue) <= {HALF_A_CENT})"


REVENUE_MISMATCH = (
    f"room_rate > 0 AND revenue > 0 AND NOT {_matches_revenue('check_in', 'check_out')}"
)


def recover_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date cell that cleaning cannot parse, recovering it if an unambiguous fallback format matches."""
    unparsed_df = find_unparseable_cells(
        BookingFlow.open(spark, data_dir).raw, DATE_COLUMNS, keep=["row_id"]
    )
    parse_exprs = parse_lenient_formats("raw_value")
    matched_format = case_when(
        (f"{fmt} IS NOT NULL", literal(fmt)) for fmt in parse_exprs
    )
    result_exprs = (
        f"{matched_format} AS matched_form",
        f"coalesce({', '.join(parse_exprs)}) AS recovered",
    )
    return with_columns(unparsed_df, **parse_exprs).selectExpr(
        "row_id", "column_name", "raw_value", *result_exprs
    )


def day_month_swap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose revenue matches the room rate only after swapping day and month in one or both dates."""
    mismatched_df = BookingFlow.open(spark, data_dir).where(REVENUE_MISMATCH).cleaned
    repaired_df = filter_without_pushdown(
        repair_swapped_dates(mismatched_df), "swapped IS NOT NULL"
    ).select(
        "row_id",
        "booking_id",
        "check_in",
        "check_out",
        "swapped",
        "repaired_check_in",
        "repaired_check_out",
    )
    return with_columns(
        repaired_df,
        repaired_nights=calendar_days("repaired_check_in", "repaired_check_out"),
    )


def repair_swapped_dates(bookings_df: DataFrame) -> DataFrame:
    """Add both repaired dates and ``swapped``, which names the affected dates (null if no swap is needed or helps)."""
    candidates_df = with_columns(
        bookings_df,
        other_in=swap_day_and_month("check_in"),
        other_out=swap_day_and_month("check_out"),
    )
    flagged_df = with_columns(
        candidates_df,
        swapped=f"""CASE
        WHEN ({REVENUE_MISMATCH}) IS NOT TRUE THEN NULL
        WHEN {_matches_revenue('other_in', 'check_out')} THEN 'check_in'
        WHEN {_matches_revenue('check_in', 'other_out')} THEN 'check_out'
        WHEN {_matches_revenue('other_in', 'other_out')} THEN 'both'
    END""",
    )
    return with_columns(
        flagged_df,
        repaired_check_in="if(swapped IN ('check_in', 'both'), other_in, check_in)",
        repaired_check_out="if(swapped IN ('check_out', 'both'), other_out, check_out)",
    ).drop("other_in", "other_out")
