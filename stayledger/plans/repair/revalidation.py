"""Apply the proposed date and property id repairs, then revalidate the repaired bookings."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings import ledger
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    DUPLICATE_RULE,
    ValidationLimits,
    build_booking_rules,
    with_nights,
)
from stayledger.functions.dates import parse_lenient_formats
from stayledger.functions.sql import with_columns, literal, when
from stayledger.functions.text import trim
from stayledger.operators.joins import lookup
from stayledger.operators.rules import first_failure_reason
from stayledger.plans.repair.dates import REVENUE_MISMATCH, repair_swapped_dates
from stayledger.plans.repair.values import PROPERTY_DIGITS, build_property_digits_lookup
from stayledger.sinks.scratch import new_scratch_folder, stage
from stayledger.sinks.store import Store
from stayledger.sources.tables import ParquetTables

REPAIR_TRAIL = "repair_trail"

# (repair, column, old value, new value) for each step, in the order applied.
_REPAIR_STEPS = (
    ("date_format", "check_in", "cleaned.check_in", "readable.check_in"),
    ("date_format", "check_out", "cleaned.check_out", "readable.check_out"),
    ("day_month", "check_in", "readable.check_in", "check_in"),
    ("day_month", "check_out", "readable.check_out", "check_out"),
    ("property_id", "property_id", "cleaned.property_id", "property_id"),
)
_REPAIRABLE_FIELDS = "struct(check_in, check_out, property_id)"
_IS_REPAIR_CANDIDATE = f"NOT is_repeat AND (check_in IS NULL OR check_out IS NULL OR num_listings IS NULL OR {REVENUE_MISMATCH})"


def repair_and_revalidate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Repair dates and property ids, rebuild the clean and quarantine tables, and return the rows that changed.

    Repairs run in order: fallback formats for unparsed dates, swapped days and months, then mistyped property ids.
    Later duplicates of an id are not repaired. The ``repair_trail`` table records every changed cell with its raw
    text. All three tables are replaced in one commit, so reruns are idempotent.
    """
    store = Store(spark, store_dir or new_scratch_folder(spark, "repaired"))
    ledger.check_ledger_ownership(store, "repairs")
    tables = ParquetTables(spark, data_dir)
    tables["raw_bookings"] = with_columns(
        tables["raw_bookings"], sent=_REPAIRABLE_FIELDS
    )
    flow = BookingFlow(tables, limits)
    validated_df = stage(
        with_columns(flow.judged, is_suspect=f"({_IS_REPAIR_CANDIDATE}) IS TRUE")
    )
    repaired_df = stage(
        apply_latest_fx_rates(
            _repair_and_revalidate(validated_df.where("is_suspect"), flow),
            flow.fx_rates,
        )
    )

    output_cols = [
        *ledger.ROW_COLUMNS,
        "num_nights",
        "fx_rate_to_zar",
        "revenue_zar",
        "rejection_reason",
    ]
    combined_df = (
        apply_latest_fx_rates(validated_df.where("NOT is_suspect"), flow.fx_rates)
        .select(output_cols)
        .union(repaired_df.select(output_cols))
    )
    with store.commit(repairs="applied") as commit:
        commit.replace(ledger.CLEAN_TABLE, ledger.to_clean_rows(combined_df))
        commit.replace(ledger.QUARANTINE_TABLE, ledger.to_quarantine_rows(combined_df))
        commit.replace(
            REPAIR_TRAIL,
            repaired_df.selectExpr("row_id", "booking_id", "inline(changes)"),
        )
    return repaired_df.where("size(changes) > 0").selectExpr(
        "row_id",
        "booking_id",
        "array_join(array_distinct(changes.repair), ',') AS repairs",
        "property_id",
        "check_in",
        "check_out",
        "original_reason",
        "rejection_reason AS remaining_reason",
        *(
            f"{when('rejection_reason IS NULL', name)} AS {name}"
            for name in ("num_nights", "revenue_zar")
        ),
    )


def _repair_and_revalidate(candidates_df: DataFrame, flow: BookingFlow) -> DataFrame:
    """Apply all repairs, revalidate the rows, and record what was modified in a ``changes`` array."""
    original_df = with_columns(
        candidates_df, cleaned=_REPAIRABLE_FIELDS, original_reason="rejection_reason"
    )
    parsed_df = with_columns(
        original_df,
        check_in=_parse_date_with_fallbacks("check_in"),
        check_out=_parse_date_with_fallbacks("check_out"),
    )
    dates_repaired_df = with_columns(
        repair_swapped_dates(with_columns(parsed_df, readable=_REPAIRABLE_FIELDS)),
        check_in="repaired_check_in",
        check_out="repaired_check_out",
        digits=when("num_listings IS NULL", PROPERTY_DIGITS),
    )
    join_keys_df = candidates_df.selectExpr(
        f"{when('num_listings IS NULL', PROPERTY_DIGITS)} AS digits"
    )
    matched_df = lookup(
        dates_repaired_df,
        build_property_digits_lookup(flow.properties),
        "digits",
        spread_by="row_id",
        source=join_keys_df,
    )
    repaired_df = with_columns(
        matched_df,
        property_id="coalesce(likely_property_id, property_id)",
        num_listings="coalesce(likely_listings, num_listings)",
    )
    changes_sql = ", ".join(
        when(
            f"NOT ({old} <=> {new})",
            f"""struct({literal(repair)} AS repair, {literal(column)} AS column_name, sent.{column} AS raw_text,
                string({old}) AS old_value, string({new}) AS new_value)""",
        )
        for repair, column, old, new in _REPAIR_STEPS
    )
    reason_expr = first_failure_reason(
        build_booking_rules(flow.limits, without=[DUPLICATE_RULE])
    )
    return with_columns(
        with_nights(repaired_df),
        rejection_reason=reason_expr,
        changes=f"array_compact(array({changes_sql}))",
    )


def _parse_date_with_fallbacks(column: str) -> str:
    return f"coalesce({column}, {', '.join(parse_lenient_formats(trim(f'sent.{column}')).values())})"
