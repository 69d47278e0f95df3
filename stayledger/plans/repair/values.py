"""Checks for orphaned or duplicated property ids and inconsistent amounts."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.validation import ORPHAN_RULE, get_rejection_reason
from stayledger.functions.dates import calendar_days
from stayledger.functions.money import HALF_A_CENT, sum_cents
from stayledger.functions.sql import (
    with_columns,
    aliased_columns,
    filter_without_pushdown,
)
from stayledger.functions.text import significant_digits
from stayledger.operators.joins import lookup, repeated_keys

PROPERTY_DIGITS = f"nullif({significant_digits('property_id')}, '')"


def orphan_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked property ids missing from the properties table, each with its unique match by digits, if any."""
    flow = BookingFlow.open(spark, data_dir)
    orphans_df = (
        flow.judged.where("num_listings IS NULL")
        .groupBy("property_id")
        .agg(
            *aliased_columns(
                num_rows="count(*)",
                rejected_as_orphan=f"count_if(rejection_reason = {get_rejection_reason(ORPHAN_RULE)})",
                first_landed_at="min(landed_at)",
                last_landed_at="max(landed_at)",
            )
        )
    )
    lookup_df = build_property_digits_lookup(flow.properties).drop("likely_listings")
    return lookup(
        with_columns(orphans_df, digits=PROPERTY_DIGITS), lookup_df, "digits"
    ).drop("digits")


def build_property_digits_lookup(properties_df: DataFrame) -> DataFrame:
    """The ``digits`` that just one listed id has, with that ``likely_property_id`` and its number of listings."""
    by_digits = with_columns(properties_df, digits=PROPERTY_DIGITS).groupBy("digits")
    id_aggs = aliased_columns(
        likely_property_id="min(property_id)",
        last_id="max(property_id)",
        likely_listings="count(*)",
    )
    return by_digits.agg(*id_aggs).where("likely_property_id = last_id").drop("last_id")


def repeated_property_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties listed more than once, with the rows and revenue the join fan-out adds to every report."""
    flow = BookingFlow.open(spark, data_dir)
    details_expr = "struct(property_name, country, region, room_count)"
    listings_df = flow.properties.where("property_id IS NOT NULL")
    duplicates_df = repeated_keys(
        listings_df,
        ["property_id"],
        listings_agree=f"min({details_expr}) = max({details_expr})",
    )
    affected_by_property = apply_latest_fx_rates(
        flow.kept.where("num_listings > 1"), flow.fx_rates
    ).groupBy("property_id")
    totals_df = affected_by_property.agg(
        *aliased_columns(kept_rows="count(*)", cents=sum_cents("revenue_zar"))
    )
    return (
        lookup(duplicates_df, totals_df, "property_id")
        .fillna(0, ["kept_rows", "cents"])
        .selectExpr(
            "property_id",
            "num_copies AS num_listings",
            "listings_agree",
            "kept_rows * (num_copies - 1) AS surplus_rows",
            "cents * (num_copies - 1) / 100 AS surplus_revenue_zar",
        )
    )


def revenue_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid bookings whose revenue is not room rate times calendar nights. No validation rule checks this."""
    billed_df = with_columns(
        BookingFlow.open(spark, data_dir).kept,
        billed_nights=calendar_days("check_in", "check_out"),
    )
    expected_df = with_columns(
        billed_df, expected_revenue="if(room_rate > 0, room_rate * billed_nights, NULL)"
    )
    compared_df = with_columns(
        expected_df,
        finding=f"""CASE
        WHEN expected_revenue IS NULL THEN 'no_rate'
        WHEN expected_revenue - revenue > {HALF_A_CENT} THEN 'below'
        WHEN revenue - expected_revenue > {HALF_A_CENT} THEN 'above'
    END""",
    )
    booking_cols = (
        "row_id",
        "booking_id",
        "property_id",
        "currency",
        "room_rate",
        "revenue",
    )
    mismatched_df = filter_without_pushdown(compared_df, "finding IS NOT NULL")
    return mismatched_df.selectExpr(
        *booking_cols, "billed_nights", "expected_revenue", "finding"
    )
