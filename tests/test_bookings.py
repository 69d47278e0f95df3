"""Tests for booking validation, rejection reasons and currency conversion."""

from datetime import date

import pytest

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.validation import (
    ValidationLimits,
    build_booking_rules,
    validate_bookings,
)
from stayledger.functions.sql import literal
from stayledger.operators.rules import Rule
from stayledger.plans.batch import stages
from tests.support.compare import column, rows
from tests.support.inputs import write_tables

DUPLICATE_REASON = "Duplicate booking_id – second occurrence removed"


def assert_reasons(
    spark,
    folder,
    cases: list[tuple[dict, str | None]],
    limits: ValidationLimits = ValidationLimits(),
) -> None:
    data_dir = write_tables(folder, raw_bookings=[booking for booking, _ in cases])
    reasons = column(
        stages.validate_bookings(spark, data_dir, limits), "rejection_reason"
    )
    assert reasons == [reason for _, reason in cases]


def test_each_rule_sets_its_rejection_reason(spark, tmp_path):
    assert_reasons(
        spark,
        tmp_path,
        [
            ({}, None),
            ({"booking_id": " B1\t"}, DUPLICATE_REASON),
            ({"check_in": "soon"}, "check_in could not be parsed"),
            ({"check_out": None}, "check_out could not be parsed"),
            ({"check_out": "14/03/2025"}, "check_out on or before check_in"),
            (
                {"check_out": "2025-06-13"},
                "Stay length > 90 nights (implausible outlier)",
            ),
            ({"revenue": "ZAR 200"}, "Revenue is missing"),
            ({"revenue": "0"}, "Revenue is zero or negative"),
            ({"num_guests": "two"}, "num_guests is missing"),
            ({"num_guests": "30.5"}, "num_guests > 30 (implausible)"),
            ({"property_id": "p1"}, "property_id not found in properties table"),
            ({"currency": "XYZ"}, "Currency unknown or unmappable"),
        ],
    )


def test_boundary_values_and_unvalidated_columns_pass(spark, tmp_path):
    valid_bookings = [
        {"check_out": "2025-06-12 23:59:59"},
        {"check_out": "2025-03-14 00:00:01"},
        *({"num_guests": guests} for guests in ("30", "0", "-1", "2.5")),
        {"room_rate": "free", "created_at": "never", "booking_channel": "phone"},
        {"currency": "GBP"},
    ]
    assert_reasons(spark, tmp_path, [(booking, None) for booking in valid_bookings])


def test_only_the_first_failing_rule_is_recorded(spark, tmp_path):
    assert_reasons(
        spark,
        tmp_path,
        [
            (
                {"check_out": "2025-03-14", "revenue": "0"},
                "check_out on or before check_in",
            ),
            ({"num_guests": None, "revenue": None}, "Revenue is missing"),
        ],
    )


def test_deduplication_picks_first_row_in_source_order_even_if_invalid(spark, tmp_path):
    reversed_rows = [{"row_id": 9}, {"row_id": 5}, {"row_id": 2, "revenue": None}]
    data_dir = write_tables(
        tmp_path, raw_bookings=[row | {"booking_id": "B1"} for row in reversed_rows]
    )
    reasons = column(stages.validate_bookings(spark, data_dir), "rejection_reason")
    assert reasons == ["Revenue is missing", DUPLICATE_REASON, DUPLICATE_REASON]


def test_deduplication_is_null_safe_and_distinguishes_null_from_empty_ids(
    spark, tmp_path
):
    cases = [
        (None, None),
        ("", None),
        ("nan", DUPLICATE_REASON),
        (" ", DUPLICATE_REASON),
        ("b7", None),
        ("B7", None),
    ]
    assert_reasons(
        spark,
        tmp_path,
        [({"booking_id": booking_id}, reason) for booking_id, reason in cases],
    )


def test_configured_limits_appear_in_rejection_reasons(spark, tmp_path):
    cases = [
        ({"check_out": "2025-03-18"}, "Stay length > 3 nights (implausible outlier)"),
        ({"num_guests": "5"}, "num_guests > 4 (implausible)"),
    ]
    assert_reasons(spark, tmp_path, cases, ValidationLimits(max_nights=3, max_guests=4))


def test_validation_supports_custom_rules(spark, tmp_path):
    flow = BookingFlow.open(
        spark, write_tables(tmp_path, raw_bookings=[{}, {"created_at": "2025-04-01"}])
    )
    rules = [
        *build_booking_rules(),
        Rule(12, "created_at > check_out", literal("Booked after the stay")),
    ]
    assert column(
        validate_bookings(flow.cleaned, flow.properties, rules), "rejection_reason"
    ) == [None, "Booked after the stay"]


def test_filtered_flow_detects_duplicates_of_excluded_rows(spark, tmp_path):
    bookings = [
        {"booking_id": "B1", "currency": "USD"},
        {"booking_id": "B1"},
        {"booking_id": "B2"},
    ]
    flow = BookingFlow.open(spark, write_tables(tmp_path, raw_bookings=bookings)).where(
        "currency = 'ZAR'"
    )
    assert column(flow.judged, "rejection_reason") == [DUPLICATE_REASON, None]


def test_conversion_uses_last_rate_per_currency_and_keeps_bookings_without_rate(
    spark, tmp_path
):
    rates = [
        ("USD", "17"),
        (" usd", "18.5"),
        ("GBP", "23"),
        ("gbp", "22,9"),
        ("Euro", "20"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_bookings=[
            {"currency": currency, "booking_channel": "phone"}
            for currency in ("$", "£", "€", "R")
        ],
        raw_fx_rates=[
            {"currency": code, "exchange_rate": rate} for code, rate in rates
        ],
    )
    converted_df = stages.convert_revenue(spark, data_dir).orderBy("row_id")
    assert rows(converted_df, "revenue_zar", "booking_channel") == [
        (3700.0, "Unknown"),
        *[(None, "Unknown")] * 3,
    ]


@pytest.mark.parametrize("listings", [1, 2])
def test_duplicate_properties_fan_out_modelled_rows_but_not_priced_rows(
    spark, tmp_path, listings
):
    data_dir = write_tables(
        tmp_path,
        raw_bookings=[{}],
        raw_properties=[{"country": "S.\xa0Africa"}] * listings,
    )
    flow = BookingFlow.open(spark, data_dir)
    assert flow.priced.count() == 1
    assert rows(flow.modelled, "country") == [("South Africa",)] * listings


def test_conversion_uses_latest_valid_rate_as_of_booking_date(spark, tmp_path):
    rate_history = [
        ("2024-01-31", "10"),
        ("2024-05-02", "11"),
        (" 2/5/2024\xa0", " 12"),
    ]
    rate_history += [("2024-05-02", "0"), ("2024-05-03", "x")]
    booking_dates = [
        "2024-01-30",
        "2024-01-31",
        "2024-05-01 23:59:59",
        "2024-05-03",
        "2030-01-01",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        raw_bookings=[{"created_at": created_at} for created_at in booking_dates],
        fx_rate_history=[
            {"rate_date": rate_date, "exchange_rate": rate}
            for rate_date, rate in rate_history
        ],
    )
    jan_rate = (date(2024, 1, 31), 10.0)
    may_rate = (date(2024, 5, 2), 12.0)
    no_rate = (None, None)
    converted_df = stages.fx_rate_at_booking_date(spark, data_dir).orderBy("row_id")
    assert rows(converted_df, "rate_date", "fx_rate_to_zar") == [
        no_rate,
        jan_rate,
        jan_rate,
        may_rate,
        may_rate,
        no_rate,
    ]
