"""Test report tie handling, the SQL session and data quality gates."""

import pytest

from stayledger.bookings.validation import ValidationLimits
from stayledger.jobs import JOBS
from stayledger.plans.quality import gate
from stayledger.plans.quality.audit import audit_alerts_per_load
from stayledger.plans.quality.quarantine import quarantine_rate_alerts
from stayledger.plans.reports import revenue
from stayledger.plans.reports.sql_session import (
    query_published,
    report_session_from_csv,
)
from tests.support.compare import assert_matches_job_sql, rows
from tests.support.files import read_csv_records, snapshot_mtimes
from tests.support.inputs import write_tables

REPORTS = [
    "channel_summary",
    "monthly_revenue_trend",
    "property_rank_in_country",
    "top_properties_by_revenue",
]


def test_same_name_properties_merge_in_top_properties_but_tie_in_ranking(
    spark, tmp_path
):
    listings = [
        ("Twin", "Kenya"),
        ("Twin", "Kenya"),
        ("Small", "Kenya"),
        ("Unpriced", "Kenya"),
        ("Small", None),
    ]
    booking_overrides = [
        {"revenue": "0.3"},
        {"revenue": "0.1"},
        {"revenue": "0.25"},
        {"currency": "£"},
        {"revenue": "0.25"},
    ]
    data_dir = write_tables(
        tmp_path,
        raw_properties=[
            {"property_id": f"P{n}", "property_name": name, "country": country}
            for n, (name, country) in enumerate(listings)
        ],
        raw_bookings=[
            *(
                {"property_id": f"P{n}"} | overrides
                for n, overrides in enumerate(booking_overrides)
            ),
            {"property_id": "P1", "revenue": "0.2", "booking_id": None},
        ],
    )
    assert rows(revenue.top_properties_by_revenue(spark, data_dir)) == [
        ("Twin", "Kenya", 0.6, 2),
        ("Small", "Kenya", 0.25, 1),
        ("Small", None, 0.25, 1),
        ("Unpriced", "Kenya", None, 1),
    ]
    assert rows(
        revenue.property_rank_in_country(spark, data_dir),
        "property_name",
        "revenue_rank_in_country",
    ) == [("Twin", 1), ("Twin", 1), ("Small", 3), ("Unpriced", 4), ("Small", 1)]


def test_averages_round_half_away_from_zero(spark, tmp_path):
    direct = [
        {"revenue": "1"},
        {"revenue": "1.01"},
        {"currency": "£"},
        {"currency": "£", "check_out": "2025-03-17"},
    ]
    refunds = [
        {"booking_channel": "OTA", "currency": "$", "revenue": amount}
        for amount in ("1", "1.01")
    ]
    rates = [{}, {"currency": "USD", "exchange_rate": "-1"}]
    summary_df = revenue.channel_summary(
        spark, write_tables(tmp_path, raw_bookings=direct + refunds, raw_fx_rates=rates)
    )
    assert rows(summary_df) == [("Direct", 4, 2.3, 1.01), ("OTA", 2, 2.0, -1.01)]


def test_sql_session_registers_typed_tables_and_writes_sorted_reports(
    spark, tiny_dir, tmp_path
):
    counts = [
        count
        for _, count in rows(report_session_from_csv(spark, tiny_dir, str(tmp_path)))
    ]
    assert counts == sorted(counts, reverse=True)
    assert_matches_job_sql(
        query_published(spark, str(tmp_path), "SELECT * FROM bookings").transform(
            revenue.top_properties
        ),
        "top_properties_by_revenue",
        tiny_dir,
    )
    assert dict(spark.table("properties").dtypes)["room_count"] == "double"
    assert not spark.sql("SELECT * FROM fx_rates WHERE exchange_rate > 1").isEmpty()

    reports = {
        path.name: read_csv_records(path) for path in (tmp_path / "reports").iterdir()
    }
    assert sorted(reports) == REPORTS
    months = [record["check_in_month"] for record in reports["monthly_revenue_trend"]]
    assert months == [f"2025-{month:02d}-01" for month in range(1, 13)]
    booking_counts = [
        int(record["num_bookings"]) for record in reports["channel_summary"]
    ]
    assert booking_counts == sorted(booking_counts, reverse=True)


@pytest.mark.parametrize("report", REPORTS)
def test_reports_apply_validation_limits(spark, tmp_path, report):
    data_dir = write_tables(
        tmp_path, raw_bookings=[{"num_guests": "50"}, {"num_guests": "51"}]
    )
    assert rows(
        JOBS[report](spark, data_dir, limits=ValidationLimits(max_guests=50)),
        "num_bookings",
    ) == [(1,)]


@pytest.mark.parametrize(
    ("job", "has_rows"),
    [
        ("revenue_year_over_year", True),
        ("channel_mix_by_country", True),
        ("property_month_occupancy", True),
        ("booking_pace", True),
        ("currencies_in_use", True),
        ("quarantine_daily_dashboard", False),
        ("quarantine_review_sample", False),
        ("audit_alerts_per_load", False),
    ],
)
def test_high_guest_count_is_valid_when_max_guests_is_raised(
    spark, tmp_path, job, has_rows
):
    data_dir = write_tables(tmp_path, raw_bookings=[{"num_guests": "50"}])
    assert (
        bool(
            JOBS[job](spark, data_dir, limits=ValidationLimits(max_guests=50)).collect()
        )
        == has_rows
    )


@pytest.mark.parametrize(
    ("audit", "too_many"), [("audit_published_run", 1), ("report_session_from_csv", 0)]
)
def test_published_file_audits_apply_validation_limits(
    spark, tmp_path, audit, too_many
):
    data_dir = write_tables(
        tmp_path, raw_bookings=[{"num_guests": "50"}, {"num_guests": "51"}]
    )
    counts = dict(
        rows(JOBS[audit](spark, data_dir, limits=ValidationLimits(max_guests=50)))
    )
    assert counts["num_guests > 50 (implausible)"] == sum(counts.values()) == too_many


def test_quality_gate_publishes_valid_reports_and_preserves_them_when_blocked(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    quarantined_booking_dir = write_tables(
        tmp_path / "good", raw_bookings=[{}, {"revenue": None}]
    )
    results_df = gate.schema_tests_gate(spark, quarantined_booking_dir, str(out_dir))
    assert rows(results_df, "any(reports_blocked)", "count_if(NOT passed)") == [
        (False, 1)
    ]
    assert sorted(path.name for path in (out_dir / "reports").iterdir()) == REPORTS

    mtimes_before = snapshot_mtimes(out_dir)
    duplicate_property_dir = write_tables(
        tmp_path / "bad", raw_bookings=[{}], raw_properties=[{}, {}]
    )
    assert rows(
        gate.schema_tests_gate(spark, duplicate_property_dir, str(out_dir)),
        "every(reports_blocked)",
    ) == [(True,)]
    assert snapshot_mtimes(out_dir) == mtimes_before


def test_row_count_assertions_raise_on_failure_in_strict_mode(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_bookings=[{}] * 149,
        extract_files=[{"extract_kind": "full_season"}],
    )
    assert gate.all_passed(
        gate.extract_row_count_assertions(spark, data_dir, min_full_season_rows=149)
    )
    with pytest.raises(gate.DataQualityError, match="too_few_clean"):
        gate.extract_row_count_assertions(spark, data_dir, strict=True)


def test_quarantine_rate_alerts_only_above_five_percent(spark, tmp_path):
    at_threshold = [{"revenue": None}] + [{}] * 19
    above_threshold = [{"file_id": 2} | row for row in at_threshold[:19]]
    alerts_df = quarantine_rate_alerts(
        spark, write_tables(tmp_path, raw_bookings=at_threshold + above_threshold)
    )
    assert dict(rows(alerts_df, "file_id", "alert")) == {1: False, 2: True}


def test_rerun_does_not_duplicate_alerts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_bookings=[{"num_guests": None}, {"file_id": 2}]
    )
    for _ in range(2):
        alerts_df = audit_alerts_per_load(spark, data_dir, str(tmp_path / "store"))
        assert rows(alerts_df, "file_id", "check_name", "issue_count") == [
            (1, "Missing num_guests", 1)
        ]
