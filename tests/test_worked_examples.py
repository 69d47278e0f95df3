"""Test jobs on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

import pytest

from stayledger.jobs import JOBS
from tests.support.compare import assert_same_rows
from tests.support.inputs import LANDED_AT, write_tables

DUPLICATE_REASON = "Duplicate booking_id – second occurrence removed"
MISSING_REVENUE_REASON = "Revenue is missing"
NEXT_DAY = datetime(2025, 6, 2)
MARCH = date(2025, 3, 1)


@dataclass(frozen=True)
class Example:
    """Input tables and expected output for a job.

    Bookings default to two nights from 14 March 2025 at P1 for 200 ZAR. GBP has no exchange rate.
    """

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def make_stay(check_in: str, check_out: str, **overrides) -> dict:
    return {"check_in": check_in, "check_out": check_out, **overrides}


EXAMPLES = {
    "clean_fx_rates": Example(
        {
            "raw_fx_rates": [
                {"currency": " usd"},
                {"currency": "USD", "exchange_rate": "22,5"},
                {"currency": None},
            ]
        },
        "*",
        [(1, "USD", 1.0, False), (2, "USD", None, True), (3, None, 1.0, False)],
    ),
    "clean_properties": Example(
        {
            "raw_properties": [
                {"country": " S.Africa", "room_count": "1,200"},
                {"country": "s. africa", "region": "nan"},
            ]
        },
        "country, region, room_count",
        [("South Africa", "Coast", None), ("s. africa", "nan", 2.0)],
    ),
    "stage_row_counts": Example(
        {
            "raw_bookings": [{}, {"revenue": None}, {"revenue": None}],
            "raw_properties": [{}, {}, {"property_id": None}],
        },
        "*",
        [
            ("raw_bookings", 3),
            ("raw_properties", 3),
            ("raw_fx_rates", 2),
            ("kept", 1),
            ("quarantined", 2),
            ("modelled", 2),
            ("summary", 4),
            ("surplus", 1),
        ],
    ),
    "currencies_in_use": Example(
        {
            "raw_bookings": [
                {"currency": "$"},
                {"currency": "usd", "booking_id": None},
                {"currency": "£"},
            ]
        },
        "*",
        [("USD", 2, 400.0, 18.5, True, 7400.0), ("GBP", 1, 200.0, None, False, None)],
    ),
    "fx_rate_at_booking_date": Example(
        {
            "raw_bookings": [
                {"created_at": day}
                for day in ("2025-01-09 23:59:59", "10/1/2025", "2025-03-01", None)
            ],
            "fx_rate_history": [
                {"rate_date": "2025-01-10", "exchange_rate": "2"},
                {"rate_date": "2025-01-10", "exchange_rate": "3"},
                {"rate_date": "2025-02-01", "exchange_rate": "0"},
            ],
        },
        "row_id, rate_date, revenue_zar",
        [
            (1, None, None),
            (2, date(2025, 1, 10), 600.0),
            (3, date(2025, 1, 10), 600.0),
            (4, None, None),
        ],
    ),
    "raw_column_profile": Example(
        {
            "raw_bookings": [
                {"notes": text}
                for text in (None, " ", "nan ", "a", " a\xa0", "A", "😀😀😀😀😀")
            ]
        },
        "num_rows, null_cells, blank_cells, sentinel_cells, padded_cells, distinct_values, max_length"
        " WHERE column_name = 'notes'",
        [(7, 1, 1, 1, 3, 3, 5)],
    ),
    "values_lost_in_cleaning": Example(
        {
            "raw_bookings": [
                {"currency": "XYZ"},
                {"currency": " XYZ", "file_id": 2},
                {"currency": "nan", "revenue": "r9"},
            ]
        },
        "*",
        [("currency", "XYZ", 2, 2, 1), ("revenue", "r9", 1, 1, 3)],
    ),
    "date_formats_by_source": Example(
        {
            "raw_bookings": [
                *(
                    {"check_in": text}
                    for text in ("1/2/2025", "2/2/2025", "31/2/2025", "<NA>")
                ),
                {"file_id": 9},
            ]
        },
        "source_system, date_format, num_cells, share WHERE column_name = 'check_in'",
        [
            ("alpha", "day_first", 2, 0.5),
            ("alpha", "unparsed", 1, 0.25),
            ("alpha", "missing", 1, 0.25),
            (None, "iso", 1, 1.0),
        ],
    ),
    "validate_with_property_limits": Example(
        {
            "raw_bookings": [
                {},
                make_stay("2025-03-14", "2025-03-17"),
                {"num_guests": "30"},
                {"num_guests": "31"},
            ],
            "property_limits": [
                {"max_nights": 9, "max_guests": 50, "reviewed_at": LANDED_AT},
                {"max_nights": 2, "reviewed_at": LANDED_AT},
                {"max_nights": 1, "max_guests": 1},
            ],
        },
        "row_id, max_nights, max_guests, rejection_reason, default_reason",
        [
            (1, 2, 30, None, None),
            (2, 2, 30, "Stay length > 2 nights (implausible outlier)", None),
            (3, 2, 30, None, None),
            (
                4,
                2,
                30,
                "num_guests > 30 (implausible)",
                "num_guests > 30 (implausible)",
            ),
        ],
    ),
    "threshold_sensitivity": Example(
        {
            "raw_bookings": [
                make_stay("2025-03-01", "2025-03-15", num_guests="10"),
                make_stay("1/3/2025", "16/3/2025", num_guests="11"),
            ]
        },
        "* WHERE max_nights <= 30 AND max_guests <= 20",
        [
            (14, 10, 1, 1, 1, 0, 200.0),
            (14, 20, 1, 1, 1, 0, 200.0),
            (30, 10, 1, 1, 0, 1, 200.0),
            (30, 20, 2, 0, 0, 0, 400.0),
        ],
    ),
    "suggest_property_limits": Example(
        {
            "raw_bookings": [{}] * 98
            + [{"num_guests": "5"}, {"num_guests": "99"}]
            + [{"property_id": "P2"}] * 29,
            "raw_properties": [{}, {"property_id": "P2"}],
        },
        "*",
        [("P1", 100, True, 2, 5.0, 1), ("P2", 29, False, 90, 30.0, 0)],
    ),
    "rule_overlaps": Example(
        {
            "raw_bookings": [
                {},
                {"booking_id": "B1", "property_id": "?"},
                *[{"revenue": None, "currency": None}] * 2,
            ]
        },
        "*",
        [("1,10", 2, DUPLICATE_REASON, 1), ("6,11", 2, MISSING_REVENUE_REASON, 2)],
    ),
    "rule_hit_counts": Example(
        {
            "raw_bookings": [
                {"booking_channel": "fax"},
                {"booking_id": "B1", "revenue": None, "booking_channel": None},
            ]
        },
        "* WHERE hits > 0",
        [
            (1, DUPLICATE_REASON, 1, 1),
            (6, MISSING_REVENUE_REASON, 1, 0),
            (12, "Unknown booking_channel", 1, 0),
        ],
    ),
    "quality_audit_all_rows": Example(
        {
            "raw_bookings": [{"booking_id": None, "revenue": "0", "num_guests": "30"}]
            * 3
            + [{"property_id": None}]
        },
        "left(check_name, 9), issue_count WHERE issue_count > 0",
        [("Duplicate", 1), ("Missing o", 3), ("Orphaned ", 1)],
    ),
    "audit_published_run": Example(
        {"raw_bookings": [{}, {"num_guests": None}], "raw_properties": [{}, {}]},
        "* WHERE issue_count > 0",
        [("Duplicate booking_id", 1), ("Missing num_guests", 1)],
    ),
    "quarantine_daily_dashboard": Example(
        {
            "raw_bookings": [
                {},
                {"booking_id": "B1", "currency": "$"},
                {"booking_id": "B1", "revenue": "-5", "file_id": 2},
                {"booking_id": "B1", "property_id": None, "currency": "£"},
                {"revenue": None, "landed_at": NEXT_DAY, "file_id": 9},
            ],
            "extract_files": [{}, {}],
        },
        "*",
        [
            (LANDED_AT.date(), "alpha", DUPLICATE_REASON, 3, 1, 0.75, 3700.0),
            (NEXT_DAY.date(), None, MISSING_REVENUE_REASON, 1, 1, 1.0, 0.0),
        ],
    ),
    # The SHA-256 digests of 1, 2 and 3 start with 6b, d4 and 4e.
    "quarantine_review_sample": Example(
        {
            "raw_bookings": [
                {"revenue": " lots "},
                {"revenue": None},
                {"revenue": ""},
                {},
            ]
        },
        "row_id, sample_no, reason_rows, revenue",
        [(3, 1, 3, ""), (1, 2, 3, " lots "), (2, 3, 3, None)],
    ),
    "recover_unparsed_dates": Example(
        {
            "raw_bookings": [
                {"check_in": text}
                for text in ("MARCH 9, 2024", " 45360", "20240230", "2024/03/09", "nan")
            ]
        },
        "row_id, matched_form, date(recovered)",
        [
            (1, "written", date(2024, 3, 9)),
            (2, "serial", date(2024, 3, 9)),
            (3, None, None),
            (4, None, None),
        ],
    ),
    "day_month_swap_repair": Example(
        {
            "raw_bookings": [
                make_stay("2025-12-03", "2025-03-14"),
                make_stay("2025-01-03", "2025-03-03"),
                make_stay("3/1/2025", "3/9/2025"),
            ]
        },
        "row_id, swapped, date(repaired_check_in), repaired_nights",
        [(1, "check_in", date(2025, 3, 12), 2), (2, "check_in", MARCH, 2)],
    ),
    "dedup_keep_latest": Example(
        {
            "raw_bookings": [
                {"booking_id": "B"},
                {"booking_id": "B", "updated_at": "2025-02-01", "revenue": None},
                {"booking_id": "B", "updated_at": "1/2/2025"},
                *({"booking_id": text} for text in (None, "nan", " ")),
            ]
        },
        "booking_id, row_id, num_copies, first_row_id, rejection_reason",
        [
            ("B", 2, 3, 1, MISSING_REVENUE_REASON),
            (None, 4, 2, 4, None),
            ("", 6, 1, 6, None),
        ],
    ),
    "duplicate_id_conflicts": Example(
        {
            "raw_bookings": [
                {},
                {
                    "booking_id": "B1",
                    "currency": "r",
                    "revenue": "R 200.00",
                    "file_id": 2,
                },
                {"booking_id": "b1"},
                {"booking_id": None},
                {"booking_id": None, "room_rate": None, "num_guests": "3"},
            ]
        },
        "*",
        [("B1", 2, 2, 1, 1, ""), (None, 2, 1, 4, 2, "num_guests,room_rate")],
    ),
    "same_stay_duplicates": Example(
        {
            "raw_bookings": [
                {},
                {"booking_channel": "OTA"},
                {"num_guests": "3"},
                *[{"created_at": None}] * 2,
            ]
        },
        "*",
        [(2, "B2", "P1", 200.0, 1, "B1", 2)],
    ),
    "duplicate_clusters": Example(
        {
            "raw_bookings": [
                {},
                {"booking_id": "B1", "revenue": "300"},
                {"booking_id": None, "revenue": "300"},
                *[{"booking_id": None, "revenue": None}] * 2,
            ]
        },
        "*",
        [(1, "B1", 1, 3, 1), (2, "B1", 1, 3, 1), (3, None, 1, 3, 1)],
    ),
    "resent_extracts": Example(
        {
            "raw_bookings": [
                {"file_id": file_id, "booking_id": booking_id}
                for file_id, booking_ids in (
                    (7, "AB"),
                    (1, "BA"),
                    (2, "ABB"),
                    (3, "AA"),
                    (4, "BB"),
                )
                for booking_id in booking_ids
            ]
        },
        "file_id, source_system, num_rows, original_file_id",
        [(1, "alpha", 2, 7)],
    ),
    "orphan_property_ids": Example(
        {
            "raw_bookings": [
                *({"property_id": text} for text in ("p-001", "X2", "P0", None)),
                {"property_id": "p-001", "revenue": None, "landed_at": NEXT_DAY},
            ],
            "raw_properties": [
                {},
                {},
                *({"property_id": text} for text in ("P2", "Q02", "P00", None)),
            ],
        },
        "property_id, num_rows, rejected_as_orphan, last_landed_at, likely_property_id",
        [
            ("p-001", 2, 1, NEXT_DAY, "P1"),
            *((text, 1, 1, LANDED_AT, None) for text in ("X2", "P0", None)),
        ],
    ),
    "repeated_property_listings": Example(
        {
            "raw_bookings": [{}, {"currency": "£"}, {"revenue": None}],
            "raw_properties": [{}] * 3
            + [{"property_id": "P2"}, {"property_id": "P2", "region": None}],
        },
        "*",
        [("P1", 3, True, 4, 400.0), ("P2", 2, False, 0, 0.0)],
    ),
    "revenue_rate_mismatches": Example(
        {
            "raw_bookings": [
                make_stay(
                    "2025-03-14 14:00:00", "2025-03-16 10:00:00", revenue="200.004"
                ),
                {"revenue": "200.01"},
                {"revenue": "199.99"},
                {"room_rate": "0"},
            ]
        },
        "row_id, expected_revenue, finding",
        [(2, 200.0, "above"), (3, 200.0, "below"), (4, None, "no_rate")],
    ),
    "repair_and_revalidate": Example(
        {
            "raw_bookings": [
                make_stay("3 Dec 2025", "2025-03-14", property_id="p-01"),
                make_stay("2025-01-02", "2025-01-06", revenue="15000"),
                {"booking_id": "B1", "property_id": "p-01"},
                {"check_in": "soon", "property_id": "P9"},
            ]
        },
        "row_id, repairs, property_id, date(check_in), "
        "left(original_reason, 8), left(remaining_reason, 8), revenue_zar",
        [
            (
                1,
                "date_format,day_month,property_id",
                "P1",
                date(2025, 3, 12),
                "check_in",
                None,
                200.0,
            ),
            (2, "day_month", "P1", date(2025, 1, 2), None, "Stay len", None),
        ],
    ),
    "booking_version_history": Example(
        {
            "raw_bookings": [{"updated_at": "2025-02-01", "revenue": "1"}],
            "booking_updates": [
                {"booking_id": "B1", "updated_at": day, "revenue": revenue}
                for day, revenue in (
                    ("3/2/2025", "3"),
                    ("1/2/2025", "2"),
                    ("2/2/2025", "2"),
                    (None, "4"),
                )
            ],
        },
        "version_no, day(valid_from), day(valid_to), is_current, revenue",
        [(1, 1, 3, False, 2.0), (2, 3, None, True, 3.0)],
    ),
    "booking_pace": Example(
        {
            "raw_bookings": [
                {"created_at": "2025-03-07 23:00:00"},
                {"created_at": "2025-03-08"},
                {"created_at": "2025-03-15"},
                {"created_at": "2025-02-28", "currency": "£"},
                {"created_at": None},
            ]
        },
        "days_before, rows_in_hand, revenue_in_hand_zar, share_in_hand",
        [
            (0, 3, 400.0, 0.75),
            (7, 2, 200.0, 0.5),
            (14, 1, 0.0, 0.25),
            *((n, 0, 0.0, 0.0) for n in (30, 60, 90, 180)),
        ],
    ),
    "revenue_year_over_year": Example(
        {
            "raw_bookings": [
                make_stay("2024-03-31", "2024-04-02", revenue="50"),
                make_stay("2023-04-01", "2023-04-02"),
                make_stay("2025-01-01", "2025-01-02", currency="£"),
                {"booking_id": None},
                make_stay("2025-04-01", "2025-04-02"),
            ]
        },
        "month(check_in_month), num_bookings, prior_year_revenue_zar, ratio_to_prior_year, year_to_date_zar"
        " WHERE year(check_in_month) = 2025",
        [(1, 1, None, None, None), (3, 0, 50.0, 4.0, 200.0), (4, 1, None, None, 400.0)],
    ),
    "revenue_rollup": Example(
        {
            "raw_bookings": [
                {"revenue": "300"},
                {"property_id": "P2", "revenue": "100", "booking_id": None},
            ],
            "raw_properties": [
                {},
                {"property_id": "P2", "country": None, "region": None},
            ],
        },
        "*",
        [
            ("property", "Kenya", "Coast", "P1", 1, 2, 300.0, 0.75),
            ("region", "Kenya", "Coast", None, 1, 2, 300.0, 0.75),
            ("country", "Kenya", None, None, 1, 2, 300.0, 0.75),
            ("property", None, None, "P2", 0, 2, 100.0, 0.25),
            ("region", None, None, None, 0, 2, 100.0, 0.25),
            ("country", None, None, None, 0, 2, 100.0, 0.25),
            ("all", None, None, None, 1, 4, 400.0, 1.0),
        ],
    ),
    "channel_mix_by_country": Example(
        {
            "raw_bookings": [
                {},
                {"booking_channel": "fax", "revenue": "600"},
                make_stay("31/12/2024", "2/1/2025", currency="£"),
            ]
        },
        "check_in_year, total_revenue_zar, direct_share, ota_share, unknown_share",
        [(2025, 800.0, 0.25, 0.0, 0.75), (2024, None, None, None, None)],
    ),
    "property_month_occupancy": Example(
        {
            "raw_bookings": [
                make_stay("2025-03-31", "2025-04-04"),
                make_stay("2025-04-01", "2025-04-04", currency="£"),
            ],
            "raw_properties": [{"room_count": "9"}, {}],
        },
        "month(stay_month), room_nights, earned_zar, daily_rate_zar, available_room_nights, occupancy",
        [(3, 1, 50.0, 50.0, 62.0, 1 / 62), (4, 6, 150.0, 50.0, 60.0, 0.1)],
    ),
    "overbooked_periods": Example(
        {
            "raw_bookings": [
                make_stay(f"{start_day}/3/2025", f"{end_day}/3/2025")
                for start_day, end_day in ((1, 9), (1, 9), (2, 4), (3, 5), (6, 7))
            ]
        },
        "day(first_night), day(last_night), num_nights, peak_rooms, excess_room_nights",
        [(2, 4, 3, 4, 4.0), (6, 6, 1, 3, 1.0)],
    ),
    "monthly_revenue_trend": Example(
        {
            "raw_bookings": [
                make_stay("2024-12-31 23:59:59", "2025-01-02"),
                make_stay("2025-12-31 23:59:59", "2026-01-02"),
                {},
            ]
        },
        "*",
        [(MARCH, 200.0, 1), (date(2025, 12, 1), 200.0, 1)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each job uses only one core on such small tables."""
    base_dir = tmp_path_factory.mktemp("examples")

    def check_example(job: str) -> None:
        example = EXAMPLES[job]
        columns, _, condition = example.columns.partition(" WHERE ")
        result_df = JOBS[job](
            spark, write_tables(base_dir / job, **example.tables)
        ).where(condition or "true")
        assert_same_rows(
            result_df.selectExpr(f"inline(array(struct({columns})))"), example.expected
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(check_example, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(outcomes, job):
    outcomes[job].result()
