"""Tests for per-client folder runs and the comparison of staging with production."""

from stayledger.bookings.schema import BOOKING_COLUMNS
from stayledger.plans.batch.clients import client_folder_runs, xlsx_client_runs
from stayledger.plans.batch.staging import staging_run_comparison
from tests.support.compare import assert_same_rows, rows
from tests.support.files import read_csv_records, snapshot_mtimes
from tests.support.inputs import PROPERTY, RATE, VALID_BOOKING, write_tables
from tests.support.workbooks import make_workbook, make_workbook_from_records

CORRUPT_WORKBOOK = b"made-up bytes that are no workbook"


def make_uploads(folder: str, **overrides: bytes | None) -> list[dict]:
    """Build upload records for a folder's three workbooks. Pass None to omit a workbook."""
    defaults = {
        "bookings": [VALID_BOOKING],
        "properties": [PROPERTY],
        "fx_rates": [RATE],
    }
    files = {
        kind: make_workbook_from_records(records) for kind, records in defaults.items()
    } | overrides
    return [
        {"path": f"{folder}{kind}.xlsx", "content": content}
        for kind, content in files.items()
        if content
    ]


def test_each_folder_runs_independently_on_its_latest_workbooks(spark, tmp_path):
    extra_columns = {"Revenue": " x ", "rejection_reason": "N/A", "guest, name": "Ada"}
    invalid_booking = VALID_BOOKING | {"property_id": "P2"} | extra_columns
    files = [
        *make_uploads("in/a/", bookings=CORRUPT_WORKBOOK),
        *make_uploads(
            "in/a/",
            bookings=make_workbook_from_records(
                [VALID_BOOKING | extra_columns, invalid_booking]
            ),
            properties=make_workbook_from_records([PROPERTY] * 2),
        ),
        *make_uploads(
            "in/a /",
            fx_rates=make_workbook_from_records([RATE, RATE | {"exchange_rate": 3}]),
        ),
        *make_uploads(
            "",
            properties=make_workbook_from_records([PROPERTY | {"property_id": "P2"}]),
        ),
        *make_uploads("quiet/", bookings=make_workbook([BOOKING_COLUMNS])),
        *make_uploads("late/"),
        *make_uploads("late/", properties=CORRUPT_WORKBOOK, fx_rates=CORRUPT_WORKBOOK),
        *make_uploads("no rates/", fx_rates=None),
        {"path": "other/readme.txt"},
    ]
    out_dir = tmp_path / "out"
    assert_same_rows(
        client_folder_runs(
            spark, write_tables(tmp_path, raw_workbooks=files), str(out_dir)
        ),
        [
            ("in/a", None, 2, 2, 1, 1, 1, 2, 400.0, 2, 2),
            ("in/a ", None, 1, 1, 2, 1, 0, 1, 600.0, 0, 0),
            ("", None, 1, 1, 1, 0, 1, 0, None, 1, 0),
            ("quiet", None, 0, 1, 1, 0, 0, 0, None, 0, 0),
            ("late", "properties", *[None] * 9),
            ("no rates", "fx_rates", *[None] * 9),
            ("other", "bookings", *[None] * 9),
        ],
    )

    def read_client_output(output: str, client: str) -> list[dict]:
        (folder,) = out_dir.glob(f"*/{output}/client={client}-*")
        return read_csv_records(folder)

    assert [
        record["revenue_zar"] for record in read_client_output("bookings_clean", "in_a")
    ] == ["200.0"] * 2
    (quarantine_file,) = out_dir.glob(
        "quarantine/bookings_quarantine/client=in_a-*/*.csv"
    )
    header, quarantined_line = quarantine_file.read_text().splitlines()
    assert header.endswith(
        'created_at,Revenue,rejection_reason,"guest, name",rejection_reason'
    )
    assert (
        quarantined_line.startswith("3,B1,P2,2025-03-14 00:00:00")
        and ",x,,Ada,Duplicate booking_id" in quarantined_line
    )
    assert [
        record["count"]
        for record in read_client_output("data_quality_summary", "quiet")
    ] == ["0"] * 3
    metrics = {
        record["name"]: record["value"]
        for record in read_client_output("run_log", "in_a")
    }
    assert (
        metrics["modelled_rows"],
        metrics["property_id not found in properties table"],
    ) == ("2", "1")
    causes = {
        record["folder"]: record["cause"]
        for record in read_csv_records(out_dir / "quarantine/refused_files")
    }
    assert causes == {
        "late": "unreadable: BadZipFile: File is not a zip file",
        "no rates": "absent",
        "other": "absent",
    }


def test_rerun_overwrites_outputs_only_for_successful_folders(spark, tmp_path):
    def write_and_run(files: list[dict]) -> list[tuple]:
        for file in files:
            (tmp_path / file["path"]).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / file["path"]).write_bytes(file["content"])
        runs_df = xlsx_client_runs(spark, str(tmp_path / "in"), str(tmp_path))
        return sorted(rows(runs_df, "right(folder, 1)", "kept_rows"))

    invalid_bookings = make_workbook_from_records(
        [VALID_BOOKING | {"revenue": "0", "note": "free"}]
    )
    initial_uploads = make_uploads("in/a/", bookings=invalid_bookings) + make_uploads(
        "in/b/", bookings=invalid_bookings
    )
    assert write_and_run(initial_uploads) == [("a", 0), ("b", 0)]
    partition_a, partition_b = sorted(
        tmp_path.glob("quarantine/bookings_quarantine/client=*")
    )
    mtimes_before = snapshot_mtimes(partition_b)
    assert write_and_run(
        make_uploads("in/a/") + make_uploads("in/b/", fx_rates=CORRUPT_WORKBOOK)
    ) == [("a", 1), ("b", None)]
    assert (
        read_csv_records(partition_a) == []
        and snapshot_mtimes(partition_b) == mtimes_before
        and len(read_csv_records(partition_b)) == 1
    )


def test_no_uploads_produce_no_runs(spark, tmp_path):
    assert client_folder_runs(spark, write_tables(tmp_path)).collect() == []


def test_staging_reports_impact_of_limits_without_affecting_production(spark, tmp_path):
    bookings = [
        {"check_out": "2025-05-14", "revenue": "900"},
        {"num_guests": "50", "booking_channel": "OTA"},
    ]
    comparison_df = staging_run_comparison(
        spark, write_tables(tmp_path, raw_bookings=bookings), str(tmp_path / "out")
    )
    assert_same_rows(
        comparison_df.where("changed").drop("report", "changed"),
        [
            ("num_guests > 30 (implausible)", 1.0, None),
            ("Stay length > 60 nights (implausible outlier)", None, 1.0),
            ("num_guests > 30 (implausible)", 1.0, None),
            ("num_guests > 50 (implausible)", None, 0.0),
            ("1", 900.0, 200.0),
            ("2025-03", 900.0, 200.0),
            ("Direct", 1.0, None),
            ("OTA", None, 1.0),
        ],
    )
    for environment, booking_id, limits in (
        ("production", "B1", ["90", "30"]),
        ("staging", "B2", ["60", "50"]),
    ):
        out_dir = tmp_path / "out" / environment / "output"
        assert [
            record["booking_id"]
            for record in read_csv_records(out_dir / "bookings_clean")
        ] == [booking_id]
        assert [
            record["value"]
            for record in read_csv_records(out_dir / "run_log")
            if record["kind"] == "limit"
        ] == limits
