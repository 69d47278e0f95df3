"""Streaming results match batch results regardless of input batching, ordering, duplicates or restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayledger.bookings import ledger
from stayledger.jobs import JOBS
from stayledger.sinks.store import Store
from stayledger.streaming.late_properties import (
    PROPERTY_LIST_LOG,
    stream_late_property_release,
)
from stayledger.streaming.runner import BATCH_BYTES_SETTING
from stayledger.streaming.workbooks import STAGED, stream_workbook_arrivals
from tests.support.awkward import write_awkward_tables
from tests.support.compare import assert_matches_job_sql, assert_same_rows, rows
from tests.support.files import power_cut
from tests.support.inputs import PROPERTY, VALID_BOOKING, write_rows, write_tables
from tests.support.workbooks import make_workbook_from_records

STREAMED_TABLE = {
    "stream_file_arrival_load": "raw_bookings",
    "stream_quarantine_rate": "raw_bookings",
    "stream_latest_booking_state": "booking_updates",
    "stream_amended_monthly_revenue": "booking_updates",
}


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.mark.parametrize("job", STREAMED_TABLE)
def test_out_of_order_input_and_crashes_do_not_change_result(
    spark, tmp_path, landing, job
):
    data_dir = write_awkward_tables(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    shuffled_table = pq.read_table(f"{data_dir}/{STREAMED_TABLE[job]}.parquet")

    def write_part_and_run(part: int):
        pq.write_table(
            shuffled_table.take(list(range(part, len(shuffled_table), 3))),
            landing / f"{part}.parquet",
        )
        return JOBS[job](spark, data_dir, str(landing), store_dir)

    write_part_and_run(0)
    with power_cut():
        write_part_and_run(1)
    with power_cut(after_publishing=True):
        JOBS[job](spark, data_dir, str(landing), store_dir)
    assert_matches_job_sql(write_part_and_run(2), job, data_dir)

    if job == "stream_file_arrival_load":
        quarantine_df = (
            Store(spark, store_dir)
            .read(ledger.QUARANTINE_TABLE)
            .drop("file_id", "landed_at")
        )
        assert_matches_job_sql(quarantine_df, "quarantine_export", data_dir)


@pytest.mark.parametrize("job", [*STREAMED_TABLE, "stream_workbook_arrivals"])
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, landing, job):
    assert JOBS[job](spark, write_tables(tmp_path / "data"), str(landing)).isEmpty()


def test_monthly_revenue_reflects_latest_amendment(spark, tmp_path, landing):
    data_dir = write_tables(
        tmp_path / "data", raw_bookings=[{"updated_at": "2025-02-01"}]
    )

    def apply_update(update_id: int, **overrides) -> list[tuple]:
        defaults = {
            "update_id": update_id,
            "booking_id": "B1",
            "check_in": "2025-04-01",
            "check_out": "2025-04-02",
        }
        write_rows(
            landing / f"{update_id}.parquet", "booking_updates", [defaults | overrides]
        )
        monthly_df = JOBS["stream_amended_monthly_revenue"](
            spark, data_dir, str(landing), str(tmp_path / "store")
        )
        return rows(
            monthly_df, "month(check_in_month)", "amended_bookings", "total_revenue_zar"
        )

    assert apply_update(1, updated_at="2025-01-31") == [(3, 0, 200.0)]
    assert apply_update(2, updated_at="2025-02-01", revenue="1e40") == [(4, 1, 1e40)]
    assert apply_update(3, updated_at="2025-02-02", revenue="0.01") == [(4, 1, 0.01)]
    assert apply_update(4, updated_at="2025-02-03", currency="GBP") == [(4, 1, None)]
    assert apply_update(5, updated_at="2025-02-04", num_guests="99") == []


def test_workbooks_are_staged_and_logged_exactly_once(spark, tmp_path, landing):
    data_dir = write_tables(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    duplicate_booking = VALID_BOOKING | {"check_in": "15/3/2025"}
    uploads = [
        {
            "workbook_id": 1,
            "content": make_workbook_from_records(
                [VALID_BOOKING, {}, duplicate_booking]
            ),
        },
        {"workbook_id": 2, "content": b"made-up bytes that are no workbook"},
        {"workbook_id": 3, "content": make_workbook_from_records([VALID_BOOKING])},
        {
            "workbook_id": 4,
            "content": make_workbook_from_records(
                [{"currency": "R", "exchange_rate": 1}]
            ),
            "path": "fx_rates.xlsx",
        },
    ]
    write_rows(landing / "first.parquet", "raw_workbooks", uploads[:2])
    with power_cut(after_publishing=True):
        stream_workbook_arrivals(spark, data_dir, str(landing), store_dir)
    write_rows(landing / "second.parquet", "raw_workbooks", uploads[2:])

    log_df = stream_workbook_arrivals(spark, data_dir, str(landing), store_dir).orderBy(
        "workbook_id"
    )
    assert rows(
        log_df,
        "kind",
        "status",
        "staged_rows",
        "faulty_rows",
        "day(first_check_in)",
        "day(last_check_in)",
    ) == [
        ("bookings", "ok", 3, 2, 14, 15),
        ("bookings", "unreadable", 0, 0, None, None),
        ("bookings", "ok", 1, 0, 14, 14),
        ("fx_rates", "ok", 0, 0, None, None),
    ]
    staged_df = (
        Store(spark, store_dir)
        .read(STAGED)
        .select("workbook_id", "sheet_row", "revenue")
    )
    assert_same_rows(
        staged_df, [(1, 2, 200.0), (1, 3, None), (1, 4, 200.0), (3, 2, 200.0)]
    )


@pytest.mark.parametrize("job", STREAMED_TABLE)
def test_incremental_run_matches_full_recompute_after_each_append(spark, tmp_path, job):
    data_dir = Path(write_awkward_tables(tmp_path / "whole"))
    table_name = f"{STREAMED_TABLE[job]}.parquet"
    incremental_dir = tmp_path / "growing"
    shuffled_table = pq.read_table(data_dir / table_name)
    (incremental_dir / table_name).mkdir(parents=True)
    for static_path in set(data_dir.iterdir()) - {data_dir / table_name}:
        (incremental_dir / static_path.name).symlink_to(static_path)
    for part in range(4):
        pq.write_table(
            shuffled_table.take(list(range(part, len(shuffled_table), 4))),
            incremental_dir / table_name / f"{part}.parquet",
        )
        assert_matches_job_sql(
            JOBS[job](spark, str(incremental_dir), store_dir=str(tmp_path / "store")),
            job,
            str(incremental_dir),
        )


def test_workbooks_appended_between_runs_are_logged_exactly_once(spark, tmp_path):
    data_dir = write_tables(tmp_path, as_folders=True)
    for workbook_id in range(4):
        upload = {
            "workbook_id": workbook_id,
            "content": make_workbook_from_records([VALID_BOOKING] * (workbook_id + 1)),
        }
        write_rows(
            tmp_path / f"raw_workbooks.parquet/{workbook_id}.parquet",
            "raw_workbooks",
            [upload],
        )
        log_df = stream_workbook_arrivals(
            spark, data_dir, store_dir=str(tmp_path / "store")
        )
        assert_same_rows(
            log_df.select("workbook_id", "faulty_rows"),
            [(n, n) for n in range(workbook_id + 1)],
        )


def test_partitioned_table_streams_in_place_in_size_limited_micro_batches(
    spark, tmp_path, settings
):
    settings({BATCH_BYTES_SETTING: "1"})
    write_rows(
        tmp_path / "feed.parquet",
        "booking_updates",
        [{"currency": code} for code in ("usd", "eur", "zar")],
    )
    pq.write_to_dataset(
        pq.read_table(tmp_path / "feed.parquet"),
        tmp_path / "booking_updates.parquet",
        ["currency"],
    )
    for _ in range(2):
        latest_df = JOBS["stream_latest_booking_state"](
            spark, str(tmp_path), store_dir=str(tmp_path / "store")
        )
        assert_same_rows(
            latest_df.select("currency", "num_updates"),
            [("USD", 1), ("EUR", 1), ("ZAR", 1)],
        )
    assert Store(spark, str(tmp_path / "store")).progress("latest_versions") == 2
    assert {path.name for path in (tmp_path / "store").iterdir()} == {
        "_commits",
        "_streams",
        "latest_versions",
    }


def test_bookings_are_released_and_updated_as_property_lists_arrive(spark, tmp_path):
    data_dir = write_tables(tmp_path, as_folders=True)
    store_dir = str(tmp_path / "store")

    def write_bookings(file_stem: str, *bookings: dict) -> None:
        write_rows(
            tmp_path / f"raw_bookings.parquet/{file_stem}.parquet",
            "raw_bookings",
            bookings,
        )

    def write_property_list(workbook_id: int, day: int, *listings: dict) -> None:
        content = (
            make_workbook_from_records([PROPERTY | listing for listing in listings])
            if listings
            else b"made-up damage"
        )
        upload = {
            "path": "properties.xlsx",
            "landed_at": datetime(2025, 6, day, 12),
            "content": content,
        }
        path = tmp_path / f"raw_workbooks.parquet/{workbook_id}.parquet"
        write_rows(path, "raw_workbooks", [upload | {"workbook_id": workbook_id}])

    def run_stream(store_path: str | None = store_dir) -> list[tuple]:
        result_df = stream_late_property_release(
            spark, data_dir, store_dir=store_path
        ).orderBy("row_id")
        return rows(
            result_df,
            "left(rejection_reason, 8)",
            "region",
            "day(listed_at)",
            "listed_late",
        )

    orphan, no_currency, duplicate = (
        (reason, None, None, None) for reason in ("property", "Currency", "Duplicat")
    )
    write_bookings(
        "a", {}, {"currency": "?"}, {"property_id": "P2"}, {"booking_id": "B1"}
    )
    assert run_stream() == [orphan, orphan, orphan, duplicate]
    write_property_list(5, 3, {"region": "Bush"}, {})
    write_property_list(6, 4)
    with power_cut():
        run_stream()
    assert run_stream() == [(None, "Coast", 3, True), no_currency, orphan, duplicate]

    write_property_list(2, 1, {"region": "Outdated"}, {"property_id": "P2"})
    write_property_list(7, 9, {"region": None})
    write_bookings("b", {"row_id": 0, "booking_id": "B3", "property_id": "P2"})
    expected = [
        (None, "Coast", 1, False),
        (None, None, 1, False),
        no_currency,
        duplicate,
        duplicate,
    ]
    assert run_stream() == expected == run_stream(store_path=None)
    assert rows(
        Store(spark, store_dir).read(PROPERTY_LIST_LOG).where("status != 'ok'"),
        "workbook_id",
    ) == [(6,)]
