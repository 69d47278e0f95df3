"""Test that incremental shuffle volume is independent of store size when automatic broadcast joins are disabled."""

from datetime import datetime

import pytest

from stayledger.jobs import JOBS
from tests.support.inputs import write_rows, write_tables
from tests.support.metrics import rows_shuffled

INCOMING_TABLE = {
    "nightly_incremental_load": "raw_bookings",
    "booking_upsert": "booking_updates",
    "stream_amended_monthly_revenue": "booking_updates",
}


@pytest.mark.parametrize("job", INCOMING_TABLE)
def test_incremental_shuffle_does_not_grow_with_store_size(
    spark, tmp_path, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def measure_second_batch_shuffle(history_rows: int) -> int:
        base_dir = tmp_path / str(history_rows)
        data_dir = write_tables(
            base_dir, as_folders=True, raw_bookings=[{}] * history_rows
        )

        def run_batch(day: int) -> None:
            timestamps = {
                "landed_at": datetime(2025, 7, day),
                "updated_at": f"{day}/7/2025",
            }
            batch = [
                {
                    "row_id": -100 * day - n,
                    "update_id": 100 * day + n,
                    "booking_id": f"B{n}",
                }
                for n in range(50)
            ]
            table = INCOMING_TABLE[job]
            write_rows(
                base_dir / f"{table}.parquet/{day}.parquet",
                table,
                [row | timestamps for row in batch],
            )
            JOBS[job](spark, data_dir, store_dir=str(base_dir / "store"))

        run_batch(1)
        return rows_shuffled(spark, lambda: run_batch(2))

    small_store_shuffle = measure_second_batch_shuffle(2_000)
    large_store_shuffle = measure_second_batch_shuffle(20_000)
    assert 0 < large_store_shuffle <= 1.1 * small_store_shuffle < 4_000
