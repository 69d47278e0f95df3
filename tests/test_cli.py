"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from stayledger.cli import main
from stayledger.jobs import JOBS
from tests.support.compare import rows
from tests.support.files import read_csv_records
from tests.support.inputs import write_tables


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(tmp_path / "data", raw_bookings=[{}, {"num_guests": "5"}])


def test_run_accepts_paths_and_limits_and_logs_counts(data_dir, tmp_path, caplog):
    assert (
        main(
            [
                "booking_batch_run",
                data_dir,
                "--out-dir",
                str(tmp_path / "out"),
                "--max-guests",
                "4",
            ]
        )
        == 0
    )
    (quarantined_record,) = read_csv_records(
        tmp_path / "out/quarantine/bookings_quarantine"
    )
    assert quarantined_record["rejection_reason"] == "num_guests > 4 (implausible)"
    assert (
        "'kept_rows': 1" in caplog.text
        and "'num_guests > 4 (implausible)': 1" in caplog.text
    )


def test_result_is_saved_and_printed(spark, data_dir, tmp_path, capsys):
    assert (
        main(
            [
                "nightly_incremental_load",
                data_dir,
                "--until",
                "2025-06-02",
                "--save",
                str(tmp_path / "log"),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "log")), "raw_rows") == [(2,)]
    assert "2025-06-02" in capsys.readouterr().out


def test_exit_code_identifies_failure_type(data_dir, tmp_path):
    audit_args = [
        "quality_audit_all_rows",
        data_dir,
        "--show",
        "0",
        "--fail-if",
        "issue_count > 0",
    ]
    assert main(audit_args) == 0
    assert main([*audit_args, "--max-guests", "4"]) == 3
    assert main(["booking_batch_run", str(tmp_path / "nowhere")]) == 2
    assert main(["channel_summary", str(tmp_path / "nowhere")]) == 2


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)], ids=" ".join)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: stayledger" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
