"""Helpers for inspecting a job's output files and injecting commit failures."""

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from stayledger.filesystem import Location


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records from every CSV file in ``folder`` using Python's ``csv`` module."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def power_cut(*, after_publishing: bool = False) -> Iterator[None]:
    """Simulate a crash at the job's first commit: after all data is written, just before or after it is published."""
    original_publish = Location.publish_text

    def failing_publish(location: Location, text: str) -> None:
        if after_publishing:
            original_publish(location, text)
        raise OSError("power cut")

    with patch.object(Location, "publish_text", failing_publish), pytest.raises(
        Exception, match="power cut"
    ):
        yield
