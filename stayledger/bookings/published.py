"""Write a run's CSV outputs and read them back as typed tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import (
    BOOKING_COLUMNS,
    FX_RATE_COLUMNS,
    MODELLED_COLUMNS,
    PROPERTY_COLUMNS,
    get_column_types,
)
from stayledger.session import run_concurrently, apply_runtime_settings
from stayledger.sinks.csv import read_csv, write_csv
from stayledger.sinks.scratch import new_scratch_folder, stage


@dataclass(frozen=True)
class PublishedRun:
    """Output paths for one run. Rejected data is stored separately from clean output so permissions can differ."""

    spark: SparkSession
    bookings: str
    properties: str
    fx_rates: str
    summary: str
    run_log: str
    reports: str
    quarantine: str
    refused_files: str

    @classmethod
    def under(
        cls, spark: SparkSession, out_dir: str | None, quarantine_dir: str | None = None
    ) -> "PublishedRun":
        out_dir = out_dir or new_scratch_folder(spark, "batch")
        quarantine_dir = quarantine_dir or f"{out_dir}/quarantine"
        return cls(
            apply_runtime_settings(spark),
            bookings=f"{out_dir}/output/bookings_clean",
            properties=f"{out_dir}/output/properties",
            fx_rates=f"{out_dir}/output/fx_rates",
            summary=f"{out_dir}/output/data_quality_summary",
            run_log=f"{out_dir}/output/run_log",
            reports=f"{out_dir}/reports",
            quarantine=f"{quarantine_dir}/bookings_quarantine",
            refused_files=f"{quarantine_dir}/refused_files",
        )

    def write_tables(self, modelled_df: DataFrame, flow: BookingFlow) -> None:
        """Publish modelled bookings along with the cleaned properties and FX rates used to build them."""
        run_concurrently(
            self.spark,
            lambda: write_csv(modelled_df, self.bookings),
            lambda: write_csv(
                flow.properties.select(*PROPERTY_COLUMNS), self.properties
            ),
            lambda: write_csv(flow.fx_rates.select(*FX_RATE_COLUMNS), self.fx_rates),
        )

    def open_tables(self, *, parse_once: bool = False) -> dict[str, DataFrame]:
        """Load ``bookings``, ``properties`` and ``fx_rates``, and register them as temporary views for SQL.

        ``parse_once`` materialises the bookings as typed Parquet first, which is faster for two or more queries.
        """
        bookings = self._read(self.bookings, MODELLED_COLUMNS)
        tables = {
            "bookings": stage(bookings) if parse_once else bookings,
            "properties": self._read(self.properties, PROPERTY_COLUMNS),
            "fx_rates": self._read(self.fx_rates, FX_RATE_COLUMNS),
        }
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return tables

    def read_quarantine(self) -> DataFrame:
        return self._read(self.quarantine, [*BOOKING_COLUMNS, "rejection_reason"])

    def _read(self, path: str, columns: Sequence[str]) -> DataFrame:
        return read_csv(self.spark, path, get_column_types(columns))
