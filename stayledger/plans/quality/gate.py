"""Data quality gates: tests and assertions that can fail a load or block report publishing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import CHANNELS, CURRENCIES, UNKNOWN_CHANNEL
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.outputs import STAGE_COUNTS
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.sql import with_columns, literal, aliased_columns
from stayledger.operators.checks import (
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from stayledger.plans.reports.revenue import publish_reports
from stayledger.session import run_concurrently
from stayledger.sinks.scratch import checkpoint, new_scratch_folder

log = logging.getLogger(__name__)

MIN_FULL_SEASON_ROWS = 150

SCHEMA_TESTS = (
    *map(not_null, ("booking_id", "property_id", "check_in", "check_out", "revenue")),
    unique("booking_id"),
    accepted_values("currency", CURRENCIES),
    accepted_values("booking_channel", (*CHANNELS, UNKNOWN_CHANNEL)),
    relationships("property_id", match="num_listings"),
)


class DataQualityError(RuntimeError):
    """Raised when a data quality check required by a load fails."""


def all_passed(results: DataFrame, pass_condition: str = "passed") -> bool:
    """Return True if no row of ``results`` fails ``pass_condition``."""
    return results.where(f"NOT ({pass_condition})").isEmpty()


def require_passed(results: DataFrame, pass_condition: str = "passed") -> None:
    """Raise :class:`DataQualityError` with a sample of failing rows if any row fails ``pass_condition``."""
    if sample_failures := results.where(f"NOT ({pass_condition})").take(3):
        raise DataQualityError(
            f"Checks failed, among them {[row.asDict() for row in sample_failures]}"
        )


def schema_tests_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the schema tests before and after modelling, and publish the reports only if the modelled table passes."""
    flow = BookingFlow.open(spark, data_dir, limits)
    # Both read from the same materialised table, so the reports use exactly the rows that were tested.
    cleaned = flow.saved
    modelled = flow.modelled_from_saved(carry=["num_listings"])

    def run_schema_tests(dataset_name: str, df: DataFrame) -> DataFrame:
        counts = run_checks(df, SCHEMA_TESTS)
        label_exprs = (
            f"{literal(dataset_name)} AS dataset",
            "check_name AS test_name",
            "column_name",
        )
        return checkpoint(
            counts.selectExpr(*label_exprs, "failures", "failures = 0 AS passed")
        )

    cleaned_results, modelled_results = run_concurrently(
        spark,
        lambda: run_schema_tests("cleaned", cleaned),
        lambda: run_schema_tests("modelled", modelled),
    )
    blocked = not all_passed(modelled_results)
    if blocked:
        log.warning(
            "The modelled table failed its tests; the published reports were left as they are"
        )
    else:
        publish_reports(
            modelled, f"{out_dir or new_scratch_folder(spark, 'gate')}/reports"
        )
    return with_columns(
        cleaned_results.unionByName(modelled_results), reports_blocked=str(blocked)
    )


def extract_row_count_assertions(
    spark: SparkSession,
    data_dir: str,
    min_full_season_rows: int = MIN_FULL_SEASON_ROWS,
    strict: bool = False,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each extract's row counts by stage and its first failed assertion. If ``strict``, raise on any failure."""
    flow = BookingFlow.open(spark, data_dir, limits)
    counts = flow.judged.groupBy("file_id").agg(*aliased_columns(**STAGE_COUNTS))
    registered_files = flow.tables["extract_files"].selectExpr(
        "file_id", "extract_kind", "true AS registered"
    )
    file_checks = with_columns(
        counts.join(registered_files, "file_id", "full").fillna(0, list(STAGE_COUNTS)),
        violation=f"""CASE
        WHEN registered IS NULL THEN 'unregistered'
        WHEN raw_rows = 0 THEN 'empty'
        WHEN extract_kind = 'full_season' AND kept_rows < {min_full_season_rows} THEN 'too_few_clean'
        WHEN modelled_rows + quarantined_rows != raw_rows THEN 'rows_multiplied'
    END""",
    )
    results = file_checks.selectExpr(
        "file_id", *STAGE_COUNTS, "violation", "violation IS NULL AS passed"
    )
    if strict:
        results = checkpoint(results)
        require_passed(results)
    return results
