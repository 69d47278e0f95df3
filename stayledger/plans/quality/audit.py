"""The seven-check data quality audit.

Unlike the validation rules, the checks are independent, so one row can count towards several.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.bookings.cleaning import CURRENCIES
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.published import PublishedRun
from stayledger.bookings.schema import RULE_COLUMNS
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    ValidationLimits,
    with_listings,
)
from stayledger.functions.sql import literals
from stayledger.operators.checks import Check, run_checks
from stayledger.plans.batch.run import booking_batch_run
from stayledger.sinks.scratch import new_scratch_folder, stage
from stayledger.sinks.store import Store


def build_audit_checks(limits: ValidationLimits = DEFAULT_LIMITS) -> list[Check]:
    """Build the audit checks, using their published names."""
    max_guests = limits.max_guests
    return [
        Check("Duplicate booking_id", "booking_id", "true", repeats=True),
        Check("check_out on or before check_in", "check_out", "check_out <= check_in"),
        Check(
            "Orphaned property_id (no match in properties)",
            "property_id",
            "num_listings IS NULL",
        ),
        Check(
            "Missing or non-positive revenue", "revenue", "coalesce(revenue, 0) <= 0"
        ),
        Check("Missing num_guests", "num_guests", "num_guests IS NULL"),
        Check(
            f"num_guests > {max_guests} (implausible)",
            "num_guests",
            f"num_guests > {max_guests}",
        ),
        Check(
            "Unknown/unmappable currency",
            "currency",
            f"(currency IN ({literals(CURRENCIES)})) IS NOT TRUE",
        ),
    ]


def run_audit(
    bookings: DataFrame,
    properties: DataFrame,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count failures per check, in descending order, for any table with the typed booking columns."""
    return run_audit_with_listings(with_listings(bookings, properties), limits)


def run_audit_with_listings(bookings: DataFrame, limits: ValidationLimits) -> DataFrame:
    """Like :func:`run_audit`, for bookings that already have a ``num_listings`` column."""
    counts = run_checks(bookings, build_audit_checks(limits))
    return counts.selectExpr("check_name", "failures AS issue_count").orderBy(
        F.desc("issue_count"), "check_name"
    )


def quality_audit_all_rows(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Audit valid and quarantined bookings together to measure the quality of a run's input."""
    flow = BookingFlow.open(spark, data_dir)
    return run_audit(flow.cleaned, flow.properties, limits)


def audit_published_files(
    spark: SparkSession,
    out_dir: str,
    quarantine_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Audit a published run's clean and quarantine files together, without reading any raw input."""
    published_run = PublishedRun.under(spark, out_dir, quarantine_dir)
    tables = published_run.open_tables()
    all_bookings = tables["bookings"].unionByName(
        published_run.read_quarantine(), allowMissingColumns=True
    )
    return run_audit(
        stage(all_bookings.select("booking_id", *RULE_COLUMNS)),
        tables["properties"],
        limits,
    )


def audit_published_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the batch, then audit the files published to downstream consumers.

    Bookings for a property that is listed twice are published twice, so this can find more duplicate ids than an
    audit of the raw rows does.
    """
    out_dir = out_dir or new_scratch_folder(spark, "batch")
    booking_batch_run(spark, data_dir, out_dir, limits=limits)
    return audit_published_files(spark, out_dir, limits=limits)


def audit_alerts_per_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Audit each extract separately and write one row per extract and failed check to ``audit_alerts``."""
    flow = BookingFlow.open(spark, data_dir, limits)
    bookings = with_listings(flow.cleaned, flow.properties)
    counts = run_checks(
        bookings, build_audit_checks(limits), by=["file_id"], latest=["landed_at"]
    )
    alerts = counts.where("failures > 0").selectExpr(
        "file_id", "check_name", "failures AS issue_count", "landed_at"
    )
    store = Store(spark, store_dir or new_scratch_folder(spark, "alerts"))
    with store.commit() as commit:
        commit.replace("audit_alerts", alerts)
    return store.read("audit_alerts")
