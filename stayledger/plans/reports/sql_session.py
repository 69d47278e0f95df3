"""SQL queries and reports that read only a run's published CSV files."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.published import PublishedRun
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.plans.quality.audit import run_audit
from stayledger.plans.reports.revenue import REPORT_YEAR, publish_reports
from stayledger.sinks.scratch import new_scratch_folder


def query_published(spark: SparkSession, out_dir: str, statement: str) -> DataFrame:
    """Run one SQL statement on the published tables ``bookings``, ``properties`` and ``fx_rates``."""
    PublishedRun.under(spark, out_dir).open_tables()
    return spark.sql(statement)


def report_on_published(
    spark: SparkSession,
    out_dir: str,
    year: int = REPORT_YEAR,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Load a published run as SQL tables, write the four standard reports alongside it, and audit its clean rows."""
    published_run = PublishedRun.under(spark, out_dir)
    tables = published_run.open_tables(parse_once=True)
    publish_reports(tables["bookings"], published_run.reports, year)
    return run_audit(tables["bookings"], tables["properties"], limits)


def report_session_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Publish the tables as CSV, reload them as SQL tables, write the four reports and return the audit results."""
    out_dir = out_dir or new_scratch_folder(spark, "report-session")
    flow = BookingFlow.open(spark, data_dir, limits)
    PublishedRun.under(spark, out_dir).write_tables(flow.modelled, flow)
    return report_on_published(spark, out_dir, year, limits)
