"""Test proposed validation limits in staging and compare the results with production."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.published import PublishedRun
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.sql import with_columns, literal, aliased_columns
from stayledger.plans.batch.run import publish_run
from stayledger.plans.quality.audit import run_audit_with_listings
from stayledger.plans.reports.revenue import publish_reports
from stayledger.session import run_concurrently
from stayledger.sinks.csv import read_csv_text, write_csv
from stayledger.sinks.scratch import new_scratch_folder
from stayledger.sources.files import read_raw_inputs
from stayledger.sources.tables import Tables

_SUMMARY = "quality_summary"
_AUDIT = "quality_audit_all_rows"

# The (item, value) expressions used to compare each report's rows. The top properties report has only five rows.
_REPORT_METRIC_COLUMNS: Mapping[str, tuple[str, str]] = {
    _SUMMARY: ("issue", "count"),
    _AUDIT: ("check_name", "issue_count"),
    "top_properties_by_revenue": (
        "row_number() OVER (ORDER BY double(total_revenue_zar) DESC)",
        "total_revenue_zar",
    ),
    "monthly_revenue_trend": ("left(check_in_month, 7)", "total_revenue_zar"),
    "channel_summary": ("booking_channel", "num_bookings"),
    # Ranked properties never have a null ID, so an empty CSV field represents an empty string.
    "property_rank_in_country": (
        "coalesce(property_id, '')",
        "revenue_rank_in_country",
    ),
}


def staging_run_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
    staging_max_nights: int = 60,
    staging_max_guests: int = 50,
) -> DataFrame:
    """Run the batch, reports and audit with both current and proposed limits, and compare the published metrics.

    Outputs are written to ``production`` and ``staging`` under ``out_dir``, and each run log records the limits used.
    """
    out_dir = out_dir or new_scratch_folder(spark, "comparison")
    tables = read_raw_inputs(spark, data_dir)
    staging_limits = ValidationLimits(staging_max_nights, staging_max_guests)
    production, staging = run_concurrently(
        spark,
        lambda: _publish_and_read_metrics(
            tables,
            limits,
            PublishedRun.under(spark, f"{out_dir}/production"),
            "production_value",
        ),
        lambda: _publish_and_read_metrics(
            tables,
            staging_limits,
            PublishedRun.under(spark, f"{out_dir}/staging"),
            "staging_value",
        ),
    )
    comparison = production.join(staging, ["report", "item"], "full")
    return with_columns(comparison, changed="NOT (production_value <=> staging_value)")


def _publish_and_read_metrics(
    tables: Tables, limits: ValidationLimits, output: PublishedRun, value_col: str
) -> DataFrame:
    """Publish one run and read its metrics back, keyed by ``report`` and ``item`` with the value in ``value_col``."""
    flow = BookingFlow(tables, limits)
    modelled = publish_run(flow, output)
    run_concurrently(
        output.spark,
        lambda: publish_reports(modelled, output.reports, show_ids=True),
        lambda: write_csv(
            run_audit_with_listings(flow.saved, limits), f"{output.reports}/{_AUDIT}"
        ),
    )

    def read_metrics(report: str) -> DataFrame:
        item_expr, value_expr = _REPORT_METRIC_COLUMNS[report]
        report_df = read_csv_text(
            output.spark,
            output.summary if report == _SUMMARY else f"{output.reports}/{report}",
        )
        return report_df.select(
            *aliased_columns(
                report=literal(report),
                item=f"string({item_expr})",
                value=f"double({value_expr})",
            )
        )

    return (
        reduce(DataFrame.union, map(read_metrics, _REPORT_METRIC_COLUMNS))
        .groupBy("report", "item")
        .agg(*aliased_columns(**{value_col: "min(value)"}))
    )
