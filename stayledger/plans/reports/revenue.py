"""The four standard reports. Each takes modelled bookings, either freshly computed or loaded from storage."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.totals import ModelledBookings, compute_totals
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.dates import in_year
from stayledger.operators.ranking import rank_within
from stayledger.session import run_concurrently
from stayledger.sinks.csv import write_csv
from stayledger.sinks.scratch import checkpoint

REPORT_YEAR = 2025


def top_properties(modelled: ModelledBookings, count: int = 5) -> DataFrame:
    """Return the top properties by revenue. Properties with the same name and country are grouped together."""
    sort_order = (
        F.desc_nulls_last("total_revenue_zar"),
        F.asc_nulls_last("property_name"),
        F.asc_nulls_last("country"),
    )
    top_df = (
        compute_totals(modelled, "property_name", "country")
        .orderBy(*sort_order)
        .limit(count)
    )
    return top_df.select(
        "property_name", "country", "total_revenue_zar", "num_bookings"
    )


def revenue_by_month(modelled: ModelledBookings, year: int = REPORT_YEAR) -> DataFrame:
    """Return monthly revenue and bookings for ``year``. Each stay is attributed entirely to its check-in month."""
    monthly_df = compute_totals(
        modelled.where(in_year("check_in", year)), "check_in_month"
    )
    return monthly_df.select(
        "check_in_month", "total_revenue_zar", "num_bookings"
    ).orderBy("check_in_month")


def channel_averages(modelled: ModelledBookings) -> DataFrame:
    """Return bookings, mean nights and mean revenue per channel, ordered by booking count descending.

    Means are computed from integer tenths and cents, so exact halves round away from zero.
    """
    averages_df = compute_totals(modelled, "booking_channel").selectExpr(
        "booking_channel",
        "num_bookings",
        "round(total_nights * 10 / num_rows) / 10 AS avg_nights",
        "round(try_divide(cents, priced_rows)) / 100 AS avg_revenue_zar",
    )
    return averages_df.orderBy(F.desc("num_bookings"), "booking_channel")


def property_ranks(modelled: ModelledBookings, show_ids: bool = False) -> DataFrame:
    """Rank properties by revenue within each country. Properties are grouped by id regardless of ``show_ids``."""
    property_totals_df = compute_totals(
        modelled, "country", "property_id", "property_name"
    )
    label_cols = ["property_id", "property_name"] if show_ids else ["property_name"]
    report_df = checkpoint(
        property_totals_df.select(
            "country", *label_cols, "total_revenue_zar", "num_bookings"
        )
    )
    rank_col = "revenue_rank_in_country"
    ranked_df = rank_within(report_df, ["country"], "total_revenue_zar", rank_col)
    return ranked_df.orderBy(
        F.asc_nulls_last("country"), rank_col, F.asc_nulls_last("property_name")
    )


def publish_reports(
    modelled: DataFrame, out_dir: str, year: int = REPORT_YEAR, show_ids: bool = False
) -> None:
    """Write the four reports as CSV under ``out_dir``, overwriting existing ones."""
    reports = {
        "top_properties_by_revenue": top_properties,
        "monthly_revenue_trend": partial(revenue_by_month, year=year),
        "channel_summary": channel_averages,
        "property_rank_in_country": partial(property_ranks, show_ids=show_ids),
    }

    def write_report(name: str, build_report: Callable[[DataFrame], DataFrame]) -> None:
        write_csv(build_report(modelled), f"{out_dir}/{name}")

    run_concurrently(
        modelled.sparkSession,
        *(partial(write_report, *entry) for entry in reports.items()),
    )


def top_properties_by_revenue(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the properties with the highest total revenue in ZAR (five by default)."""
    return top_properties(BookingFlow.open(spark, data_dir, limits), count)


def monthly_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return revenue in ZAR and bookings for each check-in month of the report year."""
    return revenue_by_month(BookingFlow.open(spark, data_dir, limits), year)


def channel_summary(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return bookings, mean length of stay and mean revenue per booking channel."""
    return channel_averages(BookingFlow.open(spark, data_dir, limits))


def property_rank_in_country(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Rank properties by total revenue in ZAR within each country."""
    return property_ranks(BookingFlow.open(spark, data_dir, limits))
