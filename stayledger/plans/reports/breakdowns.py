"""Revenue breakdowns by location, year and channel."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import CHANNELS, UNKNOWN_CHANNEL
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.totals import compute_totals
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.dates import month_start
from stayledger.functions.money import sum_cents, sum_money
from stayledger.functions.sql import with_columns, literal, aliased_columns
from stayledger.sinks.scratch import checkpoint


def revenue_rollup(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return bookings, nights and revenue per property, with region and country subtotals and a portfolio total.

    The rollup runs on per-property totals, so bookings are aggregated once rather than once per level.
    """
    rollup_cols = ["country", "region", "property_id"]
    property_totals_df = checkpoint(
        compute_totals(BookingFlow.open(spark, data_dir, limits), *rollup_cols)
    )
    revenue_expr = "sum(cents) / 100"
    rollup_df = property_totals_df.rollup(*rollup_cols).agg(
        *aliased_columns(
            level="array('property', 'region', 'country', 'all')[bit_count(grouping_id())]",
            num_bookings="sum(num_bookings)",
            total_nights="sum(total_nights)",
            total_revenue_zar=revenue_expr,
        )
    )
    share_expr = "try_divide(total_revenue_zar, portfolio_zar) AS revenue_share"
    return rollup_df.withColumn(
        "portfolio_zar", property_totals_df.selectExpr(revenue_expr).scalar()
    ).selectExpr(
        "level",
        *rollup_cols,
        "num_bookings",
        "total_nights",
        "total_revenue_zar",
        share_expr,
    )


def revenue_year_over_year(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each property's monthly revenue with a year-over-year comparison and a year-to-date total.

    The windows run over monthly totals, so partition size is bounded by the number of months, not booking volume.
    """
    priced_df = BookingFlow.open(spark, data_dir, limits).priced
    monthly_df = priced_df.groupBy(
        "property_id", *aliased_columns(check_in_month=month_start("check_in"))
    ).agg(
        *aliased_columns(
            num_bookings="count(booking_id)", total_revenue_zar=sum_money("revenue_zar")
        )
    )
    prior_year_window = """OVER (
        PARTITION BY property_id ORDER BY year(check_in_month) * 12 + month(check_in_month)
        RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING
    )"""
    ytd_window = (
        "OVER (PARTITION BY property_id, year(check_in_month) ORDER BY check_in_month)"
    )
    return with_columns(
        with_columns(
            monthly_df,
            prior_year_revenue_zar=f"max(total_revenue_zar) {prior_year_window}",
        ),
        ratio_to_prior_year="try_divide(total_revenue_zar, prior_year_revenue_zar)",
        year_to_date_zar=f"{sum_cents('total_revenue_zar')} {ytd_window} / 100",
    )


def channel_mix_by_country(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each booking channel's share of revenue per country and check-in year."""
    share_aggs = {
        f"{channel.lower().replace(' ', '_')}_share": (
            f"try_divide(sum(if(booking_channel = {literal(channel)}, coalesce(cents, 0), 0)), sum(cents))"
        )
        for channel in (*CHANNELS, UNKNOWN_CHANNEL)
    }
    channel_totals_df = compute_totals(
        BookingFlow.open(spark, data_dir, limits),
        "country",
        "check_in_year",
        "booking_channel",
    )
    return channel_totals_df.groupBy("country", "check_in_year").agg(
        *aliased_columns(
            num_bookings="sum(num_bookings)",
            total_revenue_zar="sum(cents) / 100",
            **share_aggs,
        )
    )
