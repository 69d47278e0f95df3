"""Stay reports: occupancy, overbooking, booking pace and quantiles."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.dates import calendar_days, month_start
from stayledger.functions.money import sum_money
from stayledger.functions.sql import with_columns, case_when, aliased_columns, unpivot
from stayledger.operators.intervals import (
    merge_adjacent_ranges,
    count_overlaps,
    split_by_month,
)
from stayledger.operators.joins import lookup

PACE_DAYS = (0, 7, 14, 30, 60, 90, 180)

# A stay occupies one room from its check-in date (inclusive) to its check-out date (exclusive).
_OCCUPIED_DATES = {"first_day": "date(check_in)", "end_day": "date(check_out)"}


def get_room_counts(properties_df: DataFrame) -> DataFrame:
    """Return the ``room_count`` from each property's latest listing, keeping only positive counts."""
    latest_df = properties_df.groupBy("property_id").agg(
        *aliased_columns(room_count="max_by(room_count, row_id)")
    )
    return latest_df.where("room_count > 0")


def property_month_occupancy(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return occupancy, earned revenue, average daily rate and RevPAR per property and month, prorated by night."""
    flow = BookingFlow.open(spark, data_dir, limits)
    segments_df = split_by_month(with_columns(flow.priced, **_OCCUPIED_DATES))
    monthly_df = segments_df.groupBy("property_id", "month").agg(
        *aliased_columns(
            room_nights="sum(days_in_month)",
            priced_nights="sum(if(revenue_zar IS NULL, 0, days_in_month))",
            earned_zar="sum(revenue_zar / datediff(end_day, first_day) * days_in_month)",
        )
    )
    capacity_expr = "(day(last_day(month)) * room_count)"
    return lookup(
        monthly_df, get_room_counts(flow.properties), "property_id"
    ).selectExpr(
        "property_id",
        "month AS stay_month",
        "room_nights",
        "earned_zar",
        "try_divide(earned_zar, priced_nights) AS daily_rate_zar",
        f"{capacity_expr} AS available_room_nights",
        f"room_nights / {capacity_expr} AS occupancy",
        f"earned_zar / {capacity_expr} AS revenue_per_room_zar",
    )


def overbooked_periods(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return periods of consecutive nights in which a property has more valid bookings than rooms."""
    flow = BookingFlow.open(spark, data_dir, limits)
    overlaps_df = count_overlaps(
        with_columns(flow.kept, **_OCCUPIED_DATES), "property_id"
    )
    overbooked_df = lookup(
        overlaps_df, get_room_counts(flow.properties), "property_id", "inner"
    ).where("overlapping > room_count")
    periods_df = merge_adjacent_ranges(
        overbooked_df,
        ["property_id", "room_count"],
        peak_rooms="max(overlapping)",
        excess_room_nights="sum((overlapping - room_count) * datediff(end_day, first_day))",
    )
    return periods_df.selectExpr(
        "property_id",
        "first_day AS first_night",
        "date_sub(end_day, 1) AS last_night",
        f"{calendar_days('first_day', 'end_day')} AS num_nights",
        "room_count",
        "peak_rooms",
        "excess_room_nights",
    )


def booking_pace(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return cumulative bookings and revenue at fixed lead times before arrival, per check-in month and channel."""
    priced_df = (
        BookingFlow.open(spark, data_dir, limits).where("created_at IS NOT NULL").priced
    )
    lead_times_df = with_columns(
        priced_df,
        check_in_month=month_start("check_in"),
        lead_days=calendar_days("created_at", "check_in"),
    )
    bucket_expr = case_when(
        (f"lead_days >= {days}", days) for days in reversed(PACE_DAYS)
    )
    buckets_df = lead_times_df.groupBy(
        "check_in_month", "booking_channel", *aliased_columns(earliest_mark=bucket_expr)
    ).agg(
        *aliased_columns(
            num_rows="count(*)", revenue_zar=sum_money("coalesce(revenue_zar, 0)")
        )
    )
    exploded_df = buckets_df.selectExpr(
        "*",
        f"explode(array({', '.join(f'{days}L' for days in PACE_DAYS)})) AS days_before",
    )
    booked_rows_expr = "sum(if(earliest_mark >= days_before, num_rows, 0))"
    return exploded_df.groupBy("check_in_month", "booking_channel", "days_before").agg(
        *aliased_columns(
            rows_in_hand=booked_rows_expr,
            revenue_in_hand_zar=sum_money(
                "if(earliest_mark >= days_before, revenue_zar, 0)"
            ),
            share_in_hand=f"{booked_rows_expr} / sum(num_rows)",
        )
    )


def approx_stay_quantiles(
    spark: SparkSession,
    data_dir: str,
    accuracy: int = 2000,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Estimate p50, p90 and p99 of nights, guests and revenue per channel, with rank error of about 1/``accuracy``."""
    summary_aggs = {measure: f"""struct(
            count({measure}) AS num_values,
            percentile_approx(double({measure}), array(0.5, 0.9, 0.99), {accuracy}) AS quantiles,
            double(max({measure})) AS max_value
        )""" for measure in ("num_nights", "num_guests", "revenue_zar")}
    channel_stats_df = (
        BookingFlow.open(spark, data_dir, limits)
        .priced.groupBy("booking_channel")
        .agg(*aliased_columns(**summary_aggs))
    )
    measures_df = unpivot(
        channel_stats_df,
        ["booking_channel"],
        {measure: measure for measure in summary_aggs},
        label="measure",
    )
    quantile_exprs = [
        f"value.quantiles[{i}] AS {name}"
        for i, name in enumerate(("p50", "p90", "p99"))
    ]
    non_empty_df = measures_df.where("value.num_values > 0")
    return non_empty_df.selectExpr(
        "booking_channel",
        "measure",
        "value.num_values",
        *quantile_exprs,
        "value.max_value",
    )
