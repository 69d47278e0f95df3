"""Booking aggregates shared by the reports."""

from pyspark.sql import DataFrame

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import LISTING_COLUMNS
from stayledger.functions.dates import month_start
from stayledger.functions.money import sum_cents
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.joins import lookup

# Either a stored table of modelled bookings or the flow that produces them.
ModelledBookings = DataFrame | BookingFlow

# Rows with a null booking_id count towards revenue but not towards num_bookings.
_MEASURES = {
    "num_rows": "count(*)",
    "num_bookings": "count(booking_id)",
    "priced_rows": "count(revenue_zar)",
    "total_nights": "sum(num_nights)",
    "cents": sum_cents("revenue_zar"),
}


def compute_totals(
    bookings: ModelledBookings, *group_columns: str, **extra_measures: str
) -> DataFrame:
    """Aggregate rows, bookings, nights, ``cents``, ``total_revenue_zar`` and any additive ``extra_measures`` per group.

    ``group_columns`` may be modelled columns, ``check_in_month`` or ``check_in_year``. A flow's bookings are
    pre-aggregated per property before the properties join, so even with a large properties table, the join shuffles
    aggregates rather than individual bookings.
    """
    measures = _MEASURES | extra_measures
    if isinstance(bookings, BookingFlow):
        booking_group_columns = [
            name for name in group_columns if name not in LISTING_COLUMNS
        ]
        per_property_df = _aggregate_measures(
            bookings.priced_with_orphans,
            ["property_id", *booking_group_columns],
            measures,
        )
        joined_df = lookup(
            per_property_df,
            bookings.properties.selectExpr(*LISTING_COLUMNS),
            "property_id",
            "inner",
        )
        totals_df = joined_df.groupBy(*group_columns).agg(
            *aliased_columns(**{name: f"sum({name})" for name in measures})
        )
    else:
        totals_df = _aggregate_measures(bookings, list(group_columns), measures)
    return with_columns(totals_df, total_revenue_zar="cents / 100")


def _aggregate_measures(
    df: DataFrame, group_columns: list[str], measures: dict[str, str]
) -> DataFrame:
    with_periods_df = with_columns(
        df,
        check_in_month=month_start("check_in"),
        check_in_year="bigint(year(check_in))",
    )
    return with_periods_df.groupBy(*group_columns).agg(*aliased_columns(**measures))
