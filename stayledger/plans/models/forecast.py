"""Monthly revenue forecasts per country, based on the previous two years."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.totals import compute_totals
from stayledger.functions.numbers import finite_or_null
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.joins import join_null_safe
from stayledger.plans.reports.revenue import REPORT_YEAR
from stayledger.sinks.scratch import checkpoint

MIN_TRAINING_MONTHS = 12

# Hyperparameter grid for the ensemble. A booking's volume is its revenue raised to a power: 0 counts bookings and
# 1 uses revenue unchanged. A country's own growth and seasonality get 50% weight at ``prior_rows`` training rows.
POWERS = (0.0, 0.5, 1.0)
PRIOR_ROWS = (100, 1_000, 10_000)

# Volume is not expected to more than halve or double from one year to the next.
_GROWTH_BOUNDS = (0.5, 2.0)
_BACKTEST_MONTHS = 6
_HYPERPARAMETER_COLUMNS = ("power_no", "prior_rows")


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast each country's monthly revenue for ``year``, alongside actual and prior-year revenue.

    Volume is extrapolated at its growth rate, split by each month's seasonal share, and multiplied by the median
    monthly revenue per unit. Two years is too little data for a small country, so its growth and seasonality are
    shrunk towards the portfolio's. The shrinkage strength and volume exponent are backtested on the two training
    years by forecasting the last six months from the first eighteen. The backtest is too short to select a single
    configuration, so all are averaged, weighted by inverse squared error (Bates and Granger, 1969).
    """
    three_year_flow = BookingFlow.open(spark, data_dir).where(
        f"year(check_in) BETWEEN {year - 2} AND {year}"
    )
    volume_aggs = {
        f"volume_{index}": f"sum(pow(abs(revenue_zar), {power}))"
        for index, power in enumerate(POWERS)
    }
    history = compute_totals(
        three_year_flow, "country", "check_in_month", **volume_aggs
    )
    monthly_totals = checkpoint(
        history.where("country IS NOT NULL AND priced_rows > 0").selectExpr(
            "country",
            "priced_rows",
            "total_revenue_zar",
            f"12 * (year(check_in_month) - {year - 2}) + month(check_in_month) AS month_no",
            f"posexplode(array({', '.join(volume_aggs)})) AS (power_no, volume)",
        )
    )

    backtest = _build_forecasts(
        monthly_totals.where("month_no <= 24"), known_months=24 - _BACKTEST_MONTHS
    )
    weights = backtest.groupBy(*_HYPERPARAMETER_COLUMNS).agg(
        *aliased_columns(
            weight="pow(1 + sum(rint(abs(forecast_zar - actual_zar))), -2)"
        )
    )
    forecasts = _build_forecasts(monthly_totals, known_months=24).where(
        f"training_months >= {MIN_TRAINING_MONTHS}"
    )
    weighted = with_columns(
        join_null_safe(forecasts, weights, _HYPERPARAMETER_COLUMNS),
        check_in_month=f"make_date({year}, month, 1)",
    )
    ensemble_expr = "coalesce(try_divide(sum(weight * forecast_zar), sum(weight)), median(forecast_zar))"
    by_month = weighted.groupBy(
        "country", "check_in_month", "actual_zar", "prior_year_zar"
    )
    return by_month.agg(*aliased_columns(forecast_zar=f"round({ensemble_expr}, 2)"))


def _build_forecasts(monthly_totals: DataFrame, known_months: int) -> DataFrame:
    """Train on the first ``known_months`` and forecast to the next December, per country and configuration."""
    full_years = known_months // 12
    training_filter = f"month_no <= {known_months}"
    month_filters = (
        f"month_no <= {12 * full_years} AND (month_no - 1) % 12 = {month_index}"
        for month_index in range(12)
    )
    volume_aggs = {
        # Year-over-year growth compares two windows of training months, offset by 12 months.
        "older": f"sum(if(month_no <= {known_months - 12}, volume, 0))",
        "newer": f"sum(if(month_no > 12 AND {training_filter}, volume, 0))",
        "whole_years": f"sum(if(month_no <= {12 * full_years}, volume, 0))",
        "seasons": f"array({', '.join(f'sum(if({condition}, volume, 0))' for condition in month_filters)})",
    }
    portfolio = (
        monthly_totals.groupBy("power_no")
        .agg(*aliased_columns(**volume_aggs))
        .selectExpr("power_no", "struct(*) AS portfolio")
    )
    portfolio_by_power = portfolio.selectExpr(
        "map_from_entries(collect_list(struct(power_no, portfolio)))"
    ).scalar()
    country_stats = monthly_totals.groupBy("country", "power_no").agg(
        *aliased_columns(
            **volume_aggs,
            unit_price=f"median(try_divide(total_revenue_zar, volume)) FILTER (WHERE {training_filter})",
            training_rows=f"sum(if({training_filter}, priced_rows, 0))",
            training_months=f"count_if({training_filter})",
            revenue="map_from_entries(collect_list(struct(month_no, total_revenue_zar)))",
        )
    )
    grid_values = ", ".join(
        map(str, product(PRIOR_ROWS, range(known_months % 12 + 1, 13)))
    )
    forecast_grid = country_stats.withColumn("by_power", portfolio_by_power).selectExpr(
        "*", f"inline(array({grid_values})) AS (prior_rows, month)"
    )
    weighted = with_columns(
        forecast_grid,
        portfolio="by_power[power_no]",
        own_say="training_rows / (training_rows + prior_rows)",
    )
    trends = with_columns(
        weighted,
        growth=f"own_say * {_growth_factor('')} + (1 - own_say) * {_growth_factor('portfolio.')}",
        share=f"own_say * {_seasonal_share('')} + (1 - own_say) * {_seasonal_share('portfolio.')}",
    )
    base_year_volume = f"whole_years / ({' + '.join(f'pow(growth, {year_index})' for year_index in range(full_years))})"
    forecasts = with_columns(
        trends,
        forecast=f"{base_year_volume} * pow(growth, {full_years}) * share * unit_price",
    )
    return forecasts.select(
        "country",
        "month",
        "training_months",
        *_HYPERPARAMETER_COLUMNS,
        *aliased_columns(
            actual_zar=f"coalesce(revenue[{12 * full_years} + month], 0)",
            prior_year_zar=f"coalesce(revenue[{12 * full_years - 12} + month], 0)",
            forecast_zar=f"greatest({finite_or_null('forecast')}, 0)",
        ),
    )


def _growth_factor(prefix: str) -> str:
    lower, upper = _GROWTH_BOUNDS
    return f"least(greatest(coalesce(try_divide({prefix}newer, {prefix}older), 1), {lower}), {upper})"


def _seasonal_share(prefix: str) -> str:
    return f"try_divide({prefix}seasons[month - 1], {prefix}whole_years)"
