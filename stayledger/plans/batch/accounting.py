"""Row count and revenue reconciliation for a batch run."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.outputs import compute_run_totals
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.money import sum_money
from stayledger.functions.sql import aliased_columns


def stage_row_counts(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count rows per input, split and output. A positive ``surplus`` indicates join fan-out from duplicate listings."""
    flow = BookingFlow.open(spark, data_dir, limits)
    counts = compute_run_totals(flow.judged).selectExpr("""explode(map(
        'raw_bookings', raw_rows,
        'kept', kept_rows,
        'quarantined', quarantined_rows,
        'modelled', modelled_rows,
        'summary', 3 + size(reasons),
        'surplus', modelled_rows + quarantined_rows - raw_rows
    )) AS (dataset, row_count)""")
    for name in ("raw_properties", "raw_fx_rates"):
        counts = counts.unionByName(
            flow.tables[name].selectExpr(
                f"'{name}' AS dataset", "count(*) AS row_count"
            )
        )
    return counts


def currencies_in_use(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate valid bookings by currency and exchange rate, exposing revenue that could not be converted."""
    totals = (
        BookingFlow.open(spark, data_dir, limits)
        .priced.groupBy("currency", "fx_rate_to_zar")
        .agg(
            *aliased_columns(
                num_rows="count(*)",
                total_revenue="sum(revenue)",
                total_revenue_zar=sum_money("revenue_zar"),
            )
        )
    )
    has_rate = "fx_rate_to_zar IS NOT NULL AS has_rate"
    return totals.selectExpr(
        "currency",
        "num_rows",
        "total_revenue",
        "fx_rate_to_zar",
        has_rate,
        "total_revenue_zar",
    )
