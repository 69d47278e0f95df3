"""Full load of the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.outputs import quarantined_rows
from stayledger.bookings.schema import MODELLED_COLUMNS, build_schema_ddl
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.dates import month_start
from stayledger.functions.money import sum_money
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.session import run_concurrently
from stayledger.sinks.parquet import write_partitioned, write_table
from stayledger.sinks.scratch import new_scratch_folder


def read_warehouse_bookings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the warehouse bookings table. Filtering on ``check_in_month`` enables partition pruning."""
    return spark.read.schema(
        build_schema_ddl(*MODELLED_COLUMNS, "check_in_month")
    ).parquet(f"{warehouse_dir}/bookings")


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite the bookings and quarantine tables, and return a summary of each bookings partition.

    Bookings are partitioned by check-in month and clustered by property.
    """
    warehouse_dir = warehouse_dir or new_scratch_folder(spark, "warehouse")
    flow = BookingFlow.open(spark, data_dir, limits)
    bookings_df = with_columns(
        flow.modelled_from_saved(), check_in_month=month_start("check_in")
    )
    run_concurrently(
        spark,
        lambda: write_partitioned(
            bookings_df, f"{warehouse_dir}/bookings", "check_in_month", ["property_id"]
        ),
        lambda: write_table(
            quarantined_rows(flow.saved), f"{warehouse_dir}/quarantine"
        ),
    )
    return (
        read_warehouse_bookings(spark, warehouse_dir)
        .groupBy("check_in_month")
        .agg(
            *aliased_columns(
                num_rows="count(*)",
                num_properties="count(DISTINCT property_id)",
                first_check_in="min(check_in)",
                last_check_in="max(check_in)",
                total_revenue_zar=sum_money("revenue_zar"),
            )
        )
    )
