"""Restate one year of stored bookings at historical exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_historical_fx_rates
from stayledger.bookings.schema import PRICED_COLUMNS, build_schema_ddl
from stayledger.filesystem import Location
from stayledger.functions.dates import in_year, month_start
from stayledger.functions.money import sum_money
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.plans.reports.revenue import REPORT_YEAR
from stayledger.sinks.parquet import write_partitioned
from stayledger.sinks.scratch import checkpoint, new_scratch_folder
from stayledger.sinks.store import Store

_TABLE = "priced_bookings"
_LAYOUT = {"partition": "check_in_month", "cluster_by": ["property_id"]}


def read_priced_bookings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the priced bookings table, which is partitioned by ``check_in_month``."""
    reader = spark.read.schema(
        build_schema_ddl("row_id", *PRICED_COLUMNS, "check_in_month")
    )
    return reader.parquet(f"{warehouse_dir}/{_TABLE}")


def restate_year(
    journal: Store, warehouse_dir: str, raw_fx_history_df: DataFrame, year: int
) -> None:
    """Reprice stored bookings with a check-in date in ``year``, overwriting only that year's partitions.

    Swapping twelve partitions is not atomic, so the restated rows and their ``revenue_zar_before`` are first
    committed to a write-ahead journal. An interrupted swap is replayed from the journal before the table is read.
    """
    _finish_partition_swap(journal, warehouse_dir)
    stored_df = read_priced_bookings(journal.spark, warehouse_dir).where(
        in_year("check_in_month", year)
    )
    unpriced_df = stored_df.drop("fx_rate_to_zar").withColumnRenamed(
        "revenue_zar", "revenue_zar_before"
    )
    if _journal_table(year) in journal:
        # Always use the original amounts as the baseline, not those from a previous restatement.
        previous_df = journal.read(_journal_table(year)).selectExpr(
            "row_id", "struct(revenue_zar_before) AS earlier"
        )
        original_revenue_expr = (
            "if(earlier IS NULL, revenue_zar_before, earlier.revenue_zar_before)"
        )
        unpriced_df = with_columns(
            unpriced_df.join(previous_df, "row_id", "left"),
            revenue_zar_before=original_revenue_expr,
        )
    restated_df = apply_historical_fx_rates(unpriced_df, raw_fx_history_df).selectExpr(
        *stored_df.columns, "revenue_zar_before"
    )
    with journal.commit(swapping=_journal_table(year)) as commit:
        commit.replace(_journal_table(year), restated_df)
    _finish_partition_swap(journal, warehouse_dir)


def fx_restatement_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Restate one year of stored bookings at historical FX rates and return the impact by month and currency.

    If the table does not exist, it is first created using the static rates.
    """
    warehouse_dir = warehouse_dir or new_scratch_folder(spark, "warehouse")
    flow = BookingFlow.open(spark, data_dir)
    journal = Store(spark, f"{warehouse_dir}/restatements")
    table_location = Location(spark, warehouse_dir) / _TABLE
    if not journal.tables() and not (table_location / "_SUCCESS").exists():
        write_partitioned(
            checkpoint(
                with_columns(flow.priced, check_in_month=month_start("check_in"))
            ),
            table_location.path,
            **_LAYOUT,
        )
    restate_year(journal, warehouse_dir, flow.tables["fx_rate_history"], year)

    group_keys = ["check_in_month", "currency"]
    totals_df = (
        read_priced_bookings(spark, warehouse_dir)
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                num_rows="count(*)", revenue_zar_after=sum_money("revenue_zar")
            )
        )
    )
    changes_df = (
        journal.read(_journal_table(year))
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                replaced=sum_money("revenue_zar_before"),
                changed="count_if(NOT revenue_zar <=> revenue_zar_before)",
            )
        )
    )
    return totals_df.join(changes_df, group_keys, "left").selectExpr(
        *group_keys,
        "num_rows",
        "if(changed IS NULL, revenue_zar_after, replaced) AS revenue_zar_before",
        "revenue_zar_after",
        "coalesce(changed, 0) AS changed_rows",
    )


def _journal_table(year: int) -> str:
    return f"restated_{year}"


def _finish_partition_swap(journal: Store, warehouse_dir: str) -> None:
    if pending_table := journal.progress("swapping"):
        restated_df = journal.read(pending_table).drop("revenue_zar_before")
        with journal.commit(swapping=""):
            write_partitioned(
                restated_df,
                f"{warehouse_dir}/{_TABLE}",
                **_LAYOUT,
                keep_other_partitions=True,
            )
