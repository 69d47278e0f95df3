"""Profiling of the raw text inputs: missing values, values nulled by cleaning, and unusually frequent values."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import TYPED_COLUMNS, find_unparseable_cells
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import DATE_COLUMNS
from stayledger.functions.dates import month_start, parse_date
from stayledger.functions.sql import (
    with_columns,
    identifier,
    literal,
    literals,
    aliased_columns,
    unpivot,
)
from stayledger.functions.text import has_content, is_missing_marker, strip
from stayledger.operators.joins import lookup
from stayledger.operators.sizing import repartition_small_input
from stayledger.operators.sketches import estimate_distinct_counts, find_frequent_values
from stayledger.sources.tables import ParquetTables, text_columns

_RAW_INPUTS = ("raw_bookings", "raw_properties", "raw_fx_rates")
_HIGH_CARDINALITY_COLUMNS = (
    "booking_id",
    "property_id",
    "room_rate",
    "revenue",
    "created_at",
)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Count the missing, whitespace-padded and distinct values of each text column in a single scan."""
    columns = text_columns(df)
    cells = unpivot(df, ["1 AS cells"], {name: identifier(name) for name in columns})
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    placeholder_rows = df.sparkSession.sql(
        f"SELECT 0, explode(array({literals(columns)})), string(NULL)"
    )
    by_text = with_columns(cells.union(placeholder_rows), text=strip("value")).groupBy(
        "column_name", "text"
    )
    value_counts = by_text.agg(
        *aliased_columns(
            cells="sum(cells)",
            padded="count_if(text != value)",
            longest="max(length(value))",
        )
    )
    return value_counts.groupBy("column_name").agg(
        *aliased_columns(
            num_rows="sum(cells)",
            null_cells="sum(if(text IS NULL, cells, 0))",
            blank_cells="sum(if(text = '', cells, 0))",
            sentinel_cells=f"sum(if({is_missing_marker('text')}, cells, 0))",
            padded_cells="sum(padded)",
            distinct_values=f"count_if({has_content('text')})",
            max_length="bigint(max(longest))",
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, padded and distinct counts and the maximum length of each text column in the three raw inputs."""
    tables = ParquetTables(spark, data_dir)
    profiles = [
        profile_text_columns(
            repartition_small_input(tables[name], "row_id")
        ).selectExpr(f"{literal(name)} AS table_name", "*")
        for name in _RAW_INPUTS
    ]
    return reduce(DataFrame.unionByName, profiles)


def values_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw dates, amounts and labels that cleaning converts to null and the quarantine therefore omits."""
    unparseable = find_unparseable_cells(
        BookingFlow.open(spark, data_dir).raw, TYPED_COLUMNS, keep=["row_id", "file_id"]
    )
    return unparseable.groupBy("column_name", "raw_value").agg(
        *aliased_columns(
            num_rows="count(*)",
            num_files="count(DISTINCT file_id)",
            first_row_id="min(row_id)",
        )
    )


def date_formats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of date formats per source system, to show which systems need to standardise."""
    flow = BookingFlow.open(spark, data_dir)
    cells = unpivot(flow.raw, ["file_id"], {name: name for name in DATE_COLUMNS})
    formats = with_columns(
        cells,
        date_format=f"""CASE
        WHEN {parse_date('value')} IS NOT NULL THEN if(contains(value, '/'), 'day_first', 'iso')
        WHEN {has_content(strip('value'))} THEN 'unparsed'
        ELSE 'missing'
    END""",
    )
    by_file = formats.groupBy("file_id", "column_name", "date_format").count()
    by_system = lookup(by_file, flow.source_systems, "file_id").groupBy(
        "source_system", "column_name", "date_format"
    )
    share_expr = (
        "num_cells / sum(num_cells) OVER (PARTITION BY source_system, column_name)"
    )
    return with_columns(
        by_system.agg(*aliased_columns(num_cells="sum(count)")), share=share_expr
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bookings and properties per landing month and overall.

    Fewer distinct bookings than rows indicates that bookings were resent.
    """
    bookings = with_columns(
        BookingFlow.open(spark, data_dir).cleaned, landed_month=month_start("landed_at")
    )
    estimates = estimate_distinct_counts(
        bookings,
        "landed_month",
        distinct_bookings="nullif(booking_id, '')",
        distinct_properties="nullif(property_id, '')",
    )
    return estimates.withColumnRenamed("num_rows", "raw_rows")


def approx_frequent_values(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find unusually frequent values in high-cardinality columns, such as placeholder ids or default amounts."""
    raw = ParquetTables(spark, data_dir)["raw_bookings"]
    stripped = raw.selectExpr(
        *(f"{strip(name)} AS {name}" for name in _HIGH_CARDINALITY_COLUMNS)
    )
    frequent_values = find_frequent_values(stripped, _HIGH_CARDINALITY_COLUMNS, one_in)
    return frequent_values.withColumnsRenamed(
        {"value": "raw_value", "num_rows": "estimated_rows"}
    )
