"""Validation and ingestion of uploaded workbooks and CSV extracts."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.schema import BOOKING_COLUMNS
from stayledger.functions.dates import is_iso_timestamp
from stayledger.functions.numbers import parse_number
from stayledger.functions.sql import with_columns, literal, aliased_columns, unpivot
from stayledger.sinks.csv import write_csv
from stayledger.sinks.scratch import new_scratch_folder
from stayledger.sources.csv_extracts import parse_csv_records, find_skipped_extracts
from stayledger.sources.tables import ParquetTables
from stayledger.sources.workbooks import (
    decode_workbooks,
    build_intake_report,
    get_sheet_rows,
)

# One bit per type, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}
_INTEGER_PATTERN = literal(r"^[+-]?\d{1,18}\z")


def workbook_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded workbook is of a known kind, is readable and has the required columns."""
    headers = decode_workbooks(
        ParquetTables(spark, data_dir)["raw_workbooks"], headers_only=True
    )
    return build_intake_report(headers).drop("error")


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all loadable booking workbooks as text, with their source workbook and sheet row."""
    sheets = decode_workbooks(
        ParquetTables(spark, data_dir)["raw_workbooks"], kind="bookings"
    )
    return get_sheet_rows(sheets, "bookings")


def csv_extract_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all uploaded CSV extracts as text. Files skipped for missing columns are listed in ``out_dir``."""
    uploads = ParquetTables(spark, data_dir)["raw_csv_files"]
    write_csv(
        find_skipped_extracts(uploads),
        f"{out_dir or new_scratch_folder(spark, 'csv-intake')}/skipped_files",
    )
    return parse_csv_records(uploads)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each column in each CSV extract, to identify files that need no cleaning."""
    records = parse_csv_records(ParquetTables(spark, data_dir)["raw_csv_files"])
    cells = unpivot(
        records, ["csv_id", "malformed"], {name: name for name in BOOKING_COLUMNS}
    )
    bits = _TYPE_BITS
    cell_types = with_columns(
        cells,
        fits=f"""CASE
        WHEN value IS NULL THEN NULL
        WHEN value RLIKE {_INTEGER_PATTERN} THEN {bits['bigint'] | bits['double']}
        WHEN {is_iso_timestamp('value')} THEN {bits['timestamp']} | if(length(value) = 10, {bits['date']}, 0)
        WHEN {parse_number('value')} IS NOT NULL THEN {bits['double']}
        ELSE 0
    END""",
    )
    column_stats = cell_types.groupBy("csv_id", "column_name").agg(
        *aliased_columns(
            fits_all="bit_and(fits)",
            num_values="count(value)",
            all_malformed="every(malformed)",
        )
    )
    when_clauses = " ".join(
        f"WHEN (fits_all & {bit}) != 0 THEN '{name}'" for name, bit in bits.items()
    )
    type_expr = f"CASE WHEN num_values = 0 THEN 'empty' {when_clauses} ELSE 'string' END AS inferred_type"
    return column_stats.where("NOT all_malformed").selectExpr(
        "csv_id", "column_name", type_expr, "num_values"
    )
