"""Parse uploaded CSV extracts into a single string-typed DataFrame.

Spark's CSV reader applies one header to all files and does not provide record numbers. Each upload has its own
header, so files are split into records and fields with Spark's regex functions, in the JVM and without a
shuffle. All quantifiers are possessive, so matching takes linear time and cannot overflow the stack,
regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.schema import BOOKING_COLUMNS
from stayledger.functions.sql import (
    with_columns,
    literal,
    literals,
    filter_without_pushdown,
)
from stayledger.operators.sizing import repartition_small_input
from stayledger.session import apply_runtime_settings
from stayledger.sources.tables import nullify_na_text

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
# An unterminated quoted field extends to the end of the file.
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_RECORD = literal(rf"(?!{_BYTE_ORDER_MARK}|\r?\n|\z){_ANY_FIELD}(?:,{_ANY_FIELD})*+")
_CLOSED_RECORD = literal(rf"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
_FIELD_AND_COMMA = literal(rf"({_CLOSED_FIELD}),")
_QUOTED_PART = literal(rf'^"({_INSIDE_QUOTES})"')


def find_csv_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load the CSV files at ``path`` as uploads. File paths serve as IDs and define the source order."""
    files_df = (
        apply_runtime_settings(spark)
        .read.format("binaryFile")
        .load(path, pathGlobFilter="*.csv", recursiveFileLookup=True)
    )
    return files_df.selectExpr("path AS csv_id", "path", "string(content) AS content")


def find_skipped_extracts(
    uploads_df: DataFrame, required_columns: Sequence[str] = BOOKING_COLUMNS
) -> DataFrame:
    """Return the uploads skipped because their header lacks required columns, with the missing column names."""
    missing_expr = f"array_join(array_except(array({literals(sorted(required_columns))}), coalesce(header, array())), ',')"
    report_df = _with_header(uploads_df).selectExpr(
        "csv_id", "path", f"{missing_expr} AS missing_columns"
    )
    return filter_without_pushdown(report_df, "missing_columns != ''")


def parse_csv_records(
    uploads_df: DataFrame,
    required_columns: Sequence[str] = BOOKING_COLUMNS,
    *,
    extras: bool = False,
) -> DataFrame:
    """Parse uploads (``csv_id``, ``content``) into one row per data record, skipping files missing required columns.

    ``record_no`` is the 1-based position within the file. A record whose field count differs from the header's, or
    that has an unterminated quote, is flagged as ``malformed`` and its values are null. If ``extras`` is set, adds an
    ``extras`` column with each additional field's ``name`` and ``value``, and ``malformed_record`` with the raw text
    of malformed records.
    """
    files_df = _with_header(
        repartition_small_input(uploads_df.selectExpr("csv_id", "content"), "csv_id")
    ).selectExpr(
        "csv_id",
        "content",
        "header",
        "size(header) AS width",
        f"transform(array({literals(required_columns)}), name -> int(array_position(header, name)) - 1) AS places",
    )
    records_df = filter_without_pushdown(files_df, "array_min(places) >= 0").selectExpr(
        "* EXCEPT (content)",
        f"posexplode(regexp_extract_all(content, {_RECORD}, 0)) AS (record_no, record)",
    )
    split_df = with_columns(
        records_df.where("record_no > 0"), fields=_split_fields("record")
    )
    validated_df = with_columns(
        split_df, malformed="fields IS NULL OR size(fields) != width"
    )
    projected_df = with_columns(
        validated_df,
        **{
            name: f"if(malformed, NULL, fields[places[{i}]])"
            for i, name in enumerate(required_columns)
        },
    )
    unquoted_df = with_columns(
        projected_df, **{name: _unquote(name) for name in required_columns}
    )
    column_exprs = [f"{nullify_na_text(name)} AS {name}" for name in required_columns]
    if extras:
        extra_field_expr = f"struct(header[place] AS name, if(malformed, NULL, {_unquote('fields[place]')}) AS value)"
        extra_indices_expr = "filter(array_except(sequence(0, width - 1), places), place -> header[place] != '')"
        column_exprs += [
            f"transform({extra_indices_expr}, place -> {extra_field_expr}) AS extras",
            "if(malformed, record, NULL) AS malformed_record",
        ]
    return unquoted_df.selectExpr(
        "csv_id", "bigint(record_no) AS record_no", "malformed", *column_exprs
    )


def _with_header(uploads_df: DataFrame) -> DataFrame:
    raw_header_df = with_columns(
        uploads_df, header=f"regexp_extract(content, {_RECORD}, 0)"
    )
    return with_columns(
        raw_header_df,
        header=f"transform({_split_fields('header')}, name -> {_unquote('name')})",
    )


def _split_fields(record: str) -> str:
    """Return SQL that splits a record into fields, preserving quotes, or yields null for an unterminated quote."""
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {record} RLIKE {_CLOSED_RECORD} THEN regexp_extract_all({record} || ',', {_FIELD_AND_COMMA}, 1)
    END"""


def _unquote(field: str) -> str:
    unescaped_expr = (
        f"""replace(regexp_extract({field}, {_QUOTED_PART}, 1), '""', '"')"""
    )
    return f"""if(startswith({field}, '"'), {unescaped_expr} || regexp_replace({field}, {_QUOTED_PART}, ''), {field})"""
