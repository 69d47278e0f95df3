"""Read spreadsheet workbooks as string-typed DataFrames.

A workbook is a non-splittable zip archive, so reads are parallelized by file. Python tasks only decode the
first sheet into rows; input classification, header validation and column selection run in Spark SQL.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stayledger.bookings.schema import REQUIRED_COLUMNS
from stayledger.functions.sql import with_columns, case_when, literal, literals
from stayledger.operators.sizing import repartition_small_input
from stayledger.session import apply_runtime_settings
from stayledger.sources import xlsx
from stayledger.sources.tables import nullify_na_text

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000
_DECODED_SCHEMA = pa.schema(
    {
        "sheet_row": pa.int64(),
        "last_row": pa.int64(),
        "cells": pa.map_(pa.string(), pa.string()),
        "extras": pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
        "error": pa.string(),
    }
)

_KIND_BY_NAME = case_when(
    (f"substring_index(path, '/', -1) = '{kind}.xlsx'", literal(kind))
    for kind in REQUIRED_COLUMNS
)
_REQUIRED_BY_KIND = case_when(
    (f"kind = '{kind}'", f"array({literals(sorted(columns))})")
    for kind, columns in REQUIRED_COLUMNS.items()
)


def find_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load the xlsx files at ``path`` as uploads. File paths serve as IDs and define the source order."""
    files_df = (
        apply_runtime_settings(spark)
        .read.format("binaryFile")
        .load(path, pathGlobFilter="*.xlsx", recursiveFileLookup=True)
    )
    return files_df.selectExpr("path AS workbook_id", "path", "content")


def with_kind(uploads_df: DataFrame) -> DataFrame:
    """Add a ``kind`` column with the input kind inferred from the file name, or null if it is not recognized."""
    return with_columns(uploads_df, kind=_KIND_BY_NAME)


def decode_workbooks(
    uploads_df: DataFrame,
    *,
    kind: str | None = None,
    extras: bool = False,
    headers_only: bool = False,
) -> DataFrame:
    """Decode each upload's first sheet into rows, from the header (row 1) through the last non-empty row.

    ``uploads_df`` must have ``workbook_id``, ``path`` and ``content``. If ``kind`` is given, other files are skipped.
    ``cells`` maps required column names to string values. If ``extras`` is set, the ``extras`` column lists each
    additional field's ``name`` and ``value``. Every row also includes its workbook's ``kind``, ``status``,
    ``missing`` columns and ``last_row``. An unreadable file produces only a header row with its ``error``.

    Corruption may only be detected at the end of a file, so tasks buffer a sheet's selected cells before emitting rows.
    """
    files_df = with_kind(repartition_small_input(uploads_df, "workbook_id"))
    if kind:
        files_df = files_df.where(f"kind = {literal(kind)}")
    files_df = files_df.selectExpr(
        "workbook_id", "path", "kind", "if(kind IS NULL, NULL, content) AS content"
    )
    schema = StructType(
        [*files_df.drop("content").schema, *from_arrow_schema(_DECODED_SCHEMA)]
    )
    sheets_df = files_df.mapInArrow(_make_sheet_decoder(extras, headers_only), schema)

    validated_df = with_columns(
        sheets_df, missing=f"array_except({_REQUIRED_BY_KIND}, map_keys(cells))"
    )
    return with_columns(
        validated_df,
        status="""CASE
        WHEN kind IS NULL THEN 'unknown_kind'
        WHEN cells IS NULL THEN 'unreadable'
        WHEN size(missing) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END""",
    )


def build_intake_report(sheets_df: DataFrame) -> DataFrame:
    """Return one row per decoded workbook with its validation status and any failure reason."""
    return sheets_df.where("sheet_row = 1").selectExpr(
        "workbook_id",
        "path",
        "kind",
        "status",
        "if(status = 'missing_columns', array_join(missing, ','), NULL) AS missing_columns",
        "if(status = 'ok', last_row - 1, NULL) AS data_rows",
        "if(status = 'unreadable', error, NULL) AS error",
    )


def get_sheet_rows(
    sheets_df: DataFrame, kind: str, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return data rows from valid workbooks of ``kind``, with their position, passthrough and required columns."""
    rows_df = sheets_df.where(
        f"kind = {literal(kind)} AND status = 'ok' AND sheet_row > 1"
    )
    column_exprs = [
        f"{nullify_na_text(f'cells[{literal(name)}]')} AS {name}"
        for name in REQUIRED_COLUMNS[kind]
    ]
    return rows_df.selectExpr(
        "workbook_id", "sheet_row", *passthrough_columns, *column_exprs
    )


def _make_sheet_decoder(extras: bool, headers_only: bool):
    """Build the ``mapInArrow`` function as a closure so that it is pickled by value."""

    def parse_sheet(
        content: bytes | None, required_columns: Sequence[str]
    ) -> Iterator[dict]:
        rows = xlsx.read_first_sheet(content)
        first_row = next(rows, (1, {}))
        header = sorted(first_row[1].items()) if first_row[0] == 1 else []
        first_column_by_name = {
            name: column
            for column, name in reversed(header)
            if name in required_columns
        }
        extra_columns = {
            column: name
            for column, name in header
            if extras and name and first_column_by_name.get(name) != column
        }
        selected_columns, values_by_row, last_row = (
            [*first_column_by_name.values(), *extra_columns],
            {},
            1,
        )
        for row_number, cells in chain([first_row], rows):
            last_row = max(last_row, row_number)
            if row_number == 1 or not headers_only:
                values_by_row[row_number] = [
                    cells.get(column) for column in selected_columns
                ]

        def build_record(row_number: int) -> dict:
            values = values_by_row.pop(row_number, [None] * len(selected_columns))
            cells = list(zip(first_column_by_name, values))
            extra_cells = list(
                zip(extra_columns.values(), values[len(first_column_by_name) :])
            )
            return {
                "sheet_row": row_number,
                "last_row": last_row,
                "cells": cells,
                "extras": extra_cells,
            }

        return map(build_record, range(1, 2 if headers_only else last_row + 1))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_metadata = batch.drop_columns("content")
            for index, (kind, content) in enumerate(
                zip(batch["kind"], batch["content"])
            ):
                try:
                    records = parse_sheet(
                        content.as_py(), REQUIRED_COLUMNS.get(kind.as_py(), ())
                    )
                except MemoryError:
                    raise
                except Exception as error:
                    # Corrupt files can raise almost any zip, zlib or XML error, and must not fail the job.
                    records = iter(
                        [
                            {
                                "sheet_row": 1,
                                "last_row": 1,
                                "error": f"{type(error).__name__}: {error}",
                            }
                        ]
                    )
                while chunk := list(islice(records, _ROWS_PER_BATCH)):
                    columns = (
                        file_metadata.take([index] * len(chunk)).columns
                        + pa.array(chunk, pa.struct(_DECODED_SCHEMA)).flatten()
                    )
                    yield pa.record_batch(
                        columns, file_metadata.schema.names + _DECODED_SCHEMA.names
                    )

    return decode_batches
