"""The end-to-end batch pipeline: read raw inputs and write modelled bookings, quarantine and quality summary as CSV."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import clean_extra_cells
from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.outputs import (
    UNKNOWN_CHANNEL_RULE,
    quarantined_rows,
    run_log_lines_sql,
    compute_run_totals,
    summary_lines,
)
from stayledger.bookings.published import PublishedRun
from stayledger.bookings.schema import IS_MALFORMED, REQUIRED_COLUMNS
from stayledger.bookings.validation import DEFAULT_LIMITS, ValidationLimits
from stayledger.functions.sql import with_columns, identifier, literal
from stayledger.session import run_concurrently
from stayledger.sinks.csv import write_csv
from stayledger.sinks.scratch import checkpoint, stage
from stayledger.sources.csv_extracts import (
    parse_csv_records,
    find_csv_extracts,
    find_skipped_extracts,
)
from stayledger.sources.files import read_raw_inputs
from stayledger.sources.tables import ParquetTables, UnusableInputError
from stayledger.sources.workbooks import (
    decode_workbooks,
    find_workbooks,
    build_intake_report,
    get_sheet_rows,
)

log = logging.getLogger(__name__)

# If the combined input files have more distinct extra columns than this, they are written as a single JSON column.
MAX_EXTRA_COLUMNS = 500


def publish_run(
    flow: BookingFlow,
    output: PublishedRun,
    carry: Sequence[str] = (),
    extras: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a flow's outputs and return its modelled rows, with the ``carry`` passthrough columns first.

    Bookings are validated once and materialized to shared storage, so outputs stay consistent after executor loss,
    and bad input fails the run before existing output is overwritten. The summary is written last. ``extras`` maps
    SQL expressions over the validated rows to their column headers in the quarantine output.
    """
    modelled = flow.modelled_from_saved(carry)
    _, _, totals = run_concurrently(
        output.spark,
        lambda: output.write_tables(modelled, flow),
        lambda: write_csv(
            _flatten_quarantine(flow.saved.drop(*carry), extras or {}),
            output.quarantine,
        ),
        lambda: _publish_run_log(flow, output),
    )
    _publish_summary(totals, output)
    return modelled


def publish_workbook_run(
    sheets: DataFrame,
    output: PublishedRun,
    limits: ValidationLimits,
    lenient_dates: bool,
) -> DataFrame:
    """Combine the loadable decoded workbooks of each kind, run the batch on them, and report the rejected files.

    The quarantine output preserves all extra columns from the booking workbooks.
    """
    tables = {
        f"raw_{kind}": with_columns(
            get_sheet_rows(sheets, kind, ["extras"]),
            row_id="struct(workbook_id, sheet_row)",
        )
        for kind in REQUIRED_COLUMNS
    }
    flow = BookingFlow(tables, limits, lenient_dates)
    _, _, extras = run_concurrently(
        output.spark,
        lambda: write_csv(
            build_intake_report(sheets).where("status != 'ok'"), output.refused_files
        ),
        lambda: flow.saved,
        lambda: _get_extra_columns(
            sheets.where("kind = 'bookings' AND status = 'ok' AND sheet_row = 1")
        ),
    )
    return publish_run(flow, output, ("workbook_id", "sheet_row"), extras)


def booking_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
    lenient_dates: bool = False,
) -> DataFrame:
    """Run the full batch on raw Parquet or CSV tables, overwrite its outputs and return the modelled rows."""
    flow = BookingFlow(read_raw_inputs(spark, data_dir), limits, lenient_dates)
    return publish_run(flow, PublishedRun.under(spark, out_dir, quarantine_dir))


def workbook_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
    lenient_dates: bool = False,
) -> DataFrame:
    """Run the full batch on the uploaded workbooks table. Modelled rows include their source workbook and sheet row."""
    sheets = stage(
        decode_workbooks(ParquetTables(spark, data_dir)["raw_workbooks"], extras=True)
    )
    return publish_workbook_run(
        sheets,
        PublishedRun.under(spark, out_dir, quarantine_dir),
        limits,
        lenient_dates,
    )


def xlsx_folder_run(
    spark: SparkSession,
    xlsx_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
    lenient_dates: bool = False,
) -> DataFrame:
    """Run the whole batch on every bookings.xlsx, properties.xlsx and fx_rates.xlsx in or below a folder.

    If one of the three kinds has no loadable workbook, the run fails and earlier output stays as it is.
    """
    sheets = stage(decode_workbooks(find_workbooks(spark, xlsx_dir), extras=True))
    intake_report = build_intake_report(sheets)
    loadable_kinds = {
        kind
        for (kind,) in intake_report.where("status = 'ok'")
        .select("kind")
        .distinct()
        .collect()
    }
    for kind in REQUIRED_COLUMNS:
        if kind not in loadable_kinds:
            rejected = intake_report.where(f"kind = {literal(kind)}").first()
            cause = (
                f" ({rejected.path}: {rejected.error or f'lacks {rejected.missing_columns}'})"
                if rejected
                else ""
            )
            raise UnusableInputError(f"{xlsx_dir} holds no usable {kind}.xlsx{cause}")
    return publish_workbook_run(
        sheets,
        PublishedRun.under(spark, out_dir, quarantine_dir),
        limits,
        lenient_dates,
    )


def csv_batch_run(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
    lenient_dates: bool = False,
) -> DataFrame:
    """Run the full batch on CSV extracts from the uploads table or ``csv_dir``, using the properties in ``data_dir``.

    The quarantine preserves all extra columns, and lists malformed records with a dedicated reason, position and text.
    """
    tables = ParquetTables(spark, data_dir)
    uploads = find_csv_extracts(spark, csv_dir) if csv_dir else tables["raw_csv_files"]
    records = stage(parse_csv_records(uploads, extras=True)).withColumnRenamed(
        "malformed", IS_MALFORMED
    )
    tables["raw_bookings"] = with_columns(records, row_id="struct(csv_id, record_no)")
    output = PublishedRun.under(spark, out_dir, quarantine_dir)
    flow = BookingFlow(tables, limits, lenient_dates)
    modelled = publish_run(
        flow, output, ("csv_id", "record_no"), _get_extra_columns(records)
    )
    write_csv(find_skipped_extracts(uploads), output.refused_files)
    return modelled


def quarantine_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Publish only the rejected bookings, each with its cleaned values and a single rejection reason."""
    quarantined = stage(
        quarantined_rows(BookingFlow.open(spark, data_dir, limits).judged)
    )
    write_csv(quarantined, PublishedRun.under(spark, out_dir).quarantine)
    return quarantined


def quality_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Publish only the summary: ingested, valid and quarantined row counts, and the count per rejection reason."""
    totals = checkpoint(
        compute_run_totals(BookingFlow.open(spark, data_dir, limits).judged)
    )
    return _publish_summary(totals, PublishedRun.under(spark, out_dir))


def _publish_run_log(flow: BookingFlow, output: PublishedRun) -> DataFrame:
    """Write the run's validation limits, stage row counts and violations per rule, and return its totals."""
    logged_rules = [*flow.rules, UNKNOWN_CHANNEL_RULE]
    inputs = {"property_rows": flow.properties, "rate_rows": flow.fx_rates}
    row_counts = {
        name: table.selectExpr("count(*)").scalar() for name, table in inputs.items()
    }
    totals = checkpoint(
        compute_run_totals(flow.saved, logged_rules).withColumns(row_counts)
    )
    run_log = totals.selectExpr(
        f"inline({run_log_lines_sql(logged_rules, flow.limits)})"
    )
    write_csv(run_log, output.run_log)
    if log.isEnabledFor(logging.INFO):
        log.info("Run log: %s", {row.name: row.value for row in run_log.collect()})
    return totals


def _publish_summary(totals: DataFrame, output: PublishedRun) -> DataFrame:
    summary = totals.selectExpr(f"inline({summary_lines()})")
    write_csv(summary, output.summary)
    return summary


def _get_extra_columns(df: DataFrame) -> dict[str, str]:
    """Map SQL expressions to headers for all columns found in any row's ``extras``. Headers may be duplicated."""
    headers = df.selectExpr("extras.name AS names")
    occurrences_expr = "transform(names, (name, at) -> struct(name, at - size(array_remove(slice(names, 1, at), name))))"
    extra_columns = (
        headers.distinct()
        .selectExpr(f"inline({occurrences_expr})")
        .distinct()
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(extra_columns) > MAX_EXTRA_COLUMNS:
        return {f"to_json({clean_extra_cells()})": "extra_cells"}
    return {
        f"get({clean_extra_cells(f'filter(extras, cell -> cell.name = {literal(name)})')}, {occurrence}).value": name
        for name, occurrence in sorted(extra_columns)
    }


def _flatten_quarantine(validated: DataFrame, extras: Mapping[str, str]) -> DataFrame:
    """Flatten quarantined rows for CSV: expand a struct ``row_id`` into columns and suffix duplicate headers."""
    headers = {f"_extra_{index}": name for index, name in enumerate(extras.values())}
    quarantined = quarantined_rows(
        with_columns(validated, **dict(zip(headers, extras)))
    )
    if dict(quarantined.dtypes)["row_id"].startswith("struct"):
        quarantined = quarantined.selectExpr(
            "row_id.*", *map(identifier, quarantined.columns[1:])
        )
    output_names = []
    used_names = {quarantined.columns[-1]}
    for name in (headers.get(column, column) for column in quarantined.columns[:-1]):
        while name.lower() in used_names:
            name += "_"
        output_names.append(name)
        used_names.add(name.lower())
    return quarantined.toDF(*output_names, quarantined.columns[-1])
