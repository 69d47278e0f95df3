"""The multi-tenant batch pipeline. Each client folder has its own properties, exchange rates and outputs.

The folder is part of every key, so all clients are processed by the same few Spark jobs and the job count
does not grow with the number of clients.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import (
    clean_bookings,
    clean_extra_cells,
    clean_fx_rates,
    clean_properties,
)
from stayledger.bookings.outputs import (
    UNKNOWN_CHANNEL_RULE,
    STAGE_COUNTS,
    kept_rows,
    modelled_rows,
    run_log_lines_sql,
    compute_run_totals,
    summary_lines,
)
from stayledger.bookings.pricing import apply_scoped_fx_rates
from stayledger.bookings.published import PublishedRun
from stayledger.bookings.schema import (
    BOOKING_COLUMNS,
    MODELLED_COLUMNS,
    REQUIRED_COLUMNS,
)
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    ValidationLimits,
    build_booking_rules,
    group_listings_by_property,
    with_nights,
)
from stayledger.functions.money import sum_cents
from stayledger.functions.sql import (
    with_columns,
    case_when,
    literal,
    literals,
    aliased_columns,
)
from stayledger.operators.duplicates import flag_duplicates
from stayledger.operators.joins import join_null_safe
from stayledger.operators.rules import Rule, first_failure_reason
from stayledger.session import run_concurrently
from stayledger.sinks.csv import write_csv, write_csv_per_client
from stayledger.sinks.scratch import stage
from stayledger.sources.tables import ParquetTables
from stayledger.sources.workbooks import (
    decode_workbooks,
    find_workbooks,
    build_intake_report,
    get_sheet_rows,
    with_kind,
)

_FOLDER = "regexp_extract(path, '(?s)^(.*)/', 1)"
# Filesystem-safe name for a client's outputs: the sanitized end of the folder path plus a hash of the full path.
_CLIENT = "regexp_replace(right(folder, 60), '[^A-Za-z0-9]+', '_') || '-' || left(sha2(folder, 256), 16)"
_QUARANTINE_COLUMNS = ("sheet_row", *BOOKING_COLUMNS, "rejection_reason")


def client_folder_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the batch for each folder in the uploaded workbooks table, and return one row of metrics per folder."""
    return run_client_batches(
        ParquetTables(spark, data_dir)["raw_workbooks"],
        PublishedRun.under(spark, out_dir),
        limits,
    )


def xlsx_client_runs(
    spark: SparkSession,
    xlsx_dir: str,
    out_dir: str | None = None,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the batch for each workbook folder at or under ``xlsx_dir``, and return one row of metrics per folder."""
    return run_client_batches(
        find_workbooks(spark, xlsx_dir), PublishedRun.under(spark, out_dir), limits
    )


def run_client_batches(
    uploads: DataFrame, output: PublishedRun, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Overwrite the ``client=...`` output partitions for each folder whose latest workbook of every kind is loadable.

    Other folders keep their previous outputs and get a ``failed_input``; the refused files report gives the cause.
    """
    rules = build_booking_rules(limits)
    files = with_kind(
        with_columns(uploads.select("workbook_id", "path"), folder=_FOLDER)
    )
    latest_ids = (
        files.where("kind IS NOT NULL")
        .groupBy("folder", "kind")
        .agg(*aliased_columns(workbook_id="max(workbook_id)"))
    )
    latest_uploads = uploads.join(
        stage(latest_ids.select("workbook_id")), "workbook_id", "left_semi"
    )
    sheets = stage(
        with_columns(decode_workbooks(latest_uploads, extras=True), folder=_FOLDER)
    )
    folder_status = stage(_check_inputs(files, build_intake_report(sheets)))
    valid_folders = folder_status.where("failed_input IS NULL")

    validated = stage(
        _validate_and_price(sheets.join(valid_folders, "folder", "left_semi"), rules)
    )
    extra_cell_filter = (
        f"cell.value IS NOT NULL AND cell.name NOT IN ({literals(BOOKING_COLUMNS)})"
    )
    aggregated = compute_run_totals(
        validated,
        [*rules, UNKNOWN_CHANNEL_RULE],
        by=["folder"],
        cents=sum_cents(
            "if(rejection_reason IS NULL, revenue_zar, NULL)", times="num_listings"
        ),
        extra_cells=f"sum(if(rejection_reason IS NULL, 0, size(filter(extras, cell -> {extra_cell_filter}))))",
    )
    count_columns = [
        name
        for name in aggregated.columns
        if name not in ("folder", "cents", "reasons")
    ]
    zero_filled = valid_folders.join(aggregated, "folder", "left").fillna(
        0, count_columns
    )
    totals = stage(with_columns(zero_filled, reasons="coalesce(reasons, array())"))

    failures = folder_status.where("failed_input IS NOT NULL").select(
        "folder", "failed_input", "cause"
    )
    _publish(
        validated,
        totals,
        sheets,
        output,
        run_log_lines_sql([*rules, UNKNOWN_CHANNEL_RULE], limits),
    )
    write_csv(failures, output.refused_files)
    metrics = totals.selectExpr(
        "folder",
        "string(NULL) AS failed_input",
        "raw_rows AS booking_rows",
        "property_rows",
        "rate_rows",
        *list(STAGE_COUNTS)[1:],
        "cents / 100 AS total_revenue_zar",
        " + ".join(f"hits_{rule.number}" for rule in rules) + " AS rule_hits",
        "extra_cells",
    )
    return metrics.unionByName(failures.drop("cause"), allowMissingColumns=True)


def _check_inputs(files: DataFrame, intake_report: DataFrame) -> DataFrame:
    """Return each folder's first ``failed_input``, its ``cause``, and the property and exchange rate row counts."""
    status_struct = (
        "struct(concat_ws(': ', status, missing_columns, error) AS cause, data_rows)"
    )
    status_exprs = {
        kind: f"max({status_struct}) FILTER (WHERE kind = {literal(kind)})"
        for kind in REQUIRED_COLUMNS
    }
    by_folder = (
        with_columns(intake_report, folder=_FOLDER)
        .groupBy("folder")
        .agg(*aliased_columns(**status_exprs))
    )
    failure_conditions = {
        kind: f"{kind}.data_rows IS NULL" for kind in REQUIRED_COLUMNS
    }
    return (
        files.select("folder")
        .distinct()
        .join(by_folder, "folder", "left")
        .select(
            "folder",
            *aliased_columns(
                failed_input=case_when(
                    (condition, literal(kind))
                    for kind, condition in failure_conditions.items()
                ),
                cause=case_when(
                    (condition, f"coalesce({kind}.cause, 'absent')")
                    for kind, condition in failure_conditions.items()
                ),
                property_rows="properties.data_rows",
                rate_rows="fx_rates.data_rows",
            ),
        )
    )


def _validate_and_price(sheets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate bookings and convert their revenue. Each folder has one sheet per kind, which bounds rows per key."""
    # Cast the folder to binary so that string cleaning does not modify it.
    sheets = with_columns(sheets, folder="binary(folder)")
    properties = clean_properties(get_sheet_rows(sheets, "properties", ["folder"]))
    rates = clean_fx_rates(
        get_sheet_rows(sheets, "fx_rates", ["folder", "sheet_row AS row_id"])
    )
    bookings = clean_bookings(get_sheet_rows(sheets, "bookings", ["folder", "extras"]))
    flagged = with_nights(
        flag_duplicates(bookings, ["folder", "booking_id"], "sheet_row")
    )
    with_listings = join_null_safe(
        flagged,
        group_listings_by_property(properties, ["folder"]),
        ["folder", "property_id"],
        "left",
    )
    priced = apply_scoped_fx_rates(with_listings, rates, "folder")
    return with_columns(
        priced,
        rejection_reason=first_failure_reason(rules),
        extras=clean_extra_cells(),
        folder="string(folder)",
    )


def _publish(
    validated: DataFrame,
    totals: DataFrame,
    sheets: DataFrame,
    output: PublishedRun,
    log_lines_expr: str,
) -> None:
    folders = totals.select("folder")

    def write_output(
        path: str,
        df: DataFrame,
        order_col: str,
        columns: Sequence[str],
        headers: DataFrame | None = None,
    ) -> None:
        """Write CSV per client. With ``headers``, insert each folder's extra columns before the last column."""

        def build_csv_lines(
            source: DataFrame, line_expr: str, field_exprs: list[str], extras_field: str
        ) -> DataFrame:
            extras_sql = "" if headers is None else f"extras.{extras_field}, "
            fields = f"concat(array({', '.join(field_exprs[:-1])}), {extras_sql}array({field_exprs[-1]}))"
            return source.select(
                *aliased_columns(
                    client=_CLIENT, line=f"bigint({line_expr})", fields=fields
                )
            )

        header_lines = build_csv_lines(
            folders if headers is None else headers,
            "-1",
            [literal(name) for name in columns],
            "name",
        )
        write_csv_per_client(
            header_lines,
            build_csv_lines(
                df, order_col, [f"string({name})" for name in columns], "value"
            ),
            path,
        )

    modelled = modelled_rows(kept_rows(validated), ["folder", "sheet_row"])
    quarantined = validated.where("rejection_reason IS NOT NULL")
    booking_headers = sheets.where("kind = 'bookings' AND sheet_row = 1").join(
        folders, "folder", "left_semi"
    )
    run_log = totals.selectExpr("folder", f"posexplode({log_lines_expr})").select(
        "folder", "pos", "col.*"
    )
    run_concurrently(
        output.spark,
        lambda: write_output(output.bookings, modelled, "sheet_row", MODELLED_COLUMNS),
        lambda: write_output(
            output.quarantine,
            quarantined,
            "sheet_row",
            _QUARANTINE_COLUMNS,
            booking_headers,
        ),
        lambda: write_output(
            output.run_log, run_log, "pos", run_log.drop("pos").columns
        ),
    )
    summary = totals.selectExpr("folder", f"posexplode({summary_lines()})").select(
        "folder", "pos", "col.*"
    )
    write_output(output.summary, summary, "pos", summary.columns[2:])
