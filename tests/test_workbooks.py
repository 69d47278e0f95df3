"""Tests for workbook parsing and ingestion. The corrupt files are synthetic."""

from stayledger.bookings.schema import BOOKING_COLUMNS, REQUIRED_COLUMNS
from stayledger.plans.batch.run import workbook_batch_run
from stayledger.plans.intake.uploads import workbook_ingest, workbook_intake_check
from stayledger.sources.tables import NULL_TEXTS
from tests.support.compare import (
    assert_matches_job_sql,
    assert_same_rows,
    column,
    connect,
    rows,
)
from tests.support.inputs import VALID_BOOKING, write_tables
from tests.support.workbooks import (
    CUSTOM_DATE_STYLE,
    DATE_STYLE,
    PRICE_STYLE,
    RawXmlCell,
    reference_read_cells,
    make_styled_cell,
    make_workbook,
    make_workbook_from_records,
)


def write_workbook_uploads(data_dir, *contents) -> str:
    return write_tables(
        data_dir, raw_workbooks=[{"content": content} for content in contents]
    )


def assert_cells_read_as(spark, data_dir, cases: list[tuple], **options) -> None:
    content = make_workbook_from_records(
        [VALID_BOOKING | {"revenue": cell} for cell, _ in cases], **options
    )
    actual = column(
        workbook_ingest(spark, write_workbook_uploads(data_dir, content)),
        "revenue",
        order_by="sheet_row",
    )
    assert actual == [expected for _, expected in cases]


def reference_read_table(data_dir: str, kind: str) -> list[dict]:
    """Return the rows of all loadable workbooks of the given kind in `data_dir`, in source order."""
    records = []
    query = f"SELECT workbook_id, content FROM raw_workbooks WHERE path LIKE '%/{kind}.xlsx' ORDER BY 1"
    for workbook_id, content in connect(data_dir).sql(query).fetchall():
        cells = reference_read_cells(content) or {1: {}}
        column_letters = {name: letter for letter, name in reversed(cells[1].items())}
        if set(REQUIRED_COLUMNS[kind]) <= set(column_letters):
            for sheet_row in range(2, max(cells) + 1):
                raw_values = {
                    name: cells.get(sheet_row, {}).get(column_letters[name])
                    for name in REQUIRED_COLUMNS[kind]
                }
                values = {
                    name: None if text in NULL_TEXTS else text
                    for name, text in raw_values.items()
                }
                records.append(
                    {"workbook_id": workbook_id, "sheet_row": sheet_row, **values}
                )
    return records


def test_parses_text_cells(spark, tmp_path):
    assert_cells_read_as(
        spark,
        tmp_path,
        [
            (" a <b> & c\r\n", " a <b> & c\r\n"),
            ("007", "007"),
            (RawXmlCell(' t="inlineStr"><is><t>inline</t></is>'), "inline"),
            (
                RawXmlCell(
                    ' t="inlineStr"><is><r><t>R 1</t></r><r><rPr/><t>00</t></r><rPh><t>hint</t></rPh></is>'
                ),
                "R 100",
            ),
            (RawXmlCell(' t="str"><f>A1</f><v>computed</v>'), "computed"),
            (RawXmlCell(' t="b"><v>1</v>'), "True"),
            (RawXmlCell(' t="e"><f>1/0</f><v>#DIV/0!</v>'), None),
            (None, None),
            *((text, None) for text in NULL_TEXTS),
            ("N/A ", "N/A "),
        ],
    )


def test_numeric_cells_are_read_as_shortest_decimal_strings(spark, tmp_path):
    assert_cells_read_as(
        spark,
        tmp_path,
        [
            (1400.0, "1400"),
            (-0.0, "0"),
            (1e22, "10000000000000000000000"),
            (1.5e-7, "0.00000015"),
            (RawXmlCell("><v>0.10000000000000001</v>"), "0.1"),
            (RawXmlCell("><f>2*3</f><v>6</v>"), "6"),
            (make_styled_cell(45000.5, PRICE_STYLE), "45000.5"),
        ],
    )


def test_date_cells_use_workbook_date_system(spark, tmp_path):
    assert_cells_read_as(
        spark,
        tmp_path / "1900",
        [
            (make_styled_cell(45360, DATE_STYLE), "2024-03-09 00:00:00"),
            (
                make_styled_cell(45360.583333333, CUSTOM_DATE_STYLE),
                "2024-03-09 14:00:00",
            ),
            (make_styled_cell(45360.999999, DATE_STYLE), "2024-03-10 00:00:00"),
            (make_styled_cell(1, DATE_STYLE), "1900-01-01 00:00:00"),
            (make_styled_cell(61, DATE_STYLE), "1900-03-01 00:00:00"),
            (make_styled_cell(1e12, DATE_STYLE), None),
            (RawXmlCell(' t="d"><v>2024-03-09T14:00:00Z</v>'), "2024-03-09 14:00:00"),
        ],
    )
    assert_cells_read_as(
        spark,
        tmp_path / "1904",
        [(make_styled_cell(43898, DATE_STYLE), "2024-03-09 00:00:00")],
        from_1904=True,
    )


def test_resolves_columns_by_name_and_preserves_blank_row_positions(spark, tmp_path):
    header = list(reversed(BOOKING_COLUMNS))
    values = [VALID_BOOKING[name] for name in header]
    padding = [None] * 25
    padded_workbook = make_workbook(
        [[*padding, *header, "revenue"], [], [*padding, *values, "second"], [""]]
    )
    workbook_without_cell_refs = make_workbook([header, values], addresses=False)
    booking = tuple(VALID_BOOKING.values())
    assert_same_rows(
        workbook_ingest(
            spark,
            write_workbook_uploads(
                tmp_path, padded_workbook, workbook_without_cell_refs
            ),
        ),
        [(1, 2, *[None] * 10), (1, 3, *booking), (2, 2, *booking)],
    )


def test_ingests_all_rows_of_large_sheet(spark, tmp_path):
    content = make_workbook([BOOKING_COLUMNS, *([f"B{n}"] for n in range(2, 25_001))])
    ingested_df = workbook_ingest(spark, write_workbook_uploads(tmp_path, content))
    assert rows(ingested_df, "count(*)", "count_if(booking_id = 'B' || sheet_row)") == [
        (24_999, 24_999)
    ]


def test_intake_check_reports_validation_status_per_file(spark, tmp_path):
    valid_workbook = make_workbook_from_records([VALID_BOOKING, VALID_BOOKING])
    unreadable = ("bookings", "unreadable", None, None)
    cases = [
        ("bookings.xlsx", valid_workbook, ("bookings", "ok", None, 2)),
        (
            "x/fx_rates.xlsx",
            make_workbook([["exchange_rate", "currency"]]),
            ("fx_rates", "ok", None, 0),
        ),
        ("x/Bookings.xlsx", valid_workbook, (None, "unknown_kind", None, None)),
        (
            "x/fx_rates.xlsx",
            make_workbook([["Currency"]]),
            ("fx_rates", "missing_columns", "currency,exchange_rate", None),
        ),
        (
            "x/fx_rates.xlsx",
            make_workbook([]),
            ("fx_rates", "missing_columns", "currency,exchange_rate", None),
        ),
        *(
            ("x/bookings.xlsx", content, unreadable)
            for content in (None, b"", b"<html/>", valid_workbook[:-40])
        ),
        ("x/bookings.xlsx", make_workbook([], sheet_xml="<row><c>"), unreadable),
        (
            "x/bookings.xlsx",
            make_workbook([], sheet_xml='<row r="4000000000"><c><v>1</v></c></row>'),
            unreadable,
        ),
        (
            "x/bookings.xlsx",
            make_workbook_from_records(
                [VALID_BOOKING, {"revenue": RawXmlCell(' t="s"><v>999</v>')}]
            ),
            unreadable,
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_workbooks=[
            {"path": path, "content": content} for path, content, _ in cases
        ],
    )
    report_df = workbook_intake_check(spark, data_dir).orderBy("workbook_id")
    assert rows(report_df, "kind", "status", "missing_columns", "data_rows") == [
        expected for _, _, expected in cases
    ]
    assert rows(workbook_ingest(spark, data_dir), "workbook_id") == [(1,), (1,)]


def test_sample_uploads_match_reference_reader(spark, sample_dir):
    expected = reference_read_table(sample_dir, "bookings")
    assert expected
    assert_same_rows(
        workbook_ingest(spark, sample_dir), [tuple(row.values()) for row in expected]
    )
    report_df = workbook_intake_check(spark, sample_dir).where("kind = 'bookings'")
    assert rows(report_df, "sum(data_rows)") == [(len(expected),)]


def test_workbook_batch_run_matches_booking_batch_run_on_same_rows(
    spark, sample_dir, tmp_path
):
    reference_dir = write_tables(
        tmp_path,
        **{
            f"raw_{kind}": reference_read_table(sample_dir, kind)
            for kind in REQUIRED_COLUMNS
        },
    )
    modelled_df = workbook_batch_run(spark, sample_dir)
    assert modelled_df.columns[:2] == ["workbook_id", "sheet_row"]
    assert_matches_job_sql(
        modelled_df.drop("workbook_id", "sheet_row"), "booking_batch_run", reference_dir
    )
