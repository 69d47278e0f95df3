"""End-to-end tests for the batch run, from input files to published outputs."""

import csv
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.schema import MODELLED_COLUMNS
from stayledger.bookings.validation import ValidationLimits
from stayledger.plans.batch import run
from stayledger.plans.quality.audit import audit_published_files
from stayledger.plans.reports.sql_session import report_on_published
from stayledger.sinks.csv import read_csv, write_csv
from stayledger.sources.files import read_raw_csv, read_raw_inputs
from stayledger.sources.tables import MissingColumnsError, UnusableInputError
from tests.support.compare import assert_same_rows, column, rows
from tests.support.files import read_csv_records, snapshot_mtimes
from tests.support.inputs import PROPERTY, RATE, VALID_BOOKING, write_tables
from tests.support.workbooks import make_workbook, make_workbook_from_records

MALFORMED_REASON = "Malformed record (fields do not match the header)"

# Synthetic notes covering the edge cases of a CSV field.
EDGE_CASE_TEXTS = [
    'a,"b"',
    "line\nbreak",
    "dos\r\nbreak",
    "lone\rreturn",
    "back\\slash\\",
    '"',
    "#1",
    "é😀",
    "x" * 30_000,
]


def read_published_outputs(out_dir) -> dict[str, list[dict]]:
    folders = {
        "clean": "output/bookings_clean",
        "quarantine": "quarantine/bookings_quarantine",
        "summary": "output/data_quality_summary",
    }
    return {
        name: read_csv_records(out_dir / folder) for name, folder in folders.items()
    }


def write_csv_file(path, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        writer = csv.DictWriter(csv_file, list(records[0]))
        writer.writeheader()
        writer.writerows(records)


def write_csv_dimensions(folder) -> None:
    write_csv_file(folder / "properties.csv", [PROPERTY])
    write_csv_file(folder / "fx_rates.csv", [RATE])


def write_files(folder, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_run_publishes_consistent_clean_quarantine_and_summary_outputs(spark, tmp_path):
    bookings = [
        {},
        {"revenue": None},
        {"currency": "XYZ", "booking_channel": "phone"},
        {"currency": None},
    ]
    out_dir = tmp_path / "out"
    modelled_df = run.booking_batch_run(
        spark, write_tables(tmp_path, raw_bookings=bookings), str(out_dir)
    )

    outputs = read_published_outputs(out_dir)
    assert modelled_df.columns == list(MODELLED_COLUMNS) == list(outputs["clean"][0])
    assert [",".join(record.values()) for record in outputs["clean"]] == [
        "B1,P1,Lodge,Kenya,Coast,2025-03-14 00:00:00,2025-03-16 00:00:00,2,2.0,Direct,ZAR,100.0,200.0,1.0,200.0,"
        "2025-01-20 00:00:00"
    ]
    assert {
        record["row_id"]: record["booking_channel"] for record in outputs["quarantine"]
    } == {"2": "Direct", "3": "", "4": "Direct"}
    assert [tuple(record.values()) for record in outputs["summary"]] == [
        ("Total raw rows ingested", "4", "—"),
        ("Rows in clean dataset", "1", "Kept"),
        ("Rows quarantined (total)", "3", "Quarantined"),
        ("Currency unknown or unmappable", "2", "Quarantined"),
        ("Revenue is missing", "1", "Quarantined"),
    ]


def test_run_logs_limits_stage_counts_and_rule_violations(spark, tmp_path):
    bookings = [{"booking_channel": "fax"}, {"booking_id": "B1", "num_guests": "6"}]
    data_dir = write_tables(tmp_path, raw_bookings=bookings, raw_properties=[{}] * 3)
    run.booking_batch_run(
        spark, data_dir, str(tmp_path), limits=ValidationLimits(max_guests=5)
    )
    log_records = read_csv_records(tmp_path / "output/run_log")
    assert {
        record["name"]: int(record["value"])
        for record in log_records
        if record["value"] != "0"
    } == {
        "max_nights": 90,
        "max_guests": 5,
        "property_rows": 3,
        "rate_rows": 2,
        "raw_rows": 2,
        "kept_rows": 1,
        "quarantined_rows": 1,
        "modelled_rows": 3,
        "Duplicate booking_id – second occurrence removed": 1,
        "num_guests > 5 (implausible)": 1,
        "Unknown booking_channel": 1,
    }


def test_rerun_after_failure_overwrites_all_outputs(spark, tmp_path):
    out_dir = tmp_path / "out"
    run.booking_batch_run(
        spark,
        write_tables(tmp_path / "old", raw_bookings=[{}, {}, {"revenue": "0"}]),
        str(out_dir),
    )
    data_dir = write_tables(tmp_path / "new", raw_bookings=[{"booking_id": "N1"}])
    with patch.object(
        run, "summary_lines", side_effect=OSError("power cut")
    ), pytest.raises(OSError):
        run.booking_batch_run(spark, data_dir, str(out_dir))

    run.booking_batch_run(spark, data_dir, str(out_dir))
    outputs = read_published_outputs(out_dir)
    assert [record["booking_id"] for record in outputs["clean"]] == ["N1"]
    assert outputs["quarantine"] == []
    assert [record["count"] for record in outputs["summary"]] == ["1", "1", "0"]


@pytest.mark.parametrize(
    ("table", "name"),
    [
        ("raw_bookings", "revenue"),
        ("raw_properties", "region"),
        ("raw_fx_rates", "exchange_rate"),
    ],
)
def test_missing_column_fails_before_writing_output(spark, tmp_path, table, name):
    data_dir = write_tables(tmp_path, raw_bookings=[{}])
    path = tmp_path / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(name), path)
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(MissingColumnsError, match=name):
        run.booking_batch_run(spark, data_dir, str(tmp_path / "out"))
    assert snapshot_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(("lenient_dates", "nights"), [(False, [2]), (True, [2] * 5)])
def test_lenient_date_parsing_is_opt_in(spark, tmp_path, lenient_dates, nights):
    check_ins = [
        "14/3/2025",
        " 14 Mar 2025",
        "2025-03-14T00:00:00",
        "20250314",
        "45730",
        "03/14/2025",
        "soon",
    ]
    data_dir = write_tables(
        tmp_path, raw_bookings=[{"check_in": check_in} for check_in in check_ins]
    )
    modelled_df = run.booking_batch_run(spark, data_dir, lenient_dates=lenient_dates)
    assert column(modelled_df, "num_nights", order_by="booking_id") == nights


def test_write_csv_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.xlsx").write_text("made-up file of somebody else")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "budget.xlsx").exists()


def test_edge_case_text_round_trips_through_quarantine_csv(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_bookings=[{"revenue": None, "notes": text} for text in EDGE_CASE_TEXTS],
    )
    quarantine_df = run.quarantine_export(spark, data_dir, str(tmp_path / "out"))
    folder = tmp_path / "out/quarantine/bookings_quarantine"
    assert sorted(record["notes"] for record in read_csv_records(folder)) == sorted(
        EDGE_CASE_TEXTS
    )
    assert_same_rows(
        read_csv(spark, str(folder), dict(quarantine_df.dtypes)), quarantine_df
    )


def test_edge_case_text_round_trips_in_first_csv_column(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " padded ",
        "text",
        "\ufeffmark",
        "nul\0byte",
        "\0",
        "\x01",
        "null",
        "\\N",
        None,
    ]
    df = spark.createDataFrame(
        [(text, None) for text in texts], "text string, amount double"
    ).coalesce(1)
    write_csv(df, str(tmp_path / "table"))
    assert_same_rows(read_csv(spark, str(tmp_path / "table"), dict(df.dtypes)), df)


def test_published_csv_supports_schema_inference(spark, tmp_path):
    df = spark.sql(
        "SELECT 'B1' AS id, 2 AS nights, 1.5D AS amount, TIMESTAMP_NTZ'2025-03-09 02:30:00' AS moment"
    )
    write_csv(df, str(tmp_path / "table"))
    loaded_df = read_csv(spark, str(tmp_path / "table"))
    assert [data_type for _, data_type in loaded_df.dtypes] == [
        "string",
        "int",
        "double",
        "timestamp",
    ]


def test_csv_inputs_are_ordered_by_path_and_keep_extra_columns(spark, tmp_path):
    booking = VALID_BOOKING | {"guest.name": " Ada ", "country": "N/A"}
    write_csv_file(tmp_path / "bookings.csv/b.csv", [booking | {"revenue": "3"}] * 20)
    write_csv_file(
        tmp_path / "bookings.csv/a.csv",
        [booking | {"revenue": "1"}, booking | {"revenue": "2"}],
    )
    write_csv_file(tmp_path / "properties.csv", [PROPERTY])
    write_csv_file(tmp_path / "fx_rates.csv", [RATE | {"exchange_rate": "9"}, RATE])

    modelled_df = run.booking_batch_run(
        spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "apart")
    )
    assert rows(modelled_df, "revenue_zar", "country") == [(1.0, "Kenya")]
    quarantined = read_csv_records(tmp_path / "apart/bookings_quarantine")
    assert len(quarantined) == 21
    assert {(record["guest.name"], record["country"]) for record in quarantined} == {
        ("Ada", "")
    }


def test_source_order_is_preserved_across_csv_partitions(spark, tmp_path, settings):
    write_csv_file(tmp_path / "numbers.csv", [{"number": n} for n in range(5000)])
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    numbers_df = read_raw_csv(spark, str(tmp_path / "numbers.csv"), multi_line=False)
    assert numbers_df.rdd.getNumPartitions() > 10
    assert (
        column(numbers_df, "int(number)")
        == column(numbers_df, "row_id.record - 1")
        == list(range(5000))
    )


def test_csv_row_ids_are_stable_when_parallelism_changes_mid_run(
    spark, tmp_path, settings
):
    for file_index in range(8):
        bookings = [
            VALID_BOOKING | {"booking_id": f"B{n}", "revenue": str(file_index + 1)}
            for n in range(40)
        ]
        write_csv_file(tmp_path / f"bookings.csv/{file_index}.csv", bookings)
    write_csv_dimensions(tmp_path)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "2",
        }
    )
    valid_df = BookingFlow(read_raw_inputs(spark, str(tmp_path))).kept
    settings({"spark.sql.files.minPartitionNum": "8"})
    assert rows(valid_df, "revenue") == [(1.0,)] * 40


def test_malformed_csv_record_is_quarantined_with_position_and_raw_text(
    spark, tmp_path
):
    valid_line = ",".join(VALID_BOOKING.values())
    lines = [
        ",".join(VALID_BOOKING),
        valid_line.replace(",200,", ",1,400.00,"),
        "B9,P1",
        valid_line,
        valid_line.replace("B1", ""),
    ]
    (tmp_path / "bookings.csv").write_text("\n".join(lines))
    write_csv_dimensions(tmp_path)
    modelled_df = run.booking_batch_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        modelled_df.select("booking_id", "revenue"), [("B1", 200.0), (None, 200.0)]
    )
    quarantined = read_published_outputs(tmp_path / "out")["quarantine"]
    assert sorted(
        (r["record"], r["malformed_record"], r["rejection_reason"]) for r in quarantined
    ) == [("1", lines[1], MALFORMED_REASON), ("2", lines[2], MALFORMED_REASON)]

    (tmp_path / "fx_rates.csv").write_text("currency,exchange_rate\nUSD,18,5\n")
    with pytest.raises(UnusableInputError, match="Record 1 of .*fx_rates.csv"):
        run.booking_batch_run(spark, str(tmp_path), str(tmp_path / "out"))


def test_typed_parquet_without_row_ids_is_read_as_strings_in_file_order(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path)
    typed_bookings = [
        VALID_BOOKING | {"revenue": revenue, "num_guests": 2} for revenue in (1e7, 5.5)
    ]
    pq.write_table(
        pa.Table.from_pylist(typed_bookings), tmp_path / "raw_bookings.parquet"
    )
    assert rows(
        run.booking_batch_run(spark, data_dir), "revenue_zar", "num_guests"
    ) == [(1e7, 2.0)]


def test_folder_run_unions_workbooks_and_reports_invalid_files(spark, tmp_path):
    uploads = {
        "a/bookings.xlsx": make_workbook_from_records(
            [VALID_BOOKING | {"revenue": 100}, {}, VALID_BOOKING | {"booking_id": "B2"}]
        ),
        "a/fx_rates.xlsx": make_workbook_from_records([RATE | {"exchange_rate": 9}]),
        "b/bookings.xlsx": make_workbook_from_records(
            [VALID_BOOKING | {"notes": "resent"}]
        ),
        "b/fx_rates.xlsx": make_workbook_from_records([RATE | {"exchange_rate": 2}]),
        "b/properties.xlsx": make_workbook_from_records([PROPERTY]),
        "c/bookings.xlsx": b"made-up bytes that are no workbook",
        "c/properties.xlsx": make_workbook_from_records([{"property_id": "P1"}]),
    }
    modelled_df = run.xlsx_folder_run(
        spark, write_files(tmp_path / "in", uploads), str(tmp_path / "out")
    )
    assert sorted(rows(modelled_df, "booking_id", "sheet_row", "revenue_zar")) == [
        ("B1", 2, 200.0),
        ("B2", 4, 400.0),
    ]
    quarantined = read_published_outputs(tmp_path / "out")["quarantine"]
    assert sorted(
        (r["workbook_id"][-15:], r["sheet_row"], r["notes"]) for r in quarantined
    ) == [("a/bookings.xlsx", "3", ""), ("b/bookings.xlsx", "2", "resent")]
    rejected_files = read_csv_records(tmp_path / "out/quarantine/refused_files")
    assert sorted(
        (record["status"], record["error"][:10]) for record in rejected_files
    ) == [("missing_columns", ""), ("unreadable", "BadZipFile")]

    assert rows(
        report_on_published(spark, str(tmp_path / "out")), "sum(issue_count)"
    ) == [(0,)]
    (top_property,) = read_csv_records(
        tmp_path / "out/reports/top_properties_by_revenue"
    )
    assert list(top_property.values()) == ["Lodge", "Kenya", "600.0", "2"]
    assert (
        dict(rows(audit_published_files(spark, str(tmp_path / "out"))))[
            "Duplicate booking_id"
        ]
        == 1
    )


def test_quarantine_keeps_extra_workbook_columns_and_unusable_input_fails_run(
    spark, tmp_path
):
    header = [
        *VALID_BOOKING,
        "guest's ref",
        "Revenue",
        "is_repeat",
        "is_repeat",
        "rejection_reason",
    ]
    uploads = {
        "a/bookings.xlsx": make_workbook_from_records([VALID_BOOKING]),
        "b/bookings.xlsx": make_workbook(
            [header, [*VALID_BOOKING.values(), " G7 ", "NULL", "yes", "no", "none"]]
        ),
        "properties.xlsx": make_workbook_from_records([PROPERTY]),
        "fx_rates.xlsx": make_workbook_from_records([RATE]),
    }
    run.xlsx_folder_run(
        spark, write_files(tmp_path / "in", uploads), str(tmp_path / "out")
    )
    (quarantined_record,) = read_published_outputs(tmp_path / "out")["quarantine"]
    assert list(quarantined_record.items())[-6:-1] == [
        ("Revenue_", ""),
        ("guest's ref", "G7"),
        ("is_repeat", "yes"),
        ("is_repeat_", "no"),
        ("rejection_reason_", "none"),
    ]

    mtimes_before = snapshot_mtimes(tmp_path / "out")
    write_files(
        tmp_path / "in", {"properties.xlsx": b"made-up bytes that are no workbook"}
    )
    with pytest.raises(
        UnusableInputError, match="no usable properties.xlsx.*BadZipFile"
    ):
        run.xlsx_folder_run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert snapshot_mtimes(tmp_path / "out") == mtimes_before


def test_malformed_upload_records_get_own_reason_and_do_not_affect_deduplication(
    spark, tmp_path
):
    line_without_id = ",".join(VALID_BOOKING.values()).replace("B1", "")
    content = "\n".join(
        [
            ",".join(VALID_BOOKING),
            "too,few",
            f"{line_without_id},too many",
            line_without_id,
        ]
    )
    data_dir = write_tables(tmp_path, raw_csv_files=[{"content": content}])
    modelled_df = run.csv_batch_run(spark, data_dir, out_dir=str(tmp_path))
    assert rows(modelled_df, "record_no", "booking_id") == [(3, None)]
    assert [
        (record["issue"], record["count"])
        for record in read_published_outputs(tmp_path)["summary"][2:]
    ] == [("Rows quarantined (total)", "2"), (MALFORMED_REASON, "2")]
    quarantined = read_published_outputs(tmp_path)["quarantine"]
    assert sorted(
        (record["record_no"], record["malformed_record"]) for record in quarantined
    ) == [("1", "too,few"), ("2", f"{line_without_id},too many")]


def test_csv_uploads_are_parsed_with_per_file_headers(spark, tmp_path):
    write_csv_file(tmp_path / "in/1.csv", [VALID_BOOKING])
    reordered = {
        "notes": ' late, "VIP" ',
        **dict(reversed(VALID_BOOKING.items())),
        "guest_ref": "G7",
    }
    write_csv_file(tmp_path / "in/2.csv", [reordered, reordered | {"booking_id": "B2"}])
    write_csv_file(tmp_path / "in/3.csv", [{"booking_id": "B3"}])
    modelled_df = run.csv_batch_run(
        spark, write_tables(tmp_path), str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert sorted(rows(modelled_df, "right(csv_id, 5)", "record_no")) == [
        ("1.csv", 1),
        ("2.csv", 2),
    ]
    assert [
        record["path"][-5:]
        for record in read_csv_records(tmp_path / "out/quarantine/refused_files")
    ] == ["3.csv"]
    (duplicate,) = read_published_outputs(tmp_path / "out")["quarantine"]
    assert (duplicate["notes"], duplicate["guest_ref"]) == ('late, "VIP"', "G7")
