"""Tests for CSV extract parsing against a character-by-character reference parser. Malformed files are synthetic."""

from random import Random

from stayledger.bookings.schema import BOOKING_COLUMNS
from stayledger.plans.intake.uploads import csv_extract_ingest, csv_type_inference
from stayledger.sources.csv_extracts import parse_csv_records
from stayledger.sources.tables import NULL_TEXTS
from tests.support.compare import assert_same_rows, connect, rows
from tests.support.files import read_csv_records
from tests.support.inputs import write_tables

HEADER = ",".join(BOOKING_COLUMNS)


def reference_split_records(content: str) -> list[list[str] | None]:
    """Return the fields of each record, or None for a record with an unterminated quote."""
    text = content.removeprefix("\ufeff")
    records = []
    fields = [""]
    at_field_start = True
    in_quotes = False
    is_blank = True
    pos = 0
    while pos < len(text):
        step = 1
        if in_quotes and text.startswith('""', pos):
            fields[-1] += '"'
            step = 2
        elif text[pos] == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
            at_field_start = False
            is_blank = False
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            records += [] if is_blank else [fields]
            fields = [""]
            at_field_start = True
            is_blank = True
        elif not in_quotes and text[pos] == ",":
            fields = [*fields, ""]
            at_field_start = True
            is_blank = False
        else:
            fields[-1] += text[pos]
            at_field_start = is_blank = False
        pos += step
    return records if is_blank else [*records, None if in_quotes else fields]


def reference_read_extracts(files, columns) -> list[tuple]:
    parsed_rows = []
    for csv_id, content in files:
        header, *records = reference_split_records(content or "") or [None]
        for record_no, fields in enumerate(
            records if set(columns) <= set(header or ()) else (), 1
        ):
            is_malformed = fields is None or len(fields) != len(header)
            values = [
                "" if is_malformed else fields[header.index(name)] for name in columns
            ]
            parsed_rows.append(
                (
                    csv_id,
                    record_no,
                    is_malformed,
                    *(None if value in NULL_TEXTS else value for value in values),
                )
            )
    return parsed_rows


def test_parser_handles_quotes_line_endings_and_malformed_records(spark):
    content = '\ufeff\n"b",a,b\r\n1, 2 ,x\n\r\n"x,""y""\r\nz",c:\\,\n"N/A","",\nfew\n1,2,3,4\n5"in,6,\n7,8,"open\n9,9,9'
    uploads_df = spark.createDataFrame([(1, content)], "csv_id bigint, content string")
    assert rows(parse_csv_records(uploads_df, ["a", "b"]).drop("csv_id")) == [
        (1, False, " 2 ", "1"),
        (2, False, "c:\\", 'x,"y"\r\nz'),
        (3, False, None, None),
        (4, True, None, None),
        (5, True, None, None),
        (6, False, "6", '5"in'),
        (7, True, None, None),
    ]


def test_random_files_match_reference_parser(spark):
    rng = Random(3)
    headers = ["a,b\n", '"b","a"\r\n', "\ufeffa,b\n", "\r\n\na,b,c\n", "a\n", ""]
    tokens = [
        "x",
        "é😀",
        "NA",
        " ",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\ufeff",
    ]
    files = [
        (n, rng.choice(headers) + "".join(rng.choices(tokens, k=n % 25)))
        for n in range(4000)
    ]
    uploads_df = spark.createDataFrame(
        [*files, (-1, None)], "csv_id bigint, content string"
    )
    assert_same_rows(
        parse_csv_records(uploads_df, ["a", "b"]),
        reference_read_extracts(files, ["a", "b"]),
    )


def test_large_field_is_not_truncated(spark):
    uploads_df = spark.createDataFrame(
        [(1, 'a\n"' + 'x""\r\n' * 300_000 + '"')], "csv_id bigint, content string"
    )
    assert rows(parse_csv_records(uploads_df, ["a"]), "length(a)") == [(1_200_000,)]


def test_sample_uploads_match_reference_parser(spark, sample_dir):
    files = (
        connect(sample_dir).sql("SELECT csv_id, content FROM raw_csv_files").fetchall()
    )
    assert_same_rows(
        csv_extract_ingest(spark, sample_dir),
        reference_read_extracts(files, BOOKING_COLUMNS),
    )


def test_files_missing_required_columns_are_reported(spark, tmp_path):
    contents = [
        HEADER,
        HEADER.replace("revenue", "Revenue").replace("check_in", "arrival")
        + "\n"
        + "," * 9,
        None,
    ]
    data_dir = write_tables(
        tmp_path, raw_csv_files=[{"content": content} for content in contents]
    )
    assert csv_extract_ingest(spark, data_dir, str(tmp_path / "out")).isEmpty()
    assert {
        record["csv_id"]: record["missing_columns"]
        for record in read_csv_records(tmp_path / "out/skipped_files")
    } == {
        "2": "check_in,revenue",
        "3": ",".join(sorted(BOOKING_COLUMNS)),
    }


def test_type_inference_picks_first_type_matching_all_values(spark, tmp_path):
    cases = [
        (["", "NULL"], "empty", 0),
        (["+7", "-" + "9" * 18, ""], "bigint", 2),
        (["1", "9" * 19], "double", 2),
        (["1", ".5", "1E3"], "double", 3),
        (["0001-01-01", "2024-02-29"], "date", 2),
        (["2024-02-29", "2025-03-09 02:30:00"], "timestamp", 2),
        *(
            ([text], "string", 1)
            for text in (
                " 1",
                "1e999",
                "0000-01-01",
                "2025-02-29",
                "2025-01-01 24:00:00",
            )
        ),
        (["1", "2024-02-29"], "string", 2),
    ]
    files = [
        "\n".join([HEADER, "malformed", *(value + "," * 9 for value in values)])
        for values, _, _ in cases
    ]
    data_dir = write_tables(
        tmp_path,
        raw_csv_files=[{"content": text} for text in (*files, f"{HEADER}\nmalformed")],
    )
    inferred_df = csv_type_inference(spark, data_dir)
    assert inferred_df.count() == 10 * len(cases)
    booking_id_types_df = inferred_df.where("column_name = 'booking_id'").orderBy(
        "csv_id"
    )
    assert rows(booking_id_types_df, "inferred_type", "num_values") == [
        case[1:] for case in cases
    ]
