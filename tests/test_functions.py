"""Example-based and property-based tests for scalar functions. The invalid values are synthetic."""

import math
import re
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayledger.bookings.cleaning import CHANNEL_ALIASES, CURRENCY_ALIASES
from stayledger.functions import dates, money
from stayledger.functions.numbers import parse_amount, parse_number
from stayledger.functions.sql import literal
from stayledger.functions.text import (
    WHITE_SPACE,
    clean_text,
    map_label,
    significant_digits,
    strip,
)
from tests.support.compare import column, rows

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression: str, cells, data_type: str = "string") -> list:
    return column(
        spark.createDataFrame(list(enumerate(cells)), f"row_id int, cell {data_type}"),
        expression,
    )


def assert_evaluates_to(
    spark, expression: str, expected: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def cells_strategy(*tokens: str):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=6).map("".join),
        min_size=150,
        max_size=150,
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {f"{space}a{space}b{space}": f"a{space}b" for space in WHITE_SPACE}
    expected |= {
        "": "",
        " \t": "",
        None: None,
        "é": "é",
        "x\xa0": "x",
        "\u200bx\u200b": "\u200bx\u200b",
        "~!": "~!",
    }
    assert_evaluates_to(spark, strip("cell"), expected)


def test_only_exact_null_markers_become_null(spark):
    assert_evaluates_to(
        spark,
        clean_text("cell"),
        {"nan": None, " <NA>\t": None, "NaN": "NaN", " ": "", "None ": "None"},
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s a \\d "test"\n'
    assert rows(spark.sql(f"SELECT {literal(text)}")) == [(text,)]


def test_parse_amount_strips_currency_symbols_but_rejects_letters(spark):
    valid_cases = {
        "R 1,200": 1200,
        "$1\xa0400.50": 1400.5,
        "12,5": 125,
        "1.4E+03": 1400,
        "-£5": -5,
        "+.5": 0.5,
        "5.": 5,
    }
    invalid_inputs = [
        "ZAR 100",
        "US$100",
        "r100",
        "12d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "(100)",
        "",
        ".",
        "१२",
        None,
    ]
    assert_evaluates_to(
        spark, parse_amount("cell"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_number_rejects_symbols_and_separators(spark):
    assert_evaluates_to(
        spark,
        parse_number("cell"),
        {"12.0": 12, "1.2E-1": 0.12, "1,200": None, "R 17": None, "1\n": None},
    )


@hypothesis_settings
@given(
    cells=cells_strategy(
        "1",
        "0",
        "25",
        ".",
        ",",
        "-",
        "+",
        "e",
        "E3",
        "R",
        "$",
        " ",
        "\u3000",
        "d",
        "\n",
    )
)
def test_parse_amount_matches_python(spark, cells):
    def reference_parse_amount(cell: str) -> float | None:
        try:
            number = float(re.sub(r"[R$,\s]", "", cell))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    assert evaluate(spark, parse_amount("cell"), cells) == [
        reference_parse_amount(cell) for cell in cells
    ]


@hypothesis_settings
@given(
    cells=cells_strategy("a", "~", "!", "é", "😀", "\u200b", *WHITE_SPACE[:9], "\u3000")
)
def test_strip_matches_python(spark, cells):
    assert evaluate(spark, strip("cell"), cells) == [cell.strip() for cell in cells]


def test_parse_date_accepts_only_iso_and_day_first_formats(spark):
    valid_cases = {
        "1/2/2025": datetime(2025, 2, 1),
        "29/02/2024": datetime(2024, 2, 29),
        "\u30001/2/2025\n": datetime(2025, 2, 1),
        "2025-01-13": datetime(2025, 1, 13),
        "2025-01-13\xa0": datetime(2025, 1, 13),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        "31/02/2025",
        "02/13/2025",
        "16/05/25",
        "2025/01/13",
        "16/05/2025 10:00",
        "2025-1-3",
        "2025-01-13T00:00:00",
        "2025-01-13 24:00:00",
        "2025-01-13 23:59:60",
        "1677-12-31",
        "1/1/2262",
        "45670",
        "today",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, dates.parse_date("cell"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_lenient_date_formats(spark):
    day = datetime(2024, 3, 9)
    expected = dict.fromkeys(
        ["20240309", "9 Mar 2024", "09 MARCH 2024", "mar 9, 2024", "45360"], day
    )
    expected |= {"2024-03-09T14:00:00": day.replace(hour=14)}
    expected |= dict.fromkeys(
        [
            "20241309",
            "30 Feb 2024",
            "9 Marc 2024",
            "9  Mar 2024",
            "4536",
            "9 Mar 1600",
            "abcde",
        ]
    )
    assert_evaluates_to(
        spark,
        f"coalesce({', '.join(dates.parse_lenient_formats('cell').values())})",
        expected,
    )


def test_swapping_day_and_month_keeps_year_and_time(spark):
    expected = {datetime(2025, 9, 3, 2, 30): datetime(2025, 3, 9, 2, 30)}
    expected |= dict.fromkeys([datetime(2025, 3, 13), datetime(2025, 4, 4), None])
    assert_evaluates_to(
        spark, dates.swap_day_and_month("cell"), expected, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("start", "end", "elapsed", "calendar"),
    [
        ("2025-03-01 14:00:00", "2025-03-03 10:00:00", 1, 2),
        ("2025-03-01 09:00:00", "2025-03-01 17:00:00", 0, 0),
        ("2025-03-09 02:30:00", "2025-03-10 02:30:00", 1, 1),
    ],
)
def test_elapsed_and_calendar_days_are_unaffected_by_dst(
    spark, start, end, elapsed, calendar
):
    stay_df = spark.sql(
        f"SELECT TIMESTAMP_NTZ'{start}' AS a, TIMESTAMP_NTZ'{end}' AS b"
    )
    assert rows(
        stay_df, dates.elapsed_days("a", "b"), dates.calendar_days("a", "b")
    ) == [(elapsed, calendar)]


def test_map_label_matches_full_aliases_case_insensitively(spark):
    assert_evaluates_to(
        spark,
        map_label("cell", CURRENCY_ALIASES),
        {"US$": "USD", "Euro ": "EUR", "R": "ZAR", "XYZ": None},
    )
    channels = {
        "O.T.A": "OTA",
        "o.t.a.": None,
        "TRAVEL  agent": "Travel Agent",
        "travel   agent": None,
        None: None,
    }
    assert_evaluates_to(spark, map_label("cell", CHANNEL_ALIASES), channels)


def test_significant_digits(spark):
    assert_evaluates_to(
        spark,
        significant_digits("cell"),
        {"p-042": "42", "P0001040": "1040", "P000": "", "x": ""},
    )


def test_convert_currency_scales_then_rounds_half_to_even(spark):
    assert_evaluates_to(
        spark,
        money.convert_currency("cell", "1D"),
        {0.125: 0.12, 1.015: 1.01, 1e308: None, None: None},
        "double",
    )
    amounts = np.arange(1, 20_001) / 100
    converted = evaluate(
        spark, money.convert_currency("cell", "18.5D"), amounts.tolist(), "double"
    )
    assert converted == np.round(amounts * 18.5, 2).tolist()


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_money_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(50_000, numPartitions=partitions).selectExpr(
        "(id * 7919 + 1) / 100 AS amount"
    )
    expected_total = sum(Decimal(n * 7919 + 1) / 100 for n in range(50_000))
    assert rows(amounts_df, money.sum_money("amount")) == [(float(expected_total),)]
