"""Number parsing. Invalid input yields null, never an error, NaN or infinity."""

import sys

from stayledger.functions.sql import case_when, literal, when
from stayledger.functions.text import WHITE_SPACE

# Currency symbols and the thousands separator, which may appear anywhere in an amount.
AMOUNT_SYMBOLS = "£€$R,"

# A cast alone would also accept "12d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = literal(r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z")
_MAX_DOUBLE = f"{sys.float_info.max}D"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is infinite or NaN."""
    return when(f"{number} >= -{_MAX_DOUBLE} AND {number} <= {_MAX_DOUBLE}", number)


def parse_number(text: str) -> str:
    """Parse a finite ASCII decimal number with an optional sign, decimal point and exponent."""
    return _parse_first_decimal(text)


def parse_amount(cell: str) -> str:
    """Parse an amount after removing symbols and whitespace: ``R 1,200`` is 1200 and ``12,5`` is 125."""
    return _parse_first_decimal(
        cell, f"translate({cell}, {literal(AMOUNT_SYMBOLS + WHITE_SPACE)}, '')"
    )


def _parse_first_decimal(*candidates: str) -> str:
    decimal = case_when(
        (f"{text} RLIKE {_DECIMAL_PATTERN}", text) for text in candidates
    )
    return finite_or_null(f"CAST({decimal} AS double)")
