"""Whitespace trimming, missing-value detection and label normalisation."""

from collections.abc import Iterable, Mapping

from stayledger.functions.sql import case_when, literal, literals

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that export tools write for missing values.
MISSING_MARKERS = ("nan", "<NA>")


def strip(cell: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"if({_has_visible_ascii_ends(cell)}, {cell}, {trim(cell)})"


def trim(cell: str) -> str:
    """Trim like :func:`strip`, without the fast path. Trimming by character set is slow, so use this for rare cases."""
    return f"btrim({cell}, {literal(WHITE_SPACE)})"


def is_missing_marker(trimmed: str) -> str:
    """Check whether a trimmed value exactly matches a missing-value marker."""
    return f"{trimmed} IN ({literals(MISSING_MARKERS)})"


def clean_text(cell: str) -> str:
    """Trim the value and convert missing-value markers to null. Empty strings are preserved."""
    return case_when(
        [
            (
                f"{_has_visible_ascii_ends(cell)} AND NOT {is_missing_marker(cell)}",
                cell,
            ),
            (f"NOT {is_missing_marker(trim(cell))}", trim(cell)),
        ]
    )


def has_content(trimmed: str) -> str:
    """Check that a trimmed value is not null, empty or a missing-value marker."""
    return f"coalesce({trimmed} NOT IN ('', {literals(MISSING_MARKERS)}), false)"


def map_label(cell: str, spellings: Mapping[str, Iterable[str]]) -> str:
    """Map a value to its canonical label, ignoring case and surrounding whitespace; null if unrecognised."""
    entries = [
        text
        for label, variants in spellings.items()
        for variant in variants
        for text in (variant.lower(), label)
    ]
    return f"if({cell} IN ({literals(spellings)}), {cell}, map({literals(entries)})[lower({trim(cell)})])"


def significant_digits(cell: str) -> str:
    """Extract the ASCII digits in order and drop leading zeros: ``p-042`` becomes ``42``."""
    return f"trim(LEADING '0' FROM regexp_replace({cell}, '[^0-9]+', ''))"


def _has_visible_ascii_ends(cell: str) -> str:
    """Check whether the value starts and ends with visible ASCII, and so needs no trimming."""
    last_byte = f"substr(CAST({cell} AS binary), -1)"
    return (
        f"{cell} > '!' AND {cell} < '~' AND {last_byte} > X'21' AND {last_byte} < X'7E'"
    )
