"""Supported PII formats: detection patterns, validation and format-preserving pseudonymisation.

Every ``permute`` function returns None for a match that fails validation. Separators never affect a pseudonym, so
a number or date maps consistently regardless of its formatting.
"""

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from stayledger.llm.feistel import KeyedCycle

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_DIGITS = (string.digits,)
_HEX = (string.digits, "abcdef")
_ALPHANUMERIC = (string.digits, string.ascii_lowercase)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Permutation time is quadratic in the input length, so long credentials are permuted in blocks of this many characters.
_SECRET_BLOCK = 256
_VALID_SSN_PATTERN = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
_VALID_NANP_PATTERN = re.compile(r"\D*[2-9]\d\d\D*[2-9]")


@dataclass(frozen=True)
class PiiFormat:
    """A PII detection pattern and its permutation function. Only the named group ``value`` is replaced."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, KeyedCycle], str | None]


def luhn_remainder(number: str) -> int:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _pseudonymise_card(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Preserve the first digit and the Luhn remainder. A 16-digit number failing Luhn is treated as a mistyped card."""
    number = match["value"]
    remainder = luhn_remainder(number)
    if _count_digits(number) != 16 and (remainder or number[0] not in "23456"):
        return None
    payload = number[0] + next(
        _iter_pseudonym_candidates(
            number[1:-1], _DIGITS, cycle, f"card {number[0]} {remainder}"
        )
    )
    return f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}"


def _pseudonymise_iban(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Preserve the country code and recompute the check digits."""
    iban = match["value"]
    if iban_remainder(iban) != 1:
        return None
    country = iban[:2]
    account = next(
        _iter_pseudonym_candidates(iban[4:], _ALPHANUMERIC, cycle, f"iban {iban[:2]}")
    )
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _pseudonymise_ssn(match: re.Match, cycle: KeyedCycle) -> str | None:
    if not _VALID_SSN_PATTERN.match(match["value"]):
        return None
    return next(
        filter(
            _VALID_SSN_PATTERN.match,
            _iter_pseudonym_candidates(match["value"], _DIGITS, cycle, "ssn"),
        )
    )


def _pseudonymise_nanp_phone(match: re.Match, cycle: KeyedCycle) -> str:
    """Preserve whether the area and exchange codes are valid."""
    is_valid = bool(_VALID_NANP_PATTERN.match(match["value"]))
    candidates = _iter_pseudonym_candidates(match["value"], _DIGITS, cycle, "phone")
    return next(
        number
        for number in candidates
        if bool(_VALID_NANP_PATTERN.match(number)) == is_valid
    )


def _pseudonymise_international_phone(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Preserve the first two digits of the country code."""
    if not 8 <= _count_digits(match[0]) <= 15:
        return None
    return next(
        _iter_pseudonym_candidates(
            match["value"], _DIGITS, cycle, f"phone {match[0][:3]}"
        )
    )


def _pseudonymise_ipv4(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Preserve the number of digits in each octet."""
    if not _is_ip_address(match["value"]):
        return None
    octets = match["value"].split(".")
    ranges = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return ".".join(
        map(
            str,
            next(
                cycle.spellings_after([int(octet) for octet in octets], ranges, "ipv4")
            ),
        )
    )


def _pseudonymise_ipv6(match: re.Match, cycle: KeyedCycle) -> str | None:
    address = match["value"]
    if len(re.findall(r"\w+", address)) < 3 or not _is_ip_address(address):
        return None
    return next(_iter_pseudonym_candidates(address, _HEX, cycle, "ipv6"))


def _pseudonymise_email(match: re.Match, cycle: KeyedCycle) -> str:
    """Preserve punctuation, case, each letter's script and the top-level domain."""
    address = match["value"]
    scripts = [
        _get_alphabet(char) for char in set(address.lower()) if not char.isascii()
    ]
    return next(
        _iter_pseudonym_candidates(address, [*_ALPHANUMERIC, *scripts], cycle, "email")
    )


def _pseudonymise_access_key(match: re.Match, cycle: KeyedCycle) -> str:
    return next(
        _iter_pseudonym_candidates(
            match["value"],
            ("234567", "0189", string.ascii_lowercase),
            cycle,
            "access key",
        )
    )


def _pseudonymise_secret(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Keep hexadecimal values hexadecimal. Values without digits are assumed to be words or variables and skipped."""
    value = match["value"]
    alphabets = (*_HEX, string.ascii_lowercase[6:])
    if not _count_digits(value):
        return None
    blocks = {
        start: value[start : start + _SECRET_BLOCK]
        for start in range(0, len(value), _SECRET_BLOCK)
    }
    return "".join(
        next(_iter_pseudonym_candidates(block, alphabets, cycle, f"secret {start}"))
        for start, block in blocks.items()
    )


def _pseudonymise_date(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Map a date to another in 1900-2099, preserving its format. Ambiguous dates are parsed day first."""
    day_group, month_group = "day", "month"
    if (
        match[month_group].isdigit()
        and int(match[month_group]) > 12
        and match.start(day_group) < match.start(month_group)
    ):
        day_group, month_group = month_group, day_group
    month_names = (
        _MONTHS if match[month_group] in _MONTHS else [name[:3] for name in _MONTHS]
    )
    month = (
        int(match[month_group])
        if match[month_group].isdigit()
        else month_names.index(match[month_group]) + 1
    )
    try:
        parsed_date = date(int(match["year"]), month, int(match[day_group]))
    except ValueError:
        return None
    new_date = FIRST_DAY + timedelta(
        next(
            cycle.after(
                (parsed_date - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
            )
        )
    )

    if match[month_group].isdigit():
        width = min(len(match[day_group]), len(match[month_group]))
        parts = {
            day_group: f"{new_date.day:0{width}}",
            month_group: f"{new_date.month:0{width}}",
            "year": str(new_date.year),
        }
    else:
        parts = {
            day_group: str(new_date.day),
            month_group: month_names[new_date.month - 1],
            "year": str(new_date.year),
        }
    text = match["value"]
    for name in sorted(parts, key=match.start, reverse=True):
        start, end = (offset - match.start("value") for offset in match.span(name))
        text = text[:start] + parts[name] + text[end:]
    return text


def _iter_pseudonym_candidates(
    text: str, alphabets: Sequence[str], cycle: KeyedCycle, tweak: str
) -> Iterator[str]:
    """Yield the successors of ``text`` in the keyed cycle, preserving each character's alphabet and case.

    Characters outside ``alphabets`` are left unchanged.
    """
    symbols = [char.lower() if char.lower().upper() == char else char for char in text]
    domains = [
        next((alphabet for alphabet in alphabets if symbol in alphabet), [symbol])
        for symbol in symbols
    ]
    for candidate in cycle.spellings_after(symbols, domains, tweak):
        yield "".join(
            new if char == symbol else new.upper()
            for char, symbol, new in zip(text, symbols, candidate)
        )


def _get_alphabet(letter: str) -> str:
    """Return the characters in the letter's 128-code-point block that share its character class.

    A character's class is its Unicode category and whether it has a reversible uppercase form.
    """

    def get_char_class(char: str) -> tuple[str, bool]:
        return (
            unicodedata.category(char),
            char.upper() != char and char.upper().lower() == char,
        )

    block_start = ord(letter) // 128 * 128
    target_class = get_char_class(letter)
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 128))
        if get_char_class(char) == target_class
    )


def _count_digits(text: str) -> int:
    return sum(map(str.isdigit, text))


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` with lookarounds that reject matches inside longer numbers, decimals or identifiers."""
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.){pattern}(?![A-Za-z]{{0,8}}\d|\.\d)", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(f'{name}|{name[:3]}' for name in _MONTHS)})"
_CARD = r"\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5})"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
_TEN_DIGITS = (
    r"(?:\(\d{3}\) ?|\d{3}(?(country)[ .-]?|[.-]))\d{3}(?(country)[ .-]?|[ .-])\d{4}"
)
_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"

FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?<![\w.+-])(?P<value>[\w.+-]{1,128}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8})\.[^\W\d_]{2,}"
        ),
        _pseudonymise_email,
    ),
    PiiFormat(
        "secret",
        re.compile(r"\bA[KS]IA(?P<value>[A-Z\d]{16})(?![A-Z\d])", re.ASCII),
        _pseudonymise_access_key,
    ),
    PiiFormat(
        "secret",
        re.compile(
            rf"""{_SECRET_NAME}["']? ?[:=] ?["']?(?P<value>[\w+/-]{{8,}})""", re.ASCII
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "iban", _compile_number_pattern(f"(?P<value>{_IBAN})"), _pseudonymise_iban
    ),
    PiiFormat(
        "card", _compile_number_pattern(f"(?P<value>{_CARD})"), _pseudonymise_card
    ),
    PiiFormat(
        "ssn",
        _compile_number_pattern(r"(?P<value>\d{3}-\d\d-\d{4})"),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(rf"(?P<country>\+1[ .-]?)?(?P<value>{_TEN_DIGITS})"),
        _pseudonymise_nanp_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"\+[2-9]\d?(?P<value>(?:[ ()-]{0,2}\d){6,13})"),
        _pseudonymise_international_phone,
    ),
    PiiFormat(
        "ip_address",
        _compile_number_pattern(r"(?P<value>\d{1,3}(?:\.\d{1,3}){3})"),
        _pseudonymise_ipv4,
    ),
    PiiFormat(
        "ip_address",
        _compile_number_pattern(
            r"(?<!:)(?P<value>(?:[\dA-Fa-f]{0,4}:){2,7}[\dA-Fa-f]{1,4})(?![\w:])"
        ),
        _pseudonymise_ipv6,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            rf"(?P<value>{_YEAR}(?P<gap>[-/]){_MONTH}(?P=gap){_DAY})(?:T\d\d)?"
        ),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(
            f"(?P<value>{_DAY}(?P<gap>[-/.]){_MONTH}(?P=gap){_YEAR})"
        ),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(f"(?P<value>{_DAY} {_MONTH_NAME} {_YEAR})"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(f"(?P<value>{_MONTH_NAME} {_DAY}, {_YEAR})"),
        _pseudonymise_date,
    ),
)

# Every valid value of every format contains a match for this pattern and never spans multiple lines.
PII_PREFILTER_PATTERN = "[0-9@:]|A[KS]IA"
