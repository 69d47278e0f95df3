"""Date parsing and length-of-stay expressions. All are independent of the session time zone."""

from stayledger.functions.sql import case_when, literal, literals, when
from stayledger.functions.text import trim

# Years outside this range are placeholders, such as 9999-12-31. The range also bounds every
# per-day or per-month table in the library: it spans fewer than 214,000 days.
FIRST_YEAR = 1678
LAST_YEAR = 2261

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# A cast alone would also accept "45670" as a year and "2024-3" as a month.
_ISO_REGEX = r"^\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?+\z"
_DAY_FIRST_REGEX = r"^(\d\d?+)/(\d\d?+)/(\d{4})\z"
_ISO_PATTERN = literal(_ISO_REGEX)
_DAY_FIRST_PATTERN = literal(_DAY_FIRST_REGEX)
_ISO_OR_DAY_FIRST_PATTERN = literal(f"{_ISO_REGEX}|{_DAY_FIRST_REGEX}")
_ISO_T_PATTERN = literal(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z")
_COMPACT_PATTERN = literal(r"^(\d{4})(\d\d)(\d\d)\z")
_MONTH_NAME_PATTERN = literal(r"^(?:\d\d? [A-Za-z]{3,9}|[A-Za-z]{3,9} \d\d?,) \d{4}\z")
_SERIAL_DATE_PATTERN = literal(r"^\d{5}\z")


def parse_date(cell: str) -> str:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or day/month/year as a timestamp, ignoring padding; else null."""
    day = f"substring_index({cell}, '/', 1)"
    month = f"substring_index(substring_index({cell}, '/', 2), '/', -1)"
    # The first two branches are fast paths for values that need no trimming.
    return _to_bounded_timestamp(
        case_when(
            [
                (f"{cell} RLIKE {_ISO_PATTERN}", cell),
                (
                    f"{cell} RLIKE {_DAY_FIRST_PATTERN}",
                    f"concat(substr({cell}, -4), '-', {month}, '-', {day})",
                ),
                (
                    f"{trim(cell)} RLIKE {_ISO_OR_DAY_FIRST_PATTERN}",
                    f"regexp_replace({trim(cell)}, {_DAY_FIRST_PATTERN}, '$3-$2-$1')",
                ),
            ]
        )
    )


def is_iso_timestamp(text: str) -> str:
    """Check whether the untrimmed text is a valid ``yyyy-MM-dd[ HH:mm:ss]`` in year 1 or later."""
    return f"if({text} RLIKE {_ISO_PATTERN} AND {text} >= '0001', try_cast({text} AS timestamp_ntz) IS NOT NULL, false)"


def parse_lenient_formats(text: str) -> dict[str, str]:
    """Parse trimmed text with each unambiguous fallback format, keyed by format. At most one result is non-null."""
    month_name = f"lower(regexp_extract({text}, '[A-Za-z]+', 0))"
    short_names = literals(month[:3] for month in MONTH_NAMES)
    month = f"array_position(if(length({month_name}) = 3, array({short_names}), array({literals(MONTH_NAMES)})), {month_name})"
    from_month_name = f"concat(substr({text}, -4), '-', {month}, '-', regexp_extract({text}, '[0-9]+', 0))"
    from_compact = f"regexp_replace({text}, {_COMPACT_PATTERN}, '$1-$2-$3')"
    return {
        "iso_t": _to_bounded_timestamp(when(f"{text} RLIKE {_ISO_T_PATTERN}", text)),
        "compact": _to_bounded_timestamp(
            when(f"{text} RLIKE {_COMPACT_PATTERN}", from_compact)
        ),
        "written": _to_bounded_timestamp(
            when(f"{text} RLIKE {_MONTH_NAME_PATTERN}", from_month_name)
        ),
        "serial": _to_bounded_timestamp(
            when(
                f"{text} RLIKE {_SERIAL_DATE_PATTERN}",
                f"DATE'1899-12-30' + try_cast({text} AS int)",
            )
        ),
    }


def parse_date_leniently(cell: str) -> str:
    """Parse with :func:`parse_date`, falling back to :func:`parse_lenient_formats`."""
    return f"coalesce({parse_date(cell)}, {', '.join(parse_lenient_formats(trim(cell)).values())})"


def swap_day_and_month(timestamp: str) -> str:
    """Swap a timestamp's day and month. Return null if the result would be invalid or unchanged."""
    swapped = f"cast(make_date(year({timestamp}), day({timestamp}), month({timestamp})) AS timestamp_ntz)"
    time_of_day = f"({timestamp} - cast(date({timestamp}) AS timestamp_ntz))"
    return f"if(day({timestamp}) <= 12 AND day({timestamp}) != month({timestamp}), {swapped} + {time_of_day}, NULL)"


def elapsed_days(start: str, end: str) -> str:
    """Count full 24-hour periods between two timestamps: 14:00 on the 1st to 10:00 on the 3rd is one."""
    return f"bigint(extract(DAY FROM {end} - {start}))"


def calendar_days(start: str, end: str) -> str:
    """Count calendar days between two timestamps: 14:00 on the 1st to 10:00 on the 3rd is two."""
    return f"bigint(datediff(date({end}), date({start})))"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(date({timestamp}), 'month')"


def in_year(timestamp: str, year: int) -> str:
    """Check whether a date or timestamp falls in ``year``, using a range to allow predicate pushdown."""
    return (
        f"({timestamp} >= '{year:04d}-01-01' AND {timestamp} < '{year + 1:04d}-01-01')"
    )


def _to_bounded_timestamp(value: str) -> str:
    timestamp = f"try_cast({value} AS timestamp_ntz)"
    return when(
        f"{timestamp} >= TIMESTAMP_NTZ'{FIRST_YEAR}' AND {timestamp} < TIMESTAMP_NTZ'{LAST_YEAR + 1}'",
        timestamp,
    )
