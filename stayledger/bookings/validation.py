"""Validation rules that determine whether a cleaned booking is accepted or quarantined."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayledger.bookings.schema import IS_MALFORMED, row_identity_sql
from stayledger.functions.dates import elapsed_days
from stayledger.functions.sql import with_columns, literal, aliased_columns
from stayledger.operators.duplicates import flag_duplicates
from stayledger.operators.joins import lookup
from stayledger.operators.rules import Rule, first_failure_reason

DUPLICATE_RULE = 1
NIGHTS_RULE = 5
MISSING_GUESTS_RULE = 8
GUESTS_RULE = 9
ORPHAN_RULE = 10


@dataclass(frozen=True)
class ValidationLimits:
    """Maximum plausible stay length and guest count, given as numbers or as names of columns with per-row limits."""

    max_nights: int | str = 90
    max_guests: int | str = 30


DEFAULT_LIMITS = ValidationLimits()

# Malformed records have no values to validate, so this rule comes first for sources that can produce them.
MALFORMED_RULE = Rule(
    0, IS_MALFORMED, literal("Malformed record (fields do not match the header)")
)


def build_booking_rules(
    limits: ValidationLimits = DEFAULT_LIMITS, without: Collection[int] = ()
) -> list[Rule]:
    """Build the eleven rules in priority order, excluding the rule numbers in ``without``.

    In addition to the cleaned columns, the rules require ``is_repeat``, ``num_nights`` and ``num_listings``.
    """
    max_nights = limits.max_nights
    max_guests = limits.max_guests
    # These reason strings are published in the quarantine table, and downstream consumers match on them.
    rules = [
        Rule(
            1, "is_repeat", literal("Duplicate booking_id – second occurrence removed")
        ),
        Rule(2, "check_in IS NULL", literal("check_in could not be parsed")),
        Rule(3, "check_out IS NULL", literal("check_out could not be parsed")),
        Rule(4, "check_out <= check_in", literal("check_out on or before check_in")),
        Rule(
            5,
            f"num_nights > {max_nights}",
            f"concat('Stay length > ', {max_nights}, ' nights (implausible outlier)')",
        ),
        Rule(6, "revenue IS NULL", literal("Revenue is missing")),
        Rule(7, "revenue <= 0", literal("Revenue is zero or negative")),
        Rule(8, "num_guests IS NULL", literal("num_guests is missing")),
        Rule(
            9,
            f"num_guests > {max_guests}",
            f"concat('num_guests > ', {max_guests}, ' (implausible)')",
        ),
        Rule(
            10,
            "num_listings IS NULL",
            literal("property_id not found in properties table"),
        ),
        Rule(11, "currency IS NULL", literal("Currency unknown or unmappable")),
    ]
    return [rule for rule in rules if rule.number not in without]


def get_rejection_reason(rule_number: int) -> str:
    """Return a rule's rejection reason as a SQL expression, using the default limits."""
    return build_booking_rules()[rule_number - 1].reason


def group_listings_by_property(
    properties: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per property, with its ``num_listings`` and an array of details in ``listings``."""
    grouped = properties.where("property_id IS NOT NULL").groupBy(
        *within, "property_id"
    )
    return grouped.agg(
        *aliased_columns(
            num_listings="count(*)",
            listings="collect_list(struct(property_name, country, region))",
        )
    )


def with_listings(
    bookings: DataFrame, properties: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add ``num_listings``, the number of matching rows in ``properties``, or null if there are none.

    If building ``bookings`` requires a shuffle, pass the pre-shuffle DataFrame as ``source`` for hot key detection.
    """
    listings = group_listings_by_property(properties).drop("listings")
    return lookup(
        bookings,
        listings,
        "property_id",
        spread_by=row_identity_sql(bookings.columns),
        source=source,
    )


def with_nights(bookings: DataFrame) -> DataFrame:
    """Add ``num_nights``, the number of complete 24-hour periods between check-in and check-out."""
    return with_columns(bookings, num_nights=elapsed_days("check_in", "check_out"))


def apply_rules(
    bookings: DataFrame,
    properties: DataFrame,
    rules: Sequence[Rule],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``num_listings``, ``num_nights`` and ``rejection_reason``, which is null for valid rows."""
    return with_columns(
        with_nights(with_listings(bookings, properties, source)),
        rejection_reason=first_failure_reason(rules),
    )


def validate_bookings(
    bookings: DataFrame,
    properties: DataFrame,
    rules: Sequence[Rule],
    *,
    position: str = "row_id",
    within: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Flag duplicate booking ids, then apply the rules.

    A row is a duplicate if another row has the same booking id and ``within`` values and a smaller ``position``.
    If ``bookings`` is only the latest batch or a filtered subset, pass the full dataset to check against as ``among``.
    """
    flagged_df = flag_duplicates(bookings, [*within, "booking_id"], position, among)
    return apply_rules(flagged_df, properties, rules, source=bookings)


def validate_without_duplicate_check(
    bookings: DataFrame,
    properties: DataFrame,
    limits: ValidationLimits = DEFAULT_LIMITS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply every rule except the duplicate check, for rows that are deduplicated elsewhere."""
    return apply_rules(
        bookings,
        properties,
        build_booking_rules(limits, without=[DUPLICATE_RULE]),
        source,
    )
