"""Validation limits on nights and guests: sensitivity analysis, per-property suggestions and reviewed overrides."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    GUESTS_RULE,
    NIGHTS_RULE,
    ValidationLimits,
    build_booking_rules,
)
from stayledger.functions.money import sum_money
from stayledger.functions.sql import with_columns, case_when, aliased_columns, unpivot
from stayledger.operators.duplicates import keep_latest
from stayledger.operators.joins import join_null_safe, lookup
from stayledger.operators.ranking import percentile_within
from stayledger.operators.rules import (
    first_failed_rule,
    first_failure_reason,
    passes_all_rules,
)
from stayledger.sinks.scratch import checkpoint

CANDIDATE_NIGHT_LIMITS = (14, 30, 60, 90, 120, 180)
CANDIDATE_GUEST_LIMITS = (10, 20, 30, 50)

_OTHER_RULES = build_booking_rules(without=[NIGHTS_RULE, GUESTS_RULE])


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and revenue that each pair of candidate limits would retain.

    Rows are validated once and pre-aggregated into a few hundred buckets, by the highest limits they exceed and
    the first other rule they fail. Only these buckets are then evaluated against each pair.
    """
    flow = BookingFlow.open(spark, data_dir)
    by_bucket = apply_latest_fx_rates(flow.judged, flow.fx_rates).groupBy(
        *aliased_columns(
            other_fault=first_failed_rule(_OTHER_RULES),
            nights_above=_highest_exceeded_limit("num_nights", CANDIDATE_NIGHT_LIMITS),
            guests_above=_highest_exceeded_limit("num_guests", CANDIDATE_GUEST_LIMITS),
        )
    )
    buckets = by_bucket.agg(
        *aliased_columns(num_rows="count(*)", revenue_zar=sum_money("revenue_zar"))
    )
    # Add an empty bucket so that every pair appears in the result even when there are no bookings.
    buckets = buckets.unionByName(
        spark.sql("SELECT 0L AS num_rows"), allowMissingColumns=True
    )

    limit_pairs = ", ".join(
        f"struct({nights}L, {guests}L)"
        for nights, guests in product(CANDIDATE_NIGHT_LIMITS, CANDIDATE_GUEST_LIMITS)
    )
    scenarios = with_columns(
        buckets.selectExpr(
            "*", f"inline(array({limit_pairs})) AS (max_nights, max_guests)"
        ),
        fault=f"""least(
        other_fault,
        if(nights_above >= max_nights, {NIGHTS_RULE}, NULL),
        if(guests_above >= max_guests, {GUESTS_RULE}, NULL)
    )""",
    )
    return scenarios.groupBy("max_nights", "max_guests").agg(
        *aliased_columns(
            kept_rows="sum(if(fault IS NULL, num_rows, 0))",
            quarantined_rows="sum(if(fault IS NULL, 0, num_rows))",
            rejected_for_nights=f"sum(if(fault = {NIGHTS_RULE}, num_rows, 0))",
            rejected_for_guests=f"sum(if(fault = {GUESTS_RULE}, num_rows, 0))",
            kept_revenue_zar=sum_money(
                "if(fault IS NULL, coalesce(revenue_zar, 0), 0)"
            ),
        )
    )


def suggest_property_limits(
    spark: SparkSession, data_dir: str, percent: int = 99, min_rows: int = 30
) -> DataFrame:
    """Suggest limits per property from exact percentiles of its bookings, using the defaults below ``min_rows``."""
    eligible_bookings = BookingFlow.open(spark, data_dir).judged.where(
        passes_all_rules(_OTHER_RULES)
    )
    booking_counts = checkpoint(
        eligible_bookings.groupBy("property_id", "num_nights", "num_guests").count()
    )

    measures = unpivot(
        booking_counts,
        ["property_id", "count"],
        {"nights": "double(num_nights)", "guests": "num_guests"},
    )
    percentiles = percentile_within(
        measures, ["property_id", "column_name"], "value", percent, weight="count"
    )
    has_min_rows = f"max(group_rows) >= {min_rows}"

    def build_limit_expr(measure: str, default: int) -> str:
        return f"if({has_min_rows}, max(value) FILTER (WHERE column_name = '{measure}'), {default})"

    suggestions = percentiles.groupBy("property_id").agg(
        *aliased_columns(
            num_rows="max(group_rows)",
            from_history=has_min_rows,
            suggested_max_nights=f"bigint({build_limit_expr('nights', DEFAULT_LIMITS.max_nights)})",
            suggested_max_guests=build_limit_expr("guests", DEFAULT_LIMITS.max_guests),
        )
    )
    exceeds_limits = (
        "num_nights > suggested_max_nights OR num_guests > suggested_max_guests"
    )
    joined = join_null_safe(booking_counts, suggestions, ["property_id"])
    return joined.groupBy(*suggestions.columns).agg(
        *aliased_columns(rows_over=f"sum(if({exceeds_limits}, count, 0))")
    )


def validate_with_property_limits(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Validate bookings against their property's latest reviewed limits, alongside the result under the defaults."""
    flow = BookingFlow.open(spark, data_dir, limits)
    latest_reviews = keep_latest(
        flow.tables["property_limits"], ["property_id"], ["reviewed_at", "row_id"]
    )
    property_limits = latest_reviews.selectExpr(
        "property_id", "max_nights", "max_guests"
    )
    bookings_with_limits = with_columns(
        lookup(
            flow.judged,
            property_limits,
            "property_id",
            spread_by="row_id",
            source=flow.cleaned,
        ),
        max_nights=f"bigint(coalesce(max_nights, {limits.max_nights}))",
        max_guests=f"bigint(coalesce(max_guests, {limits.max_guests}))",
    )
    property_reason = first_failure_reason(
        build_booking_rules(
            ValidationLimits(max_nights="max_nights", max_guests="max_guests")
        )
    )
    reason_exprs = (
        f"{property_reason} AS rejection_reason",
        "rejection_reason AS default_reason",
    )
    return bookings_with_limits.selectExpr(
        "row_id", "property_id", "max_nights", "max_guests", *reason_exprs
    )


def _highest_exceeded_limit(column: str, limits: Sequence[int]) -> str:
    return case_when(
        (f"{column} > {limit}", limit) for limit in sorted(limits, reverse=True)
    )
