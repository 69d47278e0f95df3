"""Validation rule diagnostics. A rejection reason records only a row's first failure; these jobs report them all."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.outputs import UNKNOWN_CHANNEL_RULE
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    ValidationLimits,
    build_booking_rules,
)
from stayledger.functions.sql import with_columns
from stayledger.operators.rules import all_failed_rules, first_failed_rule


def rule_hit_counts(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows that fail each rule and the rows that fail it first. A final row counts relabelled channels."""
    rules = build_booking_rules(limits)
    validated = with_columns(
        BookingFlow.open(spark, data_dir, limits).judged,
        winner=first_failed_rule(rules),
    )
    rule_structs = ", ".join(f"""struct(
            {rule.number}L AS rule_no, {rule.reason} AS rule_text,
            count_if({rule.condition}) AS hits, count_if(winner = {rule.number}) AS wins
        )""" for rule in [*rules, UNKNOWN_CHANNEL_RULE])
    return validated.selectExpr(f"array({rule_structs}) AS lines").selectExpr(
        "inline(lines)"
    )


def rule_overlaps(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count rejected rows for each combination of failed rules."""
    rejected = BookingFlow.open(spark, data_dir, limits).judged.where(
        "rejection_reason IS NOT NULL"
    )
    failures = with_columns(
        rejected, failed_rules=all_failed_rules(build_booking_rules(limits))
    )
    combinations = failures.groupBy("failed_rules", "rejection_reason").count()
    num_rules_expr = "bigint(size(split(failed_rules, ','))) AS num_rules"
    return combinations.selectExpr(
        "failed_rules", num_rules_expr, "rejection_reason", "count AS num_rows"
    )
