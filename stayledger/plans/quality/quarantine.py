"""Quarantine monitoring: per-extract alerts, a daily dashboard and samples for manual review."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.flow import BookingFlow
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.schema import BOOKING_COLUMNS
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    ValidationLimits,
    build_booking_rules,
)
from stayledger.functions.money import sum_cents
from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.joins import lookup
from stayledger.operators.ranking import get_top_n_per_group
from stayledger.operators.rules import first_failed_rule
from stayledger.sinks.scratch import stage

ALERT_PERCENT = 5


def rate_and_alert_columns(percent: int = ALERT_PERCENT) -> list[str]:
    """Return the ``quarantine_rate`` and ``alert`` expressions.

    The comparison uses integer arithmetic, so a rate exactly at the threshold does not trigger an alert.
    """
    return [
        "quarantined_rows / raw_rows AS quarantine_rate",
        f"quarantined_rows * 100 > raw_rows * {percent} AS alert",
    ]


def quarantine_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    percent: int = ALERT_PERCENT,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each extract's quarantine rate and top rejection reason, with an alert if the rate exceeds ``percent``."""
    flow = BookingFlow.open(spark, data_dir, limits)
    validated = with_columns(
        flow.judged, rule_no=first_failed_rule(build_booking_rules(limits))
    )
    reason_counts = validated.groupBy("file_id", "rule_no", "rejection_reason").count()
    file_stats = reason_counts.groupBy("file_id").agg(
        *aliased_columns(
            raw_rows="sum(count)",
            quarantined_rows="sum(if(rule_no IS NULL, 0, count))",
            top_reason="max_by(rejection_reason, struct(count, -rule_no)) FILTER (WHERE rule_no IS NOT NULL)",
        )
    )
    return lookup(file_stats, flow.source_systems, "file_id").selectExpr(
        "file_id",
        "source_system",
        "raw_rows",
        "quarantined_rows",
        *rate_and_alert_columns(percent),
        "top_reason",
    )


def quarantine_daily_dashboard(
    spark: SparkSession, data_dir: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate rejected rows and their revenue by landing date, source system and rejection reason.

    Valid rows are aggregated as an extra group, so the daily total needs no second pass. Rows are pre-aggregated
    per extract before the join to the extract metadata.
    """
    flow = BookingFlow.open(spark, data_dir, limits)
    detail_columns = aliased_columns(
        landed_date="date(landed_at)",
        property_id="if(rejection_reason IS NULL, NULL, property_id)",
    )
    file_totals = (
        apply_latest_fx_rates(flow.judged, flow.fx_rates)
        .groupBy("file_id", "rejection_reason", *detail_columns)
        .agg(
            *aliased_columns(
                num_rows="count(*)",
                cents=sum_cents("if(revenue > 0, coalesce(revenue_zar, 0), 0)"),
            )
        )
    )
    group_keys = ["landed_date", "source_system", "rejection_reason"]
    daily_totals = (
        lookup(file_totals, flow.source_systems, "file_id")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                rejected_rows="sum(num_rows)",
                num_properties="count(DISTINCT property_id)",
                revenue_held_zar="sum(cents) / 100",
            )
        )
    )
    share_expr = "rejected_rows / sum(rejected_rows) OVER (PARTITION BY landed_date, source_system) AS share_of_landed"
    with_shares = daily_totals.selectExpr(
        *group_keys, "rejected_rows", "num_properties", share_expr, "revenue_held_zar"
    )
    return with_shares.where("rejection_reason IS NOT NULL")


def quarantine_review_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 25,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Sample rejected rows per reason, deterministically by a hash of ``row_id``, and return their raw values."""
    flow = BookingFlow.open(spark, data_dir, limits)
    rejected = flow.judged.where("rejection_reason IS NOT NULL")
    hashed = rejected.selectExpr(
        "row_id", "rejection_reason", "unhex(sha2(string(row_id), 256)) AS lot"
    )
    sampled = stage(
        get_top_n_per_group(hashed, ["rejection_reason"], "lot", size).drop("lot")
    )
    # Join only the sampled rows back to the raw data. Spark broadcasts the sample if its staged size is small enough.
    return (
        flow.tables["raw_bookings"]
        .join(sampled, "row_id")
        .selectExpr(
            "row_id",
            "rejection_reason",
            "place AS sample_no",
            "group_rows AS reason_rows",
            *BOOKING_COLUMNS,
        )
    )
