"""Output tables derived from validated bookings: valid, modelled, quarantine and summary."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from stayledger.bookings.cleaning import UNKNOWN_CHANNEL
from stayledger.bookings.schema import BOOKING_COLUMNS, MODELLED_COLUMNS, PRICED_COLUMNS
from stayledger.bookings.validation import ValidationLimits
from stayledger.functions.sql import with_columns, identifier, literal, aliased_columns
from stayledger.operators.rules import Rule
from stayledger.sources.tables import text_columns

# The first rows of every data quality summary, as (issue, count column, resolution).
_SUMMARY_HEAD = (
    ("Total raw rows ingested", "raw_rows", "—"),
    ("Rows in clean dataset", "modelled_rows", "Kept"),
    ("Rows quarantined (total)", "quarantined_rows", "Quarantined"),
)

# Aggregates over validated rows that give the row count at each stage.
STAGE_COUNTS = {
    "raw_rows": "count(*)",
    "kept_rows": "count_if(rejection_reason IS NULL)",
    "quarantined_rows": "count(rejection_reason)",
    "modelled_rows": "sum(if(rejection_reason IS NULL, num_listings, 0))",
}
# Row counts of the other two inputs, also reported in the run log.
INPUT_COUNTS = ("property_rows", "rate_rows")
# Counted like a validation rule, but never rejects a row.
UNKNOWN_CHANNEL_RULE = Rule(
    12,
    "rejection_reason IS NULL AND booking_channel IS NULL",
    literal("Unknown booking_channel"),
)


def label_unknown_channels(bookings: DataFrame) -> DataFrame:
    """Fill null channels with ``UNKNOWN_CHANNEL``, since an unrecognised channel does not invalidate a booking."""
    return with_columns(
        bookings,
        booking_channel=f"coalesce(booking_channel, {literal(UNKNOWN_CHANNEL)})",
    )


def kept_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return label_unknown_channels(validated_df.where("rejection_reason IS NULL"))


def quarantined_rows(
    validated_df: DataFrame, passthrough_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return rejected rows with ``passthrough_columns``, cleaned values, extra string columns and the reason."""
    known_columns = {*passthrough_columns, *BOOKING_COLUMNS, "rejection_reason"}
    extra_columns = [
        identifier(name)
        for name in text_columns(validated_df)
        if name not in known_columns
    ]
    rejected_df = validated_df.where("rejection_reason IS NOT NULL")
    return rejected_df.selectExpr(
        *passthrough_columns, *BOOKING_COLUMNS, *extra_columns, "rejection_reason"
    )


def modelled_rows(
    priced_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode ``listings`` to add the property name, country and region to each priced booking.

    A property that is listed twice duplicates its bookings. This fan-out is visible in the run's row counts.
    """
    return priced_df.selectExpr(
        *passthrough_columns, *PRICED_COLUMNS, "inline(listings)"
    ).selectExpr(*passthrough_columns, *MODELLED_COLUMNS)


def compute_run_totals(
    validated_df: DataFrame,
    rules: Sequence[Rule] = (),
    by: Sequence[str] = (),
    **extra_measures: str,
) -> DataFrame:
    """Compute all run metrics in a single pass, returning one row overall or one row per ``by`` group.

    Each row has the stage counts, the hit count of each rule in ``rules``, any additive ``extra_measures``, and
    ``reasons``, the count per rejection reason, most frequent first.
    """
    hit_counts = {
        f"hits_{rule.number}": f"count_if({rule.condition})" for rule in rules
    }
    by_reason_df = validated_df.groupBy(*by, "rejection_reason").agg(
        *aliased_columns(**STAGE_COUNTS, **hit_counts, **extra_measures)
    )
    reason_expr = (
        "struct(-raw_rows AS place, rejection_reason AS issue, raw_rows AS count)"
    )
    return by_reason_df.groupBy(*by).agg(
        *aliased_columns(
            **{
                name: f"coalesce(sum({name}), 0)"
                for name in (*STAGE_COUNTS, *hit_counts)
            },
            **{name: f"sum({name})" for name in extra_measures},
            reasons=f"sort_array(collect_list({reason_expr}) FILTER (WHERE rejection_reason IS NOT NULL))",
        )
    )


def summary_lines() -> str:
    """Return SQL over :func:`compute_run_totals` for the quality summary: three totals, then each reason that occurs."""
    total_lines = ", ".join(
        _summary_line_sql(literal(issue), count_column, resolution)
        for issue, count_column, resolution in _SUMMARY_HEAD
    )
    reason_lines = f"transform(reasons, reason -> {_summary_line_sql('reason.issue', 'reason.count', 'Quarantined')})"
    return f"concat(array({total_lines}), {reason_lines})"


def run_log_lines_sql(rules: Sequence[Rule], limits: ValidationLimits) -> str:
    """Return SQL over :func:`compute_run_totals` for a run's limits, stage counts and rule hits.

    Each entry is a struct of ``kind``, ``name`` and ``value``.
    """
    lines = [
        *(("limit", literal(name), value) for name, value in asdict(limits).items()),
        *(("stage", literal(name), name) for name in (*INPUT_COUNTS, *STAGE_COUNTS)),
        *(("rule", rule.reason, f"hits_{rule.number}") for rule in rules),
    ]
    entries = (
        f"struct('{kind}' AS kind, {name} AS name, bigint({value}) AS value)"
        for kind, name, value in lines
    )
    return f"array({', '.join(entries)})"


def _summary_line_sql(issue: str, count: str, resolution: str) -> str:
    return f"named_struct('issue', {issue}, 'count', {count}, 'resolution', {literal(resolution)})"
