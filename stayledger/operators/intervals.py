"""Operators on half-open date ranges ``[first_day, end_day)`` that avoid exploding to one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, aliased_columns


def split_by_month(ranges_df: DataFrame) -> DataFrame:
    """Return one row per range and ``month`` it overlaps, with its ``days_in_month``. Empty ranges are dropped."""
    months_sql = (
        "sequence(trunc(first_day, 'month'), date_sub(end_day, 1), INTERVAL 1 MONTH)"
    )
    monthly_df = ranges_df.selectExpr(
        "*", f"explode(if(end_day > first_day, {months_sql}, NULL)) AS month"
    )
    return with_columns(
        monthly_df,
        days_in_month="datediff(least(end_day, add_months(month, 1)), greatest(first_day, month))",
    )


def count_overlaps(ranges_df: DataFrame, key: str) -> DataFrame:
    """Split each key's timeline into consecutive ranges with a constant number of ``overlapping`` input ranges.

    Start and end events are summed per day before the sweep, so a window partition has at most one row per day.
    """
    events_df = ranges_df.selectExpr(
        key, "stack(2, first_day, 1, end_day, -1) AS (first_day, change)"
    )
    net_changes_df = events_df.groupBy(key, "first_day").agg(
        *aliased_columns(change="sum(change)")
    )
    window_sql = f"OVER (PARTITION BY {key} ORDER BY first_day)"
    segments_df = net_changes_df.selectExpr(
        key,
        "first_day",
        f"lead(first_day) {window_sql} AS end_day",
        f"sum(change) {window_sql} AS overlapping",
    )
    return segments_df.where("overlapping > 0")


def merge_adjacent_ranges(
    ranges_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Merge each key's disjoint ranges into maximal contiguous ranges, computing ``aggregates`` per merged range."""
    covered_days_sql = f"sum(datediff(end_day, first_day)) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_day)"
    # Gaps and islands: the count of uncovered days before a range's end is constant per island and grows at each gap.
    islands = with_columns(
        ranges_df, _run=f"unix_date(end_day) - {covered_days_sql}"
    ).groupBy(*keys, "_run")
    return islands.agg(
        *aliased_columns(
            first_day="min(first_day)", end_day="max(end_day)", **aggregates
        )
    ).drop("_run")
