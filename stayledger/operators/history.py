"""Build a type 2 slowly changing dimension (SCD2) from record versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.operators.duplicates import keep_latest
from stayledger.operators.groups import MAX_TASK_ROWS, apply_by_group_size
from stayledger.operators.joins import join_null_safe
from stayledger.sinks.scratch import checkpoint


def build_scd2_history(
    versions_df: DataFrame,
    key: str,
    timestamp_col: str,
    tracked_cols: Sequence[str],
    tiebreakers: Sequence[str],
    *,
    max_task_rows: int = MAX_TASK_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return one row per version that changes any of ``tracked_cols``, with its version number and validity period.

    ``timestamp_col`` must be in whole seconds. Among versions with the same key and timestamp, only the greatest
    by ``tiebreakers`` is kept. Skewed keys are partitioned by day, and only daily summaries are sorted across days,
    so a window partition has at most one row per second of a day or one row per calendar day.
    """

    def build_by_key(df: DataFrame) -> DataFrame:
        period_exprs = "bigint(_place) AS version_no", "valid_from", "_next AS valid_to"
        return _detect_changes(df, [key]).selectExpr(key, *period_exprs, "_state")

    def build_by_key_and_day(df: DataFrame) -> DataFrame:
        deduplicated_df = keep_latest(df, [key, "valid_from"], ["_preference"])
        changes_df = checkpoint(
            _detect_changes(
                with_columns(deduplicated_df, _day="date(valid_from)"), [key, "_day"]
            )
        )
        joined_df = join_null_safe(
            changes_df,
            _get_day_boundary_state(changes_df, key),
            [key, "_day"],
            also="_place > _carried_over",
        )
        version_no_sql = "_earlier_versions + _place - _carried_over AS version_no"
        return joined_df.selectExpr(
            key,
            version_no_sql,
            "valid_from",
            "coalesce(_next, _next_after_day) AS valid_to",
            "_state",
        )

    states_df = versions_df.selectExpr(
        key,
        f"{timestamp_col} AS valid_from",
        f"struct({', '.join(tiebreakers)}) AS _preference",
        f"struct({', '.join(tracked_cols)}) AS _state",
    )
    periods_df = apply_by_group_size(
        states_df,
        [key],
        small=build_by_key,
        large=build_by_key_and_day,
        max_task_rows=max_task_rows,
        source=source,
    )
    return periods_df.selectExpr(
        key,
        "version_no",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "_state.*",
    )


def _detect_changes(states_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return the versions that differ from the previous version in their window partition.

    ``_place`` is the row number of the change, and ``_next`` is the start time of the next change.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY valid_from, _preference DESC)"
    deduplicated_df = with_columns(
        states_df, _tied=f"valid_from <=> lag(valid_from) {window_sql}"
    ).where("NOT _tied")
    changes_df = with_columns(
        deduplicated_df, _same=f"_state <=> lag(_state) {window_sql}"
    ).where("NOT _same")
    window_exprs = (
        f"row_number() {window_sql} AS _place",
        f"lead(valid_from) {window_sql} AS _next",
    )
    return changes_df.selectExpr(*partition_cols, "valid_from", "_state", *window_exprs)


def _get_day_boundary_state(changes_df: DataFrame, key: str) -> DataFrame:
    """Return, per key and day, the number of earlier versions and the time of the first change after that day.

    ``_carried_over`` is 1 if the day's first state equals the previous day's last state and so is not a change.
    """
    daily_df = changes_df.groupBy(key, "_day").agg(
        *aliased_columns(
            _opening="min_by(_state, _place)",
            _closing="max_by(_state, _place)",
            _first="min(valid_from)",
            _second="min(_next)",
            _changes="count(*)",
        )
    )
    window_sql = f"PARTITION BY {key} ORDER BY _day"
    frame_sql = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return with_columns(
        daily_df, _carried_over=f"int(_opening <=> lag(_closing) OVER ({window_sql}))"
    ).selectExpr(
        key,
        "_day",
        "_carried_over",
        f"coalesce(sum(_changes - _carried_over) OVER ({window_sql} {frame_sql}), 0) AS _earlier_versions",
        f"min(if(_carried_over = 1, _second, _first)) OVER ({window_sql} DESC {frame_sql}) AS _next_after_day",
    )
