"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stayledger.functions.sql import aliased_columns
from stayledger.operators.groups import MAX_TASK_ROWS, apply_by_group_size
from stayledger.operators.joins import with_group_aggregates
from stayledger.sinks.scratch import checkpoint, stage

# Prevents floating-point error from clipping values when all remaining values are equal.
_TOLERANCE = 1e-9

_WEIGHT = "if(removed_in IS NULL, copies, 0)"
_SUM_TERMS = {
    "n": _WEIGHT,
    "total": f"{_WEIGHT} * distance",
    "squares": f"{_WEIGHT} * distance * distance",
}


def sigma_clip(
    df: DataFrame,
    key: str,
    value: str,
    deviations: float,
    max_passes: int,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return ``num_rows``, ``num_outliers``, ``num_passes`` and the clipped ``mean`` and ``deviation`` per key.

    Each pass removes values more than ``deviations`` population standard deviations from the mean of the
    remaining values. ``num_passes`` only counts passes that removed outliers.

    Equal values are pre-aggregated. Keys with up to ``max_task_rows`` distinct values then run all passes after
    a single shuffle; larger keys stay distributed across tasks and need one aggregation per pass.
    """
    value_counts_df = checkpoint(
        df.groupBy(key, *aliased_columns(x=value)).agg(
            *aliased_columns(copies="count(*)")
        )
    )
    clip = partial(
        _sigma_clip_with, key=key, deviations=deviations, max_passes=max_passes
    )
    clip_small = partial(clip, with_sums=_add_sums_by_window)
    clip_large = partial(clip, with_sums=_add_sums_by_join)
    return apply_by_group_size(
        value_counts_df,
        [key],
        small=clip_small,
        large=clip_large,
        max_task_rows=max_task_rows,
    )


def _sigma_clip_with(
    values: DataFrame,
    key: str,
    deviations: float,
    max_passes: int,
    with_sums: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    df = values.selectExpr(
        key, "x", "copies", "x AS distance", "int(NULL) AS removed_in"
    )
    mean_shift_sql = "try_divide(total, n)"
    stddev_sql = f"sqrt(greatest(try_divide(squares, n) - {mean_shift_sql} * {mean_shift_sql}, 0))"
    is_outlier_sql = (
        f"abs(distance - {mean_shift_sql}) > {deviations} * {stddev_sql} + {_TOLERANCE}"
    )
    # Each step re-centers ``distance`` on the current mean to keep the sum of squares numerically stable.
    # The first and last steps only re-center and do not clip.
    for step in range(max_passes + 2):
        removed_in_sql = (
            f"coalesce(removed_in, if({is_outlier_sql}, {step}, NULL))"
            if 1 <= step <= max_passes
            else "removed_in"
        )
        df = with_sums(df, key).selectExpr(
            key,
            "x",
            "copies",
            f"distance - {mean_shift_sql} AS distance",
            f"{removed_in_sql} AS removed_in",
        )
    return df.groupBy(key).agg(
        *aliased_columns(
            num_rows="sum(copies)",
            num_outliers=f"sum(copies - {_WEIGHT})",
            num_passes="bigint(coalesce(max(removed_in), 0))",
            mean="avg(x - distance)",
            deviation=f"sqrt(try_divide(sum({_SUM_TERMS['squares']}), sum({_WEIGHT})))",
        )
    )


def _add_sums_by_window(rows: DataFrame, key: str) -> DataFrame:
    return rows.selectExpr(
        "*",
        *(
            f"sum({term}) OVER (PARTITION BY {key}) AS {name}"
            for name, term in _SUM_TERMS.items()
        ),
    )


def _add_sums_by_join(rows: DataFrame, key: str) -> DataFrame:
    sum_aggs = {name: f"sum({term})" for name, term in _SUM_TERMS.items()}
    return with_group_aggregates(stage(rows), [key], spread_by="x", **sum_aggs)
