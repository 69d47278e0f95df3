"""Exact ranks, percentiles and top-N rows for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, identifier, aliased_columns
from stayledger.operators.groups import MAX_TASK_ROWS, apply_by_group_size
from stayledger.operators.joins import join_null_safe, join_skewed
from stayledger.sinks.scratch import stage

# Each log-scale bucket spans about 0.1% in value. 1.5 million buckets cover all doubles.
_BUCKETS_PER_LOG_UNIT = 1000
_NUM_SHARDS = 4096


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Rank rows per group by numeric ``value_col``, descending with nulls last. Ties share a rank and leave a gap.

    ``df`` is scanned more than once.
    """

    def rank_with_window(subset: DataFrame) -> DataFrame:
        return with_columns(
            subset,
            **{
                rank_col: f"bigint(rank() OVER ({_partition_by_clause(keys)} ORDER BY {value_col} DESC NULLS LAST))"
            },
        )

    def rank_with_buckets(subset: DataFrame) -> DataFrame:
        counts = _compute_cumulative_counts(
            subset, keys, value_col, "1", "DESC NULLS LAST"
        )
        ranks = stage(
            counts.selectExpr(
                *keys,
                value_col,
                "_at AS num_copies",
                f"_through - _at + 1 AS {rank_col}",
            )
        )
        all_columns = ", ".join(map(identifier, subset.columns))
        return join_skewed(
            subset,
            ranks.drop("num_copies"),
            [*keys, value_col],
            spread_by=all_columns,
            counts=ranks,
        )

    return apply_by_group_size(
        df,
        keys,
        small=rank_with_window,
        large=rank_with_buckets,
        max_task_rows=max_task_rows,
    )


def percentile_within(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    weight: str = "1",
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return each group's nearest-rank percentile of ``value_col`` at ``percent``, and its size as ``group_rows``.

    Each row is counted ``weight`` times. ``df`` is scanned more than once.
    """

    def count_with_window(subset: DataFrame) -> DataFrame:
        running_total = f"sum({weight}) OVER ({_partition_by_clause(keys)} ORDER BY {value_col} ASC NULLS LAST) AS _through"
        return subset.selectExpr(
            *keys,
            value_col,
            running_total,
            f"sum({weight}) OVER ({_partition_by_clause(keys)}) AS group_rows",
        )

    def count_with_buckets(subset: DataFrame) -> DataFrame:
        return _compute_cumulative_counts(
            subset, keys, value_col, weight, "ASC NULLS LAST"
        ).drop("_at")

    counts = apply_by_group_size(
        df,
        keys,
        small=count_with_window,
        large=count_with_buckets,
        max_task_rows=max_task_rows,
    )
    candidates = counts.where(f"_through * 100 >= group_rows * {percent}")
    return candidates.groupBy(*keys).agg(
        *aliased_columns(
            **{value_col: f"min({value_col})"}, group_rows="max(group_rows)"
        )
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by the unique ``order_col``, adding ``place`` and ``group_rows``.

    Groups are sharded first, so only the top rows of each shard are merged in a single task.
    """
    partition_by = _partition_by_clause(keys)
    ranked_in_shard = with_columns(
        with_columns(df, _shard=f"pmod(xxhash64({order_col}), {_NUM_SHARDS})"),
        _place=f"row_number() OVER ({partition_by}, _shard ORDER BY {order_col})",
        _size=f"count(*) OVER ({partition_by}, _shard)",
    )
    ranked_in_group = with_columns(
        ranked_in_shard.where(f"_place <= {limit}"),
        place=f"bigint(row_number() OVER ({partition_by} ORDER BY {order_col}))",
        group_rows=f"sum(if(_place = 1, _size, 0)) OVER ({partition_by})",
    )
    return ranked_in_group.where(f"place <= {limit}").drop("_shard", "_place", "_size")


def _compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str, sort_order: str
) -> DataFrame:
    """Return the count (``_at``), cumulative count (``_through``) and ``group_rows`` per group and distinct value.

    Equal values are aggregated first. The running total is then computed in two steps, within narrow value
    buckets and across bucket totals, so a very large group is distributed over many tasks.
    """
    partition_by = _partition_by_clause(keys)
    bucket_expr = (
        f"signum({value_col}) * rint(log1p(abs({value_col})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    counts = with_columns(
        df.groupBy(*keys, value_col).agg(*aliased_columns(_at=f"sum({weight})")),
        _band=bucket_expr,
    )
    running_counts = with_columns(
        counts,
        _in_band=f"sum(_at) OVER ({partition_by}, _band ORDER BY {value_col} {sort_order})",
    )
    bucket_sizes = counts.groupBy(*keys, "_band").agg(
        *aliased_columns(_size="sum(_at)")
    )
    bucket_offsets = bucket_sizes.selectExpr(
        *keys,
        "_band",
        f"sum(_size) OVER ({partition_by} ORDER BY _band {sort_order}) - _size AS _before_band",
        f"sum(_size) OVER ({partition_by}) AS group_rows",
    )
    joined = join_null_safe(running_counts, bucket_offsets, [*keys, "_band"])
    return joined.selectExpr(
        *keys, value_col, "_at", "_before_band + _in_band AS _through", "group_rows"
    )


def _partition_by_clause(keys: Sequence[str]) -> str:
    return "PARTITION BY " + ", ".join(keys)
