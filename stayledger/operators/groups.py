"""Handle skew by choosing a transform based on group size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stayledger.operators.joins import count_keys, join_null_safe
from stayledger.sinks.scratch import stage

# Maximum number of rows from one group to sort in a single task.
MAX_TASK_ROWS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    small: Transform,
    large: Transform,
    max_task_rows: int = MAX_TASK_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and the equivalent ``large`` transform to the rest.

    A window function needs one shuffle but puts each group in a single task, while a skew-safe transform needs
    several shuffles. Counting rows first routes each group to the cheapest safe option. If given, ``source``
    is used for the counts and should be a superset of ``df`` that is cheaper to read.
    """
    counts_df = count_keys(df if source is None else source, keys)
    large_keys_df = counts_df.where(f"num_copies > {max_task_rows}").select(*keys)
    if large_keys_df.isEmpty():
        return small(df)
    large_keys_df = stage(large_keys_df)
    small_result_df = small(join_null_safe(df, large_keys_df, keys, "left_anti"))
    return small_result_df.unionByName(
        large(join_null_safe(df, large_keys_df, keys, "left_semi"))
    )
