"""Duplicate detection and deduplication by key. Key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, identifier, aliased_columns
from stayledger.operators.joins import (
    join_null_safe,
    join_skewed,
    repeated_keys,
    with_group_aggregates,
)


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Return all rows whose key hash occurs more than once.

    Aggregates hashes instead of wide keys, so the result may include rare false positives from hash collisions.
    """
    hashed_df = with_columns(df, _hash=f"xxhash64({', '.join(keys)})")
    return with_group_aggregates(
        hashed_df, ["_hash"], spread_by=position, only_repeated=True
    ).drop("_hash", "num_copies")


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_repeat``, which is true if a row with a smaller ``position`` has the same key.

    ``position`` is any orderable expression that is unique per row. Rows are compared against ``reference_df``,
    which defaults to ``df``. Only keys and positions are aggregated and only duplicate keys are joined back,
    so no single task receives all rows for a key, as it would with a window function.
    """
    first_positions_df = repeated_keys(
        df if reference_df is None else reference_df, keys, _first=f"min({position})"
    )
    return flag_duplicates_after_first(df, first_positions_df, keys, position)


def flag_duplicates_after_first(
    df: DataFrame, first_positions_df: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Like :func:`flag_duplicates`, with a precomputed ``num_copies`` and ``_first`` position for each duplicate key."""
    joined_df = join_skewed(
        df,
        first_positions_df.drop("num_copies"),
        keys,
        "left",
        spread_by=position,
        counts=first_positions_df,
    )
    return with_columns(
        joined_df, is_repeat=f"coalesce({position} > _first, false)"
    ).drop("_first")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls rank lowest), with ``aggregates`` over all the key's rows."""
    payload_sql = ", ".join(identifier(name) for name in df.columns if name not in keys)
    latest_row_sql = f"max_by(struct({payload_sql}), struct({', '.join(order_by)}))"
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(_winner=latest_row_sql, **aggregates))
        .select(*keys, "_winner.*", *aggregates)
    )


def get_rows_to_upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the incoming rows to upsert into a table that keeps the latest row per key.

    A key's latest incoming row is returned if the key is new or its existing row is older by ``order_by``. The
    existing row is included as the ``previous`` struct. ``existing_df`` only needs to cover the incoming keys.
    """
    sort_key_sql = (
        "named_struct("
        + ", ".join(f"'by_{i}', {expr}" for i, expr in enumerate(order_by))
        + ")"
    )
    previous_df = existing_df.selectExpr(
        *keys, "struct(*) AS previous", f"{sort_key_sql} AS _previous_rank"
    )
    candidates_df = join_null_safe(
        keep_latest(incoming_df, keys, order_by), previous_df, keys, "left"
    )
    return candidates_df.where(
        f"previous IS NULL OR {sort_key_sql} > _previous_rank"
    ).drop("_previous_rank")
