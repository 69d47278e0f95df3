"""Join helpers that handle data skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.dates import LAST_YEAR, month_start
from stayledger.functions.sql import aliased_columns
from stayledger.operators.sizing import fits_broadcast, fits_broadcast_by_count
from stayledger.sinks.scratch import stage

# The target size of a salt bucket is half an average partition, subject to a minimum row count.
_SALT_BUCKETS_PER_PARTITION = 2
_MIN_ROWS_PER_SALT_BUCKET = 100


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    also: str | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join on ``keys``, with an optional extra join condition ``also``.

    Spark broadcasts ``other`` only if it is below the session's broadcast threshold. Otherwise both sides are
    shuffled, and adaptive query execution (AQE) splits skewed partitions. This requires both sides to come
    directly from a shuffle, which is not the case for an aggregate already partitioned by the join key.
    Null-safe keys always trigger their own shuffle, so skew handling applies to aggregates too.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        f"{key} <=> {other_key}" for key, other_key in key_aliases.items()
    ] + ([f"({also})"] if also else [])
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`join_null_safe` with salting, for ``rows`` with arbitrarily skewed join keys.

    AQE detects skew by compressed size, so it misses large numbers of near-identical rows.
    Unless ``other`` is small enough to broadcast, every key that would fill half a partition is therefore salted:
    its rows are bucketed by a hash of the ``spread_by`` expression, and matches in ``other`` are replicated per bucket.
    ``counts`` holds ``num_copies`` per key, for callers that can compute it more cheaply than from ``rows``.
    """
    if fits_broadcast(other):
        return join_null_safe(rows, other, keys, how)
    hot_keys = F.broadcast(
        _find_hot_keys(count_keys(rows, keys) if counts is None else counts, keys)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            join_null_safe(df, hot_keys, keys, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop("_ways")
        )

    salted = add_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_ways, 1))")
    replicated = add_salt(other, "explode(sequence(0L, coalesce(_ways, 1) - 1))")
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def join_materialized(
    rows: DataFrame,
    materialized: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join to a materialized numeric table: broadcast it if its row count allows, else use :func:`join_skewed`."""
    if fits_broadcast_by_count(materialized):
        return join_null_safe(rows, F.broadcast(materialized), keys, how)
    return join_skewed(rows, materialized, keys, how, spread_by=spread_by)


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys to salt, with their bucket count as ``_ways``. There are fewer than two per shuffle partition."""
    num_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = counts.selectExpr(
        f"greatest(ceil(sum(num_copies) / {num_buckets}), {_MIN_ROWS_PER_SALT_BUCKET})"
    ).scalar()
    return counts.select(
        *keys, F.ceil(F.col("num_copies") / rows_per_bucket).alias("_ways")
    ).where("_ways > 1")


def count_keys(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Return one row per key, with its row count as ``num_copies`` and any additional aggregates."""
    return rows.groupBy(*keys).agg(
        *aliased_columns(num_copies="count(*)", **aggregates)
    )


def repeated_keys(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Return the :func:`count_keys` result for duplicate keys only.

    Spark estimates one result row per input row, although duplicates are usually rare. If that estimate would
    prevent a broadcast, the result is materialized so that downstream joins are planned with its actual size.
    """
    duplicates = count_keys(rows, keys, **aggregates).where("num_copies > 1")
    return duplicates if fits_broadcast(duplicates) else stage(duplicates)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    only_repeated: bool = False,
    **aggregates: str,
) -> DataFrame:
    """Add each group's ``num_copies`` and aggregates to its rows, like a window that scales to any group size.

    With ``only_repeated``, single-row groups are dropped. ``rows`` is scanned twice.
    """
    group_stats = (repeated_keys if only_repeated else count_keys)(
        rows, keys, **aggregates
    )
    return join_skewed(rows, group_stats, keys, spread_by=spread_by, counts=group_stats)


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str | None = None,
    source: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join to ``lookup_table`` on a foreign key. Null keys never match.

    For unaggregated rows, pass ``spread_by`` to use :func:`join_skewed`. Hot keys are detected from ``source``,
    a cheaper upstream stage of ``rows``, or from precomputed ``counts``; the result is the same either way.
    """
    non_null_lookup = lookup_table.where(f"{key} IS NOT NULL")
    if spread_by is None:
        return join_null_safe(rows, non_null_lookup, [key], how)
    counts = counts if source is None else count_keys(source, [key])
    return join_skewed(
        rows, non_null_lookup, [key], how, spread_by=spread_by, counts=counts
    )


def explode_periods_by_month(history: DataFrame, key: str, start_col: str) -> DataFrame:
    """Prepare a history table with one row per key and start date for :func:`join_as_of`.

    Each row is effective until the day before the key's next start date, and is exploded into one row per month
    it overlaps. The result has at most one row per calendar day plus one per calendar month for each key.
    """
    next_start = f"lead({start_col}) OVER (PARTITION BY {key} ORDER BY {start_col})"
    periods = history.selectExpr(
        "*",
        f"coalesce(date_sub({next_start}, 1), DATE'{LAST_YEAR}-12-31') AS _last_day",
    )
    return periods.selectExpr(
        "*",
        f"explode(sequence({month_start(start_col)}, _last_day, INTERVAL 1 MONTH)) AS _month",
    )


def join_as_of(
    rows: DataFrame, periods: DataFrame, key: str, start_col: str, day: str
) -> DataFrame:
    """Left-join each row to the period effective for its key on ``day``, with nulls if there is none.

    Including the month in the join key makes this an equi-join with at most 31 candidates per row, and ``rows``
    is never sorted or grouped by key.
    """
    with_month = rows.selectExpr("*", f"{month_start(day)} AS _month")
    joined = join_null_safe(
        with_month,
        periods,
        [key, "_month"],
        "left",
        also=f"{day} >= {start_col} AND {day} <= _last_day",
    )
    return joined.drop("_month", "_last_day")
