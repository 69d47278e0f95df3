"""Fixed-size sketches for monitoring jobs that must stay cheap regardless of cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.sql import with_columns, aliased_columns, unpivot

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Bounds the size of the frequent-items sketch and of the broadcast candidate list.
MAX_ONE_IN = 100_000
_MERGE_GROUPS = 1024


def estimate_distinct_counts(df: DataFrame, key: str, **values: str) -> DataFrame:
    """Return ``num_rows`` and HyperLogLog distinct count estimates for ``values``, per key and overall (null key).

    The overall row merges the per-key sketches instead of rescanning the input.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg({expr}, {_REGISTER_BITS})"
        for name, expr in values.items()
    }
    merge_exprs = {name: f"hll_union_agg({name})" for name in values}
    per_key = df.groupBy(key).agg(*aliased_columns(num_rows="count(*)", **sketch_exprs))
    overall = per_key.agg(
        *aliased_columns(num_rows="coalesce(sum(num_rows), 0)", **merge_exprs)
    )
    combined = per_key.unionByName(overall, allowMissingColumns=True)
    # Union each sketch with itself: an unmerged sketch's estimate depends on update order, a merged one's does not.
    return with_columns(
        combined,
        **{name: f"hll_sketch_estimate(hll_union({name}, {name}))" for name in values},
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int
) -> DataFrame:
    """Return each string column's values with frequency at least ``1 / one_in``, with ``num_rows`` and ``total_rows``.

    A frequent-items sketch finds the hashes of at most ``2 * one_in`` candidates per column, with no false
    negatives. A second pass computes exact counts for the candidates only, so the long tail is never shuffled.
    """
    if not 1 <= one_in <= MAX_ONE_IN:
        raise ValueError(
            f"one_in must be from 1 to {MAX_ONE_IN:,}; for rarer values, count them all with a groupBy"
        )
    # This keeps the sketch's count error below half the frequency threshold.
    max_items_tracked = 8 * one_in
    # Keep the scan fully parallel: merge per-task sketches in groups, then merge the groups in a single task.
    grouped = df.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_GROUPS} AS _group"
    ).groupBy("_group")
    sketch_exprs = {
        name: f"approx_top_k_accumulate(xxhash64({name}), {max_items_tracked})"
        for name in columns
    }
    merge_exprs = {
        name: f"approx_top_k_combine({name}, {max_items_tracked})" for name in columns
    }
    merged = (
        grouped.agg(*aliased_columns(**sketch_exprs))
        .groupBy(F.lit(True))
        .agg(*aliased_columns(**merge_exprs))
    )
    top_hashes = unpivot(
        merged,
        [],
        {name: f"approx_top_k_estimate({name}, {2 * one_in}).item" for name in columns},
    )
    candidates = top_hashes.selectExpr(
        "column_name", "explode(value) AS fingerprint", "true AS candidate"
    )

    unpivoted = with_columns(
        unpivot(df, [], {name: name for name in columns}), fingerprint="xxhash64(value)"
    )
    flagged = unpivoted.join(
        F.broadcast(candidates), ["column_name", "fingerprint"], "left"
    )
    counts = (
        with_columns(flagged, value="if(candidate, value, NULL)")
        .groupBy("column_name", "candidate", "value")
        .count()
    )
    totals = counts.selectExpr(
        "*",
        "count AS num_rows",
        "sum(count) OVER (PARTITION BY column_name) AS total_rows",
    )
    frequent = totals.where(f"candidate AND num_rows * {one_in} >= total_rows")
    return frequent.selectExpr("column_name", "value", "num_rows", "total_rows")
