"""Size-based broadcast and partitioning heuristics. They affect query plans, never results."""

from pyspark.sql import DataFrame

from stayledger.session import count_cores

# Assumes two numeric columns per row, or tens of megabytes as a hash table.
MAX_BROADCAST_ROWS = 1 << 21

# Spark does not split files below 4 MiB, although parsing far less compressed text already justifies a task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is below ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_by_count(materialized: DataFrame) -> bool:
    """Check whether a materialized table of numbers or short hashes is small enough to broadcast. Triggers a count."""
    return materialized.count() * len(materialized.columns) <= 2 * MAX_BROADCAST_ROWS


def repartition_small_input(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition an input that has too few splits to use the available cores. Large inputs are not shuffled."""
    size_bytes = _estimate_size_bytes(df)
    num_tasks = min(count_cores(df.sparkSession), size_bytes // _MIN_BYTES_PER_TASK)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(num_tasks, unique_key) if num_tasks >= 2 * num_splits else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
