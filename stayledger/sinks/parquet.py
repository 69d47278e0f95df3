"""Write Parquet tables, either unpartitioned or partitioned and clustered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.filesystem import Location


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, overwriting any existing version."""
    Location(df.sparkSession, path).require_only_output()
    df.write.mode("overwrite").parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition: str,
    cluster_by: Sequence[str],
    *,
    keep_other_partitions: bool = False
) -> None:
    """Overwrite the table, or only the partitions present in ``df`` if ``keep_other_partitions`` is set.

    Rows are range-partitioned, so each file covers a narrow range of ``cluster_by`` values. This enables data
    skipping with Parquet statistics and spreads a skewed partition or clustering key across several tasks and
    files. Range boundaries are computed by sampling, so ``df`` should be cheap to read twice.
    """
    Location(df.sparkSession, path).require_only_output()
    sort_columns = [partition, *cluster_by]
    (
        df.repartitionByRange(*sort_columns, F.xxhash64(*df.columns))
        .sortWithinPartitions(*sort_columns)
        .write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .partitionBy(partition)
        .parquet(path)
    )
