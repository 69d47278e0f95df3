"""Write and read published CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stayledger.filesystem import Location

# RFC 4180 quoting, with whitespace preserved. Nulls and empty strings are both written as empty fields.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_READ_OPTIONS = CSV_DIALECT | {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    Location(df.sparkSession, path).require_only_output()
    df.write.mode("overwrite").options(**CSV_DIALECT, emptyValue="").csv(path)


def write_csv_per_client(
    headers_df: DataFrame, records_df: DataFrame, path: str
) -> None:
    """Write one CSV file per client in ``headers_df``, overwriting only those ``client=...`` partitions.

    Both DataFrames have ``client``, a ``line`` sort key and a ``fields`` string array, so clients can have different
    schemas. Runs one job per distinct column count. Each client's rows are written by a single task.
    """
    Location(headers_df.sparkSession, path).require_only_output()
    options = CSV_DIALECT | {
        "header": False,
        "emptyValue": "",
        "partitionOverwriteMode": "dynamic",
    }
    for (num_fields,) in headers_df.selectExpr("size(fields)").distinct().collect():
        lines_df = headers_df.unionByName(records_df).where(
            f"size(fields) = {num_fields}"
        )
        sorted_df = lines_df.repartition("client").sortWithinPartitions(
            "client", "line"
        )
        output_df = sorted_df.selectExpr(
            "client", *(f"fields[{index}]" for index in range(num_fields))
        )
        output_df.write.mode("overwrite").partitionBy("client").options(**options).csv(
            path
        )


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read published CSV, selecting and casting the columns in ``column_types``, or inferring the schema if omitted."""
    if column_types is None:
        return spark.read.options(**_READ_OPTIONS).csv(path, inferSchema=True)
    return read_csv_text(spark, path).selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read published CSV with all columns as strings."""
    return spark.read.options(**_READ_OPTIONS).csv(path)
