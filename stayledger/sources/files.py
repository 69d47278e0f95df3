"""Read CSV and Parquet exports as raw tables with string columns and a ``row_id`` that reflects source order.

Source order is by file path, then by position in the file. It does not depend on how Spark splits the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.schema import IS_MALFORMED, REQUIRED_COLUMNS
from stayledger.filesystem import Location
from stayledger.functions.sql import with_columns, identifier, aliased_columns, when
from stayledger.operators.joins import join_materialized
from stayledger.session import apply_runtime_settings
from stayledger.sinks.scratch import stage
from stayledger.sources.tables import Tables, UnusableInputError, nullify_na_text


def read_raw_csv(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Read CSV files of any size that share the same header. A header mismatch fails the job.

    ``row_id`` holds the file path and the 1-based ``record`` number. A record whose field count differs from the
    header's is flagged as malformed; its values are null and its raw text is stored in ``malformed_record``.
    Disable ``multi_line`` if no field contains a line break, so that Spark can split large files.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    schema = spark.read.csv(path, **options).schema
    column_exprs = [
        f"{when('_ragged IS NULL', nullify_na_text(name))} AS {name}"
        for name in map(identifier, schema.names)
    ]
    raw_df = spark.read.csv(
        path,
        schema.add("_ragged", "string"),
        columnNameOfCorruptRecord="_ragged",
        **options,
    )
    split_exprs = "_metadata.file_path AS _file", "_metadata.file_block_start AS _start"
    # IDs are consecutive within each split but nondeterministic across scans, so stage the result to parse only once.
    parsed_df = stage(
        raw_df.selectExpr(
            *split_exprs,
            "monotonically_increasing_id() AS _id",
            "_ragged",
            *column_exprs,
        )
    )

    splits_df = parsed_df.groupBy("_file", "_start").agg(
        *aliased_columns(first_id="min(_id)", records="count(*)")
    )
    preceding_count_expr = (
        "sum(records) OVER (PARTITION BY _file ORDER BY _start) - records"
    )
    # The upper bits of an ID hold the partition ID, so the hash only needs to distinguish that partition's few splits.
    split_key = "struct(shiftright({}, 33), xxhash64(_file, _start)) AS _split"
    offsets_df = stage(
        splits_df.selectExpr(
            split_key.format("first_id"),
            f"{preceding_count_expr} + 1 - first_id AS _shift",
        )
    )
    joined_df = join_materialized(
        parsed_df.selectExpr("*", split_key.format("_id")),
        offsets_df,
        ["_split"],
        spread_by="_id",
    )
    return joined_df.selectExpr(
        "struct(_file AS file_path, _id + _shift AS record) AS row_id",
        *map(identifier, parsed_df.columns[4:]),
        "_ragged AS malformed_record",
        f"_ragged IS NOT NULL AS {IS_MALFORMED}",
    )


def read_raw_parquet(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read Parquet files, casting the required columns for ``kind`` to strings. An existing ``row_id`` is preserved."""
    raw_df = spark.read.parquet(path)
    if "row_id" not in raw_df.columns:
        raw_df = raw_df.selectExpr(
            "struct(_metadata.file_path, _metadata.row_index) AS row_id", "*"
        )
    columns_to_cast = [
        name
        for name, data_type in raw_df.dtypes
        if name in REQUIRED_COLUMNS[kind] and data_type != "string"
    ]
    return with_columns(raw_df, **{name: f"string({name})" for name in columns_to_cast})


def read_raw_inputs(spark: SparkSession, input_dir: str) -> Tables:
    """The three inputs of a run. Each is a file or folder such as ``raw_bookings.parquet`` or ``bookings.csv``.

    Properties and rates have no quarantine, so a malformed record among them makes the input unusable.
    """
    apply_runtime_settings(spark)
    existing_names = Location(spark, input_dir).names()
    tables = {}
    for kind in REQUIRED_COLUMNS:
        candidate_names = [
            f"{prefix}{kind}.{extension}"
            for prefix in ("raw_", "")
            for extension in ("parquet", "csv")
        ]
        name = next((name for name in candidate_names if name in existing_names), None)
        if name is None:
            raise FileNotFoundError(
                f"{input_dir} holds none of {', '.join(candidate_names)}"
            )
        path = f"{input_dir}/{name}"
        is_csv = name.endswith(".csv")
        df = tables[f"raw_{kind}"] = (
            read_raw_csv(spark, path) if is_csv else read_raw_parquet(spark, path, kind)
        )
        if (
            is_csv
            and kind != "bookings"
            and (malformed_row := df.where(IS_MALFORMED).select("row_id.*").first())
        ):
            raise UnusableInputError(
                f"Record {malformed_row.record} of {malformed_row.file_path} has the wrong number of fields"
            )
    return tables
