"""Read incoming files as a stream and commit each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.sinks.scratch import releasing_stages
from stayledger.sinks.store import Commit, Store
from stayledger.sources.tables import ParquetTables

# Maximum micro-batch size. Pending files are read oldest first, and a batch always includes at least one.
BATCH_BYTES_SETTING = "spark.stayledger.stream.maxBatchBytes"
DEFAULT_BATCH_BYTES = 32 << 30


def read_file_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str, landing_dir: str | None
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, or from the table's own location if it is not set.

    Each file is read once, in place, and must not be modified afterwards. The table may be partitioned.
    """
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    # Effectively disable maxFileAge so that files delivered with an old timestamp are still read.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    )
    if landing_dir:
        return reader.parquet(landing_dir, recursiveFileLookup=True)
    location = ParquetTables(spark, data_dir).locate(table)
    # The streaming file source does not accept a single file path, so use a glob that matches it.
    path = (
        location.path
        if location.is_folder()
        else f"{location.path[:-1]}[{location.path[-1]}]"
    )
    return reader.parquet(path).select(StructType.fromDDL(schema).names)


def consume(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: Callable[[DataFrame, Commit], None],
) -> None:
    """Apply each available micro-batch to the store with ``apply_batch``, then stop.

    Spark replays the last batch after a failure. The batch id is committed together with the batch's
    changes, so an already applied batch is detected and skipped. Each batch is cached until it is committed,
    so it can be read several times, and is unpersisted afterwards.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress(stream_name)
        if last_committed_id is not None and batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of stream {stream_name} is behind the store at {store.root}"
            )
        try:
            # Stateful operators only commit their state once their output is fully consumed.
            batch.persist().count()
            if batch_id != last_committed_id:
                with releasing_stages(), store.commit(
                    **{stream_name: batch_id}
                ) as commit:
                    apply_batch(batch, commit)
        finally:
            batch.unpersist()

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{store.root}/_streams/{stream_name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.progress(stream_name) is None:
        # No data has arrived yet. Commit an empty batch to create the tables so that they can be read.
        commit_batch(store.spark.createDataFrame([], stream.schema), -1)
