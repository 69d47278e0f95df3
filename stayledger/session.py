"""SparkSession setup and the configuration required by the jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RUNTIME_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JIT skips methods over 8,000 bytes; running without whole-stage codegen is then several times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JVM case mappings are sufficient for codes and labels, and avoid loading ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Keep Arrow batches small: several copies of each are held off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state has one entry per booking and message, far more than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders the query plan after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Each application runs one job, so generated classes do not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs about twenty JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 partitions, map tasks report average block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("stayledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_settings(builder.getOrCreate())


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding explicitly configured values."""
    local_settings = (
        {"spark.sql.shuffle.partitions": str(count_cores(spark))}
        if is_local(spark)
        else {}
    )
    for key, value in (RUNTIME_SETTINGS | local_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def count_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
