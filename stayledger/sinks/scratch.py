"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayledger.filesystem import Location
from stayledger.session import is_local

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_pending_cleanup: ContextVar[list["_Staged"] | None] = ContextVar(
    "to_release", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stayledger-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Jobs write here when no output path is given."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like :func:`checkpoint`, but as Parquet for column pruning and accurate size statistics.

    The files are deleted when the application ends or an enclosing :func:`releasing_stages` block exits.
    """
    return _Staged(df).read()


def stage_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build_df`` and delete any intermediate results it staged."""
    with releasing_stages():
        result = _Staged(build_df())
    return result.read()


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, delete the data this thread staged within the block. Those DataFrames must not be used afterwards."""
    staged_results: list[_Staged] = []
    token = _pending_cleanup.set(staged_results)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for staged in staged_results:
            staged.release()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for a sequence of steps that all materialize their results.

    Otherwise, shuffle files accumulate until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class _Staged:
    """A DataFrame written to its own new staging directory. The library never deletes anything but these directories."""

    def __init__(self, df: DataFrame):
        self._frame = df
        self._folder = new_scratch_folder(df.sparkSession, "staged")
        df.write.mode("errorifexists").parquet(self._folder)
        self._system, self._path = Location(df.sparkSession, self._folder).resolve()
        self._system.deleteOnExit(self._path)

    def read(self) -> DataFrame:
        if (staged_results := _pending_cleanup.get()) is not None:
            staged_results.append(self)
        return self._frame.sparkSession.read.schema(self._frame.schema).parquet(
            self._folder
        )

    def release(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
