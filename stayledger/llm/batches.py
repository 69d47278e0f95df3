"""Helpers for applying vectorised functions to a text column in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stayledger.functions.sql import identifier

# Intermediate arrays use dozens of bytes per byte of text, so a slice is much smaller than an Arrow batch.
SLICE_BYTES = 256 << 10
# Ensures that a row index within a slice fits in 16 bits.
SLICE_ROWS = 1 << 15


def with_batch_columns(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *extra_columns: Column,
    source: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute the columns of ``schema`` with an Arrow UDF, replacing existing columns of the same name.

    ``batch_fn`` receives Arrow slices of ``source`` (by default, :func:`to_valid_utf8` of the ``text`` column) and
    any ``extra_columns``. It returns one sequence per output column. No other columns are sent to Python.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_slice(columns: Sequence[pa.Array]) -> pa.StructArray:
        results = zip(batch_fn(*columns), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in results], fields=fields
        )

    @F.arrow_udf(output_schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            process_slice([column[rows] for column in columns])
            for rows in iter_slices(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], pa.struct(fields))

    # Unpack the result with a generator so that a downstream filter cannot make Spark evaluate the UDF twice.
    unpacked = F.inline(
        F.array(
            process_batch(
                to_valid_utf8("text") if source is None else source, *extra_columns
            )
        )
    )
    return docs.select(
        *map(identifier, docs.drop(*output_schema.names).columns), unpacked
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object to each Python worker once, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_valid_utf8(column_name: str) -> Column:
    """Cast a column to a string that Arrow and Python accept, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_size = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = min(max(stop_by_size, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of the concatenated runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_views(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return each row of a list column as a NumPy view of its values. Null rows become empty arrays."""
    offsets = lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    values = list_array.flatten().to_numpy()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
