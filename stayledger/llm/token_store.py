"""ORC storage for token ids, optimised for parallel reads during training and for single-document lookups.

A store is a directory with two ORC tables. ``tokens`` has one row per document, sorted by ``doc_id`` within and
across files. ``parts`` has one row per write partition with its starting token offset, so a document's global
offset can be computed without scanning other documents.

ORC's integer run-length encoding bit-packs the ids and delta-encodes the ascending columns. Each stripe can be
read by a separate task. Lookups prune stripes and row groups using the ``doc_id`` min/max statistics in the row
index, and a Bloom filter for ids that are within range but absent.
"""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.sql import aliased_columns
from stayledger.llm.batches import (
    broadcast,
    to_numpy_views,
    lengths_to_offsets,
    iter_slices,
    to_valid_utf8,
)
from stayledger.llm.tokenizing import ENCODER_SLICE_BYTES, TextEncoder

_TOKENS_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, token_ids array<int>"
_PARTS_SCHEMA = "part int, part_start bigint"


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    *,
    stripe_bytes: int = 32 << 20,
    row_index_stride: int = 1_000,
) -> None:
    """Tokenise ``text`` and write a new store, never overwriting one. ``row_index_stride`` must be at least 1,000.

    A null or empty text encodes to just the end token, and each text is one row regardless of length. Null ids sort
    first, rows with duplicate ids are all kept in a deterministic order, and empty input produces an empty store.
    Other columns are not stored. ``parts`` is written last, so the store is only readable once it is complete.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], ENCODER_SLICE_BYTES)
        ):
            token_ids = broadcast_encoder.value.encode(rows["text"])
            lengths = token_ids.value_lengths().cast(pa.int64())
            starts = token_offset + lengths_to_offsets(lengths.to_numpy())
            token_offset = starts[-1]
            token_columns = {
                "start_in_part": starts[:-1],
                "n_tokens": lengths,
                "token_ids": token_ids,
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "part": rows["part"], **token_columns}
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "COMPRESSION",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1_000,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **orc_options
    ).orc(f"{path}/tokens")

    part_sizes_df = (
        _tokens(spark, path).groupBy("part").agg(*aliased_columns(size="sum(n_tokens)"))
    )
    part_sizes_df.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
    ).write.orc(f"{path}/parts")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` from a store.

    The ``doc_ids`` filter, like any later filter on ``doc_id``, is pushed down to the ORC indexes. No shuffle is needed.
    """
    tokens_df = _tokens(spark, path)
    if doc_ids is not None:
        tokens_df = tokens_df.where(F.col("doc_id").isin(list(doc_ids)))
    # Safe to broadcast: there is at most one row per shuffle partition.
    parts_df = F.broadcast(spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts"))
    joined_df = tokens_df.join(parts_df, "part")
    return joined_df.selectExpr(
        "doc_id", "part_start + start_in_part AS start", "n_tokens", "token_ids"
    )


def ids_crc32(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an id array encoded as little-endian uint32 values, or 0 for a null array."""

    @F.arrow_udf("bigint")
    def checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.astype("<u4")) for ids in to_numpy_views(id_lists)],
            pa.int64(),
        )

    return checksums(token_ids)


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
