"""Best-fit packing of documents into training sequences, separating duplicates and documents from the same source.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
ICML 2024). Pieces are hash-partitioned into pools of a fixed average size, which spreads a dominant source or a large
duplicate cluster across all pools. Each pool is packed by one task using best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.llm.batches import with_batch_columns, broadcast, to_numpy_views
from stayledger.llm.tokenizing import ENCODER_SLICE_BYTES, TextEncoder
from stayledger.sinks.scratch import stage

SEQUENCE_TOKENS = 2_048
POOL_PIECES = 4_096


def with_token_stats(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add ``n_tokens``, including the end-of-text token, and a ``cluster_id`` shared by texts with identical tokens.

    Null and empty texts have one token and a null ``cluster_id``. Existing columns with these names are replaced.
    """
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def compute_stats(texts: pa.Array) -> tuple[list, list]:
        token_ids = to_numpy_views(broadcast_encoder.value.encode(texts))
        cluster_ids = [
            xxhash.xxh3_64_intdigest(ids) >> 1 if len(ids) > 1 else None
            for ids in token_ids
        ]
        return [len(ids) for ids in token_ids], cluster_ids

    return with_batch_columns(
        docs,
        compute_stats,
        "n_tokens bigint, cluster_id bigint",
        slice_bytes=ENCODER_SLICE_BYTES,
    )


def pack_best_fit(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    per_source: int = 1,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster_id`` into bins of ``capacity`` tokens.

    A bin holds at most one piece per cluster and ``per_source`` pieces per source. Returns one row per piece:
    ``n_tokens`` tokens of the document, starting at ``token_start``, are assigned to ``bin_offset`` in bin ``bin_id``,
    whose total size is ``bin_tokens``. Bin ids are not consecutive. The result does not depend on partitioning.

    Long documents are split into full-capacity pieces and a remainder. Documents of null or zero length are dropped.
    A null source or cluster imposes no constraint. Duplicate rows and rows with null ids are all packed. Pieces of
    equal length are ordered by ``doc_id``, and ties between bins go to the one created first. Other columns are
    dropped. Empty input produces empty output.
    """
    if min(capacity, per_source, pool_pieces) < 1:
        raise ValueError("capacity, per_source and pool_pieces must be positive")
    doc_lengths = stage(
        docs.selectExpr(
            "doc_id", "source", "cluster_id", "bigint(n_tokens) AS length"
        ).where("length > 0")
    )
    (num_pieces,) = doc_lengths.selectExpr(
        f"coalesce(sum(ceil(length / {capacity})), 0)"
    ).first()
    num_pools = num_pieces // pool_pieces + 1

    # Salt duplicate rows with a copy number so they can hash to different pools.
    row_counts = doc_lengths.groupBy(*doc_lengths.columns).agg(
        *aliased_columns(copies="count(*)")
    )
    salted = with_columns(row_counts, copy="explode(sequence(1L, copies))")
    piece_starts = with_columns(
        salted, token_start=f"explode(sequence(0L, length - 1, {capacity}L))"
    )
    pieces = piece_starts.selectExpr(
        "doc_id",
        "source",
        "cluster_id",
        "token_start",
        f"least(length - token_start, {capacity}) AS n_tokens",
        f"pmod(xxhash64(doc_id, source, cluster_id, length, copy, token_start), {num_pools}) AS pool",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "token_start", "source", "cluster_id")
        ]
        pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
        bin_pool = _BinPool(capacity, per_source)
        items = zip(
            pool["n_tokens"].to_pylist(),
            _assign_bitmasks(pool["source"]),
            _assign_bitmasks(pool["cluster_id"]),
        )
        bins, offsets = zip(*(bin_pool.place(*item) for item in items))
        pool_id = pool["pool"][0].as_py()
        return (
            pool.drop_columns("pool")
            .append_column(
                "bin_id",
                pa.array(
                    [pool_id + num_pools * target_bin.number for target_bin in bins]
                ),
            )
            .append_column("bin_offset", pa.array(offsets))
            .append_column(
                "bin_tokens", pa.array([target_bin.used for target_bin in bins])
            )
        )

    output_template = with_columns(
        pieces.drop("pool"), bin_id="0L", bin_offset="0L", bin_tokens="0L"
    )
    return pieces.groupBy("pool").applyInArrow(
        pack_pool, output_template.schema.toNullable()
    )


def assemble_sequences(plan: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build sequences from a :func:`pack_best_fit` plan and ``doc_id``, ``token_ids`` rows, e.g. from a token store.

    Returns the unpadded ``token_ids`` of each ``bin_id``, plus the ``doc_ids`` and ``offsets`` of its pieces for
    building an attention mask. A null, missing or duplicate id fails the job rather than corrupting a sequence.
    """
    piece = "struct(bin_offset, doc_id, coalesce(slice(token_ids, token_start + 1, n_tokens), array()) AS ids)"
    joined = plan.join(tokens.select("doc_id", "token_ids"), "doc_id", "left")
    bins = joined.groupBy("bin_id", "bin_tokens").agg(
        *aliased_columns(pieces=f"sort_array(collect_list({piece}))")
    )
    mismatch_error = "raise_error('The tokens do not fit the plan of bin ' || bin_id)"
    return bins.select(
        "bin_id",
        *aliased_columns(
            token_ids=f"if(size(flatten(pieces.ids)) = bin_tokens, flatten(pieces.ids), {mismatch_error})",
            doc_ids="pieces.doc_id",
            offsets="pieces.bin_offset",
        ),
    )


@dataclass
class _Bin:
    number: int
    used: int = 0
    # Bitmaps of the clusters in this bin and of the sources that have reached the per-source limit.
    clusters: int = 0
    full_sources: int = 0
    source_counts: Counter = field(default_factory=Counter)


class _BinPool:
    """Tracks the bins of one pool, keeping open bins sorted by remaining capacity."""

    def __init__(self, capacity: int, per_source: int):
        self._capacity = capacity
        self._per_source = per_source
        self._by_room: list[tuple[int, int, _Bin]] = []
        self._opened = 0

    def place(
        self, length: int, source_mask: int, cluster_mask: int
    ) -> tuple[_Bin, int]:
        """Add a piece to the best-fitting compatible bin, and return the bin and the piece's offset within it."""
        target_bin = self._take(length, source_mask, cluster_mask)
        target_bin.used += length
        target_bin.clusters |= cluster_mask
        target_bin.source_counts[source_mask] += 1
        if target_bin.source_counts[source_mask] == self._per_source:
            target_bin.full_sources |= source_mask
        if target_bin.used < self._capacity:
            insort(
                self._by_room,
                (self._capacity - target_bin.used, target_bin.number, target_bin),
            )
        return target_bin, target_bin.used - length

    def _take(self, length: int, source_mask: int, cluster_mask: int) -> _Bin:
        for index in range(bisect_left(self._by_room, (length,)), len(self._by_room)):
            candidate = self._by_room[index][2]
            if not (
                candidate.full_sources & source_mask
                or candidate.clusters & cluster_mask
            ):
                del self._by_room[index]
                return candidate
        self._opened += 1
        return _Bin(self._opened - 1)


def _assign_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Assign each distinct value in the pool its own bit, so bitmaps have no collisions. Nulls map to 0."""
    indices = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]
