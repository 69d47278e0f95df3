"""Text fingerprints based on content-defined chunking, used to measure containment between texts.

Chunk boundaries come from a rolling gear hash of the last 16 bytes, so an edit affects only nearby chunks, even if
it shifts the rest of the text. Chunking is normalised as in Xia et al., "FastCDC", USENIX ATC 2016: a boundary needs
more zero bits before the target size than after it, which concentrates chunk sizes around the target.

A fingerprint is a sorted, comma-separated list of a text's distinct chunks. Each entry has 16 hex digits for the
digest and 4 for the length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.llm.batches import lengths_to_offsets, iter_slices, to_valid_utf8
from stayledger.llm.words import hash_spans, mix64

WINDOW_BYTES = 16
GEAR = mix64(np.arange(256)).astype(np.uint16)

_ENTRY = np.dtype([("digest", ">u8"), ("length", ">u2")])


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of 0.25 to 4 times ``normal_bytes``, a power of two. The last chunk may be shorter."""

    normal_bytes: int = 64

    def __post_init__(self):
        if self.normal_bytes not in [1 << bits for bits in range(6, 14)]:
            raise ValueError("normal_bytes must be a power of two from 64 to 8192")

    def chunk_ends(self, data: bytes, offsets: list[int]) -> list[list[int]]:
        """Return the chunk end offsets of each text in ``data``. Consecutive ``offsets`` delimit the texts."""
        # The strict and loose limits require two more and two fewer leading zero bits than the base limit,
        # which would give the target size on average.
        base_limit = (1 << WINDOW_BYTES) // self.normal_bytes
        hashes = _gear_hashes(data)
        strict = (hashes < base_limit // 4).tobytes()
        loose = (hashes < base_limit * 4).tobytes()
        return [
            list(self._cuts(strict, loose, start, end))
            for start, end in zip(offsets, offsets[1:])
        ]

    def _cuts(self, strict: bytes, loose: bytes, start: int, end: int) -> Iterator[int]:
        min_size = self.normal_bytes // 4
        target_size = self.normal_bytes
        max_size = self.normal_bytes * 4
        while start < end:
            boundary = (
                strict.find(1, start + min_size - 1, start + target_size - 1) + 1
                or loose.find(1, start + target_size - 1, start + max_size) + 1
                or start + max_size
            )
            start = min(boundary, end)
            yield start


def fingerprint(text_col: str = "text", chunker: Chunker = Chunker()) -> Column:
    """Compute the fingerprint of each value in a text column, without truncation.

    ASCII case and whitespace are normalised first. Null, empty and blank texts have an empty fingerprint.
    The result depends only on the text, so identical texts, including duplicate rows, always get the same
    fingerprint. Empty input produces empty output.
    """

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for rows in iter_slices(texts)
                for value in _compute_fingerprints(texts[rows], chunker)
            ],
            pa.string(),
        )

    return fingerprints(to_valid_utf8(text_col))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of distinct chunks in fingerprint ``query`` that occur in ``reference``.

    An empty fingerprint is contained only in another empty fingerprint. Returns null if either input is null.
    """
    query_chunks = _entries(query)
    reference_chunks = _entries(reference)
    ratio = F.try_divide(
        _total_length(F.array_intersect(query_chunks, reference_chunks)),
        _total_length(query_chunks),
    )
    return F.coalesce(ratio, (query_chunks == reference_chunks).cast("double"))


def _compute_fingerprints(texts: pa.Array, chunker: Chunker) -> list[str]:
    normalised = [
        b" ".join(raw.lower().split())
        for raw in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    data = b"".join(normalised)
    chunk_ends = chunker.chunk_ends(
        data, lengths_to_offsets([len(text) for text in normalised]).tolist()
    )
    boundaries = np.fromiter(chain([0], *chunk_ends), np.int64)
    entries = np.empty(len(boundaries) - 1, _ENTRY)
    entries["digest"], entries["length"] = hash_spans(
        data, boundaries[:-1], boundaries[1:]
    ), np.diff(boundaries)
    hex_entries = entries.tobytes().hex(",", _ENTRY.itemsize).split(",")
    offsets = lengths_to_offsets([len(ends) for ends in chunk_ends]).tolist()
    return [
        ",".join(sorted(set(hex_entries[start:end])))
        for start, end in zip(offsets, offsets[1:])
    ]


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 16-bit rolling hash ``h = (h << 1) + GEAR[byte]`` at every byte, doubling the window each pass."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def _entries(fingerprint: Column | str) -> Column:
    return F.array_remove(F.split(fingerprint, ","), "")


def _total_length(entries: Column) -> Column:
    def add_length(total: Column, entry: Column) -> Column:
        return total + F.conv(F.substring(entry, 17, 4), 16, 10).cast("bigint")

    return F.aggregate(entries, F.lit(0).cast("bigint"), add_length)
