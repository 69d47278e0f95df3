"""Vectorized word splitting and hashing on the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayledger.llm.batches import enumerate_runs, lengths_to_offsets

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Constants from the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte value that matches the pattern."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of a shared buffer.

    Text ``i`` starts at byte ``text_starts[i]`` and contains the words in the range ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes, *, keep_case: bool = False
    ) -> "Words":
        """Split texts into maximal runs of ``word_bytes``, lowercasing A-Z by default. Null texts yield no words."""
        data, text_starts = concatenate(texts)
        in_word = np.frombuffer(b"\0" + data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return cls(
            data if keep_case else data.lower(),
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.LargeBinaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a space after each, and return the bytes and the text boundary offsets."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    return b" ".join([*binary_texts.to_pylist(), b""]), lengths_to_offsets(
        pc.binary_length(binary_texts).to_numpy() + 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = values.astype(np.uint64) + _GOLDEN
    values ^= values >> np.uint64(30)
    values *= _FIRST_FACTOR
    values ^= values >> np.uint64(27)
    values *= _SECOND_FACTOR
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a non-cryptographic 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    span_indices, block_indices = enumerate_runs(block_counts)
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    byte_offsets = starts[span_indices] + 8 * block_indices
    blocks = (
        uint64_view[byte_offsets]
        & _LOW_BYTES[np.minimum(ends[span_indices] - byte_offsets, 8)]
    )
    sums = np.add.reduceat(
        mix64(blocks + block_indices.view(np.uint64) * _GOLDEN),
        lengths_to_offsets(block_counts)[:-1],
    )
    return sums + lengths.astype(np.uint64) * _FIRST_FACTOR
