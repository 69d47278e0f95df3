"""Word shingle sets and Jaccard similarity thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stayledger.llm.batches import (
    with_batch_columns,
    to_list_array,
    enumerate_runs,
    lengths_to_offsets,
)
from stayledger.llm.words import NOT_SPACE, Words, mix64


@dataclass(frozen=True)
class Similarity:
    """Shingle size (``words``) and the minimum Jaccard similarity (``percent``) for two shingle sets to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be positive and percent from 1 to 100")

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def overlap_needed(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        return -(-(size + other_size) * self.percent // (100 + self.percent))


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, listed_share: float = 1.0
) -> DataFrame:
    """Return ``doc_id`` with the size (``n_shingles``), 128-bit ``digest`` and sorted ``shingles`` of each text's set.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_size`` words yields one
    shingle, and a text with no words yields none. Shingles are 64-bit hashes, and only those in the lowest
    ``listed_share`` fraction of the hash range are returned. The size and digest always cover the full set.
    """
    max_hash = min(int((listed_share - 0.5) * 2**64), 2**63 - 1)

    def shingle_batch(texts: pa.Array) -> tuple:
        shingle_sets = _hash_shingles(Words.of(texts, NOT_SPACE), shingle_size)
        samples = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        shingles = to_list_array(
            lengths_to_offsets([len(sample) for sample in samples]),
            np.concatenate(samples),
        )
        return (
            [len(hashes) for hashes in shingle_sets],
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            shingles,
        )

    schema = "n_shingles bigint, digest binary, shingles array<bigint>"
    return with_batch_columns(
        docs.select("doc_id", "text"), shingle_batch, schema
    ).drop("text")


def _hash_shingles(words: Words, shingle_size: int) -> list[np.ndarray]:
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    text_idx, positions = enumerate_runs(counts)
    starts = words.offsets[text_idx] + positions
    text_ends = words.offsets[text_idx + 1]
    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(
            hashes
            + word_hashes.take(starts + offset, mode="clip")
            * (starts + offset < text_ends)
        )
    return [
        _distinct(text_hashes)
        for text_hashes in np.split(
            hashes.view(np.int64), lengths_to_offsets(counts)[1:-1]
        )
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
