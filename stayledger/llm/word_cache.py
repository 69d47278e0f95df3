"""A cache that maps about a million words to byte strings, with a few bytes of overhead per entry."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayledger.llm.words import hash_spans

_HASH_SLOTS = 1 << 22


class WordCache:
    """A hash-indexed cache. Lookups also compare the stored word, so a hash collision only causes a cache miss."""

    def __init__(self):
        self._places = np.zeros(_HASH_SLOTS, np.int32)
        self._words = _StringBuffer()
        self.values = _StringBuffer()

    def find(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's index into ``values``, or 0 on a cache miss."""
        indices = self._places[_hash_to_slots(words)]
        return indices * np.asarray(pc.equal(self._words.take(indices), words))

    def add(self, words: pa.BinaryArray, values: pa.BinaryArray) -> np.ndarray:
        """Insert new words with their values and return their indices."""
        indices = len(self._words) + np.arange(len(words))
        self._words.extend(words)
        self.values.extend(values)
        self._places[_hash_to_slots(words)] = indices
        return indices

    def shrink(self, max_bytes: int) -> None:
        """Evict the newer half of the cache if it exceeds ``max_bytes``, since frequent words tend to be added early."""
        if self._words.nbytes + self.values.nbytes > max_bytes:
            num_retained = len(self._words) // 2
            self._places[self._places >= num_retained] = 0
            self._words.truncate(num_retained)
            self.values.truncate(num_retained)


def unpack_binary_array(strings: pa.BinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Return the offsets and data buffer of a binary array. The array must not be a slice of another array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1)
    return offsets, data[: offsets[-1]]


def pack_binary_array(
    offsets: np.ndarray | array, data: np.ndarray | bytearray
) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class _StringBuffer:
    """A byte string buffer that appends in place, avoiding the full copy an Arrow array needs. Entry 0 is empty."""

    def __init__(self):
        self._offsets = array("i", [0, 0])
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, strings: pa.BinaryArray) -> None:
        offsets, data = unpack_binary_array(strings)
        self._offsets.frombytes((offsets[1:] + np.int32(len(self._data))).tobytes())
        self._data += data

    def truncate(self, count: int) -> None:
        del self._data[self._offsets[count] :], self._offsets[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        return pack_binary_array(self._offsets, self._data).take(indices)


def _hash_to_slots(words: pa.BinaryArray) -> np.ndarray:
    offsets, data = unpack_binary_array(words)
    return hash_spans(data.to_pybytes(), offsets[:-1], offsets[1:]) % np.uint64(
        _HASH_SLOTS
    )
