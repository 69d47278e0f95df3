"""T-occurrence search over inverted lists using DivideSkip.

Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", ICDE 2008. A set that
appears in T of a query's lists appears in at least T - L once the L longest are excluded. Only the short lists are
therefore heap-merged, skipping sets that cannot reach that count, and the long lists are probed by binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

# The paper's coefficient for the number of long lists, L = T / (mu log M + 1), where M is the longest list's length.
_MU = 0.0085
_EMPTY_RESULT = np.empty(0, np.int64), np.empty(0, np.int64)


class InvertedLists:
    """Inverted index from each token to the sorted ids of the sets that contain it.

    All posting lists share one sorted array, with each entry encoded as ``list id * number of sets + set id``.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._count = len(sets)
        self._tokens, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._entries = np.sort(
            list_ids * self._count
            + np.repeat(np.arange(self._count), [len(tokens) for tokens in sets])
        )
        self._set_numbers = memoryview(self._entries % self._count)

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets in ``id_range`` with at least ``min_overlap`` query tokens."""
        positions = np.searchsorted(self._tokens, query)
        bases = (
            positions[self._tokens.take(positions, mode="clip") == query] * self._count
        )
        starts, ends = (
            np.searchsorted(self._entries, bases + bound)
            for bound in (id_range.start, id_range.stop)
        )
        lengths = ends - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths > 0)]
        if len(longest_first) < min_overlap:
            return _EMPTY_RESULT

        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * log2(lengths[longest_first[0]]) + 1)),
        )
        long_lists = longest_first[:num_long]
        short_lists = longest_first[num_long:]
        merged = list(
            self._merge_skip(
                starts[short_lists].tolist(),
                ends[short_lists].tolist(),
                min_overlap - num_long,
            )
        )
        if not merged:
            return _EMPTY_RESULT
        candidates, counts = np.array(merged).T
        probes = bases[long_lists, None] + candidates
        counts += (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        ).sum(axis=0)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]

    def _merge_skip(
        self, starts: list[int], ends: list[int], min_overlap: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, occurrence count) for each set that appears in at least ``min_overlap`` of the lists."""
        set_ids = self._set_numbers
        heap = [(set_ids[start], start, end) for start, end in zip(starts, ends)]
        heapify(heap)
        while len(heap) >= min_overlap:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= min_overlap:
                yield min_id, len(popped)
                target = min_id + 1
            else:
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target = heap[0][0]
            for _, cursor, end in popped:
                cursor = bisect_left(set_ids, target, cursor, end)
                if cursor < end:
                    heappush(heap, (set_ids[cursor], cursor, end))
