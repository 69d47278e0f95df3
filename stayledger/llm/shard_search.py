"""Sharded similarity search for near-duplicate documents.

Each task builds an inverted index over one shard's members and streams that shard's query documents (``visitors``)
through it as T-occurrence queries. It emits one row per document, never one per pair.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import to_numpy_views
from stayledger.llm.divide_skip import InvertedLists
from stayledger.llm.shingles import Similarity
from stayledger.operators.joins import join_materialized, join_skewed
from stayledger.operators.sizing import fits_broadcast_by_count
from stayledger.sinks.scratch import stage

# Minimum fraction of a shard that a component of pilots must cover to form a cluster. Keeps clusters few and large.
_CLUSTER_SHARE = 1 / 16


class Document(NamedTuple):
    task: tuple[int, int]
    is_member: bool
    doc_id: int
    copies: int
    shingles: np.ndarray


class Shard:
    """Indexed members, ordered by size and id. A member's root is the smallest id known to be in its component."""

    def __init__(self, members: list[Document], similarity: Similarity):
        self.members = members
        self.ids, self.copies, self._sizes = np.array(
            [(doc.doc_id, doc.copies, len(doc.shingles)) for doc in members]
        ).T
        self.roots = self.ids.copy()
        self._lists = InvertedLists([member.shingles for member in members])
        self._similarity = similarity

    def partners(self, query: Document, *, only_earlier: bool) -> np.ndarray:
        """Return the indices of members similar to ``query``, optionally only those that sort before it."""
        size = len(query.shingles)
        sizes = self._sizes
        similarity = self._similarity
        n_earlier = np.count_nonzero(
            (sizes < size) | ((sizes == size) & (self.ids < query.doc_id))
        )
        search_range = range(
            sizes.searchsorted(similarity.smallest_partner(size)),
            n_earlier if only_earlier else len(sizes),
        )
        if not search_range:
            return np.empty(0, np.int64)
        min_overlap = int(similarity.overlap_needed(size, sizes[search_range[0]]))
        candidates, overlaps = self._lists.search(
            query.shingles, min_overlap, search_range
        )
        return candidates[
            overlaps >= similarity.overlap_needed(size, sizes[candidates])
        ]

    def connect(self, doc_id: int, matches: np.ndarray) -> None:
        roots_to_merge = np.append(self.roots[matches], self.roots[self.ids == doc_id])
        self.roots[np.isin(self.roots, roots_to_merge)] = roots_to_merge.min(
            initial=doc_id
        )


# Returns (doc_id, root, degree) rows: a document, an id in its component, and the number of edges added to its degree.
Search = Callable[[Shard, Iterable[Document]], Iterable[tuple[int, int, int]]]


def link_with_members(
    shard: Shard, visitors: Iterable[Document]
) -> Iterator[tuple[int, int, int]]:
    """Find every similarity edge between a query document and a member that sorts before it."""
    degrees, links = np.zeros_like(shard.ids), []
    for query in visitors:
        if len(matches := shard.partners(query, only_earlier=True)):
            shard.connect(query.doc_id, matches)
            degrees[matches] += query.copies
            links.append((query.doc_id, matches[0], shard.copies[matches].sum()))
    links += [
        (shard.ids[member_idx], member_idx, degrees[member_idx])
        for member_idx in np.flatnonzero(degrees)
    ]
    return (
        (doc_id, shard.roots[match_idx], degree) for doc_id, match_idx, degree in links
    )


def cluster_by_pilots(
    shard: Shard, visitors: Iterable[Document]
) -> Iterator[tuple[int, int, int]]:
    """Assign each query document to the largest connected component of members it matches. Edges are not counted.

    Roots depend only on edges between members, so they are consistent across all replicas of the shard.
    """
    for pilot in shard.members:
        shard.connect(pilot.doc_id, shard.partners(pilot, only_earlier=True))
    _, components, counts = np.unique(
        shard.roots, return_inverse=True, return_counts=True
    )
    component_sizes = counts[components]
    min_cluster_size = max(2, _CLUSTER_SHARE * len(components))
    for query in visitors if component_sizes.max() >= min_cluster_size else ():
        matches = shard.partners(query, only_earlier=False)
        if component_sizes[matches].max(initial=0) >= min_cluster_size:
            yield query.doc_id, shard.roots[
                matches[component_sizes[matches].argmax()]
            ], 0


def search_shards(
    members: DataFrame,
    visits: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    search: Search,
) -> DataFrame:
    """Run ``search`` on each ``shard`` of ``members`` with the queries assigned to it in ``visits``.

    Returns a materialised DataFrame of ``doc_id``, ``root`` and ``degree``. A shard is replicated for each distinct
    ``way`` (salt) among its queries, so a hot shard is spread across many tasks.
    """
    task_keys = ["shard", "way"]
    replicas_df = stage(visits.select(task_keys).distinct())
    replicated_members_df = join_materialized(
        members.select("shard", "doc_id"), replicas_df, ["shard"], spread_by="doc_id"
    )
    queries_df = visits.selectExpr(*task_keys, "doc_id", "false AS is_member")
    assignments_df = stage(
        replicated_members_df.selectExpr(
            *task_keys, "doc_id", "true AS is_member"
        ).union(queries_df)
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = _with_shingle_sets(assignments_df, sets).repartition(
        n_partitions, *task_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *task_keys, F.desc("is_member"), "n_shingles", "doc_id"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, documents in groupby(
            chain.from_iterable(map(_iter_documents, batches)), attrgetter("task")
        ):
            groups = groupby(documents, attrgetter("is_member"))
            has_members, first_group = next(groups)
            if has_members:
                results = list(
                    search(Shard(list(first_group), similarity), next(groups)[1])
                )
                yield pa.record_batch(
                    list(np.array(results, np.int64).reshape(-1, 3).T),
                    ["doc_id", "root", "degree"],
                )

    return stage(
        sorted_df.mapInArrow(
            search_partition, "doc_id bigint, root bigint, degree bigint"
        )
    )


def _with_shingle_sets(assignments_df: DataFrame, sets: DataFrame) -> DataFrame:
    """Join shingle sets to task assignments. A pilot of a very large group is used by many tasks, so it is a hot key."""
    if fits_broadcast_by_count(assignments_df):
        return sets.join(F.broadcast(assignments_df), "doc_id")
    return join_skewed(assignments_df, sets, ["doc_id"], spread_by="shard, way")


def _iter_documents(batch: pa.RecordBatch) -> Iterator[Document]:
    shards, salts, *fields = (
        batch[name].to_pylist()
        for name in ("shard", "way", "is_member", "doc_id", "copies")
    )
    return map(Document, zip(shards, salts), *fields, to_numpy_views(batch["shingles"]))
