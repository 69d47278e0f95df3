"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Matching pairs (links) are found by T-occurrence search (see ``shard_search``) in shards of a few hundred documents.
Spark routes documents to candidate shards in four steps, none of which introduces false negatives:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune documents known to have too many shingles that occur in no other document.
3. Partition the rest into shards, co-locating likely matches. Each document probes only the shards that contain one
   of its rarest shingles (prefix, size and positional filtering), so very common passages add no cost.
4. Compare each group of near duplicates that spans many shards with a few pilots first: its most typical document
   and a hash-based sample. Documents connected this way form a cluster and are not compared again. The cost is
   therefore linear in the group size if its members are all similar to each other or to one original.
"""

from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.llm.documents import join_by_id
from stayledger.llm.shard_search import (
    cluster_by_pilots,
    link_with_members,
    search_shards,
)
from stayledger.llm.shingles import Similarity, build_shingle_sets
from stayledger.operators.components import connected_components
from stayledger.operators.joins import (
    count_keys,
    join_null_safe,
    join_materialized,
    with_group_aggregates,
)
from stayledger.sinks.scratch import dropping_shuffles, stage, stage_result

# Upper bounds on the average number of documents and shingles per shard.
SHARD_DOCS = 512
SHARD_SHINGLES = 1_000_000
# In a multi-shard group, sample one in this many documents of the first shard as pilots.
_PILOT_SAMPLE_INTERVAL = 2


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False,
    shard_docs: int = SHARD_DOCS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    ``count_links`` adds ``n_links``, the number of other documents that each document matches. This compares every
    pair in a group of near duplicates, so run time, but not memory, is quadratic in the group size.

    Null, empty and blank texts have no shingles and never match. Texts are not truncated, and the similarity
    threshold is inclusive. Rows with a null id are dropped. Rows that share an id are treated as one document, using
    the largest shingle set. Only ``doc_id`` and ``text`` are read. Empty input produces empty output.
    """
    return stage_result(
        lambda: _SimilarityJoin(similarity, shard_docs)
        .run(docs, count_links)
        .drop("n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_components` group, preserving the input columns.

    Texts without words and rows with a null id belong to no group and are kept. Of rows that share an id, at most
    the one with the longest text is kept.
    """
    join = _SimilarityJoin(similarity, SHARD_DOCS)
    duplicates = stage_result(
        lambda: join.run(docs, count_links=False).where(
            "doc_id != component_id OR n_rows > 1"
        )
    )
    unique_docs = join_by_id(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.where("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = join_by_id(docs, repeated_ids, "left_semi").selectExpr(
        "doc_id", "struct(*) AS row"
    )
    longest_row_agg = aliased_columns(
        row="max_by(row, struct(length(row.text), to_json(row)))"
    )
    return unique_docs.union(
        repeated_rows.groupBy("doc_id").agg(*longest_row_agg).select("row.*")
    )


class _SimilarityJoin:
    """Runs a similarity join. Each step is staged to shared storage, so executor loss recomputes at most one step."""

    def __init__(self, similarity: Similarity, shard_docs: int):
        self.similarity = similarity
        self.shard_docs = shard_docs

    def run(self, docs: DataFrame, count_links: bool) -> DataFrame:
        with dropping_shuffles(docs.sparkSession):
            documents, shingle_sets = self._distinct_open_sets(docs)
            edges = self._find_links(shingle_sets, count_links)
            roots = connected_components(edges, "doc_id", "root").withColumnRenamed(
                "node", "representative"
            )
        with_roots = join_materialized(
            documents, roots, ["representative"], "left", spread_by="doc_id"
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(root, representative) AS component_id",
            "n_rows",
        ]
        if not count_links:
            return with_roots.selectExpr(*columns)
        degrees = stage(
            edges.groupBy(*aliased_columns(representative="doc_id")).agg(
                *aliased_columns(degree="sum(degree)")
            )
        )
        with_degrees = join_materialized(
            with_roots, degrees, ["representative"], "left", spread_by="doc_id"
        )
        return with_degrees.selectExpr(
            *columns, "coalesce(degree, 0) + copies - 1 AS n_links"
        )

    def _distinct_open_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all documents with their representatives, and the full shingle sets of candidate representatives."""
        words = self.similarity.words
        percent = self.similarity.percent
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
            "doc_id IS NOT NULL"
        )
        # Sample twice the fraction of unshared shingles that a match allows. This is nearly always enough to prove
        # that a document exceeds the limit.
        sketches = stage(
            build_shingle_sets(texts, words, listed_share=2 * (100 - percent) / 100)
        )
        documents = _with_representatives(sketches)
        candidates = stage(self._maybe_linked(documents, sketches))
        shingle_sets = join_by_id(
            build_shingle_sets(join_by_id(texts, candidates, "left_semi"), words),
            candidates,
        )
        largest_set_agg = aliased_columns(
            set="max(struct(n_shingles, digest, shingles))"
        )
        largest_sets = shingle_sets.groupBy("doc_id", "copies").agg(*largest_set_agg)
        return documents, stage(
            largest_sets.select("doc_id", "copies", "set.n_shingles", "set.shingles")
        )

    def _maybe_linked(self, documents: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return candidate representatives, pruning those known to have too many unshared shingles to match."""
        duplicate_ids = documents.where("doc_id != representative").select("doc_id")
        postings = join_by_id(sketches, duplicate_ids, "left_anti").selectExpr(
            "explode(shingles) AS shingle", "doc_id"
        )
        doc_freqs = postings.groupBy("shingle").agg(
            *aliased_columns(holders="count(*)", doc_id="min(doc_id)")
        )
        unshared_counts = (
            doc_freqs.where("holders = 1")
            .groupBy("doc_id")
            .agg(*aliased_columns(private="count(*)"))
        )
        representatives = documents.where("doc_id = representative AND n_shingles > 0")
        can_match = f"(n_shingles - coalesce(private, 0)) * 100 >= n_shingles * {self.similarity.percent}"
        # Never prune an id with multiple rows: its count may come from a text other than the one selected for it.
        candidates = representatives.join(unshared_counts, "doc_id", "left").where(
            f"n_rows > 1 OR {can_match}"
        )
        return candidates.select("doc_id", "copies")

    def _find_links(self, shingle_sets: DataFrame, count_links: bool) -> DataFrame:
        """Return ``doc_id``, ``root`` and ``degree`` rows that preserve the connectivity of the similarity graph.

        The degrees are complete link counts only if ``count_links`` is set.
        """
        prefixes = stage(self._prefixes(shingle_sets))
        sharded = self._deal(with_columns(prefixes, cluster="bigint(NULL)"))
        large_groups = with_columns(sharded.where("ways > 1"), shard="anchor")
        if count_links or large_groups.isEmpty():
            return self._search_shards(sharded, shingle_sets)
        pilots = large_groups.where(
            f"doc_id = most_typical OR pmod(xxhash64(doc_id), ways * {_PILOT_SAMPLE_INTERVAL}) = 0"
        )
        pilot_edges = search_shards(
            pilots, large_groups, shingle_sets, self.similarity, cluster_by_pilots
        )
        clustered = stage(
            join_by_id(
                prefixes, pilot_edges.selectExpr("doc_id", "root AS cluster"), "left"
            )
        )
        return pilot_edges.union(
            self._search_shards(self._deal(clustered), shingle_sets)
        )

    def _prefixes(self, shingle_sets: DataFrame) -> DataFrame:
        """Compute each document's ``prefix``: the shingles that could be the rarest one it shares with a match.

        If that shingle is the document's k-th most frequent, the overlap is at most k, which bounds the size of the
        match (``largest_partner``). ``anchor`` is the smallest id of a document containing any prefix shingle; near
        duplicates usually share it. ``typicality`` is the mean frequency of the document's shingles.
        """
        percent = self.similarity.percent
        postings = shingle_sets.selectExpr(
            "doc_id", "n_shingles", "explode(shingles) AS shingle"
        )
        shared = with_group_aggregates(
            postings,
            ["shingle"],
            spread_by="doc_id",
            only_repeated=True,
            leader="min(doc_id)",
        )
        window = "OVER (PARTITION BY doc_id ORDER BY num_copies DESC, shingle ROWS UNBOUNDED PRECEDING)"
        ranked = with_columns(
            shared,
            largest_partner=f"row_number() {window} * {100 + percent}L DIV {percent} - n_shingles",
            frequencies=f"sum(num_copies) {window}",
        )
        by_document = ranked.where(
            f"largest_partner * 100 >= n_shingles * {percent}"
        ).groupBy("doc_id", "n_shingles")
        return by_document.agg(
            *aliased_columns(
                prefix="collect_list(struct(shingle, largest_partner))",
                anchor="min(leader)",
                typicality="max(frequencies) / n_shingles",
            )
        )

    def _deal(self, prefixes: DataFrame) -> DataFrame:
        """Hash-partition each (anchor, cluster) group into ``ways`` shards, based on document and shingle counts."""
        keys = ["anchor", "cluster"]
        num_shards = f"ceil(greatest(count(*) / {self.shard_docs}, sum(n_shingles) / {SHARD_SHINGLES}))"
        groups = prefixes.groupBy(keys).agg(
            *aliased_columns(ways=num_shards, most_typical="max_by(doc_id, typicality)")
        )
        large_groups = stage(groups.where("ways > 1"))
        with_shard_counts = join_materialized(
            prefixes, large_groups, keys, "left", spread_by="doc_id"
        )
        salted = with_columns(
            with_shard_counts, way="pmod(xxhash64(doc_id), coalesce(ways, 1))"
        )
        return with_columns(salted, shard="xxhash64(anchor, cluster, way)")

    def _search_shards(self, sharded: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """For each document, probe the shards outside its cluster that may contain a match of equal or smaller size."""
        postings = sharded.selectExpr(
            "doc_id", "n_shingles", "cluster", "shard", "way", "inline(prefix)"
        )
        indexed = postings.where("largest_partner >= n_shingles")
        bounds = aliased_columns(
            smallest="min(n_shingles)", reach="max(largest_partner)"
        )
        shard_index = indexed.groupBy(
            "shingle", *aliased_columns(target="shard", target_cluster="cluster")
        ).agg(*bounds)
        probe_keys = postings.select("shingle", "cluster").distinct()
        routes = join_null_safe(
            probe_keys,
            shard_index,
            ["shingle"],
            also="(cluster = target_cluster) IS NOT TRUE",
        )
        routed = join_materialized(
            postings,
            stage(routes.drop("target_cluster")),
            probe_keys.columns,
            spread_by="doc_id",
        )
        candidates = routed.where(
            "smallest <= least(n_shingles, largest_partner) AND n_shingles <= reach"
        )
        probes = stage(
            candidates.selectExpr("target AS shard", "way", "doc_id").distinct()
        )
        members = sharded.where("array_max(prefix.largest_partner) >= n_shingles")
        return search_shards(
            members, probes, shingle_sets, self.similarity, link_with_members
        )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Return each document with the count (``copies``) and smallest id of the documents with the same shingle set."""
    by_id = sketches.groupBy("doc_id").agg(
        *aliased_columns(set="max(struct(n_shingles, digest))", n_rows="count(*)")
    )
    documents = stage(by_id.select("doc_id", "n_rows", "set.*"))
    groups = count_keys(
        documents.where("n_shingles > 0"), ["digest"], first_id="min(doc_id)"
    )
    grouped = join_materialized(
        documents,
        stage(groups.where("num_copies > 1")),
        ["digest"],
        "left",
        spread_by="doc_id",
    )
    dedup_columns = aliased_columns(
        representative="coalesce(first_id, doc_id)", copies="coalesce(num_copies, 1)"
    )
    return stage(grouped.select("doc_id", "n_rows", "n_shingles", *dedup_columns))
