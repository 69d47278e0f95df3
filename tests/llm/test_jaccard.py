from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayledger.llm import jaccard
from stayledger.llm.divide_skip import InvertedLists
from stayledger.llm.jaccard import drop_near_duplicates, jaccard_components
from stayledger.llm.queries import near_duplicate_groups
from stayledger.llm.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    mutate_text,
    make_prose,
    with_conflicting_columns,
    words,
)


def brute_force_components(
    texts: dict[int, str | None], similarity: Similarity
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, component ID and link count by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + similarity.words]) for start in starts
        }
    component_ids, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= similarity.percent * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted([component_ids[left], component_ids[right]])
            if low != high:
                component_ids = {
                    doc_id: low if root == high else root
                    for doc_id, root in component_ids.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


def make_mixed_corpus() -> list[str | None]:
    """Build a corpus with loose and tight clusters, a chain, exact duplicates, shared passages and small-vocabulary texts."""
    passage, chain = make_prose(60, 1), words(200, 2)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(mutate_text(make_prose(80, 3), seed % 5, seed) for seed in range(90)),
        *(
            mutate_text(make_prose(300, 4 + seed % 6), seed % 9, seed)
            for seed in range(40)
        ),
        *(" ".join(chain[start : start + 60]) for start in range(140, 0, -4)),
        *(f"{passage} {make_prose(seed % 25, 100 + seed)}" for seed in range(50)),
        *(make_prose(1 + seed % 40, seed, vocabulary=2) for seed in range(60)),
    ]


@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=2, max_size=30),
    st.integers(1, 12),
    st.data(),
)
def test_divide_skip_finds_exactly_the_sets_meeting_min_overlap(
    sets, min_overlap, data
):
    query, *sets = sets
    search_range = range(
        data.draw(st.integers(0, 2)), len(sets) - data.draw(st.integers(0, 1))
    )
    index = InvertedLists([np.array(sorted(elements)) for elements in sets])
    actual = dict(
        zip(*index.search(np.array(sorted(query)), min_overlap, search_range))
    )
    assert actual == {
        set_id: len(sets[set_id] & query)
        for set_id in search_range
        if len(sets[set_id] & query) >= min_overlap
    }


@pytest.mark.parametrize("similarity", [Similarity(4, 85), Similarity(2, 50)], ids=str)
def test_components_match_brute_force_when_groups_span_shards(spark, similarity):
    texts = make_mixed_corpus()
    components = jaccard_components(
        make_documents(spark, texts), similarity, shard_docs=8
    )
    expected = brute_force_components(dict(enumerate(texts)), similarity)
    assert collect_by_doc_id(components, "n_shingles", "component_id") == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


def test_link_counts_match_brute_force_with_broadcast_disabled(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("stayledger.operators.sizing.MAX_BROADCAST_ROWS", -1)
    texts = make_mixed_corpus()
    components = jaccard_components(
        make_documents(spark, texts), count_links=True, shard_docs=8
    )
    assert collect_by_doc_id(
        components, "n_shingles", "component_id", "n_links"
    ) == brute_force_components(dict(enumerate(texts)), Similarity())


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_components(
        collect_by_doc_id(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
        ),
        Similarity(4, 85),
    )
    actual = collect_by_doc_id(
        near_duplicate_groups(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == {doc_id: row[:2] for doc_id, row in expected.items()}


@pytest.mark.parametrize(
    "edits", [1, 6], ids=["close to each other", "close only to the original"]
)
def test_near_duplicates_need_about_one_search_each(spark, monkeypatch, edits):
    probe_counts = []
    original_search = jaccard.search_shards

    def search_spy(members, probes, *args):
        probe_counts.append(probes.count())
        return original_search(members, probes, *args)

    monkeypatch.setattr(jaccard, "search_shards", search_spy)
    texts = [
        *(mutate_text(make_prose(300, 0), edits, seed) for seed in range(999)),
        make_prose(300, 0),
    ]
    components = jaccard_components(make_documents(spark, texts), shard_docs=20)
    assert set(collect_by_doc_id(components, "component_id").values()) == {0}
    assert sum(probe_counts) < 1200


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    base_words = words(20, 1)
    long_text = make_prose(200_000, 2)
    rows = [
        (1, " ".join(base_words)),
        (2, "\n".join(base_words[:17]).upper()),
        (3, " ".join(base_words[4:])),
        (4, long_text),
        (4, long_text),
        (-5, f"{long_text} more"),
        (6, make_prose(10, 3)),
        (6, make_prose(30, 4)),
        (7, make_prose(29, 4)),
        (None, long_text),
        (8, None),
        (9, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "n_shingles", "component_id", "row", "digest"
    )
    similarity = Similarity(words=1, percent=85)
    components = jaccard_components(docs, similarity)
    assert collect_by_doc_id(components, "component_id") == {
        1: 1,
        2: 1,
        3: 3,
        4: -5,
        -5: -5,
        6: 6,
        7: 6,
        8: 8,
        9: 9,
    }

    deduplicated = drop_near_duplicates(docs, similarity)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_by_doc_id(deduplicated, "text") == dict(
        rows[i] for i in (0, 2, 5, 7, 9, 10, 11)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_components(make_documents(spark, []), count_links=True).collect() == []
    )
