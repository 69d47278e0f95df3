from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from stayledger.llm.packing import assemble_sequences, with_token_stats, pack_best_fit
from stayledger.llm.queries import packed_sequences
from stayledger.llm.tokenizing import TextEncoder
from tests.llm.corpus import collect_by_doc_id, make_documents, with_conflicting_columns

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"


def make_skewed_sizes(num_rows: int, max_tokens: int) -> list[tuple]:
    """Generate document sizes where one source and, independently, one cluster each cover about a third of the rows."""
    rng = Random(num_rows)
    sources = ["hot"] * 4 + [*"abcdefg", None]
    clusters = [0] * 4 + [1, 2, 3] + [None] * 5
    return [
        (doc_id, rng.randint(1, max_tokens), rng.choice(sources), rng.choice(clusters))
        for doc_id in range(num_rows)
    ]


def assert_valid_bins(chunks: list, capacity: int) -> int:
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        assert chunk.bin_offset == sum(
            previous.n_tokens for previous in bins[chunk.bin_id]
        )
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        assert (
            sum(chunk.n_tokens for chunk in bin_chunks)
            == bin_chunks[0].bin_tokens
            <= capacity
        )
        for column in ("source", "cluster_id"):
            values = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(values) == len(set(values))
    return len(bins)


@pytest.mark.parametrize("per_source", [1, 2])
def test_assigns_each_chunk_to_best_fit_compatible_bin(spark, per_source):
    rows, bins, expected = make_skewed_sizes(300, 70), [], {}
    for row in sorted(rows, key=lambda row: (-row[1], row[0])):
        doc_id, length, source, cluster = row
        candidates = [
            (-sum(chunk[1] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(chunk[1] for chunk in bin_chunks) + length <= 100
            and (
                source is None
                or sum(chunk[2] == source for chunk in bin_chunks) < per_source
            )
            and (cluster is None or all(chunk[3] != cluster for chunk in bin_chunks))
        ]
        negated_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(row)
        expected[doc_id] = bin_id, -negated_offset
    packed = pack_best_fit(
        spark.createDataFrame(rows, SIZES_SCHEMA), 100, per_source=per_source
    )
    assert collect_by_doc_id(packed, "bin_id", "bin_offset") == expected


def test_pools_pack_every_token_once_regardless_of_partitioning(spark):
    rows = make_skewed_sizes(2_000, 250)
    docs = spark.createDataFrame(rows, SIZES_SCHEMA)
    chunks = pack_best_fit(docs, 100, pool_pieces=400).collect()
    assert sorted(
        (chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in chunks
    ) == [
        (doc_id, start, min(length - start, 100))
        for doc_id, length, *_ in rows
        for start in range(0, length, 100)
    ]
    assert sum(row[1] for row in rows) >= 0.96 * 100 * assert_valid_bins(chunks, 100)
    assert set(
        pack_best_fit(docs.repartition(3), 100, pool_pieces=400).collect()
    ) == set(chunks)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, "a", 1),
        (None, 3, None, None),
        (3, 100_001, "b", 2),
        *[(4, 2, "c", 3)] * 3,
    ]
    chunks = pack_best_fit(
        with_conflicting_columns(
            spark.createDataFrame(rows, SIZES_SCHEMA), "bin_id", "pool", "length"
        ),
        10,
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == {None: 1, 3: 10_001, 4: 3}
    assert assert_valid_bins(chunks, 10) == 10_003
    assert pack_best_fit(spark.createDataFrame([], SIZES_SCHEMA)).collect() == []


def test_assembled_sequences_match_packing_plan(spark):
    sizes = spark.createDataFrame(make_skewed_sizes(60, 50), SIZES_SCHEMA)
    tokens = sizes.selectExpr(
        "doc_id",
        "sequence(100 * doc_id, 100 * doc_id + n_tokens - 1) AS token_ids",
        "n_tokens",
    )
    plan = pack_best_fit(sizes, 20).cache()
    expected = defaultdict(lambda: ([], [], []))
    for chunk in plan.orderBy("bin_offset").collect():
        token_ids, doc_ids, offsets = expected[chunk.bin_id]
        token_ids += [
            100 * chunk.doc_id + chunk.token_start + i for i in range(chunk.n_tokens)
        ]
        doc_ids.append(chunk.doc_id)
        offsets.append(chunk.bin_offset)
    assert {
        row.bin_id: row[1:] for row in assemble_sequences(plan, tokens).collect()
    } == expected
    with pytest.raises(SparkRuntimeException, match="do not fit the plan"):
        assemble_sequences(plan, tokens.where("doc_id != 7")).collect()
    plan.unpersist()


def test_texts_with_identical_tokens_share_a_cluster(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["The cat", "the  CAT", "the dog", None, ""]), "n_tokens"
    )
    stats = collect_by_doc_id(
        with_token_stats(docs, TextEncoder.default()), "n_tokens", "cluster_id"
    )
    assert stats[0] == stats[1] != stats[2] and stats[0][0] == 3
    assert stats[3] == stats[4] == (1, None)


def test_packs_sample_documents_with_high_utilization(spark, sample_dir):
    chunks = packed_sequences(spark, sample_dir).collect()
    assert (
        len({chunk.doc_id for chunk in chunks})
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert sum(chunk.n_tokens for chunk in chunks) >= 0.98 * 2048 * assert_valid_bins(
        chunks, 2048
    )
