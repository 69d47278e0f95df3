import os
import struct
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from stayledger.llm import tokenizing
from stayledger.llm.queries import stored_token_ids
from stayledger.llm.token_store import read_token_store, write_token_store
from stayledger.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_prose,
    with_conflicting_columns,
)

FRAGMENTS = [*"aBéΣ1.^' \t\n\x0b\x1c\x85 ́　😀", "'s", "a, ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.default()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
@hypothesis.example(
    [
        "<|ENDOFTEXT|> is no special token",
        "J\u030c has no composed form, but j\u030c has",
    ]
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        ids_of(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 5_000)
    encoder = TextEncoder.default()
    for text in (make_prose(300, seed, vocabulary=600) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [ids_of(text)]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer_path, 50256, word_by_word=True)
    expected = [
        [*Tokenizer.from_file(tokenizer_path).encode("two  words").ids, 50256],
        [50256],
    ]
    assert (
        TextEncoder(tokenizer_path, 50256)
        .encode(pa.array(["two  words", None]))
        .to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, encoder, ids_of, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(100_000, 1, vocabulary=500),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [70, 60, 50, 40, -3, 20, 10, 15, 5, 5, None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_ids), "part", "n_tokens"
    )
    store_dir = str(tmp_path / "store")
    write_token_store(docs, store_dir, encoder)

    sorted_rows = sorted(
        zip(doc_ids, map(ids_of, texts)), key=lambda row: (row[0] is not None, row[0])
    )
    starts = accumulate((len(tokens) for _, tokens in sorted_rows), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, tokens), start in zip(sorted_rows, starts)
    ]
    assert read_token_store(spark, store_dir).orderBy("start").collect() == expected
    orc_table = pa.concat_tables(
        map(orc.read_table, sorted(Path(store_dir, "tokens").glob("*.orc")))
    )
    assert orc_table["token_ids"].to_pylist() == [tokens for _, tokens in sorted_rows]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, store_dir, encoder)


def test_reads_empty_store(spark, encoder, tmp_path):
    write_token_store(make_documents(spark, []), str(tmp_path / "store"), encoder)
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, settings, encoder, tmp_path
):
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    store_dir = str(tmp_path / "store")
    docs = spark.range(20_000).selectExpr(
        "id * 10 AS doc_id", "repeat(id || ' ', 6) AS text"
    )
    write_token_store(docs, store_dir, encoder, stripe_bytes=64 << 10)
    (orc_path,) = Path(store_dir, "tokens").glob("*.orc")
    orc_file = orc.ORCFile(orc_path)
    assert (
        orc_file.nstripes >= 4
        and orc_file.row_index_stride == 1_000
        and orc_file.file_version == "0.12"
    )

    def count_scanned_rows(doc_ids: list[int], expected_matches: int) -> int:
        lookup = read_token_store(spark, store_dir, doc_ids)
        assert len(lookup.collect()) == expected_matches
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows([123_450], expected_matches=1) <= 1_000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows([123_455], expected_matches=0) == 0
    settings({"spark.sql.files.maxPartitionBytes": str(orc_path.stat().st_size // 4)})
    assert (
        read_token_store(spark, store_dir)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        >= 3
    )


def test_sample_document_checksums_match_reference(spark, ids_of, tiny_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(
        collect_by_doc_id(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"), "text"
        ).items()
    ):
        token_ids = ids_of(text)
        expected[doc_id] = (
            start,
            len(token_ids),
            crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        start += len(token_ids)
    assert (
        collect_by_doc_id(
            stored_token_ids(spark, tiny_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
