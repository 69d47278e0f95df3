from random import Random

import numpy as np
import pytest

from stayledger.llm.fingerprints import GEAR, Chunker, containment, fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_conflicting_columns,
)


def reference_chunking(data: bytes, target_size: int) -> list[int]:
    """Return chunk end offsets using normalised chunking, resetting the rolling hash at each boundary."""
    chunk_ends = []
    start = 0
    rolling_hash = 0
    bits = target_size.bit_length() - 1
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        size = end - start
        zero_bits = bits + 2 if size < target_size else bits - 2
        if (
            size >= target_size // 4
            and rolling_hash >> (16 - zero_bits) == 0
            or size == 4 * target_size
            or end == len(data)
        ):
            chunk_ends.append(end)
            start, rolling_hash = end, 0
    return chunk_ends


def compute_containment(spark, pairs: list[tuple]) -> list[float]:
    texts = spark.createDataFrame(pairs, "part string, whole string")
    return [
        score
        for (score,) in texts.select(
            containment(fingerprint("part"), fingerprint("whole"))
        ).collect()
    ]


@pytest.mark.parametrize("normal", [64, 512])
def test_chunk_boundaries_match_reference_implementation(normal):
    texts = [
        make_prose(3_000, 1).encode(),
        b"",
        b"short",
        b"a" * 5_000,
        Random(1).randbytes(20_000),
    ]
    offsets = np.cumsum([0, *map(len, texts)]).tolist()
    expected = [
        [start + end for end in reference_chunking(text, normal)]
        for start, text in zip(offsets, texts)
    ]
    assert Chunker(normal).chunk_ends(b"".join(texts), offsets) == expected
    sizes = np.diff(expected[-1])
    assert 0.8 * normal < sizes.mean() < 1.4 * normal and sizes.std() < 0.45 * normal


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = make_prose(2_000, 1)
    other_text = make_prose(6_000, 2)
    long_text = make_prose(300_000, 3)
    pairs = [
        (text, f"X{text}"),
        (text, f"{other_text} {text}"),
        (f"{other_text} {text}", text),
        (text, text.upper().replace(" ", " \n")),
        (text, other_text),
        (text, f"{long_text} {text}"),
    ]
    assert compute_containment(spark, pairs) == pytest.approx(
        [1, 1, 0.25, 1, 0, 1], abs=0.02
    )


def test_containment_of_precomputed_fingerprints(spark):
    short_chunk = "a" * 16 + "0010"
    long_chunk = "b" * 16 + "0030"
    both_chunks = f"{short_chunk},{long_chunk}"
    pairs = spark.createDataFrame(
        [(both_chunks, long_chunk), (long_chunk, both_chunks), (None, long_chunk)],
        "a string, b string",
    )
    assert [score for (score,) in pairs.select(containment("a", "b")).collect()] == [
        0.75,
        1,
        None,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    assert compute_containment(spark, [(text, text) for text in EDGE_CASE_TEXTS]) == [
        1
    ] * len(EDGE_CASE_TEXTS)
    assert compute_containment(spark, [(None, ""), ("", "text"), ("text", None)]) == [
        1,
        0,
        0,
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [make_prose(50, 1), None, make_prose(70, 2), make_prose(50, 1)],
            [1, None, 2, 1],
        ),
        "entry",
    )
    first_fp, null_text_fp, _, duplicate_fp = (
        value for (value,) in docs.coalesce(1).select(fingerprint()).collect()
    )
    assert first_fp == duplicate_fp and null_text_fp == ""
    assert make_documents(spark, []).select(fingerprint()).collect() == []
