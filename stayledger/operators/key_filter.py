"""Bloom filter joins that prune a large table to the keys of a smaller one before a shuffle.

Keys are hashed into a blocked Bloom filter: each sets three bits of one 64-bit word. Only non-zero words are
broadcast, at most ``MAX_BROADCAST_ROWS`` regardless of the key count. The false positive rate is about 1% for
ten million keys; adding more keys only raises that rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.sql import aliased_columns
from stayledger.operators.sizing import MAX_BROADCAST_ROWS


def bloom_semi_join(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``build_df``, plus false positives. Matching is null-safe; key types must match."""
    return _probe_bloom_filter(probe_df, build_df, keys, "left_semi")


def bloom_anti_join(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`bloom_semi_join` filters out."""
    return _probe_bloom_filter(probe_df, build_df, keys, "left_anti")


def _probe_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {MAX_BROADCAST_ROWS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = build_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    return probe_df.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND ({bit_mask}) & ~_bits = 0"),
        how,
    )
