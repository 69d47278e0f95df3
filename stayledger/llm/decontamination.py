"""Detection and removal of benchmark contamination in training documents.

Benchmark items are indexed in a broadcast suffix automaton, so documents are scanned without a shuffle. A word
is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

A benchmark of more than ``automaton_words`` words is split into several automata, and the corpus is scanned once for
each. Hits from all but the last are joined back to the documents, so splitting does not change the result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.sql import aliased_columns
from stayledger.llm.batches import with_batch_columns, broadcast, to_valid_utf8
from stayledger.llm.documents import unique_column_name, with_text
from stayledger.llm.suffix_automaton import ROOT, SuffixAutomaton
from stayledger.llm.words import ALPHANUMERIC, Words
from stayledger.operators.joins import join_skewed
from stayledger.sinks.scratch import stage

# An automaton uses about 400 bytes per word in each Python worker.
MAX_AUTOMATON_WORDS = 500_000
# The marker counts as a word, so the text on either side of a redaction cannot form a new match.
REDACTION_MARKER = "[…]"

_HITS_SCHEMA = "spans array<struct<first: bigint, end: bigint>>, item_ids array<string>, longest_match bigint"
_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, {_HITS_SCHEMA}, cut_text string"
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchLimits:
    """Hit thresholds: a match must span ``words`` consecutive words or cover ``item_percent`` of the item."""

    words: int = 10
    item_percent: int = 100

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.item_percent <= 100:
            raise ValueError("words must be positive and item_percent from 1 to 100")

    def window(self, item_length: int) -> int:
        return min(self.words, (item_length * self.item_percent + 99) // 100)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    *,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Match each document's full ``text`` against ``benchmark`` (``item_id``, ``text``) and add these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any hit;
    - ``spans``: the matched word ranges, from ``first`` (zero-based) to ``end`` (exclusive);
    - ``item_ids``: the ids of the matched items, sorted as strings;
    - ``longest_match``: the longest hit in words; a hit that only meets the coverage threshold is capped at it;
    - ``cut_text``: the text with each span replaced by the redaction marker, or null if there are no spans.

    Null and empty texts in either table have no words and never match. Items with the same id are matched separately
    and listed once; items with a null id match but are not listed. Documents are processed per row regardless of id,
    and existing columns with the output names are replaced. An empty benchmark yields no hits; empty ``docs`` yields
    no rows.
    """
    *prior_partitions, last_partition = _partition_benchmark(benchmark, automaton_words)
    hits_col = unique_column_name(docs, "hits")
    if prior_partitions:
        digest_col = unique_column_name(docs, "digest")
        hits_df = _find_hits_by_digest(docs, prior_partitions, limits).toDF(
            digest_col, hits_col
        )
        keyed_df = docs.withColumn(digest_col, F.sha2("text", 256))
        docs = join_skewed(
            keyed_df, hits_df, [digest_col], "left", spread_by="doc_id"
        ).drop(digest_col)
    else:
        docs = docs.withColumn(hits_col, _null_hits())
    return _scan(
        docs,
        broadcast(docs.sparkSession, _ItemIndex(last_partition.toArrow(), limits)),
        F.col(hits_col),
    ).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    *,
    max_hit_percent: int = 50,
) -> DataFrame:
    """Redact every span found by :func:`find_contamination`, preserving the input columns.

    A document is dropped if more than ``max_hit_percent`` of its words match; 0 drops all contaminated documents.
    Documents without hits are unchanged, including null or empty texts and duplicate rows.
    """
    scanned_df = find_contamination(
        docs.selectExpr("struct(*) AS original", "doc_id", "text"), benchmark, limits
    )
    return with_text(
        scanned_df.where(f"n_hit * 100 <= n_words * {max_hit_percent}"),
        "original",
        "cut_text",
    )


@dataclass
class _DocumentHits:
    """Accumulated hits for one document."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest_match: int = 0

    def merged_spans(self) -> list[tuple[int, int]]:
        merged = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged


class _ItemIndex:
    """Suffix automaton over benchmark items that marks the states where a minimum-length hit (a window) ends."""

    def __init__(self, items: pa.Table, limits: MatchLimits):
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        sequences = [
            item.tolist()
            for item in np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        ]
        self.vocabulary = encoded.dictionary
        self.automaton = automaton = SuffixAutomaton(sequences)
        self.widest = limits.words
        self.narrowest = min(
            (limits.window(len(item)) for item in sequences if item), default=1
        )

        self.windows: dict[int, dict[int, set]] = {}
        for item_id, item in zip(items["item_id"].to_pylist(), sequences):
            width = limits.window(len(item))
            for state in automaton.window_states(item, width):
                self.windows.setdefault(state, {}).setdefault(width, set()).add(item_id)

        # Map each state to the nearest marked state along its suffix links, including itself.
        self.marked = [ROOT] * len(automaton.link)
        for state in sorted(
            range(1, len(self.marked)), key=automaton.longest.__getitem__
        ):
            self.marked[state] = (
                state if state in self.windows else self.marked[automaton.link[state]]
            )

    def search(self, words: Words) -> dict[int, _DocumentHits]:
        """Return the hits keyed by document index."""
        hits_by_doc = defaultdict(_DocumentHits)
        seen = set()
        for doc_idx, start, word_ids in self._known_runs(words):
            for end, (state, length) in enumerate(
                self.automaton.stream(word_ids), start + 1
            ):
                state = self.marked[state]
                while state != ROOT:
                    for width, item_ids in self.windows[state].items():
                        if width <= length:
                            hits = hits_by_doc[doc_idx]
                            hits.spans.append((end - width, end))
                            hits.longest_match = max(
                                hits.longest_match,
                                length if width == self.widest else width,
                            )
                            if (doc_idx, state, width) not in seen:
                                seen.add((doc_idx, state, width))
                                hits.item_ids |= item_ids
                    state = self.marked[self.automaton.link[state]]
        return hits_by_doc

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (document index, start position, word ids) for each in-vocabulary run long enough to contain a hit.

        An out-of-vocabulary word resets the automaton to its root, so the runs between such words are independent.
        """
        word_ids = (
            pc.index_in(words.to_arrow(), self.vocabulary).fill_null(-1).to_numpy()
        )
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(np.concatenate([words.offsets[:-1], oov_positions + 1]))
        ends = np.sort(np.concatenate([words.offsets[1:], oov_positions]))
        long_enough = ends - starts >= self.narrowest
        starts = starts[long_enough]
        ends = ends[long_enough]
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        for doc_idx, start_in_doc, start, end in np.column_stack(
            [doc_indices, starts - words.offsets[doc_indices], starts, ends]
        ).tolist():
            yield doc_idx, start_in_doc, word_ids[start:end].tolist()


def _partition_benchmark(benchmark: DataFrame, automaton_words: int) -> list[DataFrame]:
    """Hash-partition whole items so that partitions average at most ``automaton_words`` words."""
    items_df = benchmark.select(
        to_valid_utf8("item_id").alias("item_id"), to_valid_utf8("text").alias("text")
    ).distinct()
    (total_words,) = items_df.select(
        F.sum(F.regexp_count("text", F.lit(r"[\p{Alnum}\P{ASCII}]+")))
    ).first()
    num_partitions = (total_words or 0) // automaton_words + 1
    return [
        items_df.where(f"pmod(xxhash64(item_id, text), {num_partitions}) = {i}")
        for i in range(num_partitions)
    ]


def _find_hits_by_digest(
    docs: DataFrame, partitions: list[DataFrame], limits: MatchLimits
) -> DataFrame:
    """Return the digest and combined hits of each distinct text that matches any of the benchmark ``partitions``."""
    staged_hits = []
    for partition in partitions:
        index = broadcast(docs.sparkSession, _ItemIndex(partition.toArrow(), limits))
        matched_df = _scan(docs.select("text"), index, _null_hits()).where("n_hit > 0")
        hits_df = matched_df.selectExpr(
            "sha2(text, 256) AS digest", "spans", "item_ids", "longest_match"
        )
        staged_hits.append(stage(hits_df.distinct()))
        index.destroy()
    combined_hits_sql = """named_struct(
        'spans', flatten(collect_list(spans)),
        'item_ids', flatten(collect_list(item_ids)),
        'longest_match', max(longest_match))"""
    return (
        reduce(DataFrame.union, staged_hits)
        .groupBy("digest")
        .agg(*aliased_columns(hits=combined_hits_sql))
    )


def _null_hits() -> Column:
    return F.lit(None).cast(f"struct<{_HITS_SCHEMA}>")


def _scan(docs: DataFrame, index: Broadcast, prior_hits_col: Column) -> DataFrame:
    def scan_batch(texts: pa.Array, prior_hits: pa.Array) -> Iterator[tuple]:
        words = Words.of(texts, ALPHANUMERIC)
        hits_by_doc = index.value.search(words)
        for doc_idx, prior in enumerate(prior_hits.to_pylist()):
            if prior:
                hits_by_doc[doc_idx].spans += [
                    (span["first"], span["end"]) for span in prior["spans"]
                ]
                hits_by_doc[doc_idx].item_ids.update(prior["item_ids"])
                hits_by_doc[doc_idx].longest_match = max(
                    hits_by_doc[doc_idx].longest_match, prior["longest_match"]
                )

        rows = [(count, 0, [], [], 0, None) for count in words.counts.tolist()]
        for doc_idx, hits in hits_by_doc.items():
            spans = hits.merged_spans()
            n_hit = sum(end - start for start, end in spans)
            redacted_text = _redact_spans(texts[doc_idx].as_py(), words, doc_idx, spans)
            rows[doc_idx] = (
                rows[doc_idx][0],
                n_hit,
                spans,
                sorted(hits.item_ids - {None}),
                hits.longest_match,
                redacted_text,
            )
        return zip(*rows)

    return with_batch_columns(
        docs,
        scan_batch,
        _CONTAMINATION_SCHEMA,
        prior_hits_col,
        slice_bytes=_SLICE_BYTES,
    )


def _redact_spans(
    text: str, words: Words, doc_idx: int, spans: list[tuple[int, int]]
) -> str:
    text_bytes = text.encode()
    segments = []
    cursor = 0
    word_offset = words.offsets[doc_idx]
    byte_offset = words.text_starts[doc_idx]
    for start, end in spans:
        segments.append(
            text_bytes[cursor : words.starts[word_offset + start] - byte_offset]
        )
        cursor = words.ends[word_offset + end - 1] - byte_offset
    return REDACTION_MARKER.encode().join([*segments, text_bytes[cursor:]]).decode()
