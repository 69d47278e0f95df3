"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the top n-grams of one to three characters by descending frequency, with ties broken by code point.
Texts are lower-cased and padded with a space at each end. Each run of characters other than letters and combining
marks is treated as one space. N-grams that are a single space or have a space in the middle are excluded.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.llm.batches import (
    with_batch_columns,
    broadcast,
    count_distinct,
    enumerate_runs,
    iter_slices,
    to_valid_utf8,
)

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1_000
DOCUMENT_PROFILE_SIZE = 300
# Limits the size of the model, which is collected to the driver and broadcast.
MAX_LANGUAGES = 2_000

Profiles = Mapping[str, Sequence[str]]

# An n-gram is packed as three 16-bit characters, zero-padded. The high bits hold its document or language index.
_NGRAM_BITS = 48
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_SPACE = ord(" ")
_PRIVATE_USE = range(0xE000, 0xF900)


def learn_profiles(examples: DataFrame, size: int = LANGUAGE_PROFILE_SIZE) -> Profiles:
    """Build a profile for each ``lang`` from exact n-gram counts over the full ``text`` of its rows.

    Rows with a null in either column are skipped, and duplicate rows are all counted. A language whose texts have
    no letters gets no profile, and empty input produces no profiles. Other columns are not read.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            languages = rows["lang"].dictionary_encode()
            keys, counts = count_distinct(
                _extract_ngrams(rows["text"], languages.indices.to_numpy())
            )
            names = languages.dictionary.take(keys >> _NGRAM_BITS)
            yield pa.record_batch(
                {"lang": names, "gram": keys & _NGRAM_MASK, "uses": counts}
            )

    labelled = examples.select(
        to_valid_utf8("lang").alias("lang"), to_valid_utf8("text").alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, gram bigint, uses bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(
        *aliased_columns(uses="sum(uses)")
    )
    ranked = with_columns(
        totals, rank="row_number() OVER (PARTITION BY lang ORDER BY uses DESC, gram)"
    )
    ngrams_agg = aliased_columns(
        grams="array_sort(collect_list(struct(rank, gram))).gram"
    )
    profiles = (
        ranked.where(f"rank <= {size}")
        .groupBy("lang")
        .agg(*ngrams_agg)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"Column lang has more than {MAX_LANGUAGES} values, so it hardly holds languages"
        )
    return {row.lang: [_decode_ngram(ngram) for ngram in row.grams] for row in profiles}


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is closest to the top ``size`` n-grams of the full ``text``.

    The out-of-place distance sums each n-gram's rank difference between the document and language profiles. The
    penalty for a missing n-gram is the length of the longest profile. ``score`` is ``1 - distance / max_distance``,
    and ``margin`` is the difference between the top two scores.

    If a text is null or has no letters, or there are no profiles, the result is ``und`` with zero score and margin.
    Ties are broken by language name. Rows are processed independently, and existing columns with the three output
    names are replaced. Empty input produces empty output.
    """
    languages = sorted(profiles)
    encoded_profiles = [
        np.array([_encode_ngram(ngram) for ngram in profiles[lang]], np.int64)
        for lang in languages
    ]
    penalty = max([size, *map(len, encoded_profiles)])
    broadcast_profiles = broadcast(docs.sparkSession, encoded_profiles)

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        doc_indices, ngrams, ranks = _build_document_profiles(texts, size)
        vocabulary, vocab_indices = np.unique(ngrams, return_inverse=True)
        max_distances = (
            np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1) * penalty
        )
        # Pad with two zero columns so the top two scores exist even with fewer than two languages.
        scores = np.zeros((len(texts), len(languages) + 2))
        for lang_index, profile in enumerate(broadcast_profiles.value):
            _, matched, matched_ranks = np.intersect1d(
                vocabulary, profile, assume_unique=True, return_indices=True
            )
            lang_ranks = np.full(len(vocabulary), 2 * penalty)
            lang_ranks[matched] = matched_ranks
            similarities = np.maximum(
                penalty - np.abs(lang_ranks[vocab_indices] - ranks), 0
            )
            scores[:, lang_index] = (
                np.bincount(doc_indices, similarities, len(texts)) / max_distances
            )

        has_letter = np.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )
        second_score, best_score = np.sort(scores)[:, -2:].T * has_letter
        predictions = np.where(has_letter, scores.argmax(axis=1), len(languages))
        return (
            np.array([*languages, UNDETERMINED], object)[predictions],
            best_score,
            best_score - second_score,
        )

    return with_batch_columns(
        docs, predict_batch, "lang_pred string, score double, margin double"
    )


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document indices, n-grams and ranks of the ``size`` most frequent n-grams in each text."""
    keys, counts = count_distinct(_extract_ngrams(texts, np.arange(len(texts))))
    doc_indices = keys >> _NGRAM_BITS
    order = np.argsort((doc_indices << 32) - counts, kind="stable")
    _, ranks = enumerate_runs(np.bincount(doc_indices))
    in_profile = ranks < size
    return (
        doc_indices[in_profile],
        keys[order[in_profile]] & _NGRAM_MASK,
        ranks[in_profile],
    )


def _extract_ngrams(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return every n-gram occurrence as a packed integer, with its text's label in the high bits."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    code_unit_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(code_unit_lookup)
    code_unit_lookup[distinct_code_points] = [
        _to_code_unit(chr(code_point)) for code_point in distinct_code_points
    ]
    chars = code_unit_lookup[code_points]

    is_letter = chars != _SPACE
    unigrams = np.repeat(
        labels.astype(np.int64) << _NGRAM_BITS, [len(text) for text in padded]
    ) | (chars << 32)
    bigrams = unigrams[:-1] | (chars[1:] << 16)
    trigrams = bigrams[:-1] | chars[2:]
    return np.concatenate(
        [
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )


def _to_code_unit(char: str) -> int:
    """Normalise a character to 16 bits. Rare letters above U+FFFF map to the private use area and may collide."""
    if unicodedata.category(char)[0] not in "LM":
        return _SPACE
    code_point = ord(char.lower()[0])
    return (
        code_point
        if code_point <= 0xFFFF
        else _PRIVATE_USE[code_point % len(_PRIVATE_USE)]
    )


def _decode_ngram(ngram: int) -> str:
    return ngram.to_bytes(6, "big").decode("utf-16-be").rstrip("\0")


def _encode_ngram(ngram: str) -> int:
    return int.from_bytes(ngram.ljust(3, "\0").encode("utf-16-be"), "big")
