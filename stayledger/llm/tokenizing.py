"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stayledger.llm.batches import to_list_array, lengths_to_offsets
from stayledger.llm.word_cache import WordCache, pack_binary_array, unpack_binary_array
from stayledger.llm.words import NOT_SPACE, Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Each distinct word is looked up once per slice, so use larger slices than elsewhere.
ENCODER_SLICE_BYTES = 1 << 20

_MAX_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 200
_ID_BYTES = 4
_SPACING_PROBE = " It's  1,250 km,\tto\nthe Café.\r\n\x0b\x0cGo ' s. "


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each. Null texts are treated as empty.

    ``word_by_word`` requires a tokenizer that drops whitespace, never merges across it, and splits letters from
    punctuation. Each distinct word is then encoded once and stored in a size-bounded cache, which produces the same
    ids several times faster. Broadcast the encoder so that executors do not need the tokenizer file and workers
    reuse their cache across tasks.
    """

    def __init__(
        self, tokenizer_file: str | Path, end_id: int, *, word_by_word: bool = False
    ):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        words = (
            _words(pa.array([_SPACING_PROBE])).to_arrow().cast(pa.string()).to_pylist()
        )
        if (
            word_by_word
            and self._each([_SPACING_PROBE]).flatten() != self._each(words).flatten()
        ):
            raise ValueError(
                f"{tokenizer_file} joins words to white space or punctuation, so it needs whole texts"
            )

    @classmethod
    def default(cls, tokenizer_dir: str | None = None) -> "TextEncoder":
        """Load the word-level BPE tokenizer from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``) with end id 1."""
        return cls(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
            1,
            word_by_word=True,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            self._by_word(texts)
            if self._word_by_word
            else self._each(texts.fill_null("").to_pylist(), per_call=1)
        )
        offsets = ids.offsets.to_numpy()
        return to_list_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids.values.to_numpy(), offsets[1:], self.end_id),
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = _words(texts)
        dict_encoded = words.to_arrow().cast(pa.binary()).dictionary_encode()
        offsets, ids = unpack_binary_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(
            offsets[words.offsets] // _ID_BYTES, np.frombuffer(ids, np.int32)
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct words as bytes. Cache misses are encoded and added to the bounded cache."""
        self._cache.shrink(_MAX_REMEMBERED_BYTES)
        cache_indices = self._cache.find(words)
        misses = np.flatnonzero(cache_indices == 0)
        is_alpha = np.asarray(pc.utf8_is_alpha(words.take(misses).cast(pa.string())))
        for word_indices, encode in (
            (misses[is_alpha], self._together),
            (misses[~is_alpha], self._each),
        ):
            new_words = words.take(word_indices)
            ids = encode(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            cache_indices[word_indices] = self._cache.add(
                new_words,
                pack_binary_array(
                    ids.offsets.to_numpy() * _ID_BYTES, ids.values.to_numpy()
                ),
            )
        return self._cache.values.take(cache_indices)

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as space-joined text and split the ids at end-of-word tokens.

        Falls back to encoding each word separately unless there is exactly one such token per word.
        """
        texts = [
            " ".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = self._each(texts, per_call=1).values
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            to_list_array(np.append(0, end_offsets), ids)
            if len(end_offsets) == len(words)
            else self._each(words)
        )

    def _each(
        self, texts: Sequence[str], per_call: int = _WORDS_PER_CALL
    ) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        sequences = [
            encoded.ids
            for start in range(0, len(texts), per_call)
            for encoded in self._tokenizer.encode_batch_fast(
                texts[start : start + per_call], add_special_tokens=False
            )
        ]
        return to_list_array(
            lengths_to_offsets([len(ids) for ids in sequences]),
            np.fromiter(chain.from_iterable(sequences), np.int32),
        )


def _words(texts: pa.Array) -> Words:
    """Split texts on whitespace. A trailing comma or period after a letter a-z becomes a separate word."""
    words = Words.of(texts, NOT_SPACE, keep_case=True)
    data = np.frombuffer(words.data, np.uint8)
    prev_byte = data[words.ends - 2]
    last_byte = data[words.ends - 1]
    split_indices = np.flatnonzero(
        (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
        & ((last_byte == ord(",")) | (last_byte == ord(".")))
    )
    split_offsets = words.ends[split_indices] - 1
    return replace(
        words,
        starts=np.insert(words.starts, split_indices + 1, split_offsets),
        ends=np.insert(words.ends, split_indices, split_offsets),
        offsets=words.offsets + np.searchsorted(split_indices, words.offsets),
    )
