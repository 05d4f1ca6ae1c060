"""Subword tokenization from a tokenizer file, with a word-level cache to avoid repeated work."""

from __future__ import annotations

import os
from dataclasses import replace
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from pigeonhole.llm.arrays import lengths_to_offsets, concat_ranges, split_segments
from pigeonhole.llm.frames import share
from pigeonhole.llm.words import WordSpans

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SLOT_BITS = 22
_MOST_CACHED_IDS = 1 << 23
_SEPARATOR = b"\x01"
_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = b"Plain words,  spaced\noddly; it's fine. Is it? Yes: quite! "


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Resolve `name` against the directory in the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer's path, or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Broadcast[SubwordTokenizer]:
    """Broadcast a tokenizer so that each worker reuses it and its cache throughout a job."""
    tokenizer_json = Path(path or get_tokenizer_path()).read_text(encoding="utf-8")
    return share(spark, SubwordTokenizer(tokenizer_json))


class _WordCache:
    """Direct-mapped cache of token ids for recent words, keyed by word hash. Uses up to 130 MB."""

    def __init__(self) -> None:
        self.hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.places = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Cache the token ids of distinct words and return each word's (offset, length) span."""
        end = self.used + len(ids)
        if end >= len(self.ids):
            self.ids = np.resize(self.ids, 2 * end)
        self.ids[self.used : end] = ids
        spans = np.column_stack([lengths_to_offsets(lengths)[:-1] + self.used, lengths])
        slots, first_indices = np.unique(self.slots(hashes), return_index=True)
        self.hashes[slots], self.places[slots], self.used = (
            hashes[first_indices],
            spans[first_indices],
            end,
        )
        return spans

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's (offset, length) span and the indices of the cache misses."""
        if self.used > _MOST_CACHED_IDS:
            self.hashes[:], self.used = 0, 0
        slots = self.slots(hashes)
        return self.places.take(slots, axis=0), np.flatnonzero(
            self.hashes[slots] != hashes
        )

    @staticmethod
    def slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


class SubwordTokenizer:
    """Produces the same token ids as the `tokenizers` library, without adding special tokens.

    Many tokenizers discard whitespace and split on punctuation, so a word's ids do not depend on
    its context. For these, only uncached words are tokenized, which is several times faster. Other
    tokenizers fall back to encoding each full text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing CPUs: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _bare_model(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Mask of token ids with the end-of-word suffix; all false if the tokenizer has none."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        tokens = (
            self._tokenizer.id_to_token(token_id) or "" for token_id in range(self.size)
        )
        return np.array([token.endswith(suffix) for token in tokens])

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        """Byte-to-id lookup table for the separator and punctuation; -1 if not a single token."""
        byte_to_id = np.full(256, -1)
        for byte in _SEPARATOR + _PUNCTUATION:
            if len(ids := self._whole(bytes([byte]))) == 1:
                byte_to_id[byte] = ids[0]
        return byte_to_id

    @cached_property
    def _goes_by_words(self) -> bool:
        if (self._byte_ids[list(_SEPARATOR + _PUNCTUATION)] < 0).any():
            return False
        return np.array_equal(
            self._by_words([_PROBE_TEXT])[0], self._whole(_PROBE_TEXT)
        )

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return (
            self._by_words(texts)
            if self._goes_by_words
            else list(map(self._whole, texts))
        )

    def _whole(self, text: bytes) -> np.ndarray:
        return _ids(self._tokenizer, text)

    def _by_words(self, texts: list[bytes]) -> list[np.ndarray]:
        words = WordSpans.of(texts)
        data = np.frombuffer(words.data, np.uint8)
        ends = words.starts + words.lengths
        last_bytes = data[ends - 1]
        is_after_letter = (data[ends - 2] | 0x20) - ord("a") < 26
        ends_in_punct = np.isin(last_bytes, list(_PUNCTUATION)) & is_after_letter
        starts, lengths = self._places(
            replace(words, lengths=words.lengths - ends_in_punct)
        ).T
        ids = self._cache.ids[concat_ranges(starts, lengths + ends_in_punct)]
        offsets = lengths_to_offsets(lengths + ends_in_punct)
        ids[offsets[1:][ends_in_punct] - 1] = self._byte_ids[last_bytes[ends_in_punct]]
        return split_segments(ids, offsets[words.bounds])

    def _places(self, words: WordSpans) -> np.ndarray:
        """Return each word's (offset, length) span in the cache, tokenizing and adding misses."""
        hashes = words.hashes()
        spans, misses = self._cache.look_up(hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = words.spelled(misses[first_indices])
        new_spans = np.empty((len(new_hashes), 2), np.int32)
        use_fast_path = (
            np.array([word.isalpha() for word in new_words], bool)
            & self._ends_word.any()
        )
        for mask, encode in (
            (use_fast_path, self._each_plain),
            (~use_fast_path, self._each),
        ):
            if mask.any():
                ids, lengths = encode(list(compress(new_words, mask)))
                new_spans[mask] = self._cache.add(new_hashes[mask], ids, lengths)
        spans[misses] = new_spans[inverse]
        return spans

    def _each_plain(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_each`, but for alphabetic ASCII words, which need no normaliser or splitting."""
        ids = _ids(self._bare_model, b" ".join(words).lower())
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _each(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word token counts. Batching the words halves the cost."""
        ids = self._whole((b" " + _SEPARATOR + b" ").join(words))
        sep_indices = np.flatnonzero(ids == self._byte_ids[_SEPARATOR[0]])
        if len(sep_indices) == len(words) - 1:
            return (
                np.delete(ids, sep_indices),
                np.diff(sep_indices, prepend=-1, append=len(ids)) - 1,
            )
        ids_per_word = list(map(self._whole, words))
        return np.concatenate(ids_per_word), np.array(
            [len(ids) for ids in ids_per_word]
        )


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    texts = [text.decode(errors="replace")]
    return np.array(
        tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids, np.uint32
    )
