"""Tokenize text on ASCII whitespace and compute 64-bit word hashes for comparison within tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from pigeonhole.llm.arrays import lengths_to_offsets, concat_ranges, mix64

# Bytes of text processed at a time, sized so the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_LONG_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Trim `text` and collapse whitespace to single spaces. Null becomes an empty string."""
    whitespace_pattern = f"[{_WHITESPACE_CHARS}]{{2,}}|[\\x09-\\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in order, in chunks of about `CHUNK_BYTES`, without splitting any text."""
    chunk, size = [], 0
    for value in column.cast(pa.large_binary()):
        chunk.append(value.as_py() or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@dataclass(frozen=True)
class WordSpans:
    """Words of a batch of texts as byte spans in `data`. `bounds` delimits each text's words."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> WordSpans:
        """Split texts into words."""
        # Pad with trailing spaces so an 8-byte read from any offset in a word stays in bounds.
        data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | (codes - 0x09 <= 0x0D - 0x09)
        edges = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = edges[::2] + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(starts, text_starts)
        return cls(data, text_starts, starts, edges[1::2] - edges[::2], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the words at the given indices."""
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self.data[start : start + length] for start, length in spans]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word, vectorized across all words, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        length_seeds = np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64) + (
            (seed + 1) << 32
        )
        hashes = mix64(length_seeds).take(self.lengths, mode="clip")
        hashes ^= uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            self.lengths, mode="clip"
        )
        mix64(hashes)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            chunk = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(word, seed) for word in self.spelled(pending)
        ]
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Count the n-grams of `width` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def windows(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of `width` words within each text."""
        hashes, span = self.hashes(seed), 1
        while span < width:
            step = min(span, width - span)
            hashes = mix64(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
            span += step
        starts = concat_ranges(self.bounds[:-1], self.window_counts(width))
        return starts, hashes[starts]
