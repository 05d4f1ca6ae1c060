"""Build the shingle sets and prefixes used by the Jaccard join.

Shingles are sorted by ascending document frequency. If two sets are similar, their first `c` common
shingles fall within a short prefix of each (Wang, Li and Feng, "Can we beat the prefix filtering?",
2012), so candidate pairs can be filtered by requiring a prefix overlap of `c`. Shingles unique to
one document can be dropped from both sets and prefixes, which also prunes most documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from pigeonhole.llm.arrays import lengths_to_offsets, is_group_start, split_segments
from pigeonhole.llm.blocks import DocumentBlocks
from pigeonhole.llm.counting import CountMin
from pigeonhole.llm.words import WordSpans, text_bytes

PARITY_WORDS = 16

# At this width, about 2% of singleton shingles are counted as shared. This only affects run time.
_CELLS_PER_BYTE = 8
_PROFILE_SCHEMA = """
    doc_id long, text_hash long, n_shingles long, digest binary,
    profile struct<
        shared: array<long>, prefix: array<long>, parity: array<long>,
        lone: int, rarity: float, list_lengths: double
    >
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of `width`-word shingles with Jaccard similarity >= `threshold`.

    `overlap` is the number of shingles two prefixes must share to form a candidate pair. It affects
    join performance but not the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    overlap: int = 2

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be a Fraction above 0 and at most 1")
        if min(self.width, self.overlap) < 1:
            raise ValueError("width and overlap must be positive")

    def reached(
        self, intersection: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check the Jaccard threshold from intersection and set sizes, using exact integer math."""
        union = left_size + right_size - intersection
        return (
            intersection.cast("long") * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with at least one but fewer than `width` words yields a single shingle of all its words.
    """
    texts = [text.lower() for text in texts]
    words = WordSpans.of(texts)
    window_hashes = split_segments(
        words.windows(width)[1], lengths_to_offsets(words.window_counts(width))
    )
    sets = []
    for text, num_words, hashes in zip(texts, words.counts.tolist(), window_hashes):
        if 0 < num_words < width:
            hashes = np.array(
                [xxhash.xxh3_64_intdigest(b" ".join(text.split()))], np.uint64
            )
        hashes.sort()
        sets.append(hashes[is_group_start(hashes)])
    return sets


def profile_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's `n_shingles`, set `digest`, and `profile` (null if no match is possible).

    A profile contains the ordered `shared` shingles and their `prefix`, the number of singleton
    shingles (`lone`), a `parity` bitmap of shared shingle counts per hash bucket, the mean inverse
    document frequency (`rarity`), and the total posting list length of the prefix (`list_lengths`).
    """
    blocks = DocumentBlocks.of(documents.select("doc_id", "text"))
    sketch = CountMin(max(1, blocks.text_bytes * _CELLS_PER_BYTE), depth=1)
    schema = DataType.fromDDL(_PROFILE_SCHEMA)
    profile_type = to_arrow_type(schema["profile"].dataType)

    def shingle_block(block: pa.Table) -> list[np.ndarray]:
        return shingle_sets(text_bytes(block["text"]), config.width)

    def profile_block(block: pa.Table, cells: pa.Table) -> dict:
        sets = shingle_block(block)
        sizes = [len(shingles) for shingles in sets]
        doc_freqs = split_segments(
            sketch.estimates(np.concatenate(sets), cells), lengths_to_offsets(sizes)
        )
        profiles = [_build_profile(*pair, config) for pair in zip(sets, doc_freqs)]
        return {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "profile": pa.array(profiles, profile_type),
        }

    cells = sketch.merge(blocks, lambda block: np.concatenate(shingle_block(block)))
    return blocks.resume(cells, profile_block, schema)


def _build_profile(
    shingles: np.ndarray, doc_freqs: np.ndarray, config: SimilarityConfig
) -> dict | None:
    min_shared = max(1, math.ceil(config.threshold * len(shingles)))
    num_singletons = int(np.count_nonzero(doc_freqs == 1))
    slack = len(shingles) - num_singletons - min_shared
    if slack < 0:
        return None
    order = np.argsort(doc_freqs, kind="stable")[num_singletons:]
    shared = shingles[order].view(np.int64)
    prefix = slice(slack + config.overlap)
    bucket_counts = np.bincount(
        shared % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
    )
    return {
        "shared": shared,
        "prefix": shared[prefix],
        "parity": np.packbits(bucket_counts & 1).view(np.int64),
        "lone": num_singletons,
        "rarity": np.mean(1 / doc_freqs),
        "list_lengths": float(doc_freqs[order[prefix]].sum()),
    }
