"""Remove duplicate passages across a corpus, keeping the first occurrence.

1. Build a count-min sketch of each block's word windows and merge the sketches. Sketch width scales
   with corpus size, giving about 2% false positives at any scale and no false negatives.
2. Group only the candidate windows by 128-bit fingerprint, first within each block and then across
   blocks. All but the first occurrence in a group are duplicates.
3. Remove the words covered by duplicate windows from each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pigeonhole.llm.arrays import window_coverage_mask, is_group_start, segment_sums
from pigeonhole.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    get_partition_id,
    decode_messages,
    encode_messages,
)
from pigeonhole.llm.counting import CountMin
from pigeonhole.llm.frames import PASSTHROUGH_COLUMN, unpack_passthrough
from pigeonhole.llm.words import WordSpans, text_bytes

_START_DTYPE = np.dtype("<i4")
_CANDIDATE_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
        ("start", _START_DTYPE),
        ("is_repeat", "?"),
    ]
)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    width: int = 20,
    sketch_depth: int = 2,
    cells_per_byte: float = 1.0,
) -> DataFrame:
    """Remove every word covered by a `width`-word window that has an earlier occurrence.

    Occurrences are ordered by `doc_id` (nulls last), then by position in the text. Windows are
    matched on the original input, ignoring whitespace. Sketch dimensions only affect performance.

    Returns every row with deduplicated `text`, plus `n_words`, `n_removed` and the `removed` word
    index ranges. Whitespace between remaining words is preserved. Texts that are null, empty or
    shorter than a window are unchanged, and long texts are processed in full. Rows sharing an id
    count as separate documents, so all but one copy of a duplicate row are emptied.
    """
    blocks = DocumentBlocks.of(documents)
    sketch = CountMin(max(1, round(blocks.text_bytes * cells_per_byte)), sketch_depth)
    num_shards = blocks.count

    def hash_windows(block: pa.Table) -> np.ndarray:
        return WordSpans.of(text_bytes(block["text"])).windows(width)[1]

    def emit_candidates(block: pa.Table, cells: pa.Table) -> pa.Table:
        return _route_candidates(
            _find_candidate_windows(block, width, sketch, cells),
            get_partition_id(block),
            num_shards,
        )

    candidates = blocks.resume(
        sketch.merge(blocks, hash_windows), emit_candidates, MESSAGE_SCHEMA
    )
    duplicates = blocks.answer(candidates, _find_duplicates)
    schema = blocks.carried_and(_RESULT_SCHEMA)
    deduplicated = blocks.resume(
        duplicates,
        lambda block, messages: _remove_duplicate_spans(block, messages, width),
        schema,
    )
    return unpack_passthrough(deduplicated, "text", "n_words", "n_removed", "removed")


def _find_candidate_windows(
    block: pa.Table, width: int, sketch: CountMin, cells: pa.Table
) -> np.ndarray:
    """Return the block's windows that may occur more than once in the corpus, earliest first."""
    words = WordSpans.of(text_bytes(block["text"]))
    starts, hashes = words.windows(width)
    candidate_indices = np.flatnonzero(sketch.estimates(hashes, cells) > 1)
    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    candidates = np.zeros(len(candidate_indices), _CANDIDATE_DTYPE)
    candidates["high"] = hashes[candidate_indices]
    candidates["low"] = words.windows(width, seed=1)[1][candidate_indices]
    candidates["doc_id"] = np.repeat(doc_ids, words.window_counts(width))[
        candidate_indices
    ]
    candidates["start"] = starts[candidate_indices]
    return candidates


def _duplicate_indices(candidates: np.ndarray) -> np.ndarray:
    """Return the indices of all candidates except the first occurrence of each fingerprint."""
    order = np.lexsort((candidates["doc_id"], candidates["low"], candidates["high"]))
    return order[~is_group_start(candidates["high"][order], candidates["low"][order])]


def _route_candidates(
    candidates: np.ndarray, block_id: int, num_shards: int
) -> pa.Table:
    """Hash-partition the block's first occurrence of each fingerprint across the shards.

    Later occurrences in the block are known duplicates. They are routed to shard `block_id`
    instead, so that very frequent passages do not cause skew.
    """
    local_duplicates = _duplicate_indices(candidates)
    receivers = (candidates["high"] % num_shards).astype(np.int32)
    receivers[local_duplicates] = block_id
    candidates["is_repeat"][local_duplicates] = True
    candidates["high"][local_duplicates] = candidates["low"][local_duplicates] = 0
    return encode_messages(block_id, receivers, candidates)


def _find_duplicates(messages: pa.Table) -> pa.Table:
    senders, candidates = decode_messages(messages, _CANDIDATE_DTYPE)
    is_duplicate = candidates["is_repeat"].copy()
    is_duplicate[_duplicate_indices(candidates)] = True
    return encode_messages(
        get_partition_id(messages),
        senders[is_duplicate],
        candidates["start"][is_duplicate],
    )


def _remove_duplicate_spans(block: pa.Table, duplicates: pa.Table, width: int) -> dict:
    texts = text_bytes(block["text"])
    words = WordSpans.of(texts)
    is_removed = window_coverage_mask(
        decode_messages(duplicates, _START_DTYPE)[1], width, len(words.starts)
    )
    n_removed = segment_sums(is_removed, words.bounds)
    removed_spans = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        boundaries = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        removed_spans[row] = list(
            zip(boundaries[::2].tolist(), boundaries[1::2].tolist())
        )
        texts[row] = _remove_word_ranges(
            texts[row], words.starts[word_slice] - words.text_starts[row], boundaries
        )
    is_null = block["text"].is_null().to_numpy()
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return {
        PASSTHROUGH_COLUMN: block[PASSTHROUGH_COLUMN],
        "text": pa.array(texts, pa.binary(), mask=is_null).view(pa.string()),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": pa.array(removed_spans, pa.list_(span_type)),
    }


def _remove_word_ranges(
    text: bytes, word_starts: np.ndarray, boundaries: np.ndarray
) -> bytes:
    """Remove each [start, end) word range in `boundaries`, along with its trailing whitespace."""
    offsets = [0, *np.append(word_starts, len(text))[boundaries].tolist(), len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining.rstrip() if boundaries[-1] == len(word_starts) else remaining
