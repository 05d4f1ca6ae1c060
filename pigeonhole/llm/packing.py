"""Pack documents into fixed-length training sequences with little padding.

A document is split only if it is longer than a sequence. The pieces are randomly partitioned into
groups of about one block of text, so each group has a representative mix of lengths and sources.
Each group is then bin-packed independently with first-fit decreasing. Token ids are stored in a
binary column as little-endian unsigned 32-bit integers, the layout that data loaders memory-map.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from pigeonhole.llm.blocks import measure_blocks
from pigeonhole.llm.subwords import broadcast_tokenizer
from pigeonhole.llm.words import iter_text_chunks

SEQUENCE_LENGTH = 4096

_PIECE_SCHEMA = (
    "doc_id long, copy int, start long, length long, doc_tokens long, ids binary"
)


class TournamentTree:
    """Tracks the remaining capacity of bins. Each node stores the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and offset within it."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(f"no bin has room for {length}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack_documents(
    documents: DataFrame,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and assign every token to exactly one sequence.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, the token `ids`, and its `sequence_id` and `offset`. A null or empty text is encoded as
    `end_id` only, and a long text is split into as many pieces as needed. Every row is packed, even
    if its id is null or duplicated, and duplicate rows are assigned to groups independently. Pieces
    of equal length are placed in a random order determined by `seed`. Other columns are ignored.
    """
    _, num_groups = measure_blocks(documents)
    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "copy", "start", "ids")
    partitioned = (
        _split_into_pieces(documents, end_id, length, tokenizer_path)
        .withColumn("draw", piece_hash)
        .withColumn("group", F.pmod("draw", F.lit(num_groups)).cast("int"))
        .repartitionById(num_groups, "group")
    )

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        tree = TournamentTree(len(group), length)
        bins, offsets = np.array(
            [tree.place(size) for size in group["length"].to_pylist()]
        ).T
        sequence_ids = bins + (group["group"][0].as_py() << 32)
        group = group.append_column("sequence_id", [sequence_ids])
        return group.append_column("offset", [offsets]).drop_columns(["draw", "group"])

    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    return (
        partitioned.groupBy("group")
        .applyInArrow(first_fit_decreasing, schema)
        .drop("copy")
    )


def _split_into_pieces(
    documents: DataFrame, end_id: int, length: int, tokenizer_path: str | None
) -> DataFrame:
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    schema = to_arrow_schema(DataType.fromDDL(_PIECE_SCHEMA))

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Duplicate rows get the same copy numbers even if a retried task reads them in another order.
        copy_counts = Counter()
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_chunks(batch["text"]):
                pieces = []
                for ids, doc_id in zip(tokenizer.value.encode(texts), doc_ids):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                    row_hash = xxhash.xxh3_64_intdigest(ids, doc_id or 0)
                    copy_counts[row_hash] += 1
                    for start in range(0, len(ids), length):
                        piece_ids = ids[start : start + length]
                        span = start, len(piece_ids), len(ids)
                        pieces.append(
                            (doc_id, copy_counts[row_hash], *span, piece_ids.tobytes())
                        )
                yield pa.record_batch(list(zip(*pieces)), schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `ids` padded to `length`.

    `n_tokens` is the length before padding. `offsets` and `doc_ids` give each piece's start
    position and document, which are needed to build an attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                concatenated_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
