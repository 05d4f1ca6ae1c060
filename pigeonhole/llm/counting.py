"""Aggregate counts across the corpus and return the totals to the blocks that need them.

The count table grows with the corpus, so it stays distributed. Each shard owns a key range and
replies to each block with totals for only the keys that block sent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pigeonhole.llm.arrays import is_group_start
from pigeonhole.llm.blocks import (
    DocumentBlocks,
    get_partition_id,
    decode_messages,
    encode_messages,
)

# Keys are sorted in ascending order and delta-encoded within each message.
_COUNT_DTYPE = np.dtype([("gap", "<u8"), ("count", "<u4")])
_TOTAL_DTYPE = np.dtype("<i8")


def aggregate_counts(
    blocks: DocumentBlocks,
    count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    key_space: int,
) -> DataFrame:
    """Sum counts across all blocks and reply to each block with the totals for its keys.

    `count_fn` returns a block's distinct keys in ascending order, and their counts. Keys must be
    uniformly distributed over `[0, key_space)`. Use `totals` to decode the replies.
    """
    keys_per_shard = -(-key_space // max(blocks.count, 2))
    last_shard = blocks.count - 1

    def encode_counts(
        keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shards = np.minimum(keys // keys_per_shard, last_shard).astype(np.int32)
        records = np.empty(len(keys), _COUNT_DTYPE)
        is_message_start = is_group_start(shards)
        records["gap"][1:] = np.diff(keys)
        records["gap"][is_message_start] = keys[is_message_start]
        records["count"] = counts
        return shards, records

    requests = blocks.ask(
        lambda block: encode_messages(
            get_partition_id(block), *encode_counts(*count_fn(block))
        )
    )
    return blocks.answer(requests, _sum_counts)


def _keys(senders: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    keys = np.cumsum(deltas)
    starts = np.flatnonzero(is_group_start(senders))
    keys -= np.repeat(keys[starts] - deltas[starts], np.diff(starts, append=len(keys)))
    return keys


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, using half the memory of `np.unique`."""
    order = np.argsort(keys)
    is_start = is_group_start(keys[order])
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_start, dtype=np.int32)
    ranks -= 1
    return ranks


def _sum_counts(messages: pa.Table) -> pa.Table:
    senders, records = decode_messages(messages, _COUNT_DTYPE)
    ranks = _dense_ranks(_keys(senders, records["gap"]))
    sums = np.bincount(ranks, records["count"]).astype(_TOTAL_DTYPE)
    del records
    return encode_messages(get_partition_id(messages), senders, sums[ranks])


def totals(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Look up the corpus-wide count of each key.

    `keys` must contain exactly the keys the block counted, in any order. Duplicates are allowed.
    """
    ranks = _dense_ranks(keys)
    return decode_messages(replies, _TOTAL_DTYPE)[1][ranks]


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) of 64-bit hashes.

    Each hash increments one of `width` cells in each of `depth` rows. Its estimate is the minimum of
    those cells, which never undercounts and overcounts only if all of them have collisions. A
    block's local sketch is sparse, so only nonzero cells are sent, at under two bytes each.
    """

    width: int
    depth: int

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        step = (hashes << 32 | hashes >> 32) | 1
        rows = [
            (hashes + step * row) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(rows)

    def merge(
        self, blocks: DocumentBlocks, hash_fn: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Build and merge per-block sketches, sending each block the totals for its nonzero cells."""

        def build_sketch(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(self._cells(hash_fn(block)), return_counts=True)

        return aggregate_counts(blocks, build_sketch, self.width * self.depth)

    def estimates(self, hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return an upper bound on the corpus-wide count of each of a block's hashes."""
        return totals(self._cells(hashes), replies).reshape(self.depth, -1).min(axis=0)
