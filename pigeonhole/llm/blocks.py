"""Partition documents into evenly sized blocks that exchange word-level data in batched messages.

A corpus has hundreds of times more words than documents. Shuffling one row per word would move ten
times the size of the text, so each block packs its records into one row per receiver. Receivers are
hash-range shards, and there are as many shards as blocks. Blocks pre-aggregate by key before the
shuffle, so even a hot key that makes up a third of the corpus costs only one record per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pigeonhole.llm.arrays import is_group_start
from pigeonhole.llm.frames import PASSTHROUGH_COLUMN, carried

BLOCK_BYTES_SETTING = "spark.pigeonhole.blockBytes"

MESSAGE_SCHEMA = (
    StructType()
    .add("receiver", "integer")
    .add("sender", "integer")
    .add("body", "binary")
)

_MIN_BLOCK_BYTES = 8 << 20
_MAX_BLOCK_BYTES = 256 << 20
_TEXT_BYTES_PER_MESSAGE = 1024


def measure_blocks(documents: DataFrame) -> tuple[int, int]:
    """Return the total text size in bytes and the number of blocks needed to hold it.

    Unless overridden by `BLOCK_BYTES_SETTING`, the block size is 8 MB for corpora up to 64 GB. Beyond
    that it grows to at most 256 MB, which keeps messages large enough to benefit from batching. A
    task needs about 25 times the block size in memory.
    """
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    default_bytes = math.isqrt(total_bytes * _TEXT_BYTES_PER_MESSAGE)
    default_bytes = min(max(default_bytes, _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)
    block_bytes = int(
        documents.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(default_bytes))
    )
    return total_bytes, max(1, math.ceil(total_bytes / block_bytes))


def encode_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Encode records as one compressed message per receiver, preserving their order."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order]
    # Grouping bytes by their position in the record compresses far better than a row-wise layout.
    byte_planes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0).T
    )
    starts = np.flatnonzero(is_group_start(receivers))
    compress = zstandard.ZstdCompressor(level=1).compress
    bodies = [
        compress(part.tobytes()) for part in np.split(byte_planes, starts, axis=1)[1:]
    ]
    columns = [
        receivers[starts],
        np.full(len(starts), sender),
        pa.array(bodies, pa.binary()),
    ]
    return pa.table(columns, names=MESSAGE_SCHEMA.names)


def decode_messages(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into parallel arrays of senders and records, in ascending sender order."""
    messages = messages.sort_by("sender")
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(body), np.uint8).reshape(record_dtype.itemsize, -1)
        for body in messages["body"].to_pylist()
    ]
    senders = np.repeat(
        messages["sender"].to_numpy(), [part.shape[1] for part in parts]
    )
    records = np.empty((len(senders), record_dtype.itemsize), np.uint8)
    if parts:
        np.concatenate(parts, axis=1, out=records.T)
    return senders, records.ravel().view(record_dtype)


def get_partition_id(table: pa.Table) -> int:
    """Return the block id for a table of documents, or the shard id for a table of messages."""
    return table["receiver"][0].as_py()


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _make_schema_caster(schema: StructType) -> Callable[[pa.Table | dict], pa.Table]:
    arrow_schema = to_arrow_schema(schema)
    return lambda result: pa.table(result).select(arrow_schema.names).cast(arrow_schema)


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned into blocks by content. All steps of a plan reuse that shuffle.

    A step receives a block's `doc_id`, `text`, `text_hash` and passthrough columns, sorted by id
    (nulls last) and then by hash. The order is deterministic, so tasks can be retried independently.
    """

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> DocumentBlocks:
        """Partition documents into blocks, with at least one block per core."""
        text_bytes, num_blocks = measure_blocks(documents)
        num_blocks = max(
            num_blocks, documents.sparkSession.sparkContext.defaultParallelism
        )
        df = documents.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
            .cast("int")
            .alias("receiver"),
            F.col("doc_id").cast("long"),
            "text",
            F.xxhash64("text").alias("text_hash"),
            carried(documents, "text"),
        )
        return cls(df, num_blocks, text_bytes)

    def _dealt(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.count, "receiver").groupBy("receiver")

    def carried_and(self, fields_ddl: str) -> StructType:
        """Build a step's output schema from the passthrough struct and `fields_ddl`."""
        return StructType(
            [self.rows.schema[PASSTHROUGH_COLUMN], *DataType.fromDDL(fields_ddl)]
        )

    def ask(self, step: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply `step` to each block and return the resulting request messages."""
        cast_result = _make_schema_caster(MESSAGE_SCHEMA)
        blocks = self._dealt(self.rows)
        return blocks.applyInArrow(
            lambda block: cast_result(step(_sort_block(block))), MESSAGE_SCHEMA
        )

    def answer(
        self, messages: DataFrame, step: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply `step` to each shard's messages and return the resulting replies."""
        cast_result = _make_schema_caster(MESSAGE_SCHEMA)
        return self._dealt(messages).applyInArrow(
            lambda requests: cast_result(step(requests)), MESSAGE_SCHEMA
        )

    def resume(
        self,
        replies: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table | dict],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup each block with its replies and apply `step` to produce the output rows."""
        cast_result = _make_schema_caster(schema)
        cogrouped = self._dealt(self.rows).cogroup(self._dealt(replies))
        return cogrouped.applyInArrow(
            lambda block, messages: cast_result(step(_sort_block(block), messages)),
            schema,
        )
