"""Change the number or sizes of a dataset's shards with minimal data movement.

A shard is a list of Parquet files tracked in a manifest. Resharding solves a minimum-cost flow from
the old sizes to the new capacities, then maps each flow to a contiguous row range. Only files that
lose rows are rewritten, to a new directory, and no text is shuffled. The new manifest references
the other files in place, so the old dataset remains valid.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.llm.frames import carried, unpack_passthrough
from pigeonhole.llm.transport import min_cost_flow
from pigeonhole.scratch import materialize

# UTF-8 byte length of the text, plus one for the separator that follows it in a training file.
TEXT_BYTES_SQL = "coalesce(octet_length(text), 0) + 1"

_MANIFEST = "manifest"
_FILE_COLUMNS = ("file", "shard", "rows", "bytes")


def moving_costs_one(old: int, new: int) -> int:
    """Return the default per-byte transfer cost: 0 within a shard and 1 between shards."""
    return int(old != new)


@dataclass(frozen=True)
class ShardedDataset:
    """A sharded dataset defined by a manifest, a schema, and a SQL expression for row `size`.

    Rows are identified by file position, so nulls, duplicates and equal sizes need no special
    handling. Rows are never split, regardless of size. Datasets and shards may be empty.
    """

    manifest: DataFrame
    schema: StructType
    size: str = TEXT_BYTES_SQL

    @classmethod
    def discover(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        size_expr: str = TEXT_BYTES_SQL,
    ) -> ShardedDataset:
        """Discover Parquet files in the `shard=0`, `shard=1`, ... partitions under `path`."""
        return cls(
            materialize(
                _with_file_offsets(_compute_file_stats(spark, path, schema, size_expr))
            ),
            schema,
            size_expr,
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        size_expr: str = TEXT_BYTES_SQL,
    ) -> ShardedDataset:
        """Load a dataset from the manifest that `reshard` wrote under `path`."""
        return cls(spark.read.parquet(f"{path}/{_MANIFEST}"), schema, size_expr)

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(
            sorted(self.manifest.groupBy("shard").agg(F.sum("bytes")).collect())
        )

    def equal_capacities(self, num_shards: int) -> list[int]:
        """Split the total size into `num_shards` capacities that differ by at most one byte."""
        base_size, remainder = divmod(sum(self.sizes().values()), num_shards)
        return [base_size + (shard < remainder) for shard in range(num_shards)]

    def rows(self) -> DataFrame:
        """Return all rows with their `size`, `shard` and `slot` (zero-based index in the shard)."""
        return unpack_passthrough(self._read(self.manifest), "size", "shard", "slot")

    def reshard(
        self,
        path: str,
        capacities: Sequence[int],
        cost_fn: Callable[[int, int], int] = moving_costs_one,
    ) -> ShardedDataset:
        """Redistribute rows into shards with the given byte capacities, writing to a new `path`.

        `cost_fn` gives the per-byte cost from an old shard to a new one, e.g. higher across
        regions. Each row is assigned to the byte range containing its midpoint, so each boundary is
        off by at most half a row. The manifest is written last, so an interrupted run does not
        publish a partial dataset.
        """
        spark = self.manifest.sparkSession
        # Small enough to broadcast: at most one row per (old shard, new shard) pair.
        transfers = F.broadcast(
            spark.createDataFrame(_plan_transfers(self.sizes(), capacities, cost_fn))
        )
        row_ranges = F.broadcast(materialize(self._blocks(transfers)))
        needs_rewrite = _overlaps("first_slot", "first_slot + rows")
        affected_rows = self._read(
            self.manifest.join(row_ranges, needs_rewrite, "left_semi")
        )
        assigned = affected_rows.join(row_ranges, _overlaps("slot", "slot + 1"), "left")
        assigned = unpack_passthrough(
            assigned.withColumn("shard", F.coalesce("receiver", "shard")), "shard"
        )
        assigned.write.partitionBy("shard").parquet(f"{path}/rows")

        files = self.manifest.join(row_ranges, needs_rewrite, "left_anti").select(
            *_FILE_COLUMNS
        )
        files = files.unionByName(
            _compute_file_stats(spark, f"{path}/rows", self.schema, self.size)
        )
        _with_file_offsets(files).write.parquet(f"{path}/{_MANIFEST}")
        return replace(self, manifest=spark.read.parquet(f"{path}/{_MANIFEST}"))

    def _read(self, files: DataFrame) -> DataFrame:
        """Read the given files. Their paths are collected to the driver, as in any Spark scan."""
        spark = files.sparkSession
        paths = [unquote(row.file) for row in files.select("file").collect()]
        df = (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        indexed_rows = _with_file_positions(df, self.size).join(files, "file")
        return indexed_rows.withColumn("slot", F.col("first_slot") + F.col("row"))

    def _blocks(self, transfers: DataFrame) -> DataFrame:
        """Convert transfers to row ranges, reading only files that span a transfer boundary."""
        has_overlap = _overlaps("first_byte", "first_byte + bytes")
        is_contained = F.expr("first_byte >= start AND first_byte + bytes <= end")
        whole_files = self.manifest.join(
            transfers, has_overlap & is_contained
        ).selectExpr(
            "sender", "receiver", "first_slot AS start", "first_slot + rows AS end"
        )
        end_byte = F.col("first_byte") + F.sum("size").over(
            Window.partitionBy("file").orderBy("row")
        )
        partial_file_rows = (
            self._read(
                self.manifest.join(transfers, has_overlap & ~is_contained, "left_semi")
            )
            .withColumn("middle", end_byte - F.expr("(size + 1) div 2"))
            .join(transfers, _overlaps("middle", "middle + 1"))
            .selectExpr("sender", "receiver", "slot AS start", "slot + 1 AS end")
        )
        grouped_ranges = whole_files.union(partial_file_rows).groupBy(
            "sender", "receiver"
        )
        return grouped_ranges.agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )


def _overlaps(start: str, end: str) -> Column:
    return F.expr(f"shard = sender AND {start} < end AND {end} > start")


def _with_file_positions(df: DataFrame, size_expr: str) -> DataFrame:
    file_metadata = df.metadataColumn("_metadata")
    return df.select(
        file_metadata["file_path"].alias("file"),
        file_metadata["row_index"].alias("row"),
        F.expr(size_expr).cast("long").alias("size"),
        carried(df),
    )


def _compute_file_stats(
    spark: SparkSession, path: str, schema: StructType, size_expr: str
) -> DataFrame:
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    return (
        _with_file_positions(df, size_expr)
        .groupBy("file")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
        .withColumn(
            "shard", F.regexp_extract("file", r"/shard=(\d+)/[^/]*$", 1).cast("int")
        )
    )


def _with_file_offsets(files: DataFrame) -> DataFrame:
    """Add each file's starting row and byte offsets within its shard."""
    cumulative_window = Window.partitionBy("shard").orderBy("file")
    return files.select(
        *_FILE_COLUMNS,
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("first_slot"),
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("first_byte"),
    )


def _plan_transfers(
    sizes: dict[int, int], capacities: Sequence[int], cost_fn: Callable[[int, int], int]
) -> pa.Table:
    """Return the byte range to move per sender and receiver, taken from the end of the sender."""
    costs = np.array(
        [[cost_fn(old, new) for new in range(len(capacities))] for old in sizes]
    )
    supply = np.array(list(sizes.values()), np.int64)
    flow = min_cost_flow(
        supply, np.array(capacities), costs.reshape(len(sizes), len(capacities))
    )
    transfers = []
    for (sender, end), amounts in zip(sizes.items(), flow.tolist()):
        for receiver, amount in enumerate(amounts):
            if amount and receiver != sender:
                transfers.append((sender, receiver, end - amount, end))
                end -= amount
    schema = {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
    return pa.Table.from_struct_array(pa.array(transfers, pa.struct(schema)))
