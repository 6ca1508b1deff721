"""A reproducible global shuffle into shards, without storing the order.

Rows are numbered 0 to n-1 in the order of their keys. A keyed Feistel
network permutes the numbers, walking on from any value outside the range
until it is back inside; the permuted number gives shard and slot by
division. Where a row went, and which row is in a slot, can be computed from
the number alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycoflow.session import ship_package

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Permutation:
    """A permutation of 0 to ``n`` - 1, fixed by ``seed``."""

    def __init__(self, n: int, seed: int) -> None:
        self.n, self.half = n, np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.low = np.uint64((1 << int(self.half)) - 1)
        self.keys = [(seed * ROUNDS + i + 1) * 0xD1342543DE82EF95 % (1 << 64) for i in range(ROUNDS)]

    def _step(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.low
        for key in reversed(self.keys) if back else self.keys:
            if back:
                left, right = right ^ (_mix(left, key) & self.low), left
            else:
                left, right = right, left ^ (_mix(right, key) & self.low)
        return (left << self.half) | right

    def apply(self, numbers: np.ndarray, back: bool = False) -> np.ndarray:
        """Permuted numbers; with ``back``, the numbers that were permuted to these."""
        x = self._step(np.asarray(numbers, np.uint64), back)
        while (outside := x >= self.n).any():
            x[outside] = self._step(x[outside], back)
        return x.astype(np.int64)


def number_rows(df: DataFrame, *keys: str, name: str = "row_number") -> DataFrame:
    """Add the global row number (from 0) in the order of ``keys``.

    Rows are placed by ranges of their keys and counted per partition; only
    those counts reach the driver. Rows with equal keys are told apart by
    their place in the input, so a key that many rows share is spread too;
    give keys that tell unequal rows apart to make the order reproducible.
    """
    spread = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = (spread.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie").drop("_tie")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).checkpoint())
    sizes = sorted((r[0], r[1]) for r in placed.groupBy("_part").count().collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "_part int, _start long")
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_start") + F.col("_at")).drop("_part", "_at", "_start"))


def shuffle_into_shards(df: DataFrame, *keys: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``; shard sizes differ by one row at most.

    Every row gets a place of its own, repeated rows and rows with null keys
    included; slots run from 0 without gaps. Existing columns with these
    names are replaced.
    """
    ship_package(df.sparkSession)
    numbered = number_rows(df.drop("shard", "slot"), *keys, name="_number")
    n = numbered.count()

    @F.arrow_udf("long")
    def permuted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        order = Permutation(n, seed)
        for column in batches:
            yield pa.array(order.apply(column.to_numpy()))

    return (numbered.withColumn("_place", permuted("_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_place", "_number"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order within each file."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
