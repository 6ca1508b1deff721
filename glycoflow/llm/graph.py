"""Connected components of an edge table, entirely in joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any
    direction, repeats and loops allowed. The result has ``node`` and
    ``component``, the smallest node reachable from it.

    Alternates two steps: each node links its larger neighbours to the
    smallest node it knows, then its smaller ones. Both need only the minimum
    per node, so a hub is aggregated before it is shuffled and no
    neighbourhood is gathered; the rounds grow with the logarithm of the
    longest chain. Every round is written to the checkpoint folder, so a lost
    executor costs at most one round.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = small.checkpoint()
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
