"""Exact, seeded, partition-independent splits and ranks.

Rows are ordered by a salted 64-bit hash of their content. Instead of one
global sort, rows are counted per (stratum, hash bucket); the counts give
each bucket's offset, so only the single bucket that straddles a quota
needs ranking. Identical rows are grouped with a count before ranking and
expanded again afterwards, so a value repeated millions of times never
lands in one sort. The result depends only on the seed and row content.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycoflow.functions.hashing import row_hash

TARGET_BUCKET_ROWS = 8192
# Rows with more copies than this are expanded by several tasks.
COPIES_AT_ONCE = 1 << 16
MAX_BUCKET_BITS = 20


def bucket_bits(n: int) -> int:
    """Hash-prefix width giving buckets of about ``TARGET_BUCKET_ROWS`` rows."""
    if n <= TARGET_BUCKET_ROWS:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n / TARGET_BUCKET_ROWS)))


def _bucket(h: Column, bits: int) -> Column:
    return F.shiftright(h, 64 - bits) if bits > 0 else F.lit(0).cast("long")


def _match(col: Column, value) -> Column:
    return col.isNull() if value is None else (col == F.lit(value))


def _per_stratum(stratum: Column, mapping: dict, default) -> Column:
    expr = None
    for key, val in mapping.items():
        cond = _match(stratum, key)
        expr = F.when(cond, F.lit(val)) if expr is None else expr.when(cond, F.lit(val))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def expand_copies(df: DataFrame, count: str, out_col: str) -> DataFrame:
    """One row for each of the ``count`` copies of a row, numbered from 0 in ``out_col``; drops ``count``.

    The copies of a very frequent row are first cut into pieces, which are dealt to all tasks.
    """
    piece = F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1, F.lit(COPIES_AT_ONCE).cast("long")))
    often = df.where(F.col(count) > COPIES_AT_ONCE).withColumn("_from", piece)
    often = often.repartition("_from", *[c for c in df.columns if c != count])
    few = df.where(F.col(count) <= COPIES_AT_ONCE).withColumn("_from", F.lit(0).cast("long"))
    last = F.least(F.col(count), F.col("_from") + COPIES_AT_ONCE) - 1
    return few.unionByName(often).withColumn(out_col, F.explode(F.sequence("_from", last))).drop(count, "_from")


def stratum_counts(df: DataFrame, stratum_col: str | None) -> dict:
    """Rows per stratum (null is its own stratum)."""
    if stratum_col is None:
        return {None: df.count()}
    return {r[0]: r[1] for r in df.groupBy(stratum_col).count().collect()}


def stratified_quotas(counts: dict, test_share: float) -> dict:
    """Train places per stratum, exact and independent of row order.

    Test size is ceil(share * n). Each stratum first gets floor(n_c * t / n)
    train places; leftover places go to the largest fractional parts, ties
    to the smaller label, null last.
    """
    n = sum(counts.values())
    share = Fraction(str(test_share))
    test = math.ceil(share * n)
    train = n - test
    floors, fracs = {}, {}
    for key, nc in counts.items():
        exact = Fraction(nc * train, n) if n else Fraction(0)
        floors[key] = math.floor(exact)
        fracs[key] = exact - floors[key]
    left = train - sum(floors.values())
    order = sorted(counts, key=lambda k: (-fracs[k], k is None, k if k is not None else 0))
    for key in order[:left]:
        floors[key] += 1
    return floors


def select_by_quota(df: DataFrame, salt: str, quotas: dict, stratum_col: str | None = None,
                    out_col: str = "selected", total: int | None = None) -> DataFrame:
    """Add ``out_col``: true for the first ``quotas[stratum]`` rows of each stratum in hash order.

    ``total`` (the row count, when the caller already knows it) sizes the hash buckets.
    """
    cols = df.columns
    s = F.col(stratum_col) if stratum_col else F.lit(0)
    base = df.withColumn("_h", row_hash(df, salt, cols))
    if total is None:
        total = base.count()
    bits = bucket_bits(total)
    base = base.withColumn("_b", _bucket(F.col("_h"), bits))
    bcounts = base.groupBy(s.alias("_s"), "_b").count()
    w = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = bcounts.withColumn("start", F.coalesce(F.sum("count").over(w), F.lit(0)))
    quota = _per_stratum(F.col("_s"), quotas if stratum_col else {0: quotas.get(None, 0)}, 0)
    cut_rows = (starts.withColumn("q", quota)
                .where(F.col("start") + F.col("count") > F.col("q"))
                .groupBy("_s").agg(F.min(F.struct("_b", "start", "q")).alias("c"))
                .select("_s", "c._b", "c.start", "c.q").collect())
    key = (lambda r: r["_s"]) if stratum_col else (lambda r: 0)
    cut = {key(r): r["_b"] for r in cut_rows}
    need = {key(r): r["q"] - r["start"] for r in cut_rows}
    big = 2 ** 62
    sb = F.col(stratum_col) if stratum_col else F.lit(0)
    cut_col = _per_stratum(sb, cut, big)
    need_col = _per_stratum(sb, need, 0)

    rest = (base.where(F.col("_b") != cut_col)
            .withColumn(out_col, F.col("_b") < cut_col)
            .select(*cols, out_col))
    # The straddling bucket: group identical rows, rank them, expand copies.
    edge = base.where(F.col("_b") == cut_col).groupBy(*cols, "_h").count()
    order = [F.col("_h")] + [F.col(c) for c in cols]
    we = (Window.partitionBy(sb).orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, -1))
    edge = (edge.withColumn("_start", F.coalesce(F.sum("count").over(we), F.lit(0)))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
            .withColumn(out_col, F.col("_start") + F.col("_copy") < need_col)
            .select(*cols, out_col))
    return rest.unionByName(edge)


def hash_rank(df: DataFrame, salt: str, out_col: str = "rank", total: int | None = None) -> DataFrame:
    """Add a 0-based rank of every row in salted hash order, without a global sort.

    Bucket offsets come from a count per hash bucket; rows are ranked within
    their bucket only, after grouping identical rows.
    """
    cols = df.columns
    base = df.withColumn("_h", row_hash(df, salt, cols))
    if total is None:
        total = base.count()
    bits = bucket_bits(total)
    base = base.withColumn("_b", _bucket(F.col("_h"), bits))
    bcounts = base.groupBy("_b").count()
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One ordered pass over at most 2**MAX_BUCKET_BITS bucket counts.
    offsets = bcounts.select("_b", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_off"))
    grouped = base.groupBy(*cols, "_h", "_b").count()
    order = [F.col("_h")] + [F.col(c) for c in cols]
    wb = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (grouped.withColumn("_start", F.coalesce(F.sum("count").over(wb), F.lit(0)))
              .join(F.broadcast(offsets), "_b")
              .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
              .withColumn(out_col, F.col("_off") + F.col("_start") + F.col("_copy")))
    return ranked.select(*cols, out_col)


def stratified_split(df: DataFrame, label_col: str, test_share: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Seeded train/test split keeping each label's share, with exact sizes."""
    counts = stratum_counts(df, label_col)
    ones = [k for k, v in counts.items() if v == 1]
    if ones:
        raise ValueError(f"stratum {ones[0]!r} of {label_col} has only one row; cannot stratify")
    quotas = stratified_quotas(counts, test_share)
    out = select_by_quota(df, f"stratified-split:{seed}", quotas, label_col, "_train", total=sum(counts.values()))
    return out.withColumn(split_col, F.when(F.col("_train"), "train").otherwise("test")).drop("_train")


def random_split_exact(df: DataFrame, share: float = 0.8, seed: int = 42, col: str = "subset",
                       names: tuple[str, str] = ("fit", "validation")) -> DataFrame:
    """Unstratified split: int(share * m) rows get ``names[0]``, the rest ``names[1]``."""
    m = df.count()
    k = math.floor(Fraction(str(share)) * m)
    out = select_by_quota(df, f"validation-split:{seed}", {None: k}, None, "_first", total=m)
    return out.withColumn(col, F.when(F.col("_first"), names[0]).otherwise(names[1])).drop("_first")


def batch_ids(df: DataFrame, batch_size: int, epoch: int, seed: int = 42) -> DataFrame:
    """Shuffle rows per (seed, epoch) and cut them into fixed-size batches.

    A last batch of a single row joins the batch before it, because batch
    normalisation cannot train on one row.
    """
    n = df.count()
    ranked = hash_rank(df, f"batches:{seed}:{epoch}", "_rank", total=n)
    full, rest = divmod(n, batch_size)
    n_batches = full + (1 if rest else 0)
    if rest == 1 and full >= 1:
        n_batches -= 1
    bid = F.least(F.floor(F.col("_rank") / F.lit(batch_size)), F.lit(max(n_batches - 1, 0)))
    return ranked.withColumn("batch_id", bid.cast("long")).drop("_rank")


def ordered_rank(df: DataFrame, keys: list[str], out_col: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """0-based position of every row in the order of ``keys``, without a one-task sort.

    Rows are range-partitioned and sorted within partitions, checkpointed so
    positions are stable under retries, then numbered per partition; a count
    per partition gives each partition's offset.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys).checkpoint()
    mid = F.monotonically_increasing_id()
    numbered = (ordered.withColumn("_mid", mid)
                .withColumn("_p", F.shiftright("_mid", 33))
                .withColumn("_i", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = numbered.groupBy("_p").count()
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the ordered window is bounded by the partition count.
    offsets = counts.select("_p", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_p")
            .withColumn(out_col, F.col("_off") + F.col("_i"))
            .drop("_mid", "_p", "_i", "_off"))
