"""Exact and approximate quantiles that scale past one task's memory.

Exact quantiles follow the linear rule: the value at position (n-1)*p of the
ascending non-missing values, interpolated between the two neighbours.

Spark's ``percentile`` is exact but merges a map of every distinct value in
one task. Here the steps are the same at every size: a mergeable sketch
brackets each wanted position, one pass counts the rows below each bracket,
and the distinct values inside are counted, dealt into equal intervals and
ranked only in the interval that holds the position. The driver gets counts
and the wanted values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycoflow.functions.columns import clean_double

DEFAULT_ACCURACY = 10000
# Intervals that a bracket is cut into before ranking.
INTERVALS = 1024


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict]:
    """Exact linear-interpolated quantiles of several columns at once.

    NaN counts as missing. Returns ``{column: {"n": n, "values": [q per p]}}``
    with ``None`` quantiles when a column has no values.
    """
    return exact_quantiles_with(df, columns, probs, [], accuracy)[0]


def exact_quantiles_with(df: DataFrame, columns: list[str], probs: list[float], extra: list,
                         accuracy: int = DEFAULT_ACCURACY) -> tuple[dict[str, dict], dict]:
    """``exact_quantiles`` plus further aggregates of ``df`` computed in its first pass.

    ``extra`` holds aliased aggregate columns; their values come back as a dict.
    """
    clean = df.select(*[clean_double(c).alias(c) for c in columns])
    # The sketch's rank error is at most n/accuracy, so three times that on either side holds the position.
    margin = 3.0 / accuracy
    shares = [0.0, 1.0, *(q for p in probs for q in (max(0.0, p - margin), min(1.0, p + margin)))]
    first = df.agg(*[F.struct(F.count(clean_double(c)).alias("n"),
                              F.percentile_approx(clean_double(c), shares, accuracy).alias("q")).alias(f"_{i}")
                     for i, c in enumerate(columns)], *extra).first().asDict()
    sketches = [first.pop(f"_{i}") for i in range(len(columns))]

    targets = []
    for column, found in zip(columns, sketches):
        for j, p in enumerate(probs if found["n"] else []):
            position = (found["n"] - 1) * p
            low, high = found["q"][2 * j + 2: 2 * j + 4]
            targets.append({"column": column, "p": p, "low": low, "high": high, "rank": math.floor(position),
                            "next": math.ceil(position), "part": position - math.floor(position), "ends": found["q"][:2]})
    _count_below(clean, targets)
    values = _ranked_values(clean, targets)
    found = {}
    for t, (a, b) in zip(targets, values):
        found[t["column"], t["p"]] = a if t["part"] == 0 or a == b else a + (b - a) * t["part"]
    return {c: {"n": s["n"], "values": [found.get((c, p)) for p in probs]} for c, s in zip(columns, sketches)}, first


def _count_below(clean: DataFrame, targets: list[dict]) -> None:
    """Rows below each bracket; a bracket that misses its position is widened to all values."""
    if not targets:
        return
    counts = clean.agg(*[F.struct(F.count_if(F.col(t["column"]) < t["low"]), F.count_if(F.col(t["column"]) <= t["high"]))
                         .alias(str(i)) for i, t in enumerate(targets)]).first()
    for t, (below, upto) in zip(targets, counts):
        t["below"] = below
        if not below <= t["rank"] <= t["next"] < upto:
            (t["low"], t["high"]), t["below"] = t["ends"], 0


def _ranked_values(clean: DataFrame, targets: list[dict]) -> list[tuple[float, float]]:
    """The values at ``rank`` and ``next`` of every target."""
    if not targets:
        return []
    inside = F.array(*[F.when(F.col(t["column"]).between(t["low"], t["high"]),
                              F.struct(F.lit(i).alias("t"), F.col(t["column"]).alias("v"))) for i, t in enumerate(targets)])
    values = (clean.select(F.inline(F.filter(inside, lambda x: x.isNotNull()))).groupBy("t", "v").count())

    of = lambda name: F.array(*[F.lit(t[name]) for t in targets])[F.col("t")]
    share = F.try_divide(F.col("v") - of("low"), of("high") - of("low"))
    interval = F.coalesce(F.floor(F.nanvl(share, F.lit(0.0)) * INTERVALS), F.lit(0))
    values = values.withColumn("interval", interval)
    first, last = of("rank") - of("below"), of("next") - of("below")

    def wanted(rows: DataFrame, order: str, *keys: str) -> DataFrame:
        """Rows whose share of the running count holds one of the two positions."""
        before = F.coalesce(F.sum("count").over(Window.partitionBy(*keys).orderBy(order)
                                                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ranked = rows.withColumn("start", F.col("start") + before)
        return ranked.where((F.col("start") <= last) & (F.col("start") + F.col("count") > first))

    sizes = values.groupBy("t", "interval").agg(F.sum("count").alias("count")).withColumn("start", F.lit(0))
    # At most two intervals per target.
    chosen = F.broadcast(wanted(sizes, "interval", "t").drop("count"))
    picked: dict[int, list[float]] = {}
    for r in wanted(values.join(chosen, ["t", "interval"]), "v", "t", "interval").select("t", "v").collect():
        picked.setdefault(r["t"], []).append(r["v"])
    return [(min(picked[i]), max(picked[i])) for i in range(len(targets))]


def quantiles_by_group(df: DataFrame, keys: list[str], value: str, probs: list[float],
                       accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles of every group at once: ``keys``, ``n_values`` and the array ``quantiles``, one value per p.

    Two passes at any number of groups. A sketch of each group brackets the
    wanted positions; then the rows below each bracket are counted, and only
    the few distinct values inside it are ranked. Groups without values have
    no row. Null keys form groups like any other value.
    """
    clean = df.select(*keys, clean_double(value).alias("_v")).where(F.col("_v").isNotNull())
    # Three times the sketch's rank error on either side, as above, and some more for groups merged from many tasks.
    margin = 10.0 / accuracy
    shares = [q for p in probs for q in (max(0.0, p - margin), min(1.0, p + margin))]
    sketches = clean.groupBy(*keys).agg(F.count("_v").alias("n_values"), F.percentile_approx("_v", shares, accuracy).alias("_q"))
    of_group = sketches.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "n_values", "_q")
    same = [F.equal_null(F.col(k), F.col(f"_k{i}")) for i, k in enumerate(keys)]
    v = F.col("_v")
    # All rows below a bracket are counted together, and so are all above it.
    sides = [F.struct(F.lit(j).alias("_j"), F.when(v < F.col("_q")[2 * j], 0).when(v <= F.col("_q")[2 * j + 1], 1).otherwise(2).alias("_side"))
             for j in range(len(probs))]
    counted = (clean.join(of_group, same).select(*keys, "n_values", "_v", F.inline(F.array(*sides)))
               .groupBy(*keys, "n_values", "_j", "_side", F.when(F.col("_side") == 1, v).alias("_w"))
               .agg(F.count(F.lit(1)).alias("count"), F.min("_v").alias("_low"), F.max("_v").alias("_high")))
    position = (F.col("n_values") - 1) * F.array(*[F.lit(float(p)) for p in probs])[F.col("_j")]
    upto = F.sum("count").over(Window.partitionBy(*keys, "_j").orderBy("_side", "_w"))
    ranked = counted.withColumns({"_upto": upto, "_at": position}).withColumn("_from", F.col("_upto") - F.col("count"))

    def holds(rank: Column) -> Column:
        # The greatest value below a bracket and the least above it may be wanted too, as positions lie between ranks.
        inside = (F.col("_side") == 1) & (F.col("_from") <= rank) & (rank < F.col("_upto"))
        return F.max(F.when(inside, F.col("_w")).when((F.col("_side") == 0) & (rank == F.col("_upto") - 1), F.col("_high"))
                     .when((F.col("_side") == 2) & (rank == F.col("_from")), F.col("_low")))

    part = F.first("_at") - F.floor(F.first("_at"))
    found = ranked.groupBy(*keys, "n_values", "_j").agg(
        holds(F.floor("_at")).alias("_a"), holds(F.ceil("_at")).alias("_b"), part.alias("_part"))
    missed = F.raise_error(F.lit("a quantile lies outside the range that its sketch gave")).cast("double")
    between = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_part"))
    values = F.array_sort(F.collect_list(F.struct("_j", F.coalesce(between, missed).alias("q"))))
    return found.groupBy(*keys, "n_values").agg(F.transform(values, lambda x: x.q).alias("quantiles"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles within a rank error of 1/accuracy, with exact counts, in one pass.

    One row per column: ``column_name, n_values`` and one value per p.
    """
    names = [f"p{int(round(p * 100))}" for p in probs]
    exprs = []
    for c in columns:
        v = clean_double(c)
        exprs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(v).alias("n_values"),
            F.percentile_approx(v, F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
        ))
    stacked = df.agg(F.array(*exprs).alias("s")).select(F.inline("s"))
    return stacked.select("column_name", "n_values",
                          *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
