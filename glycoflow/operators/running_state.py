"""A preparation state that follows a growing table from its new rows alone.

The saved state holds no rows, only summaries that can be added up: a quantile
sketch of each feature, and sums over small cells of its values. A cell spans
an eighth of a doubling, so once the fences are known, its sums can be taken
as they are or replaced by the fence, which gives the moments of the clipped
feature although the fences move with every load. For the exercise level,
cells are pairs of hours and intensity.

Quartiles have a rank error of about 1 in 10,000, exact below 65,535 values.
Clipped means and deviations are off by less than the width of the two cells
that the fences cut.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.operators.preparation import cleaned

SKETCH_SIZE = 65535
CELLS_PER_DOUBLING = 8
SUMS = ("n", "x", "y", "xx", "yy", "xy", "xxyy")
FIGURES = ("column_name string, rows long, non_missing long, q1 double, median double, q3 double, lower double, upper double, "
           "capped boolean, mean double, std double")


@dataclass
class Feature:
    """What a sketch says about one feature."""

    rows: int
    non_missing: int
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None
    capped: bool = False


def _cell(value: Column) -> Column:
    return (F.signum(value) * F.floor(CELLS_PER_DOUBLING * F.log2(1 + F.abs(value)))).cast("int")


def summarize(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sketches and cell sums of survey rows, each a small table; missing values count only as rows."""
    clean = cleaned(rows)
    sketches = clean.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                                            F.kll_sketch_agg_double(F.col(c), SKETCH_SIZE).alias("sketch"))
                                   for c in C.RAW_FEATURES]).alias("s")).select(F.inline("s"))
    # A plain feature is its product with 1.
    pairs = [(c, F.col(c), F.lit(1.0)) for c in C.RAW_FEATURES] + [(C.EXERCISE_LEVEL, *map(F.col, C.INTERACTION))]
    values = clean.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), x.alias("x"), y.alias("y")) for c, x, y in pairs])))
    x, y = F.col("x"), F.col("y")
    sums = dict(zip(SUMS, (F.lit(1.0), x, y, x * x, y * y, x * y, x * x * y * y)))
    cells = (values.where(x.isNotNull() & y.isNotNull()).groupBy("column_name", _cell(x).alias("cell_x"), _cell(y).alias("cell_y"))
             .agg(*[F.sum(v).alias(name) for name, v in sums.items()]))
    return sketches, cells


def update_state(new_rows: DataFrame, target: str, saved: str | None = None) -> None:
    """Write to ``target`` the state saved in ``saved``, if any, with ``new_rows`` added to it."""
    spark = new_rows.sparkSession
    sketches, cells = summarize(new_rows)
    if saved:
        sketches = (sketches.unionByName(spark.read.parquet(f"{saved}/sketches")).groupBy("column_name")
                    .agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
        cells = (cells.unionByName(spark.read.parquet(f"{saved}/cells")).groupBy("column_name", "cell_x", "cell_y")
                 .agg(*[F.sum(name).alias(name) for name in SUMS]))
    sketches.coalesce(1).write.parquet(f"{target}/sketches")
    cells.coalesce(1).write.parquet(f"{target}/cells")


def state_figures(spark: SparkSession, path: str) -> list[tuple]:
    """Figures of a saved state, one row of ``FIGURES`` for each feature and the exercise level.

    A feature is capped, and its moments are clipped, if over 1% of the rows lie strictly outside its fences.
    """
    q = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
    sketches = spark.read.parquet(f"{path}/sketches").withColumn("n", F.kll_sketch_get_n_double("sketch"))
    features, shares = {}, F.lit(None).cast("double")
    for r in sketches.select("column_name", "rows", "n", q.alias("q")).collect():
        f = features[r.column_name] = Feature(r.rows, r.n, *(r.q or ()))
        if r.n:
            reach = C.FENCE_K * (f.q3 - f.q1)
            f.lower, f.upper = f.q1 - reach, f.q3 + reach
            # A rank counts the values up to its own, so the lower fence itself is left out.
            outside = (F.kll_sketch_get_rank_double("sketch", F.lit(math.nextafter(f.lower, -math.inf)))
                       + 1 - F.kll_sketch_get_rank_double("sketch", F.lit(f.upper)))
            shares = F.when(F.col("column_name") == r.column_name, outside).otherwise(shares)
    for r in sketches.select("column_name", (shares * F.col("n")).alias("outside")).collect():
        f = features[r.column_name]
        f.capped = 100 * (r.outside or 0) > C.CAP_THRESHOLD_PCT * f.rows

    def fence(part: str, columns: dict[str, str]) -> Column:
        """The fence that all values of a cell are clipped to, or null for a cell within the fences."""
        found = F.lit(None).cast("double")
        for name, feature in columns.items():
            f, mean = features[feature], F.col(part) / F.col("n")
            if f.capped:
                found = F.when(F.col("column_name") == name, F.when(mean < f.lower, f.lower).when(mean > f.upper, f.upper)).otherwise(found)
        return found

    first, second = C.INTERACTION
    cells = spark.read.parquet(f"{path}/cells")
    cells = cells.withColumns({"a": fence("x", {**{c: c for c in C.RAW_FEATURES}, C.EXERCISE_LEVEL: first}),
                               "b": fence("y", {C.EXERCISE_LEVEL: second})})
    a, b = F.col("a"), F.col("b")
    clipped = lambda both, x, y, power: (F.when(a.isNull() & b.isNull(), F.col(both)).when(b.isNull(), F.pow(a, power) * F.col(y))
                                         .when(a.isNull(), F.pow(b, power) * F.col(x)).otherwise(F.pow(a * b, power) * F.col("n")))
    sums = cells.groupBy("column_name").agg(F.sum("n").alias("n"), F.sum(clipped("xy", "x", "y", F.lit(1.0))).alias("total"),
                                            F.sum(clipped("xxyy", "xx", "yy", F.lit(2.0))).alias("squares"))
    moments = {r.column_name: (int(r.n), r.total / r.n, max(r.squares / r.n - (r.total / r.n) ** 2, 0.0) ** 0.5) for r in sums.collect()}
    none = (0, None, None)
    found = [(c, *astuple(features[c]), *moments.get(c, none)[1:]) for c in C.RAW_FEATURES]
    n, mean, std = moments.get(C.EXERCISE_LEVEL, none)
    return [*found, (C.EXERCISE_LEVEL, features[first].rows, n, *[None] * 5, False, mean, std)]
