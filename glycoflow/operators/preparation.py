"""Feature preparation: cap outliers, bin, derive, encode and standardise.

Fitting runs a few aggregate passes (quantiles, outlier counts, bin edges,
moments) and keeps only per-column numbers. Applying the fit is a single
projection with those numbers as literals, so it fuses into one codegen
stage with the scan. The fitted state is saved as a small table and can be
reloaded to prepare new rows exactly the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

from glycoflow import config as C
from glycoflow.functions.columns import clean_double
from glycoflow.operators.quantiles import exact_quantiles, exact_quantiles_with

EDGE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


@dataclass
class ColumnState:
    """Fitted numbers for one feature."""

    column_name: str
    position: int
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None
    outliers: int | None = None
    total_rows: int | None = None
    capped: bool = False
    edges: list[float] | None = None
    mean: float | None = None
    std: float | None = None


@dataclass
class PreparationState:
    """Everything needed to prepare rows the way the fit rows were prepared."""

    columns: dict[str, ColumnState] = field(default_factory=dict)

    # -- persistence ------------------------------------------------------
    TABLE_SCHEMA = StructType([
        StructField("column_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("lower", DoubleType(), True),
        StructField("upper", DoubleType(), True),
        StructField("capped", BooleanType(), False),
        StructField("edges", ArrayType(DoubleType()), True),
        StructField("mean", DoubleType(), True),
        StructField("std", DoubleType(), True),
        StructField("q1", DoubleType(), True),
        StructField("q3", DoubleType(), True),
        StructField("outliers", DoubleType(), True),
        StructField("total_rows", DoubleType(), True),
    ])

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = []
        for s in sorted(self.columns.values(), key=lambda s: s.position):
            rows.append((s.column_name, s.position, s.lower, s.upper, bool(s.capped),
                         list(s.edges) if s.edges else None, s.mean, s.std, s.q1, s.q3,
                         None if s.outliers is None else float(s.outliers),
                         None if s.total_rows is None else float(s.total_rows)))
        return spark.createDataFrame(rows, self.TABLE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def from_rows(cls, rows) -> "PreparationState":
        state = cls()
        for r in rows:
            state.columns[r["column_name"]] = ColumnState(
                column_name=r["column_name"], position=r["position"], q1=r["q1"], q3=r["q3"],
                lower=r["lower"], upper=r["upper"],
                outliers=None if r["outliers"] is None else int(r["outliers"]),
                total_rows=None if r["total_rows"] is None else int(r["total_rows"]),
                capped=r["capped"], edges=list(r["edges"]) if r["edges"] is not None else None,
                mean=r["mean"], std=r["std"])
        return state

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparationState":
        return cls.from_rows(spark.read.schema(cls.TABLE_SCHEMA).parquet(path).collect())


# -- projections ------------------------------------------------------------

def cap_expr(c: Column, s: ColumnState) -> Column:
    """Clip to the fences when the fit decided to; null stays null."""
    if not s.capped:
        return c
    lo, hi = F.lit(s.lower), F.lit(s.upper)
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def bin_expr(c: Column, edges: list[float], labels: tuple[str, ...]) -> Column:
    """Right-closed bins; the first holds everything at or below Q1, the last everything above Q3."""
    e = edges
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c <= F.lit(e[1]), labels[0])
            .when(c <= F.lit(e[2]), labels[1])
            .when(c <= F.lit(e[3]), labels[2])
            .otherwise(labels[3]))


def scale_expr(c: Column, s: ColumnState) -> Column:
    """(x - mean) / population std, dividing by 1 when the std is 0."""
    std = s.std if s.std not in (None, 0.0) else 1.0
    mean = s.mean if s.mean is not None else 0.0
    return (c - F.lit(mean)) / F.lit(std)


def cleaned(df: DataFrame) -> DataFrame:
    """Raw features as doubles with NaN turned into null."""
    return df.withColumns({c: clean_double(c) for c in C.RAW_FEATURES})


def capped(df: DataFrame, state: PreparationState) -> DataFrame:
    """Cleaned, capped features and the derived exercise level."""
    out = cleaned(df).withColumns({c: cap_expr(F.col(c), state.columns[c]) for c in C.RAW_FEATURES})
    a, b = C.INTERACTION
    return out.withColumn(C.EXERCISE_LEVEL, F.col(a) * F.col(b))


def binned(df: DataFrame, state: PreparationState) -> DataFrame:
    """Capped frame plus the two quartile category columns."""
    out = capped(df, state)
    return out.withColumns({
        cat: bin_expr(F.col(src), state.columns[src].edges, labels)
        for src, (cat, labels) in C.BINNED.items()
    })


def indicator_exprs() -> dict[str, Column]:
    exprs = {}
    for cat, labels in C.BINNED.values():
        for level in labels[1:]:
            exprs[C.indicator_name(cat, level)] = F.coalesce(
                (F.col(cat) == F.lit(level)).cast("int"), F.lit(0))
    return exprs


def prepare(df: DataFrame, state: PreparationState, keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted state: ``keep`` columns, the 12 model features, then the label."""
    keep = keep if keep is not None else [C.ID_COL]
    out = binned(df, state).withColumns(indicator_exprs())
    out = out.withColumns({c: scale_expr(F.col(c), state.columns[c]) for c in C.SCALED_FEATURES})
    return out.select(*keep, *C.MODEL_FEATURES, C.LABEL)


# -- fitting ----------------------------------------------------------------

def fit_quartiles(df: DataFrame, state: PreparationState | None = None) -> PreparationState:
    """Quartiles and Tukey fences of each raw feature (no clip decision yet)."""
    state = state or PreparationState()
    q = exact_quantiles(df, list(C.RAW_FEATURES), [0.25, 0.75])
    for i, c in enumerate(C.RAW_FEATURES):
        s = state.columns.setdefault(c, ColumnState(c, i + 1))
        q1, q3 = q[c]["values"]
        s.q1, s.q3 = q1, q3
        if q1 is not None:
            iqr = q3 - q1
            s.lower = q1 - C.FENCE_K * iqr
            s.upper = q3 + C.FENCE_K * iqr
    state.columns.setdefault(C.EXERCISE_LEVEL, ColumnState(C.EXERCISE_LEVEL, len(C.RAW_FEATURES) + 1))
    return state


def _outlier_exprs(state: PreparationState) -> list:
    exprs = [F.count(F.lit(1)).alias("total_rows")]
    for c in C.RAW_FEATURES:
        s = state.columns[c]
        if s.lower is None:
            exprs.append(F.lit(0).cast("long").alias(f"out_{c}"))
        else:
            col = F.col(c)
            exprs.append(F.count_if((col < F.lit(s.lower)) | (col > F.lit(s.upper))).alias(f"out_{c}"))
    return exprs


def _decide(state: PreparationState, counts) -> None:
    total = counts["total_rows"]
    for c in C.RAW_FEATURES:
        s = state.columns[c]
        s.outliers, s.total_rows = counts[f"out_{c}"], total
        pct = 100.0 * s.outliers / total if total else 0.0
        s.capped = pct > C.CAP_THRESHOLD_PCT


def fit_fences(df: DataFrame, state: PreparationState | None = None) -> PreparationState:
    """Quartiles, fences and the over-1% clip decision for each raw feature."""
    state = fit_quartiles(df, state)
    _decide(state, cleaned(df).agg(*_outlier_exprs(state)).first())
    return state


def _set_edges_and_moments(state: PreparationState, edges: dict, moments: dict, pick) -> None:
    for c in C.BINNED:
        e = edges[pick(c)]["values"]
        if any(v is None for v in e):
            raise ValueError(f"cannot bin {c}: no values")
        if any(e[i] >= e[i + 1] for i in range(len(e) - 1)):
            raise ValueError(f"bin edges of {c} are not unique: {e}")
        state.columns[c].edges = e
    for c in C.SCALED_FEATURES:
        state.columns[c].mean = moments[f"m_{pick(c)}"]
        state.columns[c].std = moments[f"s_{pick(c)}"]


def fit_moments(df: DataFrame, state: PreparationState) -> PreparationState:
    """Means and population stds of the capped features; needs no bin edges, so tied quartiles don't matter."""
    found = capped(df, state).agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in C.SCALED_FEATURES]).first()
    for c in C.SCALED_FEATURES:
        state.columns[c].mean, state.columns[c].std = found[c]
    return state


def fit_bins_and_moments(df: DataFrame, state: PreparationState) -> PreparationState:
    """Bin edges of capped weight and income, then means and population stds."""
    cap = capped(df, state)
    moments = [x for c in C.SCALED_FEATURES for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
    edges, mom = exact_quantiles_with(cap, list(C.BINNED), EDGE_PROBS, moments)
    _set_edges_and_moments(state, edges, mom, lambda c: c)
    return state


def _variants(df: DataFrame, state: PreparationState) -> DataFrame:
    """Each feature both as cleaned and as clipped to its fences, and the four products."""
    clean = cleaned(df)
    cols = {}
    for c in C.RAW_FEATURES:
        s = state.columns[c]
        cols[c] = F.col(c)
        clip = ColumnState(c, s.position, lower=s.lower, upper=s.upper, capped=s.lower is not None)
        cols[f"{c}__cap"] = cap_expr(F.col(c), clip)
    a, b = C.INTERACTION
    for sa in ("", "__cap"):
        for sb in ("", "__cap"):
            cols[f"{C.EXERCISE_LEVEL}{sa}{sb}"] = cols[f"{a}{sa}"] * cols[f"{b}{sb}"]
    return clean.select(*[v.alias(k) for k, v in cols.items()])


def fit_preparation(df: DataFrame) -> PreparationState:
    """Fit the whole recipe on ``df`` (every row counts, repeats included).

    After the quartiles, one pass counts outliers and, for both the clipped
    and the unclipped version of each column, sketches the bin edges and
    sums the moments; the version the clip decision picks is then used.
    That saves a pass over the data compared with deciding first.
    """
    state = fit_quartiles(df)
    var = _variants(df, state)
    a, b = C.INTERACTION
    names = [c for c in var.columns]
    moments = [x for c in names for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
    binned_cols = [v for c in C.BINNED for v in (c, f"{c}__cap")]
    edges, extra = exact_quantiles_with(var, binned_cols, EDGE_PROBS, moments + _outlier_exprs(state))
    _decide(state, extra)

    def pick(c: str) -> str:
        if c == C.EXERCISE_LEVEL:
            return (C.EXERCISE_LEVEL + ("__cap" if state.columns[a].capped else "")
                    + ("__cap" if state.columns[b].capped else ""))
        return f"{c}__cap" if state.columns[c].capped else c

    _set_edges_and_moments(state, edges, extra, pick)
    return state


def outlier_report(spark: SparkSession, state: PreparationState) -> DataFrame:
    """Per raw feature: quartiles, fences, outlier count and share, clip decision."""
    rows = []
    for c in C.RAW_FEATURES:
        s = state.columns[c]
        iqr = None if s.q1 is None else s.q3 - s.q1
        pct = 100.0 * s.outliers / s.total_rows if s.total_rows else None
        rows.append((c, s.q1, s.q3, iqr, s.lower, s.upper, s.outliers, s.total_rows, pct, bool(s.capped)))
    schema = ("column_name string, q1 double, q3 double, iqr double, lower double, upper double, "
              "outliers bigint, total_rows bigint, outlier_pct double, capped boolean")
    return spark.createDataFrame(rows, schema)


def state_report(spark: SparkSession, state: PreparationState) -> DataFrame:
    """The fitted state as one row per scaled column in first-layer order."""
    return state.to_table(spark).select(
        "column_name", "position",
        F.when(F.col("column_name") != C.EXERCISE_LEVEL, F.col("lower")).alias("lower"),
        F.when(F.col("column_name") != C.EXERCISE_LEVEL, F.col("upper")).alias("upper"),
        "capped", "edges", "mean", "std")
