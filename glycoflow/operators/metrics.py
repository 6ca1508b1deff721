"""Classification metrics as distributed aggregates, for one model or many at once.

Threshold metrics share one aggregate of four counts. The exact ROC AUC
groups rows by model and score, range-partitions the distinct scores and lets
every partition sum its own pairs; partitions only exchange their totals, so
no task ever sorts the whole table. ``evaluate`` takes all metrics of all
models from that one pass.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow.functions.columns import bce_with_logits, sigmoid
from glycoflow.session import ship_package


def _outcomes(pred: str, label: str) -> dict[str, Column]:
    p, y = F.col(pred), F.col(label)
    return {"tp": (p == 1) & (y == 1), "fp": (p == 1) & (y == 0), "fn": (p == 0) & (y == 1), "tn": (p == 0) & (y == 0)}


def confusion_exprs(pred: str = "predicted", label: str = "label"):
    return [F.count_if(hit).alias(name) for name, hit in _outcomes(pred, label).items()]


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def rates_from_counts(df: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 from tp/fp/fn/tn (0 on empty denominators)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return df.select(
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"), _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"))


def labelled(df: DataFrame, logit: str = "logit", label: str = "label", *keep: Column) -> DataFrame:
    """logit, label (null as 0), per-row loss and the 0.5-threshold prediction, beside the columns ``keep``."""
    y = F.coalesce(F.col(label).cast("double"), F.lit(0.0))
    rows = df.select(*keep, F.col(logit).alias("logit"), y.alias("label"))
    return rows.select(
        *rows.columns, bce_with_logits("logit", "label").alias("loss"),
        (sigmoid("logit") >= 0.5).cast("int").alias("predicted"))


def _pair_counts(batches):
    """One row of sums for each model in a partition of sorted scores: pairs ranked right there, and all added columns."""
    current, total = None, None
    for pdf in batches:
        model = pdf["model"].to_numpy()
        cuts = np.flatnonzero(np.append(True, model[1:] != model[:-1])[: len(model)])
        for low, high in zip(cuts, [*cuts[1:], len(pdf)]):
            piece = pdf.iloc[low:high]
            if total is None or piece["model"].iloc[0] != current:
                if total is not None:
                    yield total.to_frame().T.assign(model=current)
                current, total = piece["model"].iloc[0], pd.Series({"first": piece["score"].iloc[0], "pairs": 0.0})
            sums = piece.drop(columns=["model", "score"]).sum()
            pos, neg = piece["pos"].to_numpy(np.float64), piece["neg"].to_numpy(np.float64)
            sums["pairs"] = (pos * (total.get("neg", 0.0) + np.cumsum(neg) - neg / 2.0)).sum()
            total = total.add(sums, fill_value=0.0)
    if total is not None:
        yield total.to_frame().T.assign(model=current)


def _sums_by_model(df: DataFrame, sums: dict[str, Column], model: Column, score: Column, label: Column,
                   partitions: int | None = None) -> dict[int, dict]:
    """Per model: ``rows``, ``pos``, ``neg``, the wanted ``sums`` and ``roc_auc``, all from one pass.

    The AUC is the share of (positive, negative) pairs ranked right, ties
    counting half; None with one class.
    """
    spark: SparkSession = df.sparkSession
    ship_package(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    y = label.cast("double")
    columns = {"pos": F.sum(y), "neg": F.sum(1.0 - y), "rows": F.count(F.lit(1)).cast("double"), **sums}
    grouped = df.groupBy(model.cast("long").alias("model"), score.cast("double").alias("score")).agg(
        *[c.alias(name) for name, c in columns.items()])
    # A few rows of sums for each partition and model.
    parts = (grouped.repartitionByRange(n_parts, "model", "score").sortWithinPartitions("model", "score")
             .mapInPandas(_pair_counts, ", ".join(f"{c} double" for c in [*columns, "first", "pairs"]) + ", model long")
             .collect())
    found: dict[int, dict] = {}
    for r in sorted(parts, key=lambda r: (r["model"], r["first"] is None or math.isnan(r["first"]), r["first"])):
        total = found.setdefault(r["model"], {"pairs": 0.0, **{c: 0.0 for c in columns}})
        total["pairs"] += r["pairs"] + (r["pos"] or 0.0) * total["neg"]
        for c in columns:
            total[c] += r[c] or 0.0
    for total in found.values():
        both = total["pos"] * total["neg"]
        total["roc_auc"] = total["pairs"] / both if both else None
    return found


def roc_auc_exact(df: DataFrame, score: str = "logit", label: str = "label", partitions: int | None = None):
    """Share of (positive, negative) pairs ranked right, ties counting half; None with one class."""
    return roc_auc_by_model(df, F.lit(0), score, label, partitions).get(0)


def roc_auc_by_model(df: DataFrame, model: Column, score: str = "logit", label: str = "label",
                     partitions: int | None = None) -> dict[int, float | None]:
    """Exact ROC AUC of every model whose number ``model`` gives, from one pass over all scores."""
    found = _sums_by_model(df, {}, model, F.col(score), F.col(label), partitions)
    return {number: total["roc_auc"] for number, total in found.items()}


def roc_auc_binned(df: DataFrame, score: str = "logit", label: str = "label", bins: int = 1 << 16) -> DataFrame:
    """AUC from per-bin counts of the probability; rows sharing a bin count as ties."""
    y = F.col(label).cast("double")
    b = F.least(F.floor(sigmoid(F.col(score)) * bins), F.lit(bins - 1)).cast("int")
    counts = df.groupBy(b.alias("bin")).agg(F.sum(y).alias("pos"), F.sum(1.0 - y).alias("neg"))
    from pyspark.sql import Window
    # At most ``bins`` rows: the ordered window over them is bounded.
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    per = counts.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    return per.agg(F.when((F.sum("pos") > 0) & (F.sum("neg") > 0),
                          F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0))
                          / (F.sum("pos") * F.sum("neg"))).alias("roc_auc"))


def evaluate_models(df: DataFrame, model: str = "model_id", logit: str = "logit", label: str = "label") -> dict[int, dict]:
    """The six test metrics of every model in a table of scored rows, from one pass."""
    # As each score occurs in one group, its loss, prediction and label are added up there.
    rows = labelled(df, logit, label, F.col(model).alias("model"))
    sums = {"loss": F.sum("loss"), **{c: F.count_if(hit).cast("double") for c, hit in _outcomes("predicted", "label").items()}}
    share = lambda a, b: a / b if b else 0.0
    found = {}
    for number, s in _sums_by_model(rows, sums, F.col("model"), F.col("logit"), F.col("label")).items():
        found[number] = {
            "test_loss": s["loss"] / s["rows"], "accuracy": share(s["tp"] + s["tn"], s["tp"] + s["fp"] + s["fn"] + s["tn"]),
            "precision": share(s["tp"], s["tp"] + s["fp"]), "recall": share(s["tp"], s["tp"] + s["fn"]),
            "f1_score": share(2 * s["tp"], 2 * s["tp"] + s["fp"] + s["fn"]), "roc_auc": s["roc_auc"]}
    return found


def evaluate(df: DataFrame, logit: str = "logit", label: str = "label") -> DataFrame:
    """test_loss (row mean), accuracy, precision, recall, f1_score and roc_auc in one row; nulls for an empty table."""
    none = {"test_loss": None, "accuracy": 0.0, "precision": 0.0, "recall": 0.0, "f1_score": 0.0, "roc_auc": None}
    found = evaluate_models(df.withColumn("_model", F.lit(0)), "_model", logit, label).get(0, none)
    return df.sparkSession.createDataFrame([tuple(found.values())], ", ".join(f"{c} double" for c in found))
