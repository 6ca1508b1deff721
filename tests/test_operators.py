"""Operator rules on small tables built here, including boundary and missing-value rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.operators import metrics as M
from glycoflow.operators import preparation as P
from glycoflow.operators.quantiles import exact_quantiles
from glycoflow.operators.splitting import (batch_ids, hash_rank, stratified_quotas,
                                           stratified_split)

SCHEMA = ("record_id bigint, calories_wk double, hrs_exercise_wk double, exercise_intensity double, "
          "annual_income double, weight double, is_diabetic int")

# Invented rows with known quartiles, fences and capping (row 9 is the outlier).
GOLDEN = [
    (1, 2000, 1, 2, 20000, 120, 0), (2, 2200, 2, 4, 30000, 130, 0), (3, 2400, 3, 6, 40000, 140, 0),
    (4, 2600, 4, 8, 50000, 150, 0), (5, 2800, 5, 5, 60000, 160, 1), (6, 3000, 4, 3, 70000, 170, 0),
    (7, 3200, 3, 1, 80000, 180, 1), (8, 3400, 2, 2, 90000, 190, 0), (9, 9000, 1, 1, 100000, 400, 1),
]


def golden(spark):
    rows = [tuple(float(v) if 0 < i < 6 else v for i, v in enumerate(r)) for r in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA)


def _hundred(spark, outliers):
    rows = [(i, 10.0 + (i % 10), 3.0, 5.0, 50000.0, 150.0 + (i % 7), i % 2) for i in range(100)]
    for k in range(outliers):
        rows[k] = (k, 1000.0, 3.0, 5.0, 50000.0, 150.0, 0)
    return spark.createDataFrame(rows, SCHEMA)


def test_capping_needs_more_than_one_percent(spark):
    assert not P.fit_fences(_hundred(spark, 1)).columns["calories_wk"].capped
    assert P.fit_fences(_hundred(spark, 2)).columns["calories_wk"].capped


def test_value_on_fence_is_not_outlier_and_missing_stays_missing(spark):
    base = [(i, float(v), 1.0, 1.0, 1.0, 1.0, 0) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9])]
    base += [(21, None, 1.0, 1.0, 1.0, 1.0, 1), (22, float("nan"), 1.0, 1.0, 1.0, 1.0, 1)]
    s = P.fit_fences(spark.createDataFrame(base, SCHEMA)).columns["calories_wk"]
    assert (s.q1, s.q3, s.lower, s.upper, s.outliers, s.total_rows) == (3.0, 7.0, -3.0, 13.0, 0, 11)
    s.capped = True
    probe = spark.createDataFrame([(-3.0,), (13.0,), (-3.5,), (None,)], "x double")
    out = [r[0] for r in probe.select(P.cap_expr(F.col("x"), s)).collect()]
    assert out == [-3.0, 13.0, -3.0, None]


def test_constant_column_scales_to_zero_and_binning_raises(spark):
    rows = [(i, 5.0, 1.0 + i, 2.0, 100.0 + i, 150.0 + i, i % 2) for i in range(8)]
    rows.append((99, None, 3.0, 2.0, 150.0, float("nan"), 1))
    df = spark.createDataFrame(rows, SCHEMA)
    state = P.fit_preparation(df)
    assert state.columns["calories_wk"].std == 0.0
    out = {r["record_id"]: r for r in P.prepare(df, state).collect()}
    assert out[0]["calories_wk"] == 0.0 and out[99]["calories_wk"] is None and out[99]["weight"] is None
    assert all(out[99][c] == 0 for c in C.INDICATORS[:3])
    const_income = df.withColumn("annual_income", F.lit(7.0))
    with pytest.raises(ValueError):
        P.fit_preparation(const_income)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.lognormal(3, 1, 20000), 1)
    vals[:3000] = 42.0
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["x"], probs, accuracy=200)["x"]
    assert got["n"] == 20000
    for p, v in zip(probs, got["values"]):
        assert math.isclose(v, float(np.quantile(vals, p)), rel_tol=1e-12), p


def test_quantiles_of_a_label_bring_only_answers_to_the_driver(spark, monkeypatch):
    df = spark.range(30000).select((F.col("id") % 4 == 0).cast("double").alias("y"), F.lit(float("inf")).alias("z"))
    rows, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: rows.append(collect(self)) or rows[-1])
    got = exact_quantiles(df, ["y", "z"], [0.5, 0.75, 0.76])
    assert got["y"]["values"] == [0.0, 0.25, 1.0] and got["z"]["values"] == [float("inf")] * 3
    assert sum(map(len, rows)) <= 2 * 6


def test_quotas_largest_remainder_and_single_row_stratum(spark):
    assert stratified_quotas({0: 20563, 1: 7767, None: 90}, 0.2) == {0: 16450, 1: 6214, None: 72}
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "record_id bigint, is_diabetic int")
    with pytest.raises(ValueError):
        stratified_split(df, "is_diabetic")


def test_split_is_exact_complete_and_independent_of_partitioning(spark):
    rows = [(i % 500, float(i % 7), i % 3 if i % 11 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "record_id bigint, v double, is_diabetic int")
    a = stratified_split(df, "is_diabetic")
    b = stratified_split(df.repartition(7), "is_diabetic")
    def key(r):
        return (r["record_id"], r["v"], r["is_diabetic"] if r["is_diabetic"] is not None else -1)

    ca = sorted((key(r), r["split"]) for r in a.collect())
    cb = sorted((key(r), r["split"]) for r in b.collect())
    assert ca == cb and len(ca) == 3000
    assert a.where("split = 'test'").count() == 600


def test_batches_have_fixed_sizes(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(129)], "record_id bigint, v double")
    sizes = sorted(r["count"] for r in batch_ids(df, 64, epoch=0).groupBy("batch_id").count().collect())
    assert sizes == [64, 65]
    ranks = sorted(r["rank"] for r in hash_rank(df.union(df), "s").collect())
    assert ranks == list(range(258))


def test_golden_scores_metrics(spark):
    rows = [(1, 2.0, 1), (2, 1.0, 0), (3, 1.0, 1), (4, 0.0, 0), (5, -1.0, 1), (6, -2.0, 0), (7, -3.0, 0)]
    df = spark.createDataFrame(rows, "id bigint, logit double, label int")
    ev = M.evaluate(df, label="label").first()
    assert abs(ev["accuracy"] - 0.571429) < 1e-6 and ev["precision"] == 0.5
    assert abs(ev["recall"] - 0.666667) < 1e-6 and abs(ev["f1_score"] - 0.571429) < 1e-6
    assert abs(ev["roc_auc"] - 0.791667) < 1e-6 and abs(ev["test_loss"] - 0.562197) < 1e-6
    one_class = spark.createDataFrame([(1, -2.0, 0), (2, -1.0, 0)], "id bigint, logit double, label int")
    ev = M.evaluate(one_class, label="label").first()
    assert ev["precision"] == 0.0 and ev["f1_score"] == 0.0 and ev["roc_auc"] is None
    assert M.roc_auc_binned(M.labelled(one_class, label="label")).first()[0] is None
