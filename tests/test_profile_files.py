"""Profiling real files: every readable file is profiled, an unreadable one gives an error row."""

import os
import tempfile

import pandas as pd


def test_quantiles_of_all_groups_equal_plain_ones(spark):
    import numpy as np

    from glycoflow.operators.quantiles import quantiles_by_group
    rng = np.random.default_rng(1)
    keys, values = rng.choice(["big", "big", "big", "small", ""], 60_000), np.round(rng.normal(size=60_000), 3)
    rows = [(str(k) or None, float(v) if i % 7 else float("nan")) for i, (k, v) in enumerate(zip(keys, values))]
    rows += [("one", 5.0), ("one", None), ("none", None)]
    table = spark.createDataFrame(rows, "k string, v double").repartition(9)
    found = {r.k: (r.n_values, r.quantiles) for r in quantiles_by_group(table, ["k"], "v", [0.0, 0.25, 0.5, 0.99], 1000).collect()}
    assert set(found) == {"big", "small", "one", None}
    for key, (n, quantiles) in found.items():
        group = [v for k, v in rows if k == key and v is not None and v == v]
        assert n == len(group) and np.allclose(quantiles, np.quantile(group, [0.0, 0.25, 0.5, 0.99]), atol=1e-12)
