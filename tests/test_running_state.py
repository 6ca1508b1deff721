"""The state that follows monthly loads, against all rows loaded so far."""

import os

import numpy as np
import pytest

from glycoflow import config as C
from glycoflow.operators import running_state
from glycoflow.plans.current import update_preparation_state
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_month_describes_all_rows_loaded_so_far(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = spark.read.parquet(f"{path}/survey_records.parquet").toPandas()
    month = rows.loaded_at.dt.strftime("%Y-%m")
    found = {(r.month, r.column_name): r for r in update_preparation_state(spark, path).collect()}
    assert set(found) == {(m, c) for m in month.dropna().unique() for c in C.SCALED_FEATURES}
    for m in month.dropna().unique():
        loaded, clipped = rows[month <= m], {}
        for c in C.RAW_FEATURES:
            r, v = found[m, c], loaded[c].astype(float)
            x = v.dropna()
            assert (r.rows, r.non_missing) == (len(loaded), len(x))
            for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                assert (x < q).mean() - 1e-4 <= p <= (x <= q).mean() + 1e-4
            assert np.allclose([r.lower, r.upper], [2.5 * r.q1 - 1.5 * r.q3, 2.5 * r.q3 - 1.5 * r.q1])
            share = ((v < r.lower) | (v > r.upper)).mean()
            assert r.capped == (share > 0.01) or 0.008 <= share <= 0.012
            clipped[c] = v.clip(r.lower, r.upper) if r.capped else v
        a, b = C.INTERACTION
        clipped[C.EXERCISE_LEVEL] = clipped[a] * clipped[b]
        for c, v in clipped.items():
            r, std = found[m, c], v.std(ddof=0)
            assert r.non_missing == v.notna().sum()
            assert abs(r.mean - v.mean()) <= 0.02 * std + 1e-9 and abs(r.std - std) <= 0.02 * std + 1e-9, (m, c)


def test_rows_without_values_and_loads_without_rows(spark, tmp_path):
    schema = ", ".join(f"{c} double" for c in C.RAW_FEATURES)
    none = spark.createDataFrame([(None,) * 5, (float("nan"), *[None] * 4)], schema)
    running_state.update_state(none, f"{tmp_path}/a")
    assert running_state.state_figures(spark, f"{tmp_path}/a")[0] == (C.RAW_FEATURES[0], 2, 0, *[None] * 5, False, None, None)
    running_state.update_state(spark.createDataFrame([(2.0,) * 5], schema), f"{tmp_path}/b", f"{tmp_path}/a")
    running_state.update_state(none.limit(0), f"{tmp_path}/c", f"{tmp_path}/b")
    figures = running_state.state_figures(spark, f"{tmp_path}/c")
    assert figures[0] == (C.RAW_FEATURES[0], 3, 1, 2.0, 2.0, 2.0, 2.0, 2.0, False, 2.0, 0.0)
    assert figures[-1] == (C.EXERCISE_LEVEL, 3, 1, *[None] * 5, False, 4.0, 0.0)
