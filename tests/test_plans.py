"""Physical plans: profiling and feature transforms stay JVM-side and prune columns."""

import os

import pytest

from glycoflow.plans import survey as S
from glycoflow.plans.common import fitted_state, survey
from glycoflow.operators import preparation as P
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [S.cap_outliers, S.standardize, S.one_hot_bins, S.positive_rate_by_site,
                                   S.monthly_feature_profile, S.outliers_by_site, S.correlation_matrix])
def test_no_python_in_profiles_and_transforms(spark, query):
    plan = _plan(query(spark, os.path.join(data_root(), "sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_prepare_is_one_projection_over_a_pruned_scan(spark):
    d = os.path.join(data_root(), "sf0.001")
    prepared = P.prepare(survey(spark, d), fitted_state(spark, d))
    plan = _plan(prepared)
    assert "Exchange" not in plan and ("WholeStageCodegen" in plan or "*(" in plan)
    assert "site_code" not in plan.split("ReadSchema")[-1]
