"""Survey preparation and profiling queries against their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from glycoflow.plans import survey as S
from glycoflow.plans import survey_sql as Q
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

CASES = [
    (S.quantiles, Q.QUANTILES_SQL),
    (S.outlier_report, Q.OUTLIER_REPORT_SQL),
    (S.cap_outliers, Q.CAP_OUTLIERS_SQL),
    (S.quantile_bins, Q.QUANTILE_BINS_SQL),
    (S.exercise_level, Q.EXERCISE_LEVEL_SQL),
    (S.one_hot_bins, Q.ONE_HOT_BINS_SQL),
    (S.standardize, Q.STANDARDIZE_SQL),
    (S.fit_preparation_state, Q.FIT_PREPARATION_STATE_SQL),
    (S.capped_calories_by_weight_bin, Q.CAPPED_CALORIES_BY_WEIGHT_BIN_SQL),
    (S.positive_rate_by_income_bin, Q.POSITIVE_RATE_BY_INCOME_BIN_SQL),
    (S.split_report, Q.SPLIT_REPORT_SQL),
    (S.table_overview, Q.TABLE_OVERVIEW_SQL),
    (S.preview, Q.PREVIEW_SQL),
    (S.describe, Q.DESCRIBE_SQL),
    (S.feature_ranges, Q.FEATURE_RANGES_SQL),
    (S.missing_counts, Q.MISSING_COUNTS_SQL),
    (S.class_distribution, Q.CLASS_DISTRIBUTION_SQL),
    (S.positive_rate, Q.POSITIVE_RATE_SQL),
    (S.select_numeric, Q.SELECT_NUMERIC_SQL),
    (S.correlation_matrix, Q.CORRELATION_MATRIX_SQL),
    (S.target_correlations, Q.TARGET_CORRELATIONS_SQL),
    (S.top_correlates, Q.TOP_CORRELATES_SQL),
    (S.dataset_summary, Q.DATASET_SUMMARY_SQL),
    (S.positive_rate_by_site, Q.POSITIVE_RATE_BY_SITE_SQL),
    (S.outliers_by_site, Q.OUTLIERS_BY_SITE_SQL),
    (S.monthly_feature_profile, Q.MONTHLY_FEATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, d), duck(d), sql, rel=1e-7, abs_=1e-9)


def test_standardize_works_with_tied_quartiles(spark, tmp_path):
    table = spark.read.parquet(os.path.join(data_root(), "sf0.001", "survey_records.parquet"))
    table.withColumn("annual_income", F.lit(50000.0)).write.parquet(str(tmp_path / "survey_records.parquet"))
    got = S.standardize(spark, str(tmp_path)).agg(F.max("annual_income"), F.avg("weight"), F.stddev_pop("weight")).first()
    assert got[0] == 0 and abs(got[1]) < 1e-9 and abs(got[2] - 1) < 1e-9
    with pytest.raises(ValueError, match="not unique"):
        S.quantile_bins(spark, str(tmp_path))
