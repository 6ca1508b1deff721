"""Queries whose exact rows are free: the laws that any right result keeps."""

import math
from collections import Counter

import numpy as np
import pytest

from glycoflow import config as C
from glycoflow.plans import survey, text


@pytest.fixture(scope="module")
def records(spark, sf001):
    return spark.read.parquet(f"{sf001}/survey_records.parquet").toPandas()


def test_approximate_quartiles_lie_within_their_rank_error(spark, sf001, records):
    for r in survey.approx_quantiles(spark, sf001).collect():
        v = records[r.column_name].dropna()
        assert r.n_values == len(v)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert (v < q).mean() - 2e-4 <= p <= (v <= q).mean() + 2e-4
    for r in survey.approx_outlier_report(spark, sf001).collect():
        v = records[r.column_name]
        assert r.outliers == ((v < r.lower) | (v > r.upper)).sum() and r.total_rows == len(records)
        assert r.capped == (100 * r.outliers > len(records))


def test_participants_per_site_are_close(spark, sf001, records):
    site = records.site_code.str.strip(" \t\r\n").str.upper()
    exact = records.groupby(site.fillna("none")).participant_id.agg(["size", "nunique"])
    found = {r.site or "none": r for r in survey.approx_distinct_participants(spark, sf001).collect()}
    assert set(found) == set(exact.index)
    for name, r in found.items():
        rows, people = exact.loc[name]
        assert r.rows == rows and abs(r.participants - people) <= max(0.05 * people, 0.5)


def test_split_keeps_every_row_and_the_share_of_each_label(spark, sf001, records):
    found = survey.stratified_split(spark, sf001).toPandas()
    key = lambda t: Counter(zip(t.record_id, t.is_diabetic.fillna(-1)))
    assert key(found) == key(records)
    n, test = len(records), math.ceil(len(records) / 5)
    assert (found.split == "test").sum() == test
    for _, group in found.groupby(found.is_diabetic.fillna(-1)):
        assert abs((group.split == "train").sum() - len(group) * (n - test) / n) < 1


def test_batches_hold_each_fit_row_once(spark, sf001, records):
    found = survey.assign_batches(spark, sf001).toPandas()
    fit = survey.validation_split(spark, sf001).where("subset = 'fit'").toPandas()
    assert Counter(found.record_id) == Counter(fit.record_id) and set(found.epoch) == {0}
    sizes = found.groupby("batch_id").size()
    assert list(sizes.index) == list(range(len(sizes))) and set(sizes[:-1]) == {64} and 2 <= sizes.iloc[-1] <= 65


def test_fit_on_train_ignores_test_rows(spark, sf0001):
    prepared = text.prepare_fit_on_train(spark, sf0001).toPandas()
    of_train = prepared[prepared.split == "train"][list(C.SCALED_FEATURES)]
    assert np.allclose(of_train.mean(), 0, atol=1e-6) and np.allclose(of_train.std(ddof=0), 1, atol=1e-6)
    assert not np.allclose(prepared[prepared.split == "test"][list(C.SCALED_FEATURES)].mean(), 0, atol=1e-6)
