"""Current survey records and what is derived from them."""

import os

import pytest
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.plans import current as Cu
from glycoflow.plans import current_sql as Q
from glycoflow.plans import models as Mo
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("query,sql", [(Cu.current_survey_records, Q.CURRENT_SURVEY_RECORDS_SQL),
                                       (Cu.combine_survey_sources, Q.COMBINE_SURVEY_SOURCES_SQL)],
                         ids=["current_survey_records", "combine_survey_sources"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def test_ties_take_the_greatest_version(spark):
    rows = [(1, 5, None, 2.0), (1, 5, "b", float("nan")), (1, 5, "b", 9.0), (1, 4, "z", 1.0), (2, None, None, None), (2, None, None, None)]
    table = spark.createDataFrame(rows, "record_id long, loaded_at int, site string, weight double")
    found = Cu.latest_versions(table)
    got = {r.record_id: (r.loaded_at, r.site, str(r.weight)) for r in found.collect()}
    assert got == {1: (5, "b", "nan"), 2: (None, None, "None")} and found.columns == table.columns
    again = Cu.latest_versions(found)
    assert again.exceptAll(found).count() == found.exceptAll(again).count() == 0


def test_unreadable_cells_are_listed_once(spark):
    blank = {c: None for c in C.RAW_FEATURES}
    rows = [{**blank, "record_id": 1, "weight": " 1.5 ", "calories_wk": "abc", "is_diabetic": "2"},
            {**blank, "record_id": 1, "weight": "NA", "calories_wk": "abc", "is_diabetic": "1.0"},
            {**blank, "record_id": 2, "weight": "1,000", "is_diabetic": "yes"}]
    schema = "record_id long, is_diabetic string, " + ", ".join(f"{c} string" for c in C.RAW_FEATURES)
    found = Cu.unreadable_cells(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, "calories_wk", "abc"), (1, "is_diabetic", "2"), (2, "is_diabetic", "yes"), (2, "weight", "1,000")]


def test_risk_of_every_participant(spark, sf0001):
    found, current = Cu.participant_risk(spark, sf0001).cache(), Cu.current_survey_records(spark, sf0001)
    assert found.count() == current.select("participant_id").distinct().count()
    assert found.agg(F.sum("surveys")).first()[0] == current.count()
    later = current.alias("c").join(found.alias("f"), "participant_id").where(
        F.col("c.collected_at") > F.coalesce("f.collected_at", F.lit("1970-01-01").cast("timestamp_ntz")))
    assert later.count() == 0
    scores = Mo.score_with_saved_model(spark, sf0001).select("record_id", F.round("probability", 9).alias("p")).distinct()
    assert found.select("record_id", F.round("probability", 9).alias("p")).join(scores, ["record_id", "p"], "left_anti").count() == 0


def test_monthly_shifts_cancel_out(spark, sf0001):
    found = Cu.prepared_feature_drift(spark, sf0001).cache()
    months = found.select("month").distinct().count()
    assert found.count() == months * len(C.MODEL_FEATURES)
    for r in found.groupBy("column_name").agg(F.sum(F.col("mean_shift") * F.col("non_missing")).alias("s")).collect():
        assert r.s == pytest.approx(0, abs=1e-6)
    far = (F.abs("mean_shift") > 0.2) | (F.abs(F.col("std_ratio") - 1) > 0.2)
    assert found.where(F.col("drifted") != far).count() == 0 < found.where("drifted").count()


def test_importance_starts_from_the_full_auc(spark, sf0001):
    found = Cu.factor_importance(spark, sf0001).collect()
    full = Mo.roc_auc(spark, sf0001).first()[0]
    assert [r.column_name for r in found] == list(C.RAW_FEATURES)
    assert all(r.full_auc == pytest.approx(full, abs=1e-12) for r in found)
    # Scoring rows that really lack the feature must give the same.
    rows = Mo.prepared_rows(spark, sf0001, with_split=False)
    gone = ["weight", *[c for c in C.INDICATORS if c.startswith("weight_")]]
    rows = rows.withColumns({c: F.lit(None).cast("double") for c in gone})
    scored = Mo.score_with(rows, {1: Mo._model(spark, sf0001)}, [C.LABEL])
    expected = Mo.M.roc_auc_exact(Mo.M.labelled(scored, label=C.LABEL))
    assert {r.column_name: r.auc_without for r in found}["weight"] == pytest.approx(expected, abs=1e-12)
