"""Pipeline stages: fit, save, load and transform change nothing."""

import os
import tempfile

from pyspark.ml import Pipeline, PipelineModel

from glycoflow import config as C
from glycoflow.operators.stages import SurveyPreparer
from tests.conftest import data_root


def test_preparer_round_trip(spark):
    df = spark.read.parquet(os.path.join(data_root(), "odd", "survey_records.parquet"))
    model = Pipeline(stages=[SurveyPreparer()]).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "prep")
    model.save(path)
    again = PipelineModel.load(path)
    a = sorted(tuple(r) for r in model.transform(df).fillna(-999).collect())
    b = sorted(tuple(r) for r in again.transform(df).fillna(-999).collect())
    assert a == b and len(a) == df.count()
    assert again.transform(df).columns == [C.ID_COL, *C.MODEL_FEATURES, C.LABEL]
