"""Saved-network queries against their reference SQL."""

import os

import numpy as np
import pytest

from glycoflow import config as C
from glycoflow.operators import models
from glycoflow.operators.models import load_valid_models
from glycoflow.operators.network import forward_inference
from glycoflow.plans import models as Mq
from glycoflow.plans import models_sql as Q
from glycoflow.plans.common import prepared_rows
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

CASES = [
    (Mq.validate_run_configs, Q.VALIDATE_RUN_CONFIGS_SQL),
    (Mq.validate_model_params, Q.VALIDATE_MODEL_PARAMS_SQL),
    (Mq.score_with_saved_model, Q.SCORE_WITH_SAVED_MODEL_SQL),
    (Mq.log_loss, Q.LOG_LOSS_SQL),
    (Mq.batch_mean_log_loss, Q.BATCH_MEAN_LOG_LOSS_SQL),
    (Mq.confusion_counts, Q.CONFUSION_COUNTS_SQL),
    (Mq.accuracy, Q.ACCURACY_SQL),
    (Mq.precision, Q.PRECISION_SQL),
    (Mq.recall, Q.RECALL_SQL),
    (Mq.f1_score, Q.F1_SCORE_SQL),
    (Mq.roc_auc, Q.ROC_AUC_SQL),
    (Mq.evaluate, Q.EVALUATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql):
    d = os.path.join(data_root(), "sf0.01")
    assert_same_rows(query(spark, d), duck(d), sql, rel=1e-7, abs_=1e-9)


def test_binned_auc_within_stated_error(spark):
    d = os.path.join(data_root(), "sf0.01")
    exact = Mq.roc_auc(spark, d).first()[0]
    approx = Mq.approx_roc_auc(spark, d).first()[0]
    assert abs(exact - approx) <= 0.005


def test_all_valid_networks_score_every_row(spark, sf0001):
    """Logits, probabilities and predictions of each network equal a plain forward pass in NumPy."""
    params, configs = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("model_params", "run_configs"))
    networks = load_valid_models(params, configs)
    assert sorted(networks) == [9001, 9002, 9003]
    rows = prepared_rows(spark, sf0001, with_split=False).toPandas()
    x = rows[list(C.MODEL_FEATURES)].fillna(0.0).to_numpy()
    scores, labels = Mq.score_logits(spark, sf0001).toPandas(), Mq.predict_label(spark, sf0001).toPandas()
    assert len(scores) == len(labels) == 3 * len(rows)
    for number, (tensors, activation) in networks.items():
        z = np.sort(forward_inference(x, tensors, activation))
        assert np.allclose(np.sort(scores.logit[scores.model_id == number]), z)
        of = labels[labels.model_id == number]
        assert np.allclose(np.sort(of.probability), 1 / (1 + np.exp(-z))) and ((of.probability >= 0.5) == (of.predicted == 1)).all()


def test_networks_too_large_together_are_refused(spark, sf0001, monkeypatch):
    params, configs = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("model_params", "run_configs"))
    one = params.where("model_id = 9001").selectExpr("sum(size(vals))").first()[0]
    monkeypatch.setattr(models, "MAX_BROADCAST_VALUES", one)
    assert models.load_model(params, configs, 9001)
    with pytest.raises(ValueError, match="more than can be broadcast"):
        load_valid_models(params, configs)


def test_assembled_features_are_the_prepared_ones(spark, sf0001):
    prepared = prepared_rows(spark, sf0001).toPandas().fillna(0.0)
    packed = Mq.assemble_features(spark, sf0001).toPandas()
    rows = lambda x, y: sorted(map(tuple, np.column_stack([x, y]).astype(np.float32).tolist()))
    assert rows(np.stack(packed.features), packed.label) == rows(prepared[list(C.MODEL_FEATURES)], prepared[C.LABEL])
