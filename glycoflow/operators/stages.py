"""``pyspark.ml`` stages: the preparation recipe and the classifier as Estimator/Model pairs.

They compose in a ``Pipeline`` and save and load with ``PipelineModel``.
Fitted state is kept as small JSON params (fences, edges, moments; network
tensors), never as rows.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.operators import preparation as P
from glycoflow.operators.scoring import score_logits, with_predictions
from glycoflow.operators.splitting import random_split_exact
from glycoflow.operators.training import TrainConfig, train_all


def _state_to_json(state: P.PreparationState) -> str:
    return json.dumps({k: vars(v) for k, v in state.columns.items()})


def _state_from_json(text: str) -> P.PreparationState:
    return P.PreparationState({k: P.ColumnState(**v) for k, v in json.loads(text).items()})


class _KeepParams(Params):
    keepColumns = Param(Params._dummy(), "keepColumns", "columns passed through before the features",
                        typeConverter=TypeConverters.toListString)

    def getKeepColumns(self) -> list[str]:
        return self.getOrDefault(self.keepColumns)


class SurveyPreparer(Estimator, _KeepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits fences, clip decisions, bin edges and moments on the input rows."""

    @keyword_only
    def __init__(self, keepColumns: list[str] | None = None):
        super().__init__()
        self._setDefault(keepColumns=[C.ID_COL])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SurveyPreparerModel":
        state = P.fit_preparation(dataset)
        return SurveyPreparerModel(stateJson=_state_to_json(state), keepColumns=self.getKeepColumns())


class SurveyPreparerModel(Model, _KeepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted preparation: keep columns, the 12 model features, then the label."""

    stateJson = Param(Params._dummy(), "stateJson", "fitted preparation state as JSON",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, stateJson: str | None = None, keepColumns: list[str] | None = None):
        super().__init__()
        self._setDefault(keepColumns=[C.ID_COL])
        self._set(**self._input_kwargs)

    def state(self) -> P.PreparationState:
        return _state_from_json(self.getOrDefault(self.stateJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return P.prepare(dataset, self.state(), keep=self.getKeepColumns())


class SurveyClassifier(Estimator, _KeepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Trains the feed-forward network on prepared rows (validation share split off by hash)."""

    configJson = Param(Params._dummy(), "configJson", "training hyperparameters as JSON",
                       typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, configJson: str | None = None, keepColumns: list[str] | None = None):
        super().__init__()
        self._setDefault(configJson=json.dumps(vars(TrainConfig())), keepColumns=[C.ID_COL])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SurveyClassifierModel":
        cfg = TrainConfig(**json.loads(self.getOrDefault(self.configJson)))
        rows = random_split_exact(dataset.select(*C.MODEL_FEATURES, C.LABEL), C.FIT_SHARE, cfg.seed)
        result = train_all([rows], list(C.MODEL_FEATURES), C.LABEL, {0: (0, cfg)})[0]
        if isinstance(result, ValueError):
            raise result
        tensors = {k: {"shape": list(np.shape(v)), "vals": np.ravel(v).tolist()} for k, v in result.params.items()}
        return SurveyClassifierModel(tensorsJson=json.dumps(tensors), activation=cfg.activation,
                                     keepColumns=self.getKeepColumns())


class SurveyClassifierModel(Model, _KeepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds logit, probability and predicted (probability >= 0.5) in inference mode."""

    tensorsJson = Param(Params._dummy(), "tensorsJson", "network tensors as JSON",
                        typeConverter=TypeConverters.toString)
    activation = Param(Params._dummy(), "activation", "hidden-layer activation",
                       typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, tensorsJson: str | None = None, activation: str | None = None,
                 keepColumns: list[str] | None = None):
        super().__init__()
        self._setDefault(keepColumns=[C.ID_COL], activation="relu")
        self._set(**self._input_kwargs)

    def params_dict(self) -> dict:
        raw = json.loads(self.getOrDefault(self.tensorsJson))
        return {k: np.asarray(v["vals"], dtype=np.float64).reshape(v["shape"]) for k, v in raw.items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = self.getKeepColumns() + [C.LABEL]
        model = (self.params_dict(), self.getOrDefault(self.activation))
        return with_predictions(score_logits(dataset, {0: model}, keep))
