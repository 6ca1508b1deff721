"""Saved-network queries: checks, scoring and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.operators import metrics as M
from glycoflow.operators.models import load_model, load_valid_models, validate_configs, validate_params
from glycoflow.operators.preparation import PreparationState
from glycoflow.operators.scoring import score_logits as score_with
from glycoflow.operators.scoring import with_predictions
from glycoflow.functions.columns import bce_with_logits
from glycoflow.operators.splitting import ordered_rank
from glycoflow.plans.common import prepared_rows
from glycoflow.session import new_run_dir
from glycoflow.sources.tables import read_table

SCORING_MODEL = 9001


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored configurations with defaults resolved and a validity verdict."""
    return validate_configs(read_table(spark, data_dir, "run_configs"))


def validate_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved network: tensor count, parameter count and the first bad tensor."""
    return validate_params(read_table(spark, data_dir, "model_params"), read_table(spark, data_dir, "run_configs"))


def _model(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL):
    return load_model(read_table(spark, data_dir, "model_params"), read_table(spark, data_dir, "run_configs"),
                      model_id)


def scored_rows(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                state: PreparationState | None = None) -> DataFrame:
    """Every prepared survey row scored by the saved model: keep columns, logit, label.

    ``state`` is a saved preparation state; without one it is fitted anew.
    """
    keep = keep or [C.ID_COL]
    rows = prepared_rows(spark, data_dir, with_split=False, keep=keep, state=state)
    model = _model(spark, data_dir)
    return score_with(rows, {SCORING_MODEL: model}, keep + [C.LABEL])


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit, probability and prediction of every prepared row under model 9001.

    The scored table is written to the run folder and read back.
    """
    out = with_predictions(scored_rows(spark, data_dir)).select(
        C.ID_COL, "logit", "probability", "predicted", C.LABEL)
    path = new_run_dir(spark, "score_with_saved_model")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits of every prepared row under every valid saved network."""
    rows = prepared_rows(spark, data_dir, with_split=False)
    models = load_valid_models(read_table(spark, data_dir, "model_params"),
                               read_table(spark, data_dir, "run_configs"))
    return score_with(rows, models, [C.ID_COL], with_model_id=True)


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities and 0/1 predictions from every valid network's logits."""
    return with_predictions(score_logits(spark, data_dir)).select("model_id", C.ID_COL, "probability", "predicted")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.labelled(scored_rows(spark, data_dir), label=C.LABEL)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-mean binary cross-entropy of model 9001 over all scored rows."""
    return _labelled(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("loss").alias("log_loss"))


def batch_mean_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-batch mean losses, batches of 64 in (record_id, loaded_at) order."""
    # Rows are ranked before scoring, so that each is scored once.
    rows = prepared_rows(spark, data_dir, with_split=False, keep=[C.ID_COL, "loaded_at"])
    ranked = ordered_rank(rows, [C.ID_COL, "loaded_at"], "_rank")
    scored = score_with(ranked, {SCORING_MODEL: _model(spark, data_dir)}, ["_rank", C.LABEL])
    label = F.coalesce(F.col(C.LABEL).cast("double"), F.lit(0.0)).alias("label")
    per_batch = (scored.select("_rank", "logit", label).groupBy(F.floor(F.col("_rank") / 64).alias("batch"))
                 .agg(F.avg(bce_with_logits("logit", "label")).alias("m")))
    return per_batch.agg(F.count(F.lit(1)).alias("n_batches"), F.avg("m").alias("batch_mean_loss"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn of model 9001 at the 0.5 probability threshold."""
    return _labelled(spark, data_dir).agg(*M.confusion_exprs())


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows predicted right."""
    return M.rates_from_counts(confusion_counts(spark, data_dir)).select("accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive predictions that are right."""
    return M.rates_from_counts(confusion_counts(spark, data_dir)).select("precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of diabetic rows found."""
    return M.rates_from_counts(confusion_counts(spark, data_dir)).select("recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonic mean of precision and recall."""
    return M.rates_from_counts(confusion_counts(spark, data_dir)).select("f1_score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of model 9001's logits, ties counting half."""
    auc = M.roc_auc_exact(_labelled(spark, data_dir))
    return spark.createDataFrame([(auc,)], "roc_auc double")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from 65,536 probability bins: one small aggregate, no sort."""
    return M.roc_auc_binned(_labelled(spark, data_dir))


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, accuracy, precision, recall, F1 and ROC AUC of model 9001 in one row."""
    return M.evaluate(scored_rows(spark, data_dir), label=C.LABEL)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row's 12 features as a float array beside a float label."""
    rows = prepared_rows(spark, data_dir, with_split=True)
    feats = F.array(*[F.coalesce(F.col(c), F.lit(0.0)).cast("float") for c in C.MODEL_FEATURES])
    return rows.select(C.ID_COL, "split", feats.alias("features"),
                       F.coalesce(F.col(C.LABEL).cast("float"), F.lit(0.0).cast("float")).alias("label"))
