"""Shared inputs of the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.operators.preparation import PreparationState, fit_preparation, prepare
from glycoflow.operators.splitting import stratified_split
from glycoflow.sources.tables import read_table


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_records")


def fitted_state(spark: SparkSession, data_dir: str) -> PreparationState:
    """Preparation state fitted on every survey row."""
    return fit_preparation(survey(spark, data_dir))


def split_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows with the seeded stratified train/test ``split`` column."""
    return stratified_split(survey(spark, data_dir), C.LABEL, C.TEST_SHARE, C.SEED)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training share of the survey rows."""
    return split_survey(spark, data_dir).where(F.col("split") == "train").drop("split").checkpoint()


def prepared_rows(spark: SparkSession, data_dir: str, with_split: bool = True,
                  keep: list[str] | None = None, state: PreparationState | None = None) -> DataFrame:
    """The prepared survey table, a projection of the scan (and of the split).

    ``state`` is a fitted or loaded preparation state; without one it is
    fitted on every row.

    Columns: ``keep`` (default record_id), the 12 features, the label and,
    with ``with_split``, the train/test ``split``.
    """
    state = state or fitted_state(spark, data_dir)
    keep = keep or [C.ID_COL]
    if with_split:
        rows = split_survey(spark, data_dir)
        out = prepare(rows, state, keep=keep + ["split"])
        out = out.select(*keep, *C.MODEL_FEATURES, C.LABEL, "split")
    else:
        out = prepare(survey(spark, data_dir), state, keep=keep)
    return out


def fill_features(df: DataFrame) -> DataFrame:
    """Missing model features become 0, as the trainer fills them."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in C.MODEL_FEATURES})
