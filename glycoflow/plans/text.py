"""Text-export parsing and preparation jobs with saved, reloaded state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.functions.columns import parse_number, trim_ascii
from glycoflow.operators import preparation as P
from glycoflow.operators import profiling as PR
from glycoflow.operators.correlation import correlations_with
from glycoflow.operators.models import load_model
from glycoflow.operators.scoring import score_logits, with_predictions
from glycoflow.plans.common import split_survey, survey
from glycoflow.session import new_run_dir
from glycoflow.sources import splits
from glycoflow.sources.tables import read_table

NUMERIC_TEXT = list(C.RAW_FEATURES) + [C.LABEL]


def text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_text_rows")


def coerce(df: DataFrame) -> DataFrame:
    """record_id, file_id and the six numeric cells parsed as doubles (junk becomes null)."""
    return df.select(C.ID_COL, "file_id", *[parse_number(c).alias(c) for c in NUMERIC_TEXT])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text export's feature and label cells as numbers."""
    return coerce(text_rows(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced text rows with every null or NaN number replaced by 0, label included."""
    df = coerce(text_rows(spark, data_dir))
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0))
                           for c in NUMERIC_TEXT})


def missing_token(c) -> F.Column:
    """Null, empty after trimming, or one of the null tokens (case matters)."""
    t = trim_ascii(c)
    return F.col(c).isNull() | (t == "") | t.isin(*C.NULL_TOKENS)


def text_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and column: cells, parsed, missing and rejected counts."""
    df = text_rows(spark, data_dir)
    structs = []
    for c in NUMERIC_TEXT:
        parsed = parse_number(c).isNotNull()
        miss = missing_token(c)
        structs.append(F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("cells"),
                                F.count_if(parsed).alias("parsed"), F.count_if(~parsed & miss).alias("missing"),
                                F.count_if(~parsed & ~miss).alias("rejected")))
    return df.groupBy("file_id").agg(F.array(*structs).alias("r")).select("file_id", F.inline("r"))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its count for each text column."""
    return PR.describe_text(text_rows(spark, data_dir))


# -- preparation with artifacts ---------------------------------------------------

PREPARED_COLUMNS = [C.ID_COL, *C.MODEL_FEATURES, C.LABEL, "split"]


def run_preparation(spark: SparkSession, data_dir: str, out_dir: str, fit_on: str = "all") -> DataFrame:
    """The whole preparation job, writing its artifacts under ``out_dir``.

    ``fit_on="all"`` fits on every row; ``fit_on="train"`` fits only on the
    rows the stratified split puts in train, so test rows do not leak into
    fences, bins or scaling. Writes the prepared table, train/test CSV, the
    fitted state, the ordered feature names, the outlier report and the
    feature correlations with the label.
    """
    raw = survey(spark, data_dir)
    split = split_survey(spark, data_dir).checkpoint()
    fit_rows = split.where(F.col("split") == "train").drop("split") if fit_on == "train" else raw
    state = P.fit_preparation(fit_rows)
    prepared = P.prepare(split, state, keep=[C.ID_COL, "split"]).select(*PREPARED_COLUMNS)
    prepared.write.mode("overwrite").parquet(f"{out_dir}/prepared")
    out = spark.read.parquet(f"{out_dir}/prepared")
    splits.write_splits(out, f"{out_dir}/splits")
    state.save(spark, f"{out_dir}/state")
    spark.createDataFrame([(i + 1, n) for i, n in enumerate(C.MODEL_FEATURES)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/feature_names")
    P.outlier_report(spark, state).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/outlier_report")
    correlations_with(P.capped(fit_rows, state), list(C.SCALED_FEATURES), C.LABEL) \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/target_correlations")
    return out


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled, encoded and split training table, fitted on every row, artifacts saved."""
    return run_preparation(spark, data_dir, new_run_dir(spark, "prepare_training_data"), "all")


def prepare_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same recipe fitted on train rows only, applied unchanged to train and test."""
    return run_preparation(spark, data_dir, new_run_dir(spark, "prepare_fit_on_train"), "train")


def prepare_text_rows(text: DataFrame, state: P.PreparationState) -> DataFrame:
    """Coerce text rows and prepare them with a saved state; labels other than 0/1 become null."""
    coerced = coerce(text)
    y = F.col(C.LABEL)
    coerced = coerced.withColumn(C.LABEL, F.when(y.isin(0.0, 1.0), y.cast("int")))
    return P.prepare(coerced, state, keep=[C.ID_COL, "file_id"])


def _saved_state(spark: SparkSession, data_dir: str, job: str) -> P.PreparationState:
    path = f"{new_run_dir(spark, job)}/state"
    P.fit_preparation(survey(spark, data_dir)).save(spark, path)
    return P.PreparationState.load(spark, path)


def prepare_with_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on survey records, save and reload the state, prepare the text export with it."""
    state = _saved_state(spark, data_dir, "prepare_with_saved_state")
    return prepare_text_rows(text_rows(spark, data_dir), state).drop("file_id")


def score_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the text export with the saved state and score it with model 9001."""
    state = _saved_state(spark, data_dir, "score_text_export")
    prepared = prepare_text_rows(text_rows(spark, data_dir), state)
    model = load_model(read_table(spark, data_dir, "model_params"), read_table(spark, data_dir, "run_configs"), 9001)
    scored = with_predictions(score_logits(prepared, {9001: model}, [C.ID_COL, "file_id", C.LABEL]))
    out = scored.select(C.ID_COL, "file_id", "logit", "probability", "predicted", C.LABEL)
    path = f"{new_run_dir(spark, 'score_text_export')}/scored"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the survey rows, write train and test CSV, report rows, positives and header."""
    prepared = run_preparation(spark, data_dir, new_run_dir(spark, "write_splits"), "all")
    return splits.describe_splits(prepared).select("split", "row_count", "positives", "header")
