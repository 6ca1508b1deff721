"""Jobs over current survey records: corrections applied, sources combined, risks listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.functions.columns import clean_double, parse_number, site_key
from glycoflow.operators import metrics as M
from glycoflow.operators import running_state
from glycoflow.operators.models import load_model
from glycoflow.operators.preparation import PreparationState, prepare
from glycoflow.operators.scoring import score_logits, with_predictions
from glycoflow.plans.common import fitted_state, prepared_rows, survey
from glycoflow.plans.models import SCORING_MODEL
from glycoflow.plans.text import missing_token, text_rows
from glycoflow.session import new_run_dir
from glycoflow.sources.tables import read_table

SURVEY_COLUMNS = [*C.RAW_FEATURES, C.LABEL]


def latest_versions(df: DataFrame, key: str = C.ID_COL, loaded: str = "loaded_at") -> DataFrame:
    """The version with the latest ``loaded`` of every ``key``, unchanged.

    Versions that tie are compared column by column in table order, null
    lowest and NaN highest, so the result doesn't depend on the order of rows.
    """
    others = [c for c in df.columns if c not in (key, loaded)]
    latest = df.groupBy(key).agg(F.max(F.struct(loaded, *others)).alias("_latest"))
    return latest.select(*[F.col(c if c == key else f"_latest.{c}").alias(c) for c in df.columns])


def current_survey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per survey record: re-sent corrections replace earlier versions."""
    return latest_versions(survey(spark, data_dir))


def _parsed_label() -> F.Column:
    label = parse_number(C.LABEL)
    return F.when(label.isin(0.0, 1.0), label.cast("int"))


def unreadable_cells(text: DataFrame) -> DataFrame:
    """Cells of a text export that hold neither a number nor a null token, and labels other than 0 or 1."""
    cells = [F.when(parse_number(c).isNull() & ~missing_token(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")))
             for c in C.RAW_FEATURES]
    cells.append(F.when(_parsed_label().isNull() & ~missing_token(C.LABEL),
                        F.struct(F.lit(C.LABEL).alias("column_name"), F.col(C.LABEL).alias("cell"))))
    return text.select(C.ID_COL, F.inline(F.array_compact(F.array(*cells)))).distinct()


def combine_survey_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current survey records and the text export as one typed table without repeats.

    The combined table is written to the run folder and read back; cells of
    the export that can't be read are null in it and listed in a table of
    their own beside it.
    """
    site = site_key("site_code").alias("site")
    records = current_survey_records(spark, data_dir).select(
        F.lit("records").alias("source"), C.ID_COL, "file_id", site,
        *[clean_double(c).alias(c) for c in C.RAW_FEATURES], C.LABEL)
    text = text_rows(spark, data_dir)
    parsed = text.select(F.lit("text").alias("source"), C.ID_COL, "file_id", site,
                         *[parse_number(c).alias(c) for c in C.RAW_FEATURES], _parsed_label().alias(C.LABEL)).distinct()
    folder = new_run_dir(spark, "combine_survey_sources")
    unreadable_cells(text).write.parquet(f"{folder}/unreadable")
    records.unionByName(parsed).write.parquet(f"{folder}/combined")
    return spark.read.parquet(f"{folder}/combined")


def participant_risk(spark: SparkSession, data_dir: str, state: PreparationState | None = None) -> DataFrame:
    """Every participant's risk by the saved model, from the latest survey with its corrections.

    ``state`` is a saved preparation state; without one it is fitted on all
    survey rows. The table is written to the run folder and read back.
    """
    state = state or fitted_state(spark, data_dir)
    current = current_survey_records(spark, data_dir)
    latest = F.max(F.struct("collected_at", C.ID_COL, *SURVEY_COLUMNS)).alias("_latest")
    people = (current.groupBy("participant_id").agg(F.count(F.lit(1)).alias("surveys"), latest)
              .select("participant_id", "surveys", "_latest.*"))
    keep = ["participant_id", C.ID_COL, "collected_at", "surveys"]
    model = load_model(read_table(spark, data_dir, "model_params"), read_table(spark, data_dir, "run_configs"), SCORING_MODEL)
    scored = with_predictions(score_logits(prepare(people, state, keep=keep), {SCORING_MODEL: model}, keep))
    path = new_run_dir(spark, "participant_risk")
    scored.select(*keep, "probability", "predicted").write.parquet(path)
    return spark.read.parquet(path)


def prepared_feature_drift(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Per collection month and prepared feature: how far mean and spread are from those of all rows.

    A shift counts in standard deviations. A month has drifted if its mean is
    more than ``threshold`` of them away, or its own deviation differs by more
    than that share. Features that never vary have no shift.
    """
    state = fitted_state(spark, data_dir)
    month = F.date_format("collected_at", "yyyy-MM").alias("month")
    rows = prepare(survey(spark, data_dir).select("*", month), state, keep=["month"])
    figures = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("non_missing"), F.avg(c).alias("mean"),
                        F.stddev_pop(c).alias("std")) for c in C.MODEL_FEATURES]
    # A few rows per month from here on.
    monthly = rows.groupBy("month").agg(F.array(*figures).alias("f")).select("month", F.inline("f")).checkpoint()

    # Indicators are 0 or 1, so their share of ones gives mean and deviation; the others are standardised.
    share = F.sum(F.col("non_missing") * F.col("mean")) / F.sum("non_missing")
    varies = [c for c in C.SCALED_FEATURES if state.columns[c].std]
    is_indicator = F.col("column_name").isin(*C.INDICATORS)
    whole = monthly.groupBy("column_name").agg(share.alias("share")).select(
        "column_name", F.when(is_indicator, F.col("share")).otherwise(0.0).alias("m"),
        F.when(is_indicator, F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.0))))
        .when(F.col("column_name").isin(*varies), 1.0).alias("s"))
    out = (monthly.join(F.broadcast(whole), "column_name")
           .withColumn("mean_shift", F.try_divide(F.col("mean") - F.col("m"), F.col("s")))
           .withColumn("std_ratio", F.try_divide("std", "s")))
    far = (F.abs("mean_shift") > threshold) | (F.abs(F.col("std_ratio") - 1) > threshold)
    return out.select("month", "column_name", "non_missing", "mean", "std", "mean_shift", "std_ratio",
                      F.coalesce(far, F.lit(False)).alias("drifted"))


def _inputs_of(feature: str) -> list[int]:
    """Places of the network inputs that depend on a raw feature."""
    names = [feature] + ([C.EXERCISE_LEVEL] if feature in C.INTERACTION else [])
    if feature in C.BINNED:
        category, levels = C.BINNED[feature]
        names += [C.indicator_name(category, level) for level in levels[1:]]
    return [C.MODEL_FEATURES.index(n) for n in names]


def factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's ROC AUC, and what it would be if a raw feature were missing in every row.

    A missing input is 0, which is the same as first-layer weights of 0, so
    one pass scores every row with the model and five copies that ignore a
    feature each.
    """
    params, activation = load_model(read_table(spark, data_dir, "model_params"), read_table(spark, data_dir, "run_configs"),
                                    SCORING_MODEL)
    models = {0: (params, activation)}
    for number, feature in enumerate(C.RAW_FEATURES, 1):
        weights = params["fc1.weight"].copy()
        weights[:, _inputs_of(feature)] = 0
        models[number] = ({**params, "fc1.weight": weights}, activation)
    label = F.coalesce(F.col(C.LABEL).cast("double"), F.lit(0.0)).alias("label")
    scored = (score_logits(prepared_rows(spark, data_dir, with_split=False), models, [C.LABEL], with_model_id=True)
              .select("model_id", "logit", label))
    found = M.roc_auc_by_model(scored, F.col("model_id"))
    return spark.createDataFrame([(c, found.get(0), found.get(number)) for number, c in enumerate(C.RAW_FEATURES, 1)],
                                 "column_name string, full_auc double, auc_without double")


def update_preparation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the preparation state through the monthly loads, each month from its new rows and the saved state alone.

    Every month's state is kept. One row per month and feature, with figures of all rows loaded up to its end.
    """
    folder, rows = new_run_dir(spark, "update_preparation_state"), survey(spark, data_dir)
    months = [r.month for r in rows.select(F.trunc("loaded_at", "month").alias("month")).distinct().orderBy("month").collect()]
    found, saved = [], None
    for month in months:
        # The bounds on loaded_at reach the scan, which skips what was loaded in other months.
        loaded = F.col("loaded_at")
        start = F.lit(month).cast(rows.schema["loaded_at"].dataType)
        new = rows.where((loaded >= start) & (loaded < F.add_months(F.lit(month), 1).cast(rows.schema["loaded_at"].dataType)))
        target = f"{folder}/month={month:%Y-%m}"
        running_state.update_state(new, target, saved)
        found += [(f"{month:%Y-%m}", *figures) for figures in running_state.state_figures(spark, target)]
        saved = target
    return spark.createDataFrame(found, "month string, " + running_state.FIGURES)
