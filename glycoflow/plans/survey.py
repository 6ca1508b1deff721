"""Preparation, profiling and split queries over the survey records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.functions.columns import clean_double, site_key
from glycoflow.operators import preparation as P
from glycoflow.operators import profiling as PR
from glycoflow.operators.correlation import correlation_matrix as corr_matrix
from glycoflow.operators.correlation import correlations_with
from glycoflow.operators.quantiles import approx_quantiles as approx_q
from glycoflow.operators.quantiles import exact_quantiles
from glycoflow.operators.splitting import batch_ids, random_split_exact
from glycoflow.plans.common import fitted_state, split_survey, survey, train_rows

FEATURES = list(C.RAW_FEATURES)
QUANTILE_SCHEMA = "column_name string, n_values bigint, p25 double, p50 double, p75 double"


# -- quantiles and outliers ---------------------------------------------------

def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of each raw feature (linear interpolation, NaN skipped)."""
    q = exact_quantiles(survey(spark, data_dir), FEATURES, [0.25, 0.5, 0.75])
    rows = [(c, q[c]["n"], *q[c]["values"]) for c in FEATURES]
    return spark.createDataFrame(rows, QUANTILE_SCHEMA)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles within 1/10000 rank error from a mergeable sketch, in one pass."""
    return approx_q(survey(spark, data_dir), FEATURES, [0.25, 0.5, 0.75], accuracy=10000)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences, outlier counts and clip decisions of each raw feature."""
    return P.outlier_report(spark, P.fit_fences(survey(spark, data_dir)))


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier report from sketch quartiles: two passes instead of the exact path's four."""
    df = survey(spark, data_dir)
    q = approx_q(df, FEATURES, [0.25, 0.75], accuracy=10000).collect()
    fences = {r["column_name"]: (r["p25"], r["p75"]) for r in q}
    exprs = [F.count(F.lit(1)).alias("total_rows")]
    for c in FEATURES:
        q1, q3 = fences[c]
        if q1 is None:
            exprs.append(F.lit(0).cast("long").alias(c))
            continue
        iqr = q3 - q1
        lo, hi = q1 - C.FENCE_K * iqr, q3 + C.FENCE_K * iqr
        x = clean_double(c)
        exprs.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(c))
    counts = df.agg(*exprs).first()
    rows = []
    for c in FEATURES:
        q1, q3 = fences[c]
        total = counts["total_rows"]
        lo = hi = None
        if q1 is not None:
            iqr = q3 - q1
            lo, hi = q1 - C.FENCE_K * iqr, q3 + C.FENCE_K * iqr
        pct = 100.0 * counts[c] / total if total else None
        rows.append((c, q1, q3, lo, hi, counts[c], total, pct, bool(pct is not None and pct > C.CAP_THRESHOLD_PCT)))
    return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, lower double, upper double, "
                                       "outliers bigint, total_rows bigint, outlier_pct double, capped boolean")


# -- preparation steps --------------------------------------------------------

def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features clipped to their fences where over 1% of rows are outliers."""
    df = survey(spark, data_dir)
    state = P.fit_fences(df)
    out = P.cleaned(df).withColumns({c: P.cap_expr(F.col(c), state.columns[c]) for c in FEATURES})
    return out.select(C.ID_COL, *FEATURES, C.LABEL)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile categories of capped weight and income."""
    df = survey(spark, data_dir)
    state = fitted_state(spark, data_dir)
    return P.binned(df, state).select(C.ID_COL, "weight_category", "income_category")


def exercise_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped weekly hours times capped intensity."""
    df = survey(spark, data_dir)
    state = P.fit_fences(df)
    return P.capped(df, state).select(C.ID_COL, C.EXERCISE_LEVEL)


def one_hot_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the weight and income categories, first level dropped."""
    df = survey(spark, data_dir)
    state = fitted_state(spark, data_dir)
    return P.binned(df, state).withColumns(P.indicator_exprs()).select(C.ID_COL, *C.INDICATORS)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped features and exercise level at zero mean and unit population std."""
    df = survey(spark, data_dir)
    state = P.fit_moments(df, P.fit_fences(df))
    out = P.capped(df, state)
    return out.select(C.ID_COL, *[P.scale_expr(F.col(c), state.columns[c]).alias(c)
                                  for c in C.SCALED_FEATURES])


def fit_preparation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences, clip decisions, bin edges, means and stds as one table."""
    return P.state_report(spark, fitted_state(spark, data_dir))


def capped_calories_by_weight_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean capped calories and diabetic rate per weight quartile."""
    df = survey(spark, data_dir)
    state = fitted_state(spark, data_dir)
    return (P.binned(df, state).where(F.col("weight_category").isNotNull())
            .groupBy("weight_category")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("calories_wk").alias("mean_calories_wk"),
                 F.avg(F.col(C.LABEL).cast("double")).alias("positive_rate")))


def positive_rate_by_income_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, diabetic rate and mean capped income per income quartile."""
    df = survey(spark, data_dir)
    state = fitted_state(spark, data_dir)
    y = F.col(C.LABEL)
    return (P.binned(df, state).where(F.col("income_category").isNotNull())
            .groupBy("income_category")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"),
                 F.try_divide(F.count_if(y == 1).cast("double"), F.count(y)).alias("positive_rate"),
                 F.avg("annual_income").alias("mean_annual_income")))


# -- splits ------------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping label shares, exact per-label sizes."""
    return split_survey(spark, data_dir).select(C.ID_COL, C.LABEL, "split")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and label."""
    return (split_survey(spark, data_dir).groupBy("split", C.LABEL).count()
            .withColumnRenamed("count", "row_count"))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """int(0.8 m) of the m train rows to 'fit', the rest to 'validation', unstratified."""
    out = random_split_exact(train_rows(spark, data_dir), C.FIT_SHARE, C.SEED)
    return out.select(C.ID_COL, C.LABEL, "subset")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-0 mini-batches of 64 over the fit rows, in a seeded shuffled order."""
    fit = (random_split_exact(train_rows(spark, data_dir), C.FIT_SHARE, C.SEED)
           .where(F.col("subset") == "fit").drop("subset").checkpoint())
    out = batch_ids(fit, C.TRAIN_DEFAULTS["batch_size"], epoch=0, seed=C.SEED)
    return out.select(C.ID_COL, F.lit(0).alias("epoch"), "batch_id")


# -- profiles ----------------------------------------------------------------

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of every column, with the row count."""
    return PR.table_overview(survey(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows by record_id, then loaded_at."""
    return PR.preview(survey(spark, data_dir), [C.ID_COL, "loaded_at"], 5)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column."""
    return PR.describe(survey(spark, data_dir))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feature ranges plus the derived exercise level's."""
    df = survey(spark, data_dir)
    state = P.fit_fences(df)
    raw = PR.range_summary(df, FEATURES)
    lvl = PR.range_summary(P.capped(df, state).select(C.EXERCISE_LEVEL), [C.EXERCISE_LEVEL])
    return raw.unionByName(lvl)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, only columns that have any."""
    return PR.missing_counts(survey(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value, largest first."""
    return PR.class_distribution(survey(spark, data_dir))


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, positives and the diabetic share."""
    return survey(spark, data_dir).agg(*PR.label_counts(C.LABEL))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature columns (label excluded) with their table positions."""
    df = survey(spark, data_dir)
    keep = set(PR.numeric_columns(df, exclude=(C.LABEL,)))
    rows = [(i + 1, f.name) for i, f in enumerate(df.schema.fields) if f.name in keep]
    return spark.createDataFrame(rows, "position int, column_name string")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of raw features and the label."""
    return corr_matrix(survey(spark, data_dir), FEATURES + [C.LABEL])


def _target_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey(spark, data_dir)
    state = P.fit_fences(df)
    corr = correlations_with(P.capped(df, state), list(C.SCALED_FEATURES), C.LABEL)
    return corr


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped features and exercise level ranked by correlation with the label."""
    from pyspark.sql import Window
    corr = _target_corr(spark, data_dir)
    w = Window.orderBy(F.desc_nulls_last("corr"), "column_name")
    # At most six rows: the single-partition window is bounded.
    return corr.withColumn("rank", F.row_number().over(w))


def top_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most positive and three most negative correlates of the label."""
    from pyspark.sql import Window
    corr = _target_corr(spark, data_dir).where(F.col("corr").isNotNull())
    pos = corr.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("corr"), "column_name")))
    neg = corr.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("corr"), "column_name")))
    return (pos.where(F.col("rank") <= 3).select(F.lit("positive").alias("direction"), "rank", "column_name", "corr")
            .unionByName(neg.where(F.col("rank") <= 3)
                         .select(F.lit("negative").alias("direction"), "rank", "column_name", "corr")))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns before encoding, final feature count and positive percentage."""
    df = survey(spark, data_dir)
    n_before = len(df.columns) + 3
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(n_before).alias("n_columns_before_encoding"),
                  F.lit(len(C.MODEL_FEATURES)).alias("n_features"),
                  (F.avg(F.col(C.LABEL).cast("double")) * 100).alias("positive_pct"))


# -- slices by site, file and month -------------------------------------------

def positive_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows and diabetic rate per normalised site code."""
    return (survey(spark, data_dir).groupBy(site_key("site_code").alias("site"))
            .agg(F.count(F.lit(1)).alias("rows"), *PR.label_counts(C.LABEL)))


def outliers_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and feature, rows outside the table-wide fences."""
    df = survey(spark, data_dir)
    state = P.fit_fences(df)
    structs = []
    for c in FEATURES:
        s = state.columns[c]
        x = clean_double(c)
        out = (F.count_if((x < F.lit(s.lower)) | (x > F.lit(s.upper))) if s.lower is not None
               else F.lit(0).cast("long"))
        structs.append(F.struct(F.lit(c).alias("column_name"), out.alias("outliers")))
    agg = (df.groupBy(site_key("site_code").alias("site"))
           .agg(F.count(F.lit(1)).alias("rows"), F.array(*structs).alias("o")))
    return (agg.select("site", "rows", F.inline("o"))
            .select("site", "column_name", "rows", "outliers",
                    (F.col("outliers") * 100.0 / F.col("rows")).alias("outlier_pct")))


def monthly_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection month and column: non-missing count, mean and sample std."""
    df = survey(spark, data_dir)
    cols = FEATURES + [C.LABEL]
    structs = []
    for c in cols:
        x = clean_double(c)
        n = F.count(x)
        structs.append(F.struct(F.lit(c).alias("column_name"), n.alias("non_missing"),
                                F.avg(x).alias("mean"), F.when(n >= 2, F.stddev_samp(x)).alias("std")))
    return (df.groupBy(F.date_format("collected_at", "yyyy-MM").alias("month"))
            .agg(F.array(*structs).alias("m")).select("month", F.inline("m")))


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct participants per site (rsd 1%)."""
    return (survey(spark, data_dir).groupBy(site_key("site_code").alias("site"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("participant_id", 0.01).alias("participants")))

