"""Data-file discovery and per-file profiles of the survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.functions.columns import clean_double, is_missing
from glycoflow.operators.correlation import correlation_matrix
from glycoflow.session import new_run_dir
from glycoflow.sources.files import discover
from glycoflow.sources.profile import column_metrics, metric_row
from glycoflow.sources.tables import read_table

PROFILED = list(C.RAW_FEATURES) + [C.LABEL]


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued data files whose names suggest survey data (or all, as a fallback)."""
    return discover(read_table(spark, data_dir, "data_files"))


def _matched_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files = discover_files(spark, data_dir).select("file_id")
    rows = read_table(spark, data_dir, "survey_records").join(files, "file_id", "left_semi")
    return files, rows


def explore_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report table: per matched file, profiled column and metric, the value.

    The rows of each matched file are profiled in one grouped aggregate
    (partial aggregation keeps a file holding most rows from landing in one
    task) and written to the run folder; files without rows are added.
    """
    files, rows = _matched_rows(spark, data_dir)
    metrics = [metric_row("*", "rows", F.count(F.lit(1)))]
    for c in PROFILED:
        metrics += column_metrics(c, clean_double(c))
    metrics += [metric_row(C.LABEL, f"count_{k}", F.count_if(F.col(C.LABEL) == k)) for k in (0, 1)]
    path = f"{new_run_dir(spark, 'explore_data_files')}/report"
    rows.groupBy("file_id").agg(F.array(*metrics).alias("r")).select("file_id", F.inline("r")).write.parquet(path)
    report = spark.read.parquet(path)
    without_rows = (files.join(report.select("file_id").distinct(), "file_id", "left_anti")
                    .select("file_id", F.inline(F.array(metric_row("*", "rows", F.lit(0))))))
    return report.union(without_rows)


def correlation_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched file with rows: Pearson correlations of the features and the label."""
    _, rows = _matched_rows(spark, data_dir)
    return correlation_matrix(rows, PROFILED, group_cols=["file_id"])


def missing_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per source file and column, with the file's catalogued path."""
    survey = read_table(spark, data_dir, "survey_records")
    types = {f.name: f.dataType for f in survey.schema.fields}
    structs = [F.struct(F.lit(c).alias("column_name"), F.count_if(is_missing(c, types[c])).alias("missing"))
               for c in PROFILED]
    per_file = (survey.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"), F.array(*structs).alias("m"))
                .select("file_id", "rows", F.inline("m")))
    paths = read_table(spark, data_dir, "data_files").select("file_id", "path")
    return per_file.join(paths, "file_id", "left").select("file_id", "column_name", "path", "rows", "missing")
