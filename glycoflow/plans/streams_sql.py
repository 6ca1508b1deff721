"""Reference SQL (DuckDB dialect): a finished stream equals these batch results."""

from glycoflow import config as C
from glycoflow.plans import models_sql as MS
from glycoflow.plans import runs_sql as RS
from glycoflow.plans import survey_sql as SS

_COLS = ["record_id", "file_id", "site_code", "participant_id", "collected_at", "loaded_at",
         *C.RAW_FEATURES, C.LABEL]

STREAM_MISSING_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in C.RAW_FEATURES else "") + ") AS missing FROM survey_records" for c in _COLS)

STREAM_POSITIVE_RATE_BY_SITE_SQL = SS.POSITIVE_RATE_BY_SITE_SQL

STREAM_DAILY_INTAKE_SQL = """
SELECT collected_at::DATE AS day, count(*) AS rows, count(is_diabetic) AS labelled_rows,
       count(*) FILTER (WHERE is_diabetic = 1) AS positives
FROM survey_records GROUP BY 1
"""

STREAM_METRIC_LOG_SQL = """
SELECT run_id, min(config_id) AS config_id, metric_key, step, metric_value, logged_at, min(received_at) AS received_at
FROM run_metrics GROUP BY run_id, metric_key, step, logged_at, metric_value
"""

STREAM_EARLY_STOP_MONITOR_SQL = RS.EARLY_STOPPING_SQL

STREAM_SCORE_RECORDS_SQL = (
    f"WITH {MS.SCORED_CTES}\nSELECT record_id, loaded_at, logit, probability, predicted FROM pred")
