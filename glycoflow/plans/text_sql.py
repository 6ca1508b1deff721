"""Reference SQL (DuckDB dialect) for the text-export and split-writing queries."""

from glycoflow import config as C
from glycoflow.plans import models_sql as MS
from glycoflow.plans import survey_sql as SS

_COLS = list(C.RAW_FEATURES) + [C.LABEL]
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parse(c: str) -> str:
    t = f"trim({c}, ' \t\r\n')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END"


COERCE_NUMERIC_SQL = (
    "SELECT record_id, file_id, " + ", ".join(f"{_parse(c)} AS {c}" for c in _COLS) + " FROM survey_text_rows")

FILL_MISSING_SQL = (
    "SELECT record_id, file_id, " + ", ".join(f"coalesce({_parse(c)}, 0.0) AS {c}" for c in _COLS)
    + " FROM survey_text_rows")


def _missing(c: str) -> str:
    t = f"trim({c}, ' \t\r\n')"
    return f"({c} IS NULL OR {t} IN ('', 'NA', 'N/A', 'null', 'NaN'))"


TEXT_PARSE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT file_id, '{c}' AS column_name, count(*) AS cells, count({_parse(c)}) AS parsed, "
    f"count(*) FILTER (WHERE {_parse(c)} IS NULL AND {_missing(c)}) AS missing, "
    f"count(*) FILTER (WHERE {_parse(c)} IS NULL AND NOT {_missing(c)}) AS rejected "
    f"FROM survey_text_rows GROUP BY file_id" for c in _COLS)

_TEXT_STRING_COLS = ["site_code"] + _COLS

DESCRIBE_TEXT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS unique, "
    f"(SELECT {c} FROM survey_text_rows WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
    f"(SELECT count(*) FROM survey_text_rows WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq "
    f"FROM survey_text_rows" for c in _TEXT_STRING_COLS)

# The survey-fitted state applied to the coerced text rows.
_TCLEAN = ("tclean AS (SELECT record_id, file_id, " + ", ".join(f"{_parse(c)} AS {c}" for c in C.RAW_FEATURES)
           + f", CASE WHEN {_parse('is_diabetic')} IN (0, 1) THEN {_parse('is_diabetic')}::INT END AS is_diabetic "
           "FROM survey_text_rows)")
_TCAPPED = (SS.CAPPED_CTE.replace("capped0 AS", "tcapped0 AS").replace("FROM clean)", "FROM tclean)")
            .replace("capped AS (SELECT *", "tcapped AS (SELECT *").replace("FROM capped0)", "FROM tcapped0)"))
_TBINNED = SS.BINNED_CTE.replace("binned AS", "tbinned AS").replace("FROM capped)", "FROM tcapped)")
_TPREPARED = (SS.PREPARED_CTE.replace("prepared AS (SELECT record_id, ", "tprepared AS (SELECT record_id, file_id, ")
              .replace("FROM binned)", "FROM tbinned)"))
TEXT_PREPARED_CTES = ",\n".join([SS.ALL_CTES, _TCLEAN, _TCAPPED, _TBINNED, _TPREPARED])

PREPARE_WITH_SAVED_STATE_SQL = (
    f"WITH {TEXT_PREPARED_CTES}\nSELECT record_id, {', '.join(C.MODEL_FEATURES)}, is_diabetic FROM tprepared")

_FEATURES = ", ".join(f"coalesce({c}::DOUBLE, 0.0)" for c in C.MODEL_FEATURES)
SCORE_TEXT_EXPORT_SQL = (
    f"WITH {TEXT_PREPARED_CTES},\n{MS._weights_cte(MS.MODEL)},\n"
    f"inputs AS (SELECT record_id, file_id, is_diabetic, [{_FEATURES}] AS x FROM tprepared),\n"
    f"l1 AS (SELECT i.*, {MS._layer(1, 'x')} AS h FROM inputs i, weights),\n"
    f"l2 AS (SELECT l1.* REPLACE ({MS._layer(2, 'h')} AS h) FROM l1, weights),\n"
    f"l3 AS (SELECT l2.* REPLACE ({MS._layer(3, 'h')} AS h) FROM l2, weights),\n"
    f"scored AS (SELECT record_id, file_id, is_diabetic, {MS._layer(4, 'h')} AS logit FROM l3, weights)\n"
    "SELECT record_id, file_id, logit, 1 / (1 + exp(-logit)) AS probability, "
    "CASE WHEN 1 / (1 + exp(-logit)) >= 0.5 THEN 1 ELSE 0 END AS predicted, is_diabetic FROM scored")

_HEADER = ",".join(list(C.MODEL_FEATURES) + [C.LABEL])
WRITE_SPLITS_SQL = (
    "WITH r AS (" + SS.SPLIT_REPORT_SQL + ")\n"
    f"SELECT split, sum(row_count)::BIGINT AS row_count, coalesce(sum(row_count) FILTER (WHERE is_diabetic = 1), 0)::BIGINT "
    f"AS positives, '{_HEADER}' AS header FROM r GROUP BY split")
