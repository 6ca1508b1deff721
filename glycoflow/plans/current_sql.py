"""Reference SQL (DuckDB dialect) for the jobs over current survey records."""

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "loaded_at", "file_id", "site_code", "participant_id", "collected_at", "calories_wk", "hrs_exercise_wk",
    "exercise_intensity", "annual_income", "weight", "is_diabetic"))

CURRENT_SURVEY_RECORDS_SQL = f"""
SELECT * FROM survey_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {_ORDER}) = 1
"""

_FEATURES = ("calories_wk", "hrs_exercise_wk", "exercise_intensity", "annual_income", "weight")
_SITE = "upper(trim(site_code, ' \t\r\n')) AS site"


def _number(c: str) -> str:
    cell = f"trim({c}, ' \t\r\n')"
    return (f"CASE WHEN regexp_full_match({cell}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({cell} AS DOUBLE) END")


COMBINE_SURVEY_SOURCES_SQL = f"""
WITH current AS ({CURRENT_SURVEY_RECORDS_SQL})
SELECT 'records' AS source, record_id, file_id, {_SITE},
       {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in _FEATURES)}, is_diabetic
FROM current
UNION ALL
SELECT DISTINCT 'text', record_id, file_id, {_SITE}, {", ".join(f"{_number(c)} AS {c}" for c in _FEATURES)},
       CASE WHEN {_number("is_diabetic")} IN (0, 1) THEN CAST({_number("is_diabetic")} AS INT) END
FROM survey_text_rows
"""
