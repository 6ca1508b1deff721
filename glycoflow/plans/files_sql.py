"""Reference SQL (DuckDB dialect) for the data-file queries."""

from glycoflow import config as C

_PROFILED = list(C.RAW_FEATURES) + [C.LABEL]

_FILES = """
files AS (SELECT file_id, path, size_bytes, CASE WHEN suffix(file_name, '.csv') THEN 'csv'
                 WHEN suffix(file_name, '.xlsx') THEN 'xlsx' WHEN suffix(file_name, '.parquet') THEN 'parquet' END
                 AS file_format,
                 contains(lower(file_name), 'diab') OR contains(lower(file_name), 'glucose')
                 OR contains(lower(file_name), 'pima') AS hit
          FROM data_files),
data AS (SELECT * FROM files WHERE file_format IS NOT NULL),
matched AS (SELECT file_id, path, file_format, size_bytes, 'keyword' AS matched_by FROM data WHERE hit
            UNION ALL
            SELECT file_id, path, file_format, size_bytes, 'fallback' FROM data
            WHERE NOT EXISTS (SELECT 1 FROM data WHERE hit))"""

DISCOVER_FILES_SQL = f"WITH {_FILES.strip()}\nSELECT * FROM matched"

_CLEAN = ("clean AS (SELECT s.* REPLACE (" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in C.RAW_FEATURES)
    + ") FROM survey_records s WHERE file_id IN (SELECT file_id FROM matched))")


def _metric_rows(c: str) -> str:
    parts = [f"SELECT file_id, '{c}' AS column_name, 'non_missing' AS metric, count({c})::DOUBLE AS value FROM clean GROUP BY file_id",
             f"SELECT file_id, '{c}', 'missing', count(*) FILTER (WHERE {c} IS NULL)::DOUBLE FROM clean GROUP BY file_id",
             f"SELECT file_id, '{c}', 'mean', avg({c}::DOUBLE) FROM clean GROUP BY file_id",
             f"SELECT file_id, '{c}', 'std', CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END FROM clean GROUP BY file_id",
             f"SELECT file_id, '{c}', 'min', min({c})::DOUBLE FROM clean GROUP BY file_id",
             f"SELECT file_id, '{c}', 'max', max({c})::DOUBLE FROM clean GROUP BY file_id"]
    if c == C.LABEL:
        parts += [f"SELECT file_id, '{c}', 'count_0', count(*) FILTER (WHERE {c} = 0)::DOUBLE FROM clean GROUP BY file_id",
                  f"SELECT file_id, '{c}', 'count_1', count(*) FILTER (WHERE {c} = 1)::DOUBLE FROM clean GROUP BY file_id"]
    return "\nUNION ALL ".join(parts)


EXPLORE_DATA_FILES_SQL = (
    f"WITH {_FILES.strip()},\n{_CLEAN}\n"
    "SELECT m.file_id, '*' AS column_name, 'rows' AS metric, count(c.file_id)::DOUBLE AS value "
    "FROM matched m LEFT JOIN clean c USING (file_id) GROUP BY m.file_id\nUNION ALL "
    + "\nUNION ALL ".join(_metric_rows(c) for c in _PROFILED))


def _pair(a: str, b: str) -> str:
    if a == b:
        return (f"SELECT file_id, '{a}' AS col_a, '{a}' AS col_b, CASE WHEN var_pop({a}) > 0 THEN 1.0::DOUBLE END AS corr "
                f"FROM clean GROUP BY file_id")
    return (f"SELECT file_id, '{a}', '{b}', CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
            f"AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN greatest(-1.0, least(1.0, "
            f"corr({a}, {b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL))) END FROM clean GROUP BY file_id")


CORRELATION_BY_FILE_SQL = (
    f"WITH {_FILES.strip()},\n{_CLEAN}\n" + "\nUNION ALL ".join(_pair(a, b) for a in _PROFILED for b in _PROFILED))

MISSING_BY_FILE_SQL = "\nUNION ALL ".join(
    f"SELECT s.file_id, '{c}' AS column_name, any_value(d.path) AS path, count(*) AS rows, "
    f"count(*) FILTER (WHERE s.{c} IS NULL" + (f" OR isnan(s.{c})" if c in C.RAW_FEATURES else "")
    + ") AS missing FROM survey_records s LEFT JOIN data_files d USING (file_id) GROUP BY s.file_id"
    for c in _PROFILED)
