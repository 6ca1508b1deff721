"""Reference SQL (DuckDB dialect) stating what the survey queries return.

Each constant is a complete query over the tables registered as views under
their own names. They are written for clarity, not speed, and serve as the
independent statement of each result that the tests compare against.
The per-column parts are generated from the feature list.
"""

from glycoflow import config as C

_F = list(C.RAW_FEATURES)


def _each(template: str, cols=None, sep: str = ",\n  ") -> str:
    return sep.join(template.format(c=c) for c in (cols or _F))


CLEAN_CTE = (
    "clean AS (SELECT * REPLACE (\n  "
    + _each("CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
    + ") FROM survey_records)"
)

QUARTILES_CTE = (
    "quartiles AS (\n  "
    + _each("SELECT '{c}' AS column_name, count({c}) AS n_values, quantile_cont({c}, 0.25) AS p25, "
            "quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75 FROM clean",
            sep="\n  UNION ALL ")
    + ")"
)

FENCES_CTE = (
    "fences AS (SELECT column_name, p25 AS q1, p75 AS q3, p75 - p25 AS iqr, "
    "p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM quartiles)"
)

REPORT_CTE = (
    "counted AS (\n  "
    + _each("SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < f.lower OR {c} > f.upper) AS outliers, "
            "count(*) AS total_rows FROM clean, (SELECT * FROM fences WHERE column_name = '{c}') f",
            sep="\n  UNION ALL ")
    + "),\nreport AS (SELECT f.*, c.outliers, c.total_rows, "
      "100.0::DOUBLE * c.outliers / c.total_rows AS outlier_pct, "
      "100.0::DOUBLE * c.outliers / c.total_rows > 1 AS capped "
      "FROM fences f JOIN counted c USING (column_name))"
)

CAPPED_CTE = (
    "capped0 AS (SELECT * REPLACE (\n  "
    + _each("CASE WHEN (SELECT capped FROM report WHERE column_name = '{c}') THEN "
            "CASE WHEN {c} < (SELECT lower FROM report WHERE column_name = '{c}') "
            "THEN (SELECT lower FROM report WHERE column_name = '{c}') "
            "WHEN {c} > (SELECT upper FROM report WHERE column_name = '{c}') "
            "THEN (SELECT upper FROM report WHERE column_name = '{c}') ELSE {c} END ELSE {c} END AS {c}")
    + ") FROM clean),\n"
    "capped AS (SELECT *, hrs_exercise_wk * exercise_intensity AS exercise_level FROM capped0)"
)

EDGES_CTE = (
    "edges AS (\n  "
    + _each("SELECT '{c}' AS column_name, [min({c}), quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), "
            "quantile_cont({c}, 0.75), max({c})] AS e FROM capped",
            cols=["weight", "annual_income"], sep="\n  UNION ALL ")
    + ")"
)


def _bin(c: str, labels) -> str:
    e = f"(SELECT e FROM edges WHERE column_name = '{c}')"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} <= {e}[2] THEN '{labels[0]}' "
            f"WHEN {c} <= {e}[3] THEN '{labels[1]}' WHEN {c} <= {e}[4] THEN '{labels[2]}' "
            f"ELSE '{labels[3]}' END")


BINNED_CTE = (
    "binned AS (SELECT *, "
    + _bin("weight", C.BINNED["weight"][1]) + " AS weight_category, "
    + _bin("annual_income", C.BINNED["annual_income"][1]) + " AS income_category FROM capped)"
)

MOMENTS_CTE = (
    "moments AS (\n  "
    + _each("SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS std FROM capped",
            cols=list(C.SCALED_FEATURES), sep="\n  UNION ALL ")
    + ")"
)


def _scaled(c: str) -> str:
    m = f"(SELECT mean FROM moments WHERE column_name = '{c}')"
    s = f"(SELECT CASE WHEN std = 0 OR std IS NULL THEN 1 ELSE std END FROM moments WHERE column_name = '{c}')"
    return f"({c} - {m}) / {s} AS {c}"


INDICATORS_SQL = ",\n  ".join(
    f"coalesce(({cat} = '{level}')::INT, 0) AS {C.indicator_name(cat, level)}"
    for cat, labels in (C.BINNED["weight"], C.BINNED["annual_income"]) for level in labels[1:]
)

PREPARED_CTE = (
    "prepared AS (SELECT record_id, "
    + ", ".join(_scaled(c) for c in C.SCALED_FEATURES)
    + ",\n  " + INDICATORS_SQL + ", is_diabetic FROM binned)"
)

FIT_CTES = ",\n".join([CLEAN_CTE, QUARTILES_CTE, FENCES_CTE, REPORT_CTE, CAPPED_CTE])
ALL_CTES = ",\n".join([FIT_CTES, EDGES_CTE, BINNED_CTE, MOMENTS_CTE, PREPARED_CTE])

QUANTILES_SQL = f"WITH {CLEAN_CTE},\n{QUARTILES_CTE}\nSELECT * FROM quartiles"

OUTLIER_REPORT_SQL = (
    f"WITH {FIT_CTES}\nSELECT column_name, q1, q3, iqr, lower, upper, outliers, total_rows, "
    "outlier_pct, capped FROM report"
)

CAP_OUTLIERS_SQL = (
    f"WITH {FIT_CTES}\nSELECT record_id, {', '.join(_F)}, is_diabetic FROM capped"
)

QUANTILE_BINS_SQL = (
    f"WITH {FIT_CTES},\n{EDGES_CTE},\n{BINNED_CTE}\n"
    "SELECT record_id, weight_category, income_category FROM binned"
)

EXERCISE_LEVEL_SQL = f"WITH {FIT_CTES}\nSELECT record_id, exercise_level FROM capped"

ONE_HOT_BINS_SQL = (
    f"WITH {FIT_CTES},\n{EDGES_CTE},\n{BINNED_CTE}\nSELECT record_id,\n  {INDICATORS_SQL} FROM binned"
)

STANDARDIZE_SQL = (
    f"WITH {FIT_CTES},\n{MOMENTS_CTE}\nSELECT record_id, "
    + ", ".join(_scaled(c) for c in C.SCALED_FEATURES) + " FROM capped"
)

FIT_PREPARATION_STATE_SQL = (
    f"WITH {FIT_CTES},\n{EDGES_CTE},\n{MOMENTS_CTE},\n"
    "names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(C.SCALED_FEATURES))
    + ") t(column_name, position))\n"
    "SELECT n.column_name, n.position::INT AS position, r.lower, r.upper, coalesce(r.capped, false) AS capped, "
    "e.e AS edges, m.mean, m.std FROM names n LEFT JOIN report r USING (column_name) "
    "LEFT JOIN edges e USING (column_name) LEFT JOIN moments m USING (column_name)"
)

CAPPED_CALORIES_BY_WEIGHT_BIN_SQL = (
    f"WITH {FIT_CTES},\n{EDGES_CTE},\n{BINNED_CTE}\n"
    "SELECT weight_category, count(*) AS rows, avg(calories_wk) AS mean_calories_wk, "
    "avg(is_diabetic::DOUBLE) AS positive_rate FROM binned WHERE weight_category IS NOT NULL "
    "GROUP BY weight_category"
)

POSITIVE_RATE_BY_INCOME_BIN_SQL = (
    f"WITH {FIT_CTES},\n{EDGES_CTE},\n{BINNED_CTE}\n"
    "SELECT income_category, count(*) AS rows, count(*) FILTER (WHERE is_diabetic = 1) AS positives, "
    "CASE WHEN count(is_diabetic) = 0 THEN NULL ELSE "
    "(count(*) FILTER (WHERE is_diabetic = 1))::DOUBLE / count(is_diabetic) END AS positive_rate, "
    "avg(annual_income) AS mean_annual_income FROM binned WHERE income_category IS NOT NULL "
    "GROUP BY income_category"
)

# Split sizes follow from the quota rule alone, so they can be stated in SQL.
SPLIT_REPORT_SQL = """
WITH strata AS (SELECT is_diabetic, count(*) AS n_c FROM survey_records GROUP BY is_diabetic),
tot AS (SELECT sum(n_c)::BIGINT AS n, sum(n_c)::BIGINT - ceil(sum(n_c) / 5.0)::BIGINT AS t FROM strata),
base AS (SELECT s.is_diabetic, s.n_c, (s.n_c * tot.t) // tot.n AS fl,
                (s.n_c * tot.t) % tot.n AS rem, tot.t FROM strata s, tot),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, is_diabetic ASC NULLS LAST) AS r,
                  t - sum(fl) OVER () AS lft FROM base),
quota AS (SELECT is_diabetic, n_c, fl + CASE WHEN r <= lft THEN 1 ELSE 0 END AS train FROM ranked)
SELECT 'train' AS split, is_diabetic, train AS row_count FROM quota WHERE train > 0
UNION ALL
SELECT 'test', is_diabetic, n_c - train FROM quota WHERE n_c - train > 0
"""

TABLE_OVERVIEW_SQL = """
SELECT column_index::INT AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM survey_records) AS row_count
FROM duckdb_columns() WHERE table_name = 'survey_records'
"""

PREVIEW_SQL = "SELECT * FROM survey_records ORDER BY record_id, loaded_at LIMIT 5"

_NUMERIC = ["record_id", "file_id", "participant_id"] + _F + ["is_diabetic"]

DESCRIBE_SQL = (
    "WITH clean AS (SELECT * REPLACE (\n  "
    + _each("CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
    + ") FROM survey_records)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min, "
        f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM clean"
        for c in _NUMERIC)
)

FEATURE_RANGES_SQL = (
    f"WITH {FIT_CTES}\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, min({c}) AS min, max({c}) AS max, avg({c}) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std FROM {src}"
        for c, src in [(c, "clean") for c in _F] + [("exercise_level", "capped")])
)

_ALL_COLS = ["record_id", "file_id", "site_code", "participant_id", "collected_at", "loaded_at"] + _F + ["is_diabetic"]

MISSING_COUNTS_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in _F else "") + ") AS missing FROM survey_records"
        for c in _ALL_COLS)
    + ") WHERE missing > 0"
)

CLASS_DISTRIBUTION_SQL = """
SELECT 'is_diabetic' AS label_column, is_diabetic AS label_value, count(*) AS row_count
FROM survey_records WHERE is_diabetic IS NOT NULL GROUP BY is_diabetic
"""

POSITIVE_RATE_SQL = """
SELECT count(is_diabetic) AS labelled_rows, count(*) FILTER (WHERE is_diabetic = 1) AS positives,
       CASE WHEN count(is_diabetic) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_diabetic = 1))::DOUBLE / count(is_diabetic) END AS positive_rate
FROM survey_records
"""

SELECT_NUMERIC_SQL = """
SELECT column_index::INT AS position, column_name FROM duckdb_columns()
WHERE table_name = 'survey_records' AND data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AND column_name <> 'is_diabetic'
"""

_CORR_COLS = _F + ["is_diabetic"]


def _corr_pair(a: str, b: str, src: str) -> str:
    if a == b:
        return (f"SELECT '{a}' AS col_a, '{a}' AS col_b, CASE WHEN var_pop({a}) > 0 THEN 1.0::DOUBLE END AS corr "
                f"FROM {src}")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS corr FROM {src} "
            f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL")


CORRELATION_MATRIX_SQL = (
    f"WITH {CLEAN_CTE}\n" + "\nUNION ALL ".join(_corr_pair(a, b, "clean") for a in _CORR_COLS for b in _CORR_COLS)
)

_TARGET_CORR = (
    f"WITH {FIT_CTES},\ncorrs AS (\n  "
    + "\n  UNION ALL ".join(_corr_pair(c, "is_diabetic", "capped").replace("col_a", "column_name")
                            .replace(", 'is_diabetic' AS col_b", "") for c in C.SCALED_FEATURES)
    + ")\n"
)

TARGET_CORRELATIONS_SQL = (
    _TARGET_CORR
    + "SELECT column_name, corr, row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name)::INT AS rank FROM corrs"
)

TOP_CORRELATES_SQL = (
    _TARGET_CORR
    + "SELECT * FROM (SELECT 'positive' AS direction, row_number() OVER (ORDER BY corr DESC, column_name)::INT AS rank, "
      "column_name, corr FROM corrs WHERE corr IS NOT NULL) WHERE rank <= 3\nUNION ALL\n"
      "SELECT * FROM (SELECT 'negative' AS direction, row_number() OVER (ORDER BY corr ASC, column_name)::INT AS rank, column_name, corr "
      "FROM corrs WHERE corr IS NOT NULL) WHERE rank <= 3"
)

DATASET_SUMMARY_SQL = """
SELECT count(*) AS n_rows, 15 AS n_columns_before_encoding, 12 AS n_features,
       avg(is_diabetic::DOUBLE) * 100 AS positive_pct FROM survey_records
"""

_SITE = "upper(trim(site_code, ' \t\r\n'))"

POSITIVE_RATE_BY_SITE_SQL = f"""
SELECT {_SITE} AS site, count(*) AS rows, count(is_diabetic) AS labelled_rows,
       count(*) FILTER (WHERE is_diabetic = 1) AS positives,
       CASE WHEN count(is_diabetic) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_diabetic = 1))::DOUBLE / count(is_diabetic) END AS positive_rate
FROM survey_records GROUP BY 1
"""

OUTLIERS_BY_SITE_SQL = (
    f"WITH {CLEAN_CTE},\n{QUARTILES_CTE},\n{FENCES_CTE}\n"
    + "\nUNION ALL ".join(
        f"SELECT {_SITE} AS site, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} < f.lower OR {c} > f.upper) AS outliers, "
        f"100.0::DOUBLE * count(*) FILTER (WHERE {c} < f.lower OR {c} > f.upper) / count(*) AS outlier_pct "
        f"FROM clean, (SELECT * FROM fences WHERE column_name = '{c}') f GROUP BY 1"
        for c in _F)
)

MONTHLY_FEATURE_PROFILE_SQL = (
    f"WITH {CLEAN_CTE}\n"
    + "\nUNION ALL ".join(
        f"SELECT strftime(collected_at, '%Y-%m') AS month, '{c}' AS column_name, count({c}) AS non_missing, "
        f"avg({c}::DOUBLE) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std "
        f"FROM clean GROUP BY 1"
        for c in _F + ["is_diabetic"])
)

DATASET_ROWS_SQL = "SELECT count(*) AS n FROM survey_records"
