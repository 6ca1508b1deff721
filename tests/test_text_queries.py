"""Text-export parsing and saved-state preparation against reference SQL."""

import os

import pytest

from glycoflow.plans import text as T
from glycoflow.plans import text_sql as Q
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

CASES = [
    (T.coerce_numeric, Q.COERCE_NUMERIC_SQL),
    (T.fill_missing, Q.FILL_MISSING_SQL),
    (T.text_parse_report, Q.TEXT_PARSE_REPORT_SQL),
    (T.describe_text, Q.DESCRIBE_TEXT_SQL),
    (T.prepare_with_saved_state, Q.PREPARE_WITH_SAVED_STATE_SQL),
    (T.score_text_export, Q.SCORE_TEXT_EXPORT_SQL),
    (T.write_splits, Q.WRITE_SPLITS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, d), duck(d), sql, rel=1e-7, abs_=1e-9)


def test_parse_number_cases(spark):
    from pyspark.sql import functions as F
    from glycoflow.functions.columns import parse_number
    cells = [" 1.5 ", "1e3", "abc", "1d", "", "0x1p3", "+4", ".5", "1,000", "NaN", "1.5\t", "１", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number(F.col("c"))).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, 4.0, 0.5, None, None, 1.5, None, None]
