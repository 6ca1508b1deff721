"""Data-file discovery and per-file profiles against reference SQL."""

import os

import pytest

from glycoflow.plans import files as Fq
from glycoflow.plans import files_sql as Q
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

CASES = [
    (Fq.discover_files, Q.DISCOVER_FILES_SQL),
    (Fq.explore_data_files, Q.EXPLORE_DATA_FILES_SQL),
    (Fq.correlation_by_file, Q.CORRELATION_BY_FILE_SQL),
    (Fq.missing_by_file, Q.MISSING_BY_FILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, d), duck(d), sql, rel=1e-7, abs_=1e-9)
