"""Every job that has result SQL returns the same rows as that SQL, on two table sets."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import table_sets, tables_dir
from voxtally.plans import jobs
from voxtally.resultsql import all_result_sql

RESULT_SQL = all_result_sql()


@pytest.mark.parametrize("tables", table_sets())
@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_result_sql(spark, name, tables):
    folder = tables_dir(tables)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, folder, RESULT_SQL[name])
