"""Each report with a check SQL file returns exactly the rows DuckDB computes for it."""

from __future__ import annotations

import pytest

from aerocast import jobs, sql
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sql.names())
def test_report_matches_its_sql(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(df, con, sql.load(name))
