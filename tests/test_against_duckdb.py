"""Each exactly defined report, computed by Spark, equals its DuckDB statement.

The DuckDB statements are written independently of the Spark plans and run
over the same raw tables, including the odd sample with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import as_bag, duck_views
from shoplens import jobs
from shoplens.reference_sql import reference_sql

REPORTS = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_duckdb(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    got = as_bag(df.collect())
    cur = duck.execute(reference_sql()[name])
    want = as_bag(cur.fetchall())
    assert df.columns == [c[0] for c in cur.description]
    assert got == want
