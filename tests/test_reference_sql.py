"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from newsfunnel import jobs
from newsfunnel.reference_sql import reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck(tables_dir).execute(SQL[name])
    names = [d[0] for d in expected.description]
    assert df.columns == names, f"{name}: columns {df.columns} != {names}"
    assert_same(df.collect(), expected.fetchall(), name)
