"""Every job that carries reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from railspark.plans.catalog import jobs_with_sql
from tests.conftest import data_dir
from tests.oracle import diff, duck, spark_rows, sql_rows

JOBS = jobs_with_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    job, sql = JOBS[name]
    folder = data_dir(scale)
    df = job(spark, folder)
    got = spark_rows(df)
    want = sql_rows(duck(folder), sql)
    assert got == want, diff(got, want)
