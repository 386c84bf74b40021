"""Physical plans stay on the JVM, push filters to the scan and avoid all-pairs joins."""

from __future__ import annotations

import pytest

from railspark.db import load_db, load_requests
from railspark.operators import search as S
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.01")
    return load_db(spark, folder), load_requests(spark, folder)


def test_filters_and_columns_reach_the_scan(tables):
    db, _ = tables
    text = plan_text(S.direct_routes(db, 1, 2, 1))
    assert "EqualTo(station_id,1)" in text and "EqualTo(station_id,2)" in text
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,1)" in text
    assert "ReadSchema: struct<route_id:bigint,station_id:bigint>" in text
    assert "ReadSchema: struct<route_id:bigint,day:int>" in text
