"""Sketch results stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from railspark.db import load_db
from railspark.operators import sketches as X
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(spark, request):
    return load_db(spark, data_dir(request.param))


def test_distinct_customers_within_five_percent(db):
    exact = dict(db.reservation.filter(F.col("route_id").isNotNull()).groupBy("route_id")
                 .agg(F.count_distinct("customer_id")).collect())
    est = dict(X.approx_distinct_customers_per_route(db).collect())
    assert set(est) == set(exact)
    for route, n in exact.items():
        assert abs(est[route] - n) <= 0.05 * n, (route, n, est[route])


def test_price_quantiles_within_rank_error(db):
    prices = {}
    for r in db.reservation.filter("route_id IS NOT NULL AND price IS NOT NULL").collect():
        prices.setdefault(r["route_id"], []).append(r["price"])
    got = {r["route_id"]: (r["p50"], r["p90"]) for r in X.approx_route_price_quantiles(db).collect()}
    assert set(got) == set(prices)
    for route, values in prices.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[route]):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (route, q, v)


def test_heavy_hitters(db):
    total = db.reservation.count()
    counts = dict(db.reservation.filter(F.col("route_id").isNotNull())
                  .groupBy("route_id").count().collect())
    got = dict(X.heavy_hitter_routes(db).collect())
    assert {r for r, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[r] >= 0.009 * total for r in got)
    assert all(abs(got[r] - counts[r]) <= 0.001 * total for r in got)
