"""Runnable reservation summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import sketches as X
from railspark.plans.common import db_of


def approx_distinct_customers_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers of every route."""
    return X.approx_distinct_customers_per_route(db_of(spark, data_dir))


# The distinct count is exact, so this states its result precisely.
APPROX_DISTINCT_CUSTOMERS_PER_ROUTE_SQL = """
SELECT route_id, CAST(count(DISTINCT customer_id) AS DOUBLE) AS n_customers_est
FROM rail_reservation WHERE route_id IS NOT NULL GROUP BY route_id"""


def approx_route_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price of every route."""
    return X.approx_route_price_quantiles(db_of(spark, data_dir))


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes holding at least one percent of all reservations."""
    return X.heavy_hitter_routes(db_of(spark, data_dir))


HEAVY_HITTER_ROUTES_SQL = """
SELECT route_id, count(*) AS n_est FROM rail_reservation WHERE route_id IS NOT NULL
GROUP BY route_id HAVING count(*) * 100 >= (SELECT count(*) FROM rail_reservation)"""
