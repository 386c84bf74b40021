"""Per-route summaries of the reservation table: distinct customers, price
quantiles, heavy hitters.

Each is an aggregation that combines map-side, so a route holding a large
share of reservations costs one partial row or summary per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct_customers_per_route(db: RailDB) -> DataFrame:
    """(route_id, n_customers_est): distinct non-null customers per route.

    Counted exactly in two aggregations: distinct (route, customer) pairs,
    de-duplicated map-side, then a count per route. Routes are many and
    mostly small, where a HyperLogLog sketch per route would both cost a
    fixed buffer of registers per route and task and miss small counts by
    one (a 5% error at 20 customers); the pair shuffle carries at most one
    row per reservation and a repeated customer (such as a group account)
    collapses before it.
    """
    pairs = (db.reservation.filter(F.col("route_id").isNotNull() & F.col("customer_id").isNotNull())
             .select("route_id", "customer_id").distinct())
    routes = db.reservation.filter(F.col("route_id").isNotNull()).select("route_id").distinct()
    counts = pairs.groupBy("route_id").agg(F.count("*").alias("n"))
    return (routes.join(counts, "route_id", "left")
            .select("route_id", F.coalesce("n", F.lit(0)).cast("double").alias("n_customers_est")))


def approx_route_price_quantiles(db: RailDB, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(route_id, p50, p90) of non-null prices, each an observed price."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (db.reservation.filter(F.col("route_id").isNotNull() & F.col("price").isNotNull())
            .groupBy("route_id").agg(q.alias("q"))
            .select("route_id", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def heavy_hitter_routes(db: RailDB, share_pct: int = 1) -> DataFrame:
    """Routes holding at least ``share_pct`` percent of all reservations, with counts.

    Counts are exact partial aggregates; the total is a scalar subquery, so
    the threshold needs no join.
    """
    total = db.reservation.select(F.count("*")).scalar()
    return (db.reservation.filter(F.col("route_id").isNotNull())
            .groupBy("route_id").agg(F.count("*").alias("n_est"))
            .filter(F.col("n_est") * 100 >= total * share_pct))
