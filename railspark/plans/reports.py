"""Runnable booking reports, with their result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import reports as R
from railspark.plans.common import db_of, requests_of


def reservation_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reservation with its tickets and earliest weekly departure."""
    return R.reservation_status_report(db_of(spark, data_dir))


RESERVATION_STATUS_REPORT_SQL = """WITH
t AS (SELECT reservation_id, count(*) AS n FROM rail_ticket GROUP BY reservation_id),
d AS (SELECT route_id, train_id, count(*) AS n, min(day * 100000 + time_s) AS k
      FROM (SELECT DISTINCT route_id, train_id, day, time_s FROM rail_schedule
            WHERE day IS NOT NULL AND time_s IS NOT NULL) x
      GROUP BY route_id, train_id)
SELECT r.reservation_id, r.customer_id, r.route_id, r.train_id, r.price,
       coalesce(t.n, 0) AS n_tickets, coalesce(d.n, 0) AS n_departures,
       CAST(d.k // 100000 AS INTEGER) AS dep_day, CAST(d.k % 100000 AS INTEGER) AS dep_time_s
FROM rail_reservation r LEFT JOIN t ON t.reservation_id = r.reservation_id
LEFT JOIN d ON d.route_id = r.route_id AND d.train_id = r.train_id"""

# Reservations flagged as ticketed.
_TICKETED_CTE = """tk AS (SELECT DISTINCT reservation_id FROM rail_ticket
                  WHERE reservation_id IS NOT NULL),
rt AS (SELECT r.*, tk.reservation_id IS NOT NULL AS ticketed
       FROM rail_reservation r LEFT JOIN tk ON tk.reservation_id = r.reservation_id)"""


def customer_booking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations, ticketed reservations and ticketed value of every customer."""
    return R.customer_booking_summary(db_of(spark, data_dir))


CUSTOMER_BOOKING_SUMMARY_SQL = f"""WITH {_TICKETED_CTE},
a AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE ticketed) AS nt,
             sum(CASE WHEN ticketed THEN price END) AS v FROM rt GROUP BY customer_id)
SELECT c.id AS customer_id, coalesce(a.n, 0) AS n_reservations, coalesce(a.nt, 0) AS n_ticketed,
       CAST(coalesce(a.v, 0) AS BIGINT) AS ticketed_value
FROM rail_customer c LEFT JOIN a ON a.customer_id = c.id"""


def departure_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations, ticketed reservations and ticketed value of every departure pair."""
    return R.departure_load(db_of(spark, data_dir))


DEPARTURE_LOAD_SQL = f"""WITH {_TICKETED_CTE},
a AS (SELECT route_id, train_id, count(*) AS n, count(*) FILTER (WHERE ticketed) AS nt,
             sum(CASE WHEN ticketed THEN price END) AS v FROM rt GROUP BY route_id, train_id),
p AS (SELECT DISTINCT route_id, train_id FROM rail_schedule)
SELECT p.route_id, p.train_id, coalesce(a.n, 0) AS n_reservations,
       coalesce(a.nt, 0) AS n_ticketed, CAST(coalesce(a.v, 0) AS BIGINT) AS ticketed_value
FROM p LEFT JOIN a ON a.route_id = p.route_id AND a.train_id = p.train_id"""


def request_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests per kind and hour, calls and deliveries apart."""
    return R.request_volume_by_hour(requests_of(spark, data_dir))


REQUEST_VOLUME_BY_HOUR_SQL = """
SELECT kind, date_trunc('hour', issued_at) AS hour, count(DISTINCT request_seq) AS n_requests,
       count(*) AS n_rows
FROM booking_requests GROUP BY kind, date_trunc('hour', issued_at)"""


def route_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price statistics of every route, beside the approximate quantiles."""
    return R.route_price_summary(db_of(spark, data_dir))


ROUTE_PRICE_SUMMARY_SQL = """
SELECT route_id, count(*) AS n_reservations, count(price) AS n_priced, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price
FROM rail_reservation WHERE route_id IS NOT NULL GROUP BY route_id"""


def unpaid_exposure_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unticketed reservations and their value per departure weekday."""
    return R.unpaid_exposure_by_weekday(db_of(spark, data_dir))


UNPAID_EXPOSURE_BY_WEEKDAY_SQL = """WITH
u AS (SELECT * FROM rail_reservation r
      WHERE NOT EXISTS (SELECT 1 FROM rail_ticket t WHERE t.reservation_id = r.reservation_id)),
d AS (SELECT DISTINCT route_id, train_id, day FROM rail_schedule WHERE day IS NOT NULL)
SELECT d.day, count(*) AS n_unpaid, CAST(coalesce(sum(u.price), 0) AS BIGINT) AS unpaid_value
FROM u JOIN d ON u.route_id = d.route_id AND u.train_id = d.train_id GROUP BY d.day"""
