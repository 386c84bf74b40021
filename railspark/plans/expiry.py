"""Runnable expiry and line-change jobs, with their result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import expiry as T
from railspark.plans.common import EXPIRY_AS_OF, EXPIRY_DOW, EXPIRY_SECS, db_of, requests_of, run_dir
from railspark.schema import TABLES

_UNTICKETED_SQL = """NOT EXISTS (SELECT 1 FROM rail_ticket t
                                 WHERE t.reservation_id = r.reservation_id)"""


def expire_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel unticketed reservations departing within two hours of Monday 08:00.

    The cancelled rows and the reservation table without them are written to
    a fresh folder below the shared folder.
    """
    db = db_of(spark, data_dir)
    expiry = T.apply_expiry(db, EXPIRY_AS_OF)
    out = run_dir(spark, "expire_reservations")
    expiry.cancelled.write.mode("overwrite").parquet(f"{out}/cancelled")
    cancelled = spark.read.schema(TABLES["rail_reservation"][1]).parquet(f"{out}/cancelled")
    (db.reservation.join(cancelled.select("reservation_id"), "reservation_id", "left_anti")
     .write.mode("overwrite").parquet(f"{out}/rail_reservation"))
    return cancelled


EXPIRE_RESERVATIONS_SQL = f"""
SELECT r.* FROM rail_reservation r
WHERE {_UNTICKETED_SQL}
  AND EXISTS (SELECT 1 FROM rail_schedule s
              WHERE s.route_id = r.route_id AND s.train_id = r.train_id
                AND s.day IS NOT NULL AND s.time_s IS NOT NULL
                AND ((s.day - {EXPIRY_DOW} + 7) % 7) * 86400 + s.time_s < {EXPIRY_SECS} + 7200)"""


def expire_reservations_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy expiry: every unticketed Monday departure, whatever the time."""
    return T.expire_reservations(db_of(spark, data_dir), EXPIRY_AS_OF, literal=True)


EXPIRE_RESERVATIONS_LITERAL_SQL = f"""
SELECT r.* FROM rail_reservation r
WHERE {_UNTICKETED_SQL}
  AND EXISTS (SELECT 1 FROM rail_schedule s
              WHERE s.route_id = r.route_id AND s.train_id = r.train_id
                AND s.day = {EXPIRY_DOW})"""


def line_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations on routes touching lines whose limit the logged updates change."""
    return T.line_change_impact(db_of(spark, data_dir), requests_of(spark, data_dir))


# Reservations on routes touching the lines of ``ch``.
IMPACT_SQL = """
SELECT DISTINCT ls.line_id, rs.route_id, r.reservation_id
FROM ch JOIN rail_line_station ls ON ls.line_id = ch.line_id
JOIN rail_route_station rs ON rs.station_id = ls.station_id
JOIN rail_reservation r ON r.route_id = rs.route_id"""

LINE_CHANGE_IMPACT_SQL = f"""WITH
u AS (SELECT DISTINCT ON (request_seq) * FROM booking_requests
      WHERE kind = 'update_rail_line' AND line_id IN (SELECT line_id FROM rail_line)),
last AS (SELECT line_id, speed_limit FROM (
           SELECT *, row_number() OVER (PARTITION BY line_id
                                        ORDER BY issued_at DESC, request_seq DESC) AS rn
           FROM u) x WHERE rn = 1),
ch AS (SELECT l.line_id FROM rail_line l JOIN last ON l.line_id = last.line_id
       WHERE l.speed_limit IS DISTINCT FROM last.speed_limit)
{IMPACT_SQL}"""
