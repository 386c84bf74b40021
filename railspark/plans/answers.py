"""Runnable batch answers to the logged search requests, with result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import answers as A
from railspark.plans.common import db_of, requests_of


def answer_direct_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes for every logged single-route trip search."""
    return A.answer_direct_trip_requests(db_of(spark, data_dir), requests_of(spark, data_dir))


ANSWER_DIRECT_TRIP_REQUESTS_SQL = """WITH q AS (
  SELECT DISTINCT request_seq, station_id AS o, dest_station_id AS d, day FROM booking_requests
  WHERE kind = 'single_route_trip' AND station_id IS NOT NULL AND dest_station_id IS NOT NULL
    AND day IS NOT NULL)
SELECT DISTINCT q.request_seq, a.route_id
FROM q JOIN rail_route_station a ON a.station_id = q.o
JOIN rail_route_station b ON b.route_id = a.route_id AND b.station_id = q.d
JOIN rail_schedule s ON s.route_id = a.route_id AND s.day = q.day"""


def answer_connecting_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of two-route trips for every logged combination-route search."""
    return A.answer_connecting_trip_requests(db_of(spark, data_dir), requests_of(spark, data_dir))


ANSWER_CONNECTING_TRIP_REQUESTS_SQL = """WITH
q AS (SELECT DISTINCT request_seq, station_id AS o, dest_station_id AS d, day
      FROM booking_requests WHERE kind = 'combination_route_trip'),
run AS (SELECT DISTINCT route_id, day FROM rail_schedule),
rs AS (SELECT DISTINCT route_id, station_id FROM rail_route_station),
a AS (SELECT DISTINCT q.request_seq, x.route_id, y.station_id AS t
      FROM q JOIN rs x ON x.station_id = q.o
      JOIN run ON run.route_id = x.route_id AND run.day = q.day
      JOIN rs y ON y.route_id = x.route_id
      WHERE y.station_id <> q.o AND y.station_id <> q.d),
b AS (SELECT DISTINCT q.request_seq, x.route_id, y.station_id AS t
      FROM q JOIN rs x ON x.station_id = q.d
      JOIN run ON run.route_id = x.route_id AND run.day = q.day
      JOIN rs y ON y.route_id = x.route_id
      WHERE y.station_id <> q.o AND y.station_id <> q.d),
trips AS (SELECT a.request_seq, count(*) AS n FROM a
          JOIN b ON a.request_seq = b.request_seq AND a.t = b.t AND a.route_id <> b.route_id
          GROUP BY a.request_seq)
SELECT s.request_seq, coalesce(trips.n, 0) AS n_trips
FROM (SELECT DISTINCT request_seq FROM q) s LEFT JOIN trips ON trips.request_seq = s.request_seq"""


def answer_station_train_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains for every logged trains-through-station search."""
    return A.answer_station_train_requests(db_of(spark, data_dir), requests_of(spark, data_dir))


ANSWER_STATION_TRAIN_REQUESTS_SQL = """WITH q AS (
  SELECT DISTINCT request_seq, station_id, day, time_s FROM booking_requests
  WHERE kind = 'train_passes_thru_station')
SELECT DISTINCT q.request_seq, s.train_id
FROM q JOIN rail_schedule s ON s.day = q.day AND s.time_s = q.time_s
JOIN rail_route_station rs ON rs.route_id = s.route_id AND rs.station_id = q.station_id
WHERE s.train_id IN (SELECT id FROM rail_train)"""


def answer_timetable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures for every logged route timetable request."""
    return A.answer_timetable_requests(db_of(spark, data_dir), requests_of(spark, data_dir))


ANSWER_TIMETABLE_REQUESTS_SQL = """WITH q AS (
  SELECT DISTINCT request_seq, route_id FROM booking_requests
  WHERE kind = 'route_schedule_display' AND route_id IS NOT NULL)
SELECT DISTINCT q.request_seq, s.day, s.time_s, s.train_id
FROM q JOIN rail_schedule s ON s.route_id = q.route_id"""


def answer_availability_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and stop flags for every logged route availability request."""
    return A.answer_availability_requests(db_of(spark, data_dir), requests_of(spark, data_dir))


ANSWER_AVAILABILITY_REQUESTS_SQL = """WITH q AS (
  SELECT DISTINCT request_seq, route_id, day, time_s FROM booking_requests
  WHERE kind = 'route_availability')
SELECT DISTINCT q.request_seq, s.train_id, rs.station_id, rs.stops
FROM q JOIN rail_schedule s ON s.route_id = q.route_id AND s.day = q.day AND s.time_s = q.time_s
JOIN rail_route_station rs ON rs.route_id = q.route_id"""
