"""Runnable trip and advanced network searches, with their result SQL.

Each ``*_SQL`` constant states, over tables registered as views under their
own names, exactly the rows the job beside it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import search as S
from railspark.plans.common import (BUSIEST_ROUTE_SLOT_CTE, BUSIEST_ROUTE_CTE, HUB_SLOT_CTE,
                                    HUB_STATION, SEARCH_DAY, STOP_SHARE_PCT, TRIP_PARAMS_CTE,
                                    busiest_other_station, busiest_route, db_of, first_slot,
                                    hub_slot)


def direct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-route trips from the hub to the busiest other station on Monday."""
    db = db_of(spark, data_dir)
    return S.direct_routes(db, HUB_STATION, busiest_other_station(db), SEARCH_DAY)


DIRECT_ROUTES_SQL = f"""WITH {TRIP_PARAMS_CTE}
SELECT DISTINCT a.route_id FROM rail_route_station a, p
WHERE a.station_id = p.origin
  AND a.route_id IN (SELECT x.route_id FROM rail_route_station x, p WHERE x.station_id = p.dest)
  AND a.route_id IN (SELECT s.route_id FROM rail_schedule s, p WHERE s.day = p.day)"""


def direct_routes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy single-route search for the same trip: the origin's running routes
    whenever any route passes the destination."""
    db = db_of(spark, data_dir)
    return S.direct_routes(db, HUB_STATION, busiest_other_station(db), SEARCH_DAY, literal=True)


DIRECT_ROUTES_LITERAL_SQL = f"""WITH {TRIP_PARAMS_CTE}
SELECT DISTINCT a.route_id FROM rail_route_station a, p
WHERE a.station_id = p.origin
  AND a.route_id IN (SELECT s.route_id FROM rail_schedule s, p WHERE s.day = p.day)
  AND EXISTS (SELECT 1 FROM rail_route_station x, p WHERE x.station_id = p.dest)"""


def connecting_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-route trips from the hub to the busiest other station on Monday."""
    db = db_of(spark, data_dir)
    return S.connecting_routes(db, HUB_STATION, busiest_other_station(db), SEARCH_DAY)


CONNECTING_ROUTES_SQL = f"""WITH {TRIP_PARAMS_CTE},
run AS (SELECT DISTINCT s.route_id FROM rail_schedule s, p WHERE s.day = p.day),
a AS (SELECT DISTINCT rs.route_id, rs.station_id FROM rail_route_station rs
      WHERE rs.route_id IN (SELECT x.route_id FROM rail_route_station x, p WHERE x.station_id = p.origin)
        AND rs.route_id IN (SELECT route_id FROM run)),
b AS (SELECT DISTINCT rs.route_id, rs.station_id FROM rail_route_station rs
      WHERE rs.route_id IN (SELECT x.route_id FROM rail_route_station x, p WHERE x.station_id = p.dest)
        AND rs.route_id IN (SELECT route_id FROM run))
SELECT a.route_id AS first_route_id, a.station_id AS transfer_station_id,
       b.route_id AS second_route_id
FROM a JOIN b ON a.station_id = b.station_id, p
WHERE a.route_id <> b.route_id AND a.station_id <> p.origin AND a.station_id <> p.dest"""


def trains_through_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains through the hub at its busiest weekly departure slot."""
    db = db_of(spark, data_dir)
    day, time_s = hub_slot(db)
    return S.trains_through_station(db, HUB_STATION, day, time_s)


TRAINS_THROUGH_STATION_SQL = f"""WITH {HUB_SLOT_CTE}
SELECT t.* FROM rail_train t WHERE t.id IN (
  SELECT s.train_id FROM rail_schedule s, p WHERE s.day = p.day AND s.time_s = p.time_s
    AND s.route_id IN (SELECT x.route_id FROM rail_route_station x, p WHERE x.station_id = p.station))"""


def multi_line_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes touching two or more rail lines."""
    return S.multi_line_routes(db_of(spark, data_dir))


MULTI_LINE_ROUTES_SQL = """
SELECT rs.route_id, count(DISTINCT ls.line_id) AS n_lines
FROM rail_route_station rs JOIN rail_line_station ls ON rs.station_id = ls.station_id
GROUP BY rs.route_id HAVING count(DISTINCT ls.line_id) > 1"""


def multi_line_routes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy multi-line search: joined rows, not distinct lines."""
    return S.multi_line_routes(db_of(spark, data_dir), literal=True)


MULTI_LINE_ROUTES_LITERAL_SQL = """
SELECT rs.route_id, count(*) AS n_rows
FROM rail_route_station rs JOIN rail_line_station ls ON rs.station_id = ls.station_id
GROUP BY rs.route_id HAVING count(*) > 1"""


def rank_multi_route_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on more than one route, ranked by their number of routes."""
    return S.rank_multi_route_trains(db_of(spark, data_dir))


RANK_MULTI_ROUTE_TRAINS_SQL = """WITH n AS (
  SELECT train_id, count(DISTINCT route_id) AS n_routes FROM rail_schedule
  GROUP BY train_id HAVING count(DISTINCT route_id) > 1),
k AS (SELECT t.*, n.n_routes FROM rail_train t JOIN n ON t.id = n.train_id)
SELECT k.*, CAST(rank() OVER (ORDER BY n_routes DESC) AS INTEGER) AS rank FROM k"""

# Per route: its sorted station set, and its stop set as text.
ROUTE_SETS_CTE = """per AS (SELECT route_id, station_id, bool_or(coalesce(stops, false)) AS st
  FROM rail_route_station GROUP BY route_id, station_id),
sets AS (SELECT route_id, list(station_id ORDER BY station_id) AS ss,
  coalesce(string_agg(CAST(station_id AS VARCHAR), ',' ORDER BY station_id)
           FILTER (WHERE st), '') AS sp
  FROM per GROUP BY route_id)"""


def same_stations_different_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes sharing their station set with a route that stops differently."""
    return S.same_stations_different_stops(db_of(spark, data_dir))


SAME_STATIONS_DIFFERENT_STOPS_SQL = f"""WITH {ROUTE_SETS_CTE}
SELECT route_id FROM sets
WHERE ss IN (SELECT ss FROM sets GROUP BY ss HAVING count(DISTINCT sp) > 1)"""


def stop_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes grouped by station set, with their number of stop patterns."""
    return S.stop_pattern_groups(db_of(spark, data_dir))


STOP_PATTERN_GROUPS_SQL = f"""WITH {ROUTE_SETS_CTE}
SELECT ss AS station_set, count(*) AS n_routes, count(DISTINCT sp) AS n_stop_sets
FROM sets GROUP BY ss"""


def stations_served_by_all_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that every train passes on some scheduled route."""
    return S.stations_served_by_all_trains(db_of(spark, data_dir))


STATIONS_SERVED_BY_ALL_TRAINS_SQL = """WITH st AS (
  SELECT DISTINCT rs.station_id, s.train_id
  FROM rail_route_station rs JOIN rail_schedule s ON rs.route_id = s.route_id
  WHERE s.train_id IN (SELECT id FROM rail_train)),
c AS (SELECT station_id, count(*) AS n FROM st GROUP BY station_id)
SELECT * FROM rail_station
WHERE id IN (SELECT station_id FROM c WHERE n = (SELECT count(DISTINCT id) FROM rail_train))"""


def stations_served_by_all_trains_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy all-trains search: joined rows counted against train rows."""
    return S.stations_served_by_all_trains(db_of(spark, data_dir), literal=True)


STATIONS_SERVED_BY_ALL_TRAINS_LITERAL_SQL = """WITH c AS (
  SELECT rs.station_id, count(s.train_id) AS n
  FROM rail_route_station rs JOIN rail_schedule s ON rs.route_id = s.route_id
  GROUP BY rs.station_id)
SELECT * FROM rail_station
WHERE id IN (SELECT station_id FROM c WHERE n = (SELECT count(*) FROM rail_train))"""


def trains_not_stopping_at_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains that never stop at the hub."""
    return S.trains_not_stopping(db_of(spark, data_dir), HUB_STATION)


TRAINS_NOT_STOPPING_AT_STATION_SQL = f"""
SELECT * FROM rail_train t WHERE NOT EXISTS (
  SELECT 1 FROM rail_schedule s JOIN rail_route_station rs ON s.route_id = rs.route_id
  WHERE rs.stops AND rs.station_id = {HUB_STATION} AND s.train_id = t.id)"""


def trains_never_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains that stop nowhere on any route they run."""
    return S.trains_not_stopping(db_of(spark, data_dir))


TRAINS_NEVER_STOPPING_SQL = """
SELECT * FROM rail_train t WHERE NOT EXISTS (
  SELECT 1 FROM rail_schedule s JOIN rail_route_station rs ON s.route_id = rs.route_id
  WHERE rs.stops AND s.train_id = t.id)"""


def routes_by_stop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes stopping at 67% or more of the stations they pass."""
    return S.routes_by_stop_share(db_of(spark, data_dir), STOP_SHARE_PCT)


ROUTES_BY_STOP_SHARE_SQL = f"""WITH per AS (
  SELECT route_id, station_id, bool_or(coalesce(stops, false)) AS st
  FROM rail_route_station GROUP BY route_id, station_id)
SELECT route_id, count(*) AS n_stations, count(*) FILTER (WHERE st) AS n_stops
FROM per GROUP BY route_id
HAVING count(*) FILTER (WHERE st) * 100 >= {STOP_SHARE_PCT} * count(*)"""


def route_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly departures of the route with the most schedule rows."""
    db = db_of(spark, data_dir)
    return S.route_timetable(db, busiest_route(db))


ROUTE_TIMETABLE_SQL = f"""WITH {BUSIEST_ROUTE_CTE}
SELECT DISTINCT day, time_s, train_id FROM rail_schedule
WHERE route_id = (SELECT route_id FROM r)"""


def route_stop_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and stop flags of the busiest route at its earliest departure."""
    db = db_of(spark, data_dir)
    route = busiest_route(db)
    day, time_s = first_slot(db, route)
    return S.route_stop_availability(db, route, day, time_s)


ROUTE_STOP_AVAILABILITY_SQL = f"""WITH {BUSIEST_ROUTE_SLOT_CTE}
SELECT DISTINCT s.train_id, rs.station_id, rs.stops
FROM rail_schedule s
JOIN p ON s.route_id = p.route_id AND s.day = p.day AND s.time_s = p.time_s
JOIN rail_route_station rs ON rs.route_id = s.route_id"""
