"""Runnable network summaries, with their result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import network as N
from railspark.operators import planning as P
from railspark.operators import resilience as R
from railspark.operators import search as S
from railspark.plans.common import HUB_STATION, SEARCH_DAY, db_of, feed_of, requests_of
from railspark.session import ensure_shared_dir


def junction_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations on two or more rail lines."""
    return N.junction_stations(db_of(spark, data_dir))


JUNCTION_STATIONS_SQL = """
SELECT station_id, count(DISTINCT line_id) AS n_lines FROM rail_line_station
GROUP BY station_id HAVING count(DISTINCT line_id) > 1"""


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route with the lines it touches and their shared stations."""
    return S.route_lines(db_of(spark, data_dir))


ROUTE_LINES_SQL = """
SELECT rs.route_id, ls.line_id, count(DISTINCT rs.station_id) AS n_stations
FROM rail_route_station rs JOIN rail_line_station ls ON rs.station_id = ls.station_id
GROUP BY rs.route_id, ls.line_id"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, routes and trains serving every station."""
    return N.station_coverage(db_of(spark, data_dir))


STATION_COVERAGE_SQL = """WITH
l AS (SELECT station_id, count(DISTINCT line_id) AS n FROM rail_line_station GROUP BY station_id),
r AS (SELECT station_id, count(DISTINCT route_id) AS np,
             count(DISTINCT CASE WHEN stops THEN route_id END) AS ns
      FROM rail_route_station GROUP BY station_id),
t AS (SELECT rs.station_id, count(DISTINCT sc.train_id) AS n
      FROM rail_route_station rs JOIN rail_schedule sc ON rs.route_id = sc.route_id
      GROUP BY rs.station_id)
SELECT s.id AS station_id, coalesce(l.n, 0) AS n_lines, coalesce(r.np, 0) AS n_routes_passing,
       coalesce(r.ns, 0) AS n_routes_stopping, coalesce(t.n, 0) AS n_trains
FROM rail_station s LEFT JOIN l ON l.station_id = s.id LEFT JOIN r ON r.station_id = s.id
LEFT JOIN t ON t.station_id = s.id"""


def station_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station and weekday of routes stopping there."""
    return N.station_daily_service(db_of(spark, data_dir))


STATION_DAILY_SERVICE_SQL = """WITH
d AS (SELECT DISTINCT route_id, day, time_s, train_id FROM rail_schedule WHERE day IS NOT NULL),
st AS (SELECT DISTINCT route_id, station_id FROM rail_route_station WHERE stops)
SELECT st.station_id, d.day, count(*) AS n_departures
FROM st JOIN d ON st.route_id = d.route_id GROUP BY st.station_id, d.day"""


def train_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on two or more routes at one weekday and time."""
    return N.train_double_bookings(db_of(spark, data_dir))


TRAIN_DOUBLE_BOOKINGS_SQL = """
SELECT train_id, day, time_s, count(DISTINCT route_id) AS n_routes FROM rail_schedule
WHERE day IS NOT NULL AND time_s IS NOT NULL
GROUP BY train_id, day, time_s HAVING count(DISTINCT route_id) > 1"""


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the line network, labelled by their smallest station."""
    ensure_shared_dir(spark)
    return N.network_components(db_of(spark, data_dir))


NETWORK_COMPONENTS_SQL = """WITH RECURSIVE
e AS (SELECT DISTINCT a.station_id AS s, b.station_id AS t
      FROM rail_line_station a JOIN rail_line_station b ON a.line_id = b.line_id),
r(s, t) AS (SELECT s, t FROM e UNION SELECT r.s, e.t FROM r JOIN e ON r.t = e.s)
SELECT s AS station_id, min(t) AS component_id FROM r GROUP BY s"""


def min_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest rides from the hub to every station reachable on Monday."""
    ensure_shared_dir(spark)
    return N.min_transfer_counts(db_of(spark, data_dir), HUB_STATION, SEARCH_DAY)


MIN_TRANSFER_COUNTS_SQL = f"""WITH RECURSIVE
u AS (SELECT DISTINCT route_id, station_id FROM rail_route_station
      WHERE route_id IN (SELECT route_id FROM rail_schedule WHERE day = {SEARCH_DAY})),
hop AS (SELECT DISTINCT a.station_id AS s, b.station_id AS t
        FROM u a JOIN u b ON a.route_id = b.route_id),
bfs(station_id, n) AS (
  SELECT CAST({HUB_STATION} AS BIGINT), 0
  UNION
  SELECT hop.t, bfs.n + 1 FROM bfs JOIN hop ON bfs.station_id = hop.s WHERE bfs.n < 64)
SELECT station_id, CAST(min(n) AS INTEGER) AS n_routes FROM bfs
WHERE station_id <> {HUB_STATION} GROUP BY station_id"""


def trip_demand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per station pair and weekday, and the fewest rides that make the trip."""
    ensure_shared_dir(spark)
    return N.trip_demand_coverage(db_of(spark, data_dir), requests_of(spark, data_dir))


def critical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose closure splits the network, and the stations each would cut off."""
    ensure_shared_dir(spark)
    return R.critical_lines(db_of(spark, data_dir))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that pass nearly the same stations."""
    ensure_shared_dir(spark)
    return P.similar_routes(db_of(spark, data_dir))


SIMILAR_ROUTES_SQL = """WITH
s AS (SELECT route_id, list_sort(list(DISTINCT station_id)) AS st FROM rail_route_station GROUP BY route_id),
p AS (SELECT min(route_id) AS id, st FROM s GROUP BY st),
m AS (SELECT id, len(st) AS n, unnest(st) AS station_id FROM p),
c AS (SELECT a.id AS a, b.id AS b, count(*) AS k, a.n + b.n - count(*) AS t
      FROM m a JOIN m b ON a.station_id = b.station_id AND a.id < b.id GROUP BY a.id, b.id, a.n, b.n)
SELECT a AS route_id_a, b AS route_id_b, k AS n_shared, t AS n_total FROM c WHERE k * 100 >= t * 80"""


def fastest_line_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least travel time between all connected stations of every imported network."""
    ensure_shared_dir(spark)
    return P.fastest_line_paths(feed_of(spark, data_dir))


def station_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each imported weekly departure reaches every station of its route."""
    return P.station_timetable(feed_of(spark, data_dir))


def inspection_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Few stations per weekday at which inspectors can board every train."""
    ensure_shared_dir(spark)
    return P.inspection_stations(db_of(spark, data_dir))
