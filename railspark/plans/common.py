"""Shared parts of the runnable jobs: loading, parameters and work folders.

A job is a function ``(spark, data_dir) -> DataFrame`` over a folder holding
the tables as ``<name>.parquet``. Search parameters are taken from the data
so that every job works at any scale:

* the origin is station 1, the network's central hub;
* the destination is the station, other than the hub, that the most
  distinct routes pass (smallest id on ties);
* the weekday is Monday (1).

The SQL fragments here state the same parameters for the result queries
kept beside each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.db import RailDB, load_db, load_feed_lines, load_requests
from railspark.session import ensure_shared_dir, fresh_dir

HUB_STATION = 1
SEARCH_DAY = 1
STOP_SHARE_PCT = 67
# Expiry and the literal expiry are run as of Monday 2026-03-02, 08:00.
EXPIRY_AS_OF = "2026-03-02T08:00:00"
EXPIRY_DOW, EXPIRY_SECS = 1, 8 * 3600
# The group-travel account whose removal exercises the longest cascade.
CASCADE_CUSTOMER = 7

# The busiest station other than the hub (most distinct routes, smallest id).
BUSIEST_OTHER_STATION_SUBQUERY = f"""
  (SELECT station_id FROM rail_route_station WHERE station_id <> {HUB_STATION}
   GROUP BY station_id ORDER BY count(DISTINCT route_id) DESC, station_id LIMIT 1)"""

# origin, dest and day of the trip searches.
TRIP_PARAMS_CTE = f"""p AS (SELECT CAST({HUB_STATION} AS BIGINT) AS origin,
  {BUSIEST_OTHER_STATION_SUBQUERY} AS dest, {SEARCH_DAY} AS day)"""

# The most used (day, time_s) of departures on routes through the hub.
HUB_SLOT_CTE = f"""p AS (SELECT CAST({HUB_STATION} AS BIGINT) AS station, day, time_s FROM (
  SELECT day, time_s, count(*) AS n FROM rail_schedule
  WHERE day IS NOT NULL AND time_s IS NOT NULL
    AND route_id IN (SELECT route_id FROM rail_route_station WHERE station_id = {HUB_STATION})
  GROUP BY day, time_s ORDER BY n DESC, day, time_s LIMIT 1) x)"""

# The route with the most schedule rows (smallest id on ties) and its
# earliest timed departure.
BUSIEST_ROUTE_CTE = """r AS (SELECT route_id FROM rail_schedule GROUP BY route_id
  ORDER BY count(*) DESC, route_id LIMIT 1)"""
BUSIEST_ROUTE_SLOT_CTE = BUSIEST_ROUTE_CTE + """,
p AS (SELECT route_id, day, time_s FROM rail_schedule
  WHERE route_id = (SELECT route_id FROM r) AND day IS NOT NULL AND time_s IS NOT NULL
  ORDER BY day, time_s LIMIT 1)"""


def db_of(spark: SparkSession, data_dir: str) -> RailDB:
    return load_db(spark, data_dir)


requests_of = load_requests
feed_of = load_feed_lines


def busiest_other_station(db: RailDB, hub: int = HUB_STATION):
    """Station id, other than ``hub``, passed by the most distinct routes."""
    row = (db.route_station.filter(F.col("station_id") != hub)
           .select("station_id", "route_id").distinct()
           .groupBy("station_id").count()
           .orderBy(F.desc("count"), "station_id").select("station_id").first())
    return row[0] if row else None


def hub_slot(db: RailDB, hub: int = HUB_STATION):
    """(day, time_s) most used by departures on routes through ``hub``."""
    row = (db.schedule.filter(F.col("day").isNotNull() & F.col("time_s").isNotNull())
           .join(db.route_station.filter(F.col("station_id") == hub).select("route_id"),
                 "route_id", "left_semi")
           .groupBy("day", "time_s").count()
           .orderBy(F.desc("count"), "day", "time_s").first())
    return (row["day"], row["time_s"]) if row else (None, None)


def busiest_route(db: RailDB):
    """Route id with the most schedule rows (smallest id on ties)."""
    row = (db.schedule.groupBy("route_id").count()
           .orderBy(F.desc("count"), "route_id").select("route_id").first())
    return row[0] if row else None


def first_slot(db: RailDB, route):
    """Earliest timed (day, time_s) departure of ``route``."""
    row = (db.schedule.filter((F.col("route_id") == route) & F.col("day").isNotNull()
                              & F.col("time_s").isNotNull())
           .orderBy("day", "time_s").select("day", "time_s").first())
    return (row["day"], row["time_s"]) if row else (None, None)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, below the shared folder."""
    return fresh_dir(ensure_shared_dir(spark), name)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later steps start from the table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
