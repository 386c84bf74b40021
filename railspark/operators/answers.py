"""Answer every logged search request in one batch.

Requests are first reduced to their distinct arguments, since equal
arguments give equal answers: a popular search is answered once and the
answer joined back to every request that asked it. A request with a null
argument gets no answer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB
from railspark.functions.requests import of_kind

TRIP_ARGS = ("origin", "dest", "day")


def _trip_requests(requests: DataFrame, kind: str) -> DataFrame:
    return of_kind(requests, kind).select(
        "request_seq", F.col("station_id").alias("origin"),
        F.col("dest_station_id").alias("dest"), "day")


def _filled(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _route_stations(db: RailDB) -> DataFrame:
    return db.route_station.select("route_id", "station_id").distinct()


def _running(db: RailDB) -> DataFrame:
    return db.schedule.filter(F.col("day").isNotNull()).select("route_id", "day").distinct()


def direct_route_answers(db: RailDB, args: DataFrame) -> DataFrame:
    """(origin, dest, day, route_id) for distinct argument rows ``args``.

    Each station pair is expanded once, from the end that fewer routes pass,
    so a search from a hub does not list all of the hub's routes.
    """
    rs = _route_stations(db)
    use = rs.groupBy("station_id").agg(F.count("*").alias("n"))
    from_origin = F.col("n_origin") <= F.col("n_dest")
    pairs = (args.select("origin", "dest").distinct()
             .join(use.toDF("origin", "n_origin"), "origin").join(use.toDF("dest", "n_dest"), "dest")
             .select("origin", "dest", F.when(from_origin, F.col("origin"))
                     .otherwise(F.col("dest")).alias("quiet"),
                     F.when(from_origin, F.col("dest")).otherwise(F.col("origin")).alias("busy")))
    routes = (pairs.join(rs.withColumnRenamed("station_id", "quiet"), "quiet")
              .join(rs.withColumnRenamed("station_id", "busy"), ["route_id", "busy"], "left_semi")
              .select("origin", "dest", "route_id"))
    return (args.join(routes, ["origin", "dest"])
            .join(_running(db), ["route_id", "day"], "left_semi")
            .select(*TRIP_ARGS, "route_id"))


def answer_direct_trip_requests(db: RailDB, requests: DataFrame) -> DataFrame:
    """(request_seq, route_id) for every logged single-route trip search."""
    q = _trip_requests(requests, "single_route_trip").filter(_filled(*TRIP_ARGS))
    answers = direct_route_answers(db, q.select(*TRIP_ARGS).distinct())
    return q.join(answers, list(TRIP_ARGS)).select("request_seq", "route_id")


def _leg_counts(db: RailDB, ends: DataFrame) -> DataFrame:
    """(end, day, t, n): running routes through ``end`` that also pass ``t``.

    Counted once per distinct (end, day), however many requests share it.
    """
    rs = _route_stations(db)
    routes = (ends.join(rs.withColumnRenamed("station_id", "end"), "end")
              .join(_running(db), ["route_id", "day"], "left_semi"))
    return (routes.join(rs.withColumnRenamed("station_id", "t"), "route_id")
            .filter(F.col("t") != F.col("end"))
            .groupBy("end", "day", "t").agg(F.count("*").alias("n")))


def quiet_ends(args: DataFrame, legs: DataFrame) -> DataFrame:
    """(origin, dest, day, quiet, busy): each search's ends by their number of ``legs``."""
    use = legs.groupBy("end", "day").agg(F.sum("n").alias("n"))
    from_origin = F.col("n_origin") <= F.col("n_dest")
    return (args.join(use.toDF("origin", "day", "n_origin"), ["origin", "day"])
            .join(use.toDF("dest", "day", "n_dest"), ["dest", "day"])
            .select(*TRIP_ARGS, F.when(from_origin, F.col("origin")).otherwise(F.col("dest")).alias("quiet"),
                    F.when(from_origin, F.col("dest")).otherwise(F.col("origin")).alias("busy")))


def connecting_trip_counts(db: RailDB, args: DataFrame) -> DataFrame:
    """(origin, dest, day, n_trips) without listing the trips.

    Per transfer station ``t`` (neither end), with ``a`` running routes
    through one end and ``t``, ``b`` through ``t`` and the other end and
    ``c`` through all three, there are ``a*b - c`` trips of two different
    routes. ``a`` and ``b`` are counted once per (end, day); ``c`` comes from
    the direct routes of each request. Only per-station counts are joined,
    never pairs of routes, and the transfers are listed from the end with
    fewer of them, so a search from a hub does not list all that it reaches.
    """
    legs = _leg_counts(db, args.select(F.explode(F.array("origin", "dest")).alias("end"), "day").distinct())
    c = (direct_route_answers(db, args)
         .join(_route_stations(db).withColumnRenamed("station_id", "t"), "route_id")
         .groupBy(*TRIP_ARGS, "t").agg(F.count("*").alias("c")))
    per_station = (quiet_ends(args, legs).join(legs.toDF("quiet", "day", "t", "a"), ["quiet", "day"])
                   .filter(F.col("t") != F.col("busy"))
                   .join(legs.toDF("busy", "day", "t", "b"), ["busy", "day", "t"])
                   .join(c, [*TRIP_ARGS, "t"], "left"))
    return (per_station.groupBy(*TRIP_ARGS)
            .agg(F.sum(F.col("a") * F.col("b") - F.coalesce("c", F.lit(0))).alias("n_trips")))


def answer_connecting_trip_requests(db: RailDB, requests: DataFrame) -> DataFrame:
    """(request_seq, n_trips) for every logged combination-route trip search."""
    q = _trip_requests(requests, "combination_route_trip")
    counts = connecting_trip_counts(db, q.filter(_filled(*TRIP_ARGS)).select(*TRIP_ARGS).distinct())
    return (q.join(counts, list(TRIP_ARGS), "left")
            .select("request_seq", F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips")))


def answer_station_train_requests(db: RailDB, requests: DataFrame) -> DataFrame:
    """(request_seq, train_id) for every logged trains-through-station search."""
    args_cols = ["station_id", "day", "time_s"]
    q = (of_kind(requests, "train_passes_thru_station").filter(_filled(*args_cols))
         .select("request_seq", *args_cols))
    departures = (db.schedule.join(db.train.select(F.col("id").alias("train_id")), "train_id",
                                   "left_semi")
                  .select("route_id", "day", "time_s", "train_id"))
    answers = (q.select(*args_cols).distinct()
               .join(_route_stations(db), "station_id")
               .join(departures, ["route_id", "day", "time_s"])
               .select(*args_cols, "train_id").distinct())
    return q.join(answers, args_cols).select("request_seq", "train_id")


def answer_timetable_requests(db: RailDB, requests: DataFrame) -> DataFrame:
    """(request_seq, day, time_s, train_id) for every logged route timetable request."""
    q = (of_kind(requests, "route_schedule_display").filter(F.col("route_id").isNotNull())
         .select("request_seq", "route_id"))
    timetable = (db.schedule.join(q.select("route_id").distinct(), "route_id", "left_semi")
                 .select("route_id", "day", "time_s", "train_id").distinct())
    return q.join(timetable, "route_id").select("request_seq", "day", "time_s", "train_id")


def answer_availability_requests(db: RailDB, requests: DataFrame) -> DataFrame:
    """(request_seq, train_id, station_id, stops) for every logged availability request."""
    args_cols = ["route_id", "day", "time_s"]
    q = (of_kind(requests, "route_availability").filter(_filled(*args_cols))
         .select("request_seq", *args_cols))
    trains = (q.select(*args_cols).distinct()
              .join(db.schedule.select(*args_cols, "train_id"), args_cols)
              .distinct())
    stations = db.route_station.select("route_id", "station_id", "stops").distinct()
    answers = trains.join(stations, "route_id")
    return q.join(answers, args_cols).select("request_seq", "train_id", "station_id", "stops")
