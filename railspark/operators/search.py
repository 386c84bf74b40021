"""Trip searches and advanced network searches over a :class:`RailDB`.

Every function returns a lazy DataFrame; nothing runs until the caller acts.
A route *passes* a station when ``rail_route_station`` has a row for the pair,
stopping or not, and direction is ignored. A route *runs* on a weekday when
``rail_schedule`` has a row for it on that day. Repeated rows never change a
result unless an option says so.

Where a search has a ``literal`` option, ``literal=True`` selects its legacy
variant, a looser definition kept so that earlier results can be reproduced;
each function states both definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.db import RailDB


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def routes_via(db: RailDB, station) -> DataFrame:
    """``route_id`` of every route passing ``station`` (may repeat)."""
    return db.route_station.filter(F.col("station_id") == _lit(station)).select("route_id")


def routes_running(db: RailDB, day) -> DataFrame:
    """``route_id`` of every route with a departure on ``day`` (may repeat)."""
    return db.schedule.filter(F.col("day") == _lit(day)).select("route_id")


def direct_routes(db: RailDB, origin, dest, day, literal: bool = False) -> DataFrame:
    """Routes passing both ``origin`` and ``dest`` that run on ``day``.

    Both semi-joins keep the origin side narrow, and the final ``distinct``
    aggregates map-side. With ``literal=True`` the destination only has to be
    passed by *some* route: the origin's running routes are returned whenever
    it is.
    """
    start = routes_via(db, origin).join(routes_running(db, day), "route_id", "left_semi")
    if literal:
        dest_known = db.route_station.filter(F.col("station_id") == _lit(dest)).exists()
        return start.filter(dest_known).distinct()
    return start.join(routes_via(db, dest), "route_id", "left_semi").distinct()


def _leg_stations(db: RailDB, end, day, ends: list) -> DataFrame:
    """(route_id, station_id) of running routes through ``end``, other ends removed."""
    routes = routes_via(db, end).join(routes_running(db, day), "route_id", "left_semi")
    return (db.route_station
            .join(routes, "route_id", "left_semi")
            .filter(~F.col("station_id").isin(*ends))
            .select("route_id", "station_id")
            .distinct())


def connecting_routes(db: RailDB, origin, dest, day, literal: bool = False) -> DataFrame:
    """Two-route trips: a first route from ``origin`` to a transfer station and a
    different second route from there to ``dest``, both running on ``day``.

    Each side is reduced to distinct (route, station) pairs before the join on
    the transfer station, so the join emits each triple once. The output is
    the full set of trips and so can be quadratic per transfer station; the
    transfer-station join is where adaptive skew handling splits a hub.
    With ``literal=True`` the legacy variant is returned: the direct routes
    between the two ends, as single-route trips.
    """
    if literal:
        return direct_routes(db, origin, dest, day).select(
            F.col("route_id").alias("first_route_id"),
            F.lit(None).cast("bigint").alias("transfer_station_id"),
            F.col("route_id").alias("second_route_id"))
    ends = [_lit(origin), _lit(dest)]
    first = _leg_stations(db, origin, day, ends).select(
        F.col("route_id").alias("first_route_id"), F.col("station_id").alias("transfer_station_id"))
    second = _leg_stations(db, dest, day, ends).select(
        F.col("route_id").alias("second_route_id"), F.col("station_id").alias("transfer_station_id"))
    return (first.join(second, "transfer_station_id")
            .filter(F.col("first_route_id") != F.col("second_route_id"))
            .select("first_route_id", "transfer_station_id", "second_route_id"))


def trains_through_station(db: RailDB, station, day, time_s, literal: bool = False) -> DataFrame:
    """Trains departing at exactly ``day`` and ``time_s`` on a route through ``station``.

    The time is the route's departure time. One row per train of
    ``rail_train``; with ``literal=True`` a train repeats once per matching
    schedule row.
    """
    departures = (db.schedule
                  .filter((F.col("day") == _lit(day)) & (F.col("time_s") == _lit(time_s)))
                  .join(routes_via(db, station), "route_id", "left_semi"))
    if literal:
        return db.train.join(departures.select(F.col("train_id").alias("id")), "id")
    return db.train.join(departures.select(F.col("train_id").alias("id")), "id", "left_semi")


def route_lines(db: RailDB) -> DataFrame:
    """(route_id, line_id, n_stations): lines a route touches and the stations they share.

    A route touches a line when any station it passes is listed on the line.
    Both sides are made distinct first, so every joined row is one
    (route, station, line) and the count is a count of distinct stations.
    """
    rs = db.route_station.select("route_id", "station_id").distinct()
    ls = db.line_station.select("station_id", "line_id").distinct()
    return (rs.join(ls, "station_id")
            .groupBy("route_id", "line_id")
            .agg(F.count("*").alias("n_stations")))


def multi_line_routes(db: RailDB, literal: bool = False) -> DataFrame:
    """Routes whose stations lie on two or more rail lines: (route_id, n_lines).

    ``literal=True`` counts joined (line-station, route-station) rows, repeats
    included, as (route_id, n_rows), so two stations of one line qualify.
    """
    if literal:
        return (db.route_station.select("route_id", "station_id")
                .join(db.line_station.select("station_id"), "station_id")
                .groupBy("route_id").agg(F.count("*").alias("n_rows"))
                .filter(F.col("n_rows") > 1))
    return (route_lines(db).groupBy("route_id").agg(F.count("*").alias("n_lines"))
            .filter(F.col("n_lines") > 1))


def multi_route_trains(db: RailDB) -> DataFrame:
    """(train_id, n_routes) for scheduled trains of ``rail_train`` with more than one route."""
    return (db.schedule.select("train_id", "route_id").distinct()
            .groupBy("train_id").agg(F.count("*").alias("n_routes"))
            .filter(F.col("n_routes") > 1)
            .join(db.train.select(F.col("id").alias("train_id")), "train_id", "left_semi"))


def rank_by_count(df: DataFrame, count_col: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank by descending ``count_col`` (ties share, gaps follow).

    A global window would put every row in one task. Instead the ranks are
    computed on the histogram of distinct counts, which is small (a sum of
    distinct counts cannot exceed the rows behind them), and joined back.
    """
    hist = df.groupBy(count_col).agg(F.count("*").alias("_n"))
    before = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(count_col, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
                        .cast("int").alias(rank_col))
    return df.join(ranks, count_col)


def rank_multi_route_trains(db: RailDB) -> DataFrame:
    """Trains scheduled on more than one route, ranked by their number of routes."""
    ranked = rank_by_count(multi_route_trains(db), "n_routes")
    return (db.train.join(ranked.withColumnRenamed("train_id", "id"), "id")
            .select(*db.train.columns, "n_routes", "rank"))


def route_station_sets(db: RailDB) -> DataFrame:
    """(route_id, station_set, stop_set), both sorted arrays of station ids.

    The sets are bounded by the stations of one route. Per (route, station) a
    station counts as a stop when any of its rows has ``stops`` true (null is
    not stopping); the first aggregation folds repeated rows map-side.
    """
    per_station = (db.route_station
                   .groupBy("route_id", "station_id")
                   .agg(F.max(F.coalesce(F.col("stops"), F.lit(False))).alias("stops")))
    return (per_station.groupBy("route_id")
            .agg(F.sort_array(F.collect_list("station_id")).alias("station_set"),
                 F.sort_array(F.collect_list(F.when(F.col("stops"), F.col("station_id"))))
                 .alias("stop_set")))


def stop_pattern_groups(db: RailDB) -> DataFrame:
    """Per distinct station set: how many routes pass exactly it, and how many
    distinct stop sets they use."""
    return (route_station_sets(db).groupBy("station_set")
            .agg(F.count("*").alias("n_routes"),
                 F.count_distinct("stop_set").alias("n_stop_sets")))


def same_stations_different_stops(db: RailDB) -> DataFrame:
    """Routes for which another route passes the same stations but stops differently.

    Grouping by the sorted station set replaces a self-join on stations: a
    route qualifies exactly when its group holds two or more stop sets.
    """
    sets = route_station_sets(db)
    mixed = (sets.groupBy("station_set")
             .agg(F.count_distinct("stop_set").alias("n_stop_sets"))
             .filter(F.col("n_stop_sets") > 1))
    return sets.join(mixed, "station_set", "left_semi").select("route_id")


def station_trains(db: RailDB) -> DataFrame:
    """Distinct (station_id, train_id): the train has a departure on a route passing the station."""
    rs = db.route_station.select("route_id", "station_id").distinct()
    sched = db.schedule.select("route_id", "train_id").filter(F.col("train_id").isNotNull()).distinct()
    return rs.join(sched, "route_id").select("station_id", "train_id").distinct()


def stations_served_by_all_trains(db: RailDB, literal: bool = False) -> DataFrame:
    """Relational division: stations that every train of ``rail_train`` passes.

    The number of trains is a scalar subquery, evaluated once. With
    ``literal=True`` joined (route-station, schedule) rows are counted,
    repeats included, against the number of train rows.
    """
    if literal:
        counts = (db.route_station.select("route_id", "station_id")
                  .join(db.schedule.select("route_id", "train_id"), "route_id")
                  .groupBy("station_id").agg(F.count("train_id").alias("n")))
        n_trains = db.train.select(F.count("*")).scalar()
    else:
        counts = (station_trains(db)
                  .join(db.train.select(F.col("id").alias("train_id")), "train_id", "left_semi")
                  .groupBy("station_id").agg(F.count("*").alias("n")))
        n_trains = db.train.select(F.count_distinct("id")).scalar()
    hits = counts.filter(F.col("n") == n_trains).select(F.col("station_id").alias("id"))
    return db.station.join(hits, "id", "left_semi")


def trains_not_stopping(db: RailDB, station=None) -> DataFrame:
    """Trains that never stop at ``station`` (or, with ``None``, anywhere).

    Trains without departures are included. A null ``stops`` is not a stop.
    """
    stops = db.route_station.filter(F.col("stops"))
    if station is not None:
        stops = stops.filter(F.col("station_id") == _lit(station))
    stopping = (db.schedule.select("route_id", "train_id")
                .join(stops.select("route_id"), "route_id", "left_semi")
                .select(F.col("train_id").alias("id")))
    return db.train.join(stopping, "id", "left_anti")


def route_stop_counts(db: RailDB) -> DataFrame:
    """(route_id, n_stations, n_stops) over distinct stations of each route."""
    per_station = (db.route_station.groupBy("route_id", "station_id")
                   .agg(F.max(F.coalesce(F.col("stops"), F.lit(False))).alias("stops")))
    return (per_station.groupBy("route_id")
            .agg(F.count("*").alias("n_stations"), F.count_if(F.col("stops")).alias("n_stops")))


def routes_by_stop_share(db: RailDB, pct) -> DataFrame:
    """Routes that stop at ``pct`` percent or more of the stations they pass.

    Compared in integers: ``n_stops * 100 >= pct * n_stations``.
    """
    return route_stop_counts(db).filter(F.col("n_stops") * 100 >= _lit(pct) * F.col("n_stations"))


def route_timetable(db: RailDB, route) -> DataFrame:
    """All weekly departures (day, time_s, train_id) of ``route``."""
    return (db.schedule.filter(F.col("route_id") == _lit(route))
            .select("day", "time_s", "train_id").distinct())


def route_stop_availability(db: RailDB, route, day, time_s) -> DataFrame:
    """Every station of ``route`` with its stop flag, per matching departure's train."""
    trains = (db.schedule
              .filter((F.col("route_id") == _lit(route)) & (F.col("day") == _lit(day))
                      & (F.col("time_s") == _lit(time_s)))
              .select("route_id", "train_id").distinct())
    stations = (db.route_station.filter(F.col("route_id") == _lit(route))
                .select("route_id", "station_id", "stops").distinct())
    return trains.join(stations, "route_id").select("train_id", "station_id", "stops")
