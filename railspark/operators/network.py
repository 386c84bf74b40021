"""Network summaries: junctions, station coverage, daily service, components
and fewest-transfer reachability."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB
from railspark.functions.requests import of_kind
from railspark.operators.components import connected_components
from railspark.operators.search import station_trains


def junction_stations(db: RailDB) -> DataFrame:
    """Stations listed on two or more distinct lines: (station_id, n_lines)."""
    return (db.line_station.select("station_id", "line_id").distinct()
            .groupBy("station_id").agg(F.count("*").alias("n_lines"))
            .filter(F.col("n_lines") > 1))


def station_coverage(db: RailDB) -> DataFrame:
    """Per station of ``rail_station``: lines listing it, routes passing and
    stopping there, and distinct trains on those routes. Missing counts are 0.

    Each count is aggregated to one row per station before the left joins,
    so the station table is joined with four narrow summaries.
    """
    lines = (db.line_station.select("station_id", "line_id").distinct()
             .groupBy("station_id").agg(F.count("*").alias("n_lines")))
    per_pair = (db.route_station.groupBy("station_id", "route_id")
                .agg(F.max(F.coalesce(F.col("stops"), F.lit(False))).alias("stops")))
    routes = (per_pair.groupBy("station_id")
              .agg(F.count("*").alias("n_routes_passing"),
                   F.count_if(F.col("stops")).alias("n_routes_stopping")))
    trains = station_trains(db).groupBy("station_id").agg(F.count("*").alias("n_trains"))
    out = (db.station.select(F.col("id").alias("station_id"))
           .join(lines, "station_id", "left")
           .join(routes, "station_id", "left")
           .join(trains, "station_id", "left"))
    counts = ["n_lines", "n_routes_passing", "n_routes_stopping", "n_trains"]
    return out.select("station_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in counts])


def station_daily_service(db: RailDB) -> DataFrame:
    """Per station and weekday, departures of routes that stop there.

    Departures are counted per (route, day) first, so the join with the
    stopping stations carries one row per route and day rather than one per
    departure.
    """
    per_route_day = (db.schedule.filter(F.col("day").isNotNull())
                     .select("route_id", "day", "time_s", "train_id").distinct()
                     .groupBy("route_id", "day").agg(F.count("*").alias("n")))
    stopping = (db.route_station.filter(F.col("stops"))
                .select("route_id", "station_id").distinct())
    return (stopping.join(per_route_day, "route_id")
            .groupBy("station_id", "day").agg(F.sum("n").alias("n_departures")))


def train_double_bookings(db: RailDB) -> DataFrame:
    """Trains scheduled on two or more routes at the same weekday and time."""
    return (db.schedule.filter(F.col("day").isNotNull() & F.col("time_s").isNotNull())
            .select("train_id", "day", "time_s", "route_id").distinct()
            .groupBy("train_id", "day", "time_s").agg(F.count("*").alias("n_routes"))
            .filter(F.col("n_routes") > 1))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration with a reliable checkpoint."""
    return df.checkpoint(eager=True)


def network_components(db: RailDB) -> DataFrame:
    """Connected parts of the network: stations linked through shared lines.

    Every station of a line is linked to the line's smallest station, and the
    links are joined into components. Every station ends labelled with the
    smallest station id of its part.
    """
    edges = db.line_station.select("line_id", "station_id").distinct()
    first = edges.groupBy("line_id").agg(F.min("station_id").alias("first"))
    parts = connected_components(edges.join(first, "line_id"), "station_id", "first")
    return (edges.select("station_id").distinct()
            .join(parts.withColumnRenamed("node", "station_id"), "station_id", "left")
            .select("station_id", F.coalesce("component", "station_id").alias("component_id")))


def min_transfer_counts(db: RailDB, origin, day) -> DataFrame:
    """Fewest rides from ``origin`` to every reachable station on weekday ``day``.

    Breadth-first search over the station-route graph: each round rides
    every usable route through the last round's new stations, so round ``k``
    finds the stations ``k`` rides away. A ride goes between any two
    stations of a route running that day, as the direct search does. A route
    ridden in an earlier round only leads back to stations already reached,
    which the anti-join drops, so no set of used routes is kept. Each round's
    new stations are checkpointed; the reached set is the union of those
    small checkpointed levels, so no round recomputes another.
    """
    usable = _checkpoint(db.route_station.select("route_id", "station_id").distinct()
                         .join(db.schedule.filter(F.col("day") == F.lit(day)).select("route_id"),
                               "route_id", "left_semi"))
    spark = usable.sparkSession
    frontier = spark.createDataFrame([(int(origin),)], "station_id bigint")
    reached = frontier.withColumn("n_routes", F.lit(0))
    for k in itertools.count(1):
        rides = usable.join(frontier, "station_id", "left_semi").select("route_id")
        frontier = _checkpoint(usable.join(rides, "route_id", "left_semi")
                               .select("station_id").distinct()
                               .join(reached.select("station_id"), "station_id", "left_anti"))
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier.withColumn("n_routes", F.lit(k)))
    return reached.filter(F.col("n_routes") > 0)


def trip_demand_coverage(db: RailDB, requests: DataFrame) -> DataFrame:
    """Searches and fewest rides per searched (station_id, dest_station_id, day).

    ``n_searches`` counts the logged calls of both trip searches; those with a
    null argument are left out. ``n_routes`` counts rides as
    :func:`min_transfer_counts` does: 0 for a station to itself, null when no
    sequence of rides connects the two.
    """
    trip = ["station_id", "dest_station_id", "day"]
    demand = _checkpoint(of_kind(requests, "single_route_trip", "combination_route_trip")
                         .dropna(subset=trip).groupBy(*trip).agg(F.count("*").alias("n_searches")))
    ends = [F.least(*trip[:2]).alias("a"), F.greatest(*trip[:2]).alias("b")]
    days = db.schedule.select("route_id", "day").join(
        demand.select("day").distinct(), "day").distinct()
    usable = db.route_station.select("route_id", "station_id").distinct().join(days, "route_id")
    fewest = _fewest_rides(demand.filter("station_id <> dest_station_id").select("day", *ends).distinct(),
                           _checkpoint(usable))
    same = F.col("station_id") == F.col("dest_station_id")
    return demand.select("*", *ends).join(fewest, ["day", "a", "b"], "left").select(
        *trip, "n_searches", F.when(same, 0).otherwise(F.col("n_routes")).alias("n_routes"))


# Stations that most searches would spread out from; one bit of a long stands for each.
BUSY_STATIONS = 64


def _busy_stations(usable: DataFrame) -> DataFrame:
    """(station_id, bits) of the stations with most routes, each with a bit of its own."""
    busiest = (usable.groupBy("station_id").count().orderBy(F.desc("count"), "station_id")
               .limit(BUSY_STATIONS).agg(F.array_agg("station_id").alias("ids")))
    return busiest.select(F.posexplode("ids").alias("n", "station_id")).select(
        "station_id", F.expr("shiftleft(1L, n)").alias("bits"))


def _rides_from(starts: DataFrame, usable: DataFrame) -> DataFrame:
    """(day, station_id, bits, rides): the ``starts`` from which a station is that many rides away.

    All starts are searched from at once: a round hands on the bits of the stations
    that the last one found. Neighbours were found in that round, the one before or
    never, so no older ones are looked at.
    """
    stop = ["day", "station_id"]
    level = _checkpoint(usable.join(F.broadcast(starts), "station_id").select(*stop, "bits").distinct())
    before, found = level.filter("false"), level.withColumn("rides", F.lit(0))
    for rides in itertools.count(1):
        ridden = level.join(usable, stop).groupBy("day", "route_id").agg(F.bit_or("bits").alias("bits"))
        known = level.unionAll(before).select(*stop, F.lit(0).cast("bigint").alias("bits"), F.col("bits").alias("old"))
        before, level = level, _checkpoint(
            ridden.join(usable, ["day", "route_id"])
            .select(*stop, "bits", F.lit(0).cast("bigint").alias("old")).unionAll(known)
            .groupBy(*stop).agg(F.expr("bit_or(bits) & ~bit_or(old)").alias("bits")).filter("bits <> 0"))
        if level.isEmpty():
            return found
        found = found.unionByName(level.withColumn("rides", F.lit(rides)))


def _fewest_rides(trips: DataFrame, usable: DataFrame) -> DataFrame:
    """(day, a, b, n_routes) of all ``trips`` (day, a, b) that rides can make.

    Ways over the busiest stations are found from there, once for all trips. Only
    shorter ways around them are then searched, trip by trip, so no search
    spreads over all routes of a hub.
    """
    busy = _checkpoint(_busy_stations(usable))
    far = _rides_from(busy, usable)
    over = (trips.join(far.toDF("day", "a", "a_bits", "a_rides"), ["day", "a"])
            .join(far.toDF("day", "b", "b_bits", "b_rides"), ["day", "b"])
            .filter("a_bits & b_bits <> 0")
            .groupBy("day", "a", "b").agg(F.min(F.expr("a_rides + b_rides")).alias("most")))
    # Trips between parts that no ride connects would explore both parts to the end.
    rest = _checkpoint(usable.join(far, ["day", "station_id"], "left_anti"))
    first = rest.groupBy("day", "route_id").agg(F.min("station_id").alias("first"))
    parts = connected_components(
        rest.join(first, ["day", "route_id"]).select(
            F.struct("day", "station_id").alias("a"),
            F.struct("day", F.col("first").alias("station_id")).alias("b")))
    part = parts.select("node.day", F.col("node.station_id").alias("end"), "component")
    apart = (trips.join(part.toDF("day", "a", "part"), ["day", "a"])
             .join(part.toDF("day", "b", "part"), ["day", "b", "part"])
             .select("day", "a", "b", F.lit(None).cast("int").alias("most")))
    bounded = _checkpoint(over.unionByName(apart))
    around = _search_both_ends(bounded, usable.join(F.broadcast(busy), "station_id", "left_anti"))
    return (bounded.withColumnRenamed("most", "n_routes").dropna().unionByName(around)
            .groupBy("day", "a", "b").agg(F.min("n_routes").alias("n_routes")))


def _search_both_ends(trips: DataFrame, usable: DataFrame) -> DataFrame:
    """(day, a, b, n_routes) of the ``trips`` (day, a, b, most) made in fewer than ``most`` rides.

    Each round takes one step from both ends of every open trip, by turns from
    stations to their routes and back. Ends first meet after as many steps as the
    trip needs rides, so each explores only half of the way. A step leads back to
    the places of the round before or on to new ones, so no older ones are kept.
    Trips without ``most`` must be possible.
    """
    found = trips.filter("false").select("day", "a", "b", F.lit(0).alias("n_routes"))
    open_trips = trips
    places = trips.select(
        "day", F.explode(F.array("a", "b")).alias("end")).distinct().withColumn("place", F.col("end"))
    before, here, there = places.filter("false"), "station_id", "route_id"
    for rides in itertools.count(1):
        open_trips = open_trips.filter(F.col("most").isNull() | (F.col("most") > rides))
        if open_trips.isEmpty():
            return found
        open_ends = open_trips.select("day", F.explode(F.array("a", "b")).alias("end")).distinct()
        steps = usable.select("day", F.col(here).alias("place"), F.col(there).alias("next"))
        reached = _checkpoint(
            places.join(open_ends, ["day", "end"], "left_semi").join(steps, ["day", "place"])
            .select("day", "end", F.col("next").alias("place")).distinct()
            .join(before, ["day", "end", "place"], "left_anti"))
        met = _checkpoint(open_trips.join(reached.toDF("day", "a", "place"), ["day", "a"])
                          .join(reached.toDF("day", "b", "place"), ["day", "b", "place"], "left_semi")
                          .select("day", "a", "b").distinct())
        found = found.unionByName(met.withColumn("n_routes", F.lit(rides)))
        open_trips = _checkpoint(open_trips.join(met, ["day", "a", "b"], "left_anti"))
        places, before, here, there = reached, places, there, here
