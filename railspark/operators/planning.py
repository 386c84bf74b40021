"""Questions of network planning: routes alike, travel times, timetables, places for inspectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.db import RailDB
from railspark.sources.feed import (
    check_lines, parse_line_stations, parse_rail_lines, parse_route_stations, parse_schedule_lines,
    parse_station_lines, parse_train_lines)

SIMILAR_PCT = 80
# Relative error of a travel time that is a sum of many.
ROUNDING = 1e-12


def similar_routes(db: RailDB, percent: int = SIMILAR_PCT) -> DataFrame:
    """Pairs of station sets that share ``percent`` of their stations or more.

    Returns (route_id_a, route_id_b, n_shared, n_total); equal sets are one pattern,
    named by its smallest route. Two such sets must share one of their rarest
    stations, so each set is filed under a few of those, and only sets that meet there
    and are of fitting size are compared.
    """
    passes = db.route_station.select("route_id", "station_id").distinct()
    patterns = (passes.groupBy("route_id").agg(F.array_sort(F.collect_set("station_id")).alias("stations"))
                .groupBy("stations").agg(F.min("route_id").alias("route_id")).checkpoint())
    members = patterns.select("route_id", F.explode("stations").alias("station_id"))
    use = members.groupBy("station_id").agg(F.count("*").alias("n"))
    ranked = (members.join(use, "station_id").groupBy("route_id")
              .agg(F.array_sort(F.collect_list(F.struct("n", "station_id")))["station_id"].alias("s")))
    size = F.size("s")
    # Without its rarest n - ceil(n * percent / 100) + 1 stations a set is too small to match.
    rare = F.slice("s", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    filed = ranked.withColumn("station_id", F.explode(rare))
    a, b = (filed.select("station_id", F.col("route_id").alias(f"route_id_{x}"), F.col("s").alias(x))
            for x in "ab")
    shared = F.size(F.array_intersect("a", "b"))
    total = F.size("a") + F.size("b") - shared
    fits = ((F.col("route_id_a") < F.col("route_id_b"))
            & (F.least(F.size("a"), F.size("b")) * 100 >= F.greatest(F.size("a"), F.size("b")) * percent))
    return (a.join(b, (a["station_id"] == b["station_id"]) & fits & (shared * 100 >= total * percent))
            .select("route_id_a", "route_id_b", shared.cast("bigint").alias("n_shared"),
                    total.cast("bigint").alias("n_total")).distinct())


def _hops(checked: DataFrame) -> DataFrame:
    """Neighbours in rail-line records, as listed: (drop_id, a, b, distance, speed_limit)."""
    record = ["drop_id", "line_no"]
    stations = parse_line_stations(checked).select(*record, "seq", "station_id", "distance")
    before = stations.select(*record, (F.col("seq") + 1).alias("seq"), F.col("station_id").alias("a"))
    return (stations.join(before, [*record, "seq"])
            .join(parse_rail_lines(checked).select(*record, "speed_limit"), record)
            .select("drop_id", "a", F.col("station_id").alias("b"), "distance", "speed_limit"))


def _line_rides(checked: DataFrame) -> DataFrame:
    """Rides between any two places of one rail-line record, both ways: (drop_id, a, b, minutes)."""
    record = ["drop_id", "line_no"]
    so_far = Window.partitionBy(*record).orderBy("seq")
    places = (parse_line_stations(checked).dropDuplicates([*record, "seq"])
              .select(*record, "seq", "station_id", F.sum("distance").over(so_far).alias("km")))
    limits = parse_rail_lines(checked).filter("speed_limit > 0").select(*record, "speed_limit")
    a, b = (places.toDF(*record, f"seq_{x}", x, f"km_{x}") for x in "ab")
    rides = (a.join(b, record).filter("seq_a < seq_b and a <> b").join(limits, record)
             .withColumn("minutes", 60 * (F.col("km_b") - F.col("km_a")) / F.col("speed_limit")))
    return rides.select("drop_id", F.explode(F.array(F.struct("a", "b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b")))).alias("ends"), "minutes").select(
            "drop_id", "ends.*", "minutes")


def fastest_line_paths(feed: DataFrame) -> DataFrame:
    """Least travel time between all connected stations of each drop's own network.

    Returns (drop_id, from_station_id, to_station_id, minutes), the smaller id first.
    A hop between neighbours of a rail-line record takes its distance at the record's
    speed limit, either way; stops and changes take no time. Every round joins the
    best ways found so far with each other where one can change between lines, so
    the number of rides they are made of doubles.
    """
    checked = check_lines(feed)
    pair = ["drop_id", "a", "b"]
    ways = (_line_rides(checked).groupBy(*pair)
            .agg(F.min("minutes").alias("minutes"), F.lit(True).alias("better")).checkpoint())
    # Only a station listed more than once leads from one record, or part of it, to another.
    changes = (parse_line_stations(checked).groupBy("drop_id", F.col("station_id").alias("via"))
               .agg(F.count("*").alias("n")).filter("n > 1").select("drop_id", "via").checkpoint())
    while not ways.filter("better").isEmpty():
        # A shorter way has a part that got better in the last round.
        first = ways.select("drop_id", "a", F.col("b").alias("via"), F.col("minutes").alias("m1"),
                            F.col("better").alias("b1")).join(changes, ["drop_id", "via"], "left_semi")
        then = ways.select("drop_id", F.col("a").alias("via"), "b", F.col("minutes").alias("m2"),
                           F.col("better").alias("b2"))
        joined = (first.join(then, ["drop_id", "via"]).filter("(b1 or b2) and a <> b")
                  .groupBy(*pair).agg(F.min(F.col("m1") + F.col("m2")).alias("joined")))
        # The same way added up in another order may differ in its last digits.
        shorter = F.col("joined") < F.col("minutes") * (1 - ROUNDING)
        better = F.coalesce(shorter, F.col("minutes").isNull())
        ways = (ways.drop("better").join(joined, pair, "full_outer")
                .select(*pair, F.least("minutes", "joined").alias("minutes"), better.alias("better")).checkpoint())
    return ways.filter("a < b").select("drop_id", F.col("a").alias("from_station_id"),
                                       F.col("b").alias("to_station_id"), "minutes")


def station_timetable(feed: DataFrame) -> DataFrame:
    """When each weekly departure reaches every station of its route, within each drop.

    Returns (drop_id, route_id, day, time_s, train_id, station_id, arrival_s), in seconds
    after midnight of ``day``. A train goes from station to station of its route by the
    fastest hop between neighbours of a rail-line record, at the lower of its own top speed
    and the record's limit, and waits for the station's delay (minutes) where the route
    stops, except at its first station. ``arrival_s`` is null from the first station on that
    no hop leads to or whose travel needs an unknown value. Of train, station and route
    records with one id, the first in the drop counts.
    """
    checked = check_lines(feed)

    def first_records(parsed: DataFrame, value: str, name: str) -> DataFrame:
        return parsed.groupBy("drop_id", F.col("id").alias(name)).agg(
            F.min_by(value, "line_no").alias(value))

    route, pair = ["drop_id", "route_id"], ["drop_id", "a", "b"]
    stations = parse_route_stations(checked)
    first_route = stations.groupBy(*route).agg(F.min("line_no").alias("line_no"))
    wait = F.when(F.col("stops") & (F.col("seq") > 0), 60 * F.col("stop_delay")).otherwise(0)
    on_way = Window.partitionBy(*route).orderBy("seq")
    legs = (stations.join(first_route, [*route, "line_no"])
            .join(first_records(parse_station_lines(checked), "stop_delay", "station_id"),
                  ["drop_id", "station_id"], "left")
            .select(*route, "seq", F.lag("station_id").over(on_way).alias("a"),
                    F.col("station_id").alias("b"), F.lag(wait).over(on_way).alias("wait")))
    # One entry per different speed limit between two stations: few, however many records name them.
    hops = _hops(checked)
    hops = (hops.unionAll(hops.select("drop_id", "b", "a", "distance", "speed_limit"))
            .groupBy(*pair, "speed_limit").agg(F.min("distance").alias("distance"))
            .groupBy(*pair).agg(F.collect_list(F.struct("distance", "speed_limit")).alias("hops")))
    departures = parse_schedule_lines(checked).select(*route, "day", "time_s", "train_id").distinct()
    fastest = F.array_min(F.transform("hops", lambda h: F.try_divide(
        3600.0 * h["distance"], F.least(h["speed_limit"], "top_speed"))))
    taken = F.when(F.col("seq") == 0, 0.0).when(F.col("top_speed").isNotNull(), F.col("wait") + fastest)
    # Trains that run a route several times a week need as long each time.
    so_far = Window.partitionBy(*route, "train_id").orderBy("seq")
    travel = (departures.select(*route, "train_id").distinct()
              .join(first_records(parse_train_lines(checked), "top_speed", "train_id"),
                    ["drop_id", "train_id"], "left")
              .join(legs, route).join(hops, pair, "left").withColumn("taken", taken)
              .select(*route, "train_id", F.col("b").alias("station_id"),
                      F.when(F.count_if(F.col("taken").isNull()).over(so_far) == 0,
                             F.sum("taken").over(so_far)).alias("travel_s")))
    return departures.join(travel, [*route, "train_id"]).select(
        *route, "day", "time_s", "train_id", "station_id",
        (F.col("time_s") + F.col("travel_s")).alias("arrival_s"))


def inspection_stations(db: RailDB) -> DataFrame:
    """Few stations per weekday at which every train that stops anywhere can be boarded.

    Returns (day, station_id, n_trains). The choice is that of taking the station
    with most trains not yet covered again and again, the smallest id on ties. A
    station whose trains all prefer it to any other place would be taken whatever
    happens elsewhere, so each round takes all of these at once.
    """
    stops = db.route_station.filter("stops").select("route_id", "station_id").distinct()
    reach = (db.schedule.filter("day is not null").select("route_id", "day", "train_id").distinct()
             .join(stops, "route_id").select("day", "station_id", "train_id").distinct().checkpoint())
    place, train = ["day", "station_id"], ["day", "train_id"]
    chosen, open_trains = reach.select(*place).filter("false"), reach
    while not open_trains.isEmpty():
        counts = open_trains.groupBy(*place).agg(F.count("*").alias("n"))
        rated = open_trains.join(counts, place).withColumn(
            "rank", F.struct((-F.col("n")).alias("less"), F.col("station_id").alias("id")))
        best = rated.groupBy(*train).agg(F.min("rank").alias("best"))
        taken = (rated.join(best, train).groupBy(*place)
                 .agg(F.bool_and(F.col("rank") == F.col("best")).alias("preferred"))
                 .filter("preferred").select(*place).checkpoint())
        covered = open_trains.join(taken, place, "left_semi").select(*train).distinct()
        open_trains = open_trains.join(covered, train, "left_anti").checkpoint()
        chosen = chosen.unionAll(taken)
    return reach.join(chosen, place, "left_semi").groupBy(*place).agg(F.count("*").alias("n_trains"))
