"""Network components, fewest-ride reachability and summaries on the hand-made network."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from railspark.db import load_db, load_requests
from railspark.operators import network as N
from railspark.operators.answers import quiet_ends
from railspark.schema import TABLES
from tests.conftest import MONDAY, data_dir, handmade_rows, make_db, rows


def test_components(handmade):
    got = dict(rows(N.network_components(handmade)))
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6}


def test_min_transfer_counts(handmade):
    got = dict(rows(N.min_transfer_counts(handmade, 1, 1)))
    assert got == {2: 1, 3: 1, 4: 2, 5: 2}
    assert rows(N.min_transfer_counts(handmade, 6, 3)) == []


def test_junctions_and_double_bookings(handmade):
    assert rows(N.junction_stations(handmade)) == [(3, 2)]
    assert rows(N.train_double_bookings(handmade)) == []


def test_station_coverage(handmade):
    got = {r["station_id"]: tuple(r)[1:] for r in N.station_coverage(handmade).collect()}
    assert got[3] == (2, 5, 4, 4)
    assert got[6] == (1, 1, 0, 1)


def test_station_daily_service(handmade):
    got = {(s, d): n for s, d, n in rows(N.station_daily_service(handmade))}
    assert got[(1, 1)] == 3
    assert got[(3, 2)] == 1
    assert (6, 1) not in got


def test_double_booking(spark):
    # Train 1 already leaves on route 10 on Monday at 08:00.
    db = make_db(spark, handmade_rows(extra_schedule=[(12, 1, 8 * 3600, 1)]))
    assert rows(N.train_double_bookings(db)) == [(1, 1, 8 * 3600, 2)]


def fewest_rides(routes: dict[int, set[int]], start: int) -> dict[int, int]:
    """Breadth-first search over the stations of one day's routes."""
    found, todo = {start: 0}, [start]
    for station in todo:
        for stations in routes.values():
            if station in stations:
                for other in stations - found.keys():
                    found[other] = found[station] + 1
                    todo.append(other)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trip_demand_coverage_equals_search_from_every_origin(spark, scale):
    db, requests = load_db(spark, data_dir(scale)), load_requests(spark, data_dir(scale))
    days = defaultdict(lambda: defaultdict(set))
    for day, route, station in rows(db.schedule.join(db.route_station, "route_id").select(
            "day", "route_id", "station_id").distinct()):
        days[day][route].add(station)
    calls = {(r.request_seq, (r.station_id, r.dest_station_id, r.day)) for r in requests.collect()
             if r.kind in ("single_route_trip", "combination_route_trip")}
    trips = Counter(trip for _, trip in calls if None not in trip)
    searches = {start: fewest_rides(days[start[1]], start[0]) for start in {(a, d) for a, _, d in trips}}
    want = {(a, b, d, n, searches[a, d].get(b)) for (a, b, d), n in trips.items()}
    got = N.trip_demand_coverage(db, requests).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_trip_demand_of_odd_searches(spark, handmade):
    asked = [(1, 1, 5, 1), (1, 1, 5, 1), (2, 1, 5, 1), (3, 4, 4, 1), (4, 1, 6, 1), (5, 99, 1, 1),
             (6, None, 1, 1), (7, 5, 1, 1)]
    log = spark.createDataFrame(
        [(seq, MONDAY, MONDAY, "single_route_trip", a, b, day) for seq, a, b, day in asked],
        "request_seq bigint, issued_at timestamp_ntz, received_at timestamp_ntz, kind string, "
        "station_id bigint, dest_station_id bigint, day int")
    assert rows(N.trip_demand_coverage(handmade, log)) == [
        (1, 5, 1, 2, 2), (1, 6, 1, 1, None), (4, 4, 1, 1, 0), (5, 1, 1, 1, 2), (99, 1, 1, 1, None)]
    assert rows(N.trip_demand_coverage(handmade, log.limit(0))) == []


def test_trips_across_a_hub_do_not_each_visit_all_its_routes(spark):
    # Station 1 is the hub of n routes; each leads to a station that a branch route continues from.
    n = 1000
    legs = [(r, s) for i in range(n) for r, s in ((i, 1), (i, 10_000 + i), (n + i, 10_000 + i), (n + i, 20_000 + i))]
    data = {name: [] for name in TABLES} | {
        "rail_route_station": [(r, s, True, 0) for r, s in legs],
        "rail_schedule": [(r, 1, 0, 1) for r in range(2 * n)]}
    log = spark.createDataFrame(
        [(i, MONDAY, MONDAY, "single_route_trip", 20_000 + i, 10_000 + (i + 1) % n, 1) for i in range(n)],
        "request_seq bigint, issued_at timestamp_ntz, received_at timestamp_ntz, kind string, "
        "station_id bigint, dest_station_id bigint, day int")
    kept = Path(spark.conf.get("spark.checkpoint.dir"))
    old = set(kept.rglob("part-*"))
    assert {r.n_routes for r in N.trip_demand_coverage(make_db(spark, data), log).collect()} == {3}
    assert sum(f.stat().st_size for f in set(kept.rglob("part-*")) - old) < 3_000_000


def test_shorter_ways_around_the_busiest_stations_are_found(spark):
    usable = spark.createDataFrame(
        [(1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 2, 3), (1, 3, 2), (1, 3, 3), (1, 4, 8), (1, 4, 9)],
        "day int, route_id bigint, station_id bigint")
    trips = spark.createDataFrame([(1, 2, 3, 2), (1, 8, 9, None)], "day int, a bigint, b bigint, most int")
    assert rows(N._search_both_ends(trips, usable.filter("station_id <> 1"))) == [(1, 2, 3, 1), (1, 8, 9, 1)]
    assert rows(N._fewest_rides(trips.drop("most"), usable)) == [(1, 2, 3, 1), (1, 8, 9, 1)]


def test_transfers_are_listed_from_the_quieter_end(spark):
    args = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (1, 2, 3), (1, 9, 1)], "origin bigint, dest bigint, day int")
    legs = spark.createDataFrame([(1, 1, 2, 5), (1, 1, 3, 4), (2, 1, 1, 5), (1, 3, 2, 1), (2, 3, 1, 2)],
                                 "end bigint, day int, t bigint, n bigint")
    assert rows(quiet_ends(args, legs)) == [(1, 2, 1, 2, 1), (1, 2, 3, 1, 2), (2, 1, 1, 2, 1)]
