"""Trip and network searches on the hand-made network."""

from __future__ import annotations

from railspark.operators import search as S
from tests.conftest import handmade_rows, ids, make_db, rows


def test_direct_routes(handmade):
    assert ids(S.direct_routes(handmade, 1, 3, 1)) == [10, 11]
    assert ids(S.direct_routes(handmade, 1, 3, 1, literal=True)) == [10, 11, 13]


def test_direct_routes_symmetric_and_same_ends(handmade):
    assert ids(S.direct_routes(handmade, 3, 1, 1)) == [10, 11]
    assert ids(S.direct_routes(handmade, 2, 2, 1)) == [10, 11, 13]
    assert ids(S.direct_routes(handmade, 1, 99, 1)) == []


def test_connecting_routes(handmade):
    got = rows(S.connecting_routes(handmade, 1, 5, 1))
    assert got == [(10, 3, 12), (11, 3, 12)]


def test_connecting_routes_swap_law(handmade):
    there = rows(S.connecting_routes(handmade, 1, 5, 1))
    back = rows(S.connecting_routes(handmade, 5, 1, 1))
    assert sorted((b, t, a) for a, t, b in back) == there


def test_trains_through_station(handmade, spark):
    assert ids(S.trains_through_station(handmade, 2, 1, 8 * 3600)) == [1]
    db = make_db(spark, handmade_rows(extra_schedule=[(11, 1, 8 * 3600, 1)]))
    assert ids(S.trains_through_station(db, 2, 1, 8 * 3600)) == [1]
    assert ids(S.trains_through_station(db, 2, 1, 8 * 3600, literal=True)) == [1, 1]


def test_multi_line_routes(handmade):
    assert ids(S.multi_line_routes(handmade)) == [10, 11, 12, 16, 17]
    assert ids(S.multi_line_routes(handmade, literal=True)) == [10, 11, 12, 13, 14, 15, 16, 17]


def test_rank_multi_route_trains(handmade):
    got = rows(S.rank_multi_route_trains(handmade), "id", "n_routes", "rank")
    assert got == [(1, 3, 1), (2, 2, 2), (4, 2, 2)]


def test_same_stations_different_stops(handmade):
    assert ids(S.same_stations_different_stops(handmade)) == [10, 11]


def test_stations_served_by_all_trains(handmade, spark):
    assert ids(S.stations_served_by_all_trains(handmade)) == [3]
    assert ids(S.stations_served_by_all_trains(handmade, literal=True)) == [1, 2]
    unscheduled = make_db(spark, handmade_rows(extra_trains=[5]))
    assert ids(S.stations_served_by_all_trains(unscheduled)) == []


def test_trains_not_stopping(handmade, spark):
    assert ids(S.trains_not_stopping(handmade, 2)) == [3, 4]
    assert ids(S.trains_not_stopping(handmade)) == [4]
    unscheduled = make_db(spark, handmade_rows(extra_trains=[5]))
    assert ids(S.trains_not_stopping(unscheduled)) == [4, 5]


def test_routes_by_stop_share(handmade):
    assert ids(S.routes_by_stop_share(handmade, 67)) == [10, 13, 14, 17]
    shares = [len(ids(S.routes_by_stop_share(handmade, p))) for p in (0, 30, 67, 100)]
    assert shares == sorted(shares, reverse=True)


def test_route_timetable(handmade):
    assert rows(S.route_timetable(handmade, 12)) == [(1, 32400, 1), (2, 1800, 3)]
    assert rows(S.route_timetable(handmade, 99)) == []


def test_route_stop_availability(handmade):
    got = rows(S.route_stop_availability(handmade, 12, 1, 9 * 3600), "station_id", "stops")
    assert got == [(3, True), (4, False), (5, True)]
    assert rows(S.route_stop_availability(handmade, 12, 1, 10 * 3600)) == []


def test_stop_pattern_groups_law(handmade):
    groups = S.stop_pattern_groups(handmade).filter("n_stop_sets > 1")
    mixed = {tuple(r.station_set) for r in groups.collect()}
    assert mixed == {(1, 2, 3)}
