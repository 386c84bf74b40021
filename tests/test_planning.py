"""Network planning jobs against plain versions on one machine."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from railspark.db import load_db
from railspark.operators.planning import fastest_line_paths, inspection_stations, similar_routes, station_timetable
from railspark.operators.resilience import critical_lines
from railspark.schema import FEED_LINE, TABLES
from tests.conftest import data_dir, handmade_rows, make_db


def parts_of(lines: dict, stations: set) -> list[set]:
    parts: list[set] = [{s} for s in stations]
    for listed in lines.values():
        hit = [p for p in parts if p & listed]
        parts = [p for p in parts if not p & listed] + ([set().union(*hit)] if hit else [])
    return parts


def cuts(rows_) -> set:
    """Close every line in turn."""
    lines = defaultdict(set)
    for line, station, *_ in rows_:
        lines[line].add(station)
    whole, out = parts_of(lines, set().union(*lines.values())), set()
    for line, listed in lines.items():
        others = {k: v for k, v in lines.items() if k != line}
        home = next(p for p in whole if p & listed)
        left = parts_of(others, home & set().union(*others.values(), set()))
        if len(left) > 1:
            out.add((line, len(left), sum(map(len, left)) - max(map(len, left))))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_critical_lines_equal_closing_each_line(spark, scale):
    db = load_db(spark, data_dir(scale))
    assert {tuple(r) for r in critical_lines(db).collect()} == cuts(map(tuple, db.line_station.collect()))


def test_critical_lines_of_many_small_networks(spark):
    pick, rows_ = random.Random(5), []
    for network in range(60):                   # disjoint ids keep the networks apart
        for line in range(pick.randint(1, 9)):
            for station in pick.choices(range(pick.choice([4, 9, 14])), k=pick.randint(1, 4)):
                rows_.append((100 * network + line, 100 * network + station, 1))
    db = make_db(spark, handmade_rows() | {"rail_line_station": rows_})
    got = {tuple(r) for r in critical_lines(db).collect()}
    assert got == cuts(rows_) and len(got) > 30


def test_fastest_ways_need_few_rounds(spark, monkeypatch):
    # Made-up chain of lines whose travel times have no exact binary form.
    pick, lines = random.Random(3), []
    for i, limit in enumerate([70, 110, 130, 90, 170, 190]):
        stations = ", ".join(str(11 * i + k) for k in range(12))
        distances = ", ".join(str(pick.randint(5, 120)) for _ in range(12))
        lines.append((1, "RailLines.txt", i, f"Line ID: {i} Speed Limit: {limit} "
                                             f"Stations: {stations} Distances: {distances}"))
    feed, rounds = spark.createDataFrame(lines, FEED_LINE), []
    checkpoint = type(feed).checkpoint

    def counted(df, *args, **kwargs):
        rounds.append(df)
        assert len(rounds) < 9
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(feed), "checkpoint", counted)
    assert fastest_line_paths(feed).count() == 67 * 66 // 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inspection_stations_equal_the_greedy_choice(spark, scale):
    db = load_db(spark, data_dir(scale))
    stops = defaultdict(set)
    for r in db.route_station.filter("stops").collect():
        stops[r.route_id].add(r.station_id)
    trains = defaultdict(set)
    for r in db.schedule.filter("day is not null").collect():
        for station in stops[r.route_id]:
            trains[r.day, station].add(r.train_id)
    want = set()
    for day in {d for d, _ in trains}:
        open_ = {s: set(t) for (d, s), t in trains.items() if d == day}
        while any(open_.values()):
            station = min(open_, key=lambda s: (-len(open_[s]), s))
            want.add((day, station, len(trains[day, station])))
            covered = set(open_[station])
            for left in open_.values():
                left -= covered
    assert {tuple(r) for r in inspection_stations(db).collect()} == want


def test_similar_routes_by_hand(spark):
    routes = {1: range(10), 2: range(10), 3: range(8), 4: range(1, 10), 5: range(2, 12), 6: [50]}
    rows_ = [(r, s, True, i) for r, stations in routes.items() for i, s in enumerate(stations)]
    db = make_db(spark, handmade_rows() | {"rail_route_station": rows_ + rows_[:5]})
    assert {tuple(r) for r in similar_routes(db).collect()} == {(1, 3, 8, 10), (1, 4, 9, 10)}
    empty = make_db(spark, {name: [] for name in TABLES})
    assert similar_routes(empty).count() == inspection_stations(empty).count() == critical_lines(empty).count() == 0
