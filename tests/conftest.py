"""Shared fixtures: one local Spark session and a small hand-made network."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from railspark.db import RailDB
from railspark.schema import TABLES
from railspark.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) of the test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "railspark-tests", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="railspark-tests-")})
    yield session
    session.stop()


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="railspark-test-")


# A small network whose answers were worked out by hand.
#   Line 1: stations 1, 2, 3; line 2: 3, 4, 5; line 3: 6, 7.
#   Routes (stations / stops):
#     10: 1 2 3 / 1 2 3      11: 1 2 3 / 1 3       12: 3 4 5 / 3 5
#     13: 1 2 / 1 2          14: 2 1 / 2 1         15: 6 7 / (none)
#     16: 3 / (none)         17: 2 3 4 / 2 3 4
ROUTES = {
    10: ([1, 2, 3], [1, 2, 3]), 11: ([1, 2, 3], [1, 3]), 12: ([3, 4, 5], [3, 5]),
    13: ([1, 2], [1, 2]), 14: ([2, 1], [2, 1]), 15: ([6, 7], []), 16: ([3], []),
    17: ([2, 3, 4], [2, 3, 4]),
}
LINES = {1: (120, [1, 2, 3], [0, 10, 20]), 2: (160, [3, 4, 5], [0, 30, 15]),
         3: (80, [6, 7], [0, 40])}
SCHEDULE = [(10, 1, 8 * 3600, 1), (11, 1, 10 * 3600, 2), (12, 1, 9 * 3600, 1),
            (12, 2, 1800, 3), (13, 1, 6 * 3600, 1), (14, 7, 23 * 3600 + 1800, 2),
            (15, 1, 1800, 4), (16, 3, 12 * 3600, 4)]
RESERVATIONS = [(100, 1, 10, 1, 50), (101, 2, 10, 1, 50), (102, 2, 11, 2, 40),
                (103, 3, 12, 3, 30), (104, 1, 13, 1, 20), (105, 3, 15, 4, None)]
TICKETS = [(900, 100, 1)]


def handmade_rows(extra_trains=(), extra_schedule=()):
    customers = [(i, f"F{i}", f"L{i}", f"{i} Elm St", "Norton", "PA 15001") for i in (1, 2, 3)]
    stations = [(i, f"S{i}", "05:00", "23:00", 5, f"{i} Depot Rd", "Norton", "PA 15001")
                for i in range(1, 8)]
    trains = [(i, f"T{i}", "Coaches", 100, 120, 3) for i in [1, 2, 3, 4, *extra_trains]]
    lines = [(k, v[0]) for k, v in LINES.items()]
    line_stations = [(k, s, d) for k, v in LINES.items() for s, d in zip(v[1], v[2])]
    routes = [(r,) for r in ROUTES]
    route_stations = []
    for r, (sts, stops) in ROUTES.items():
        order = list(dict.fromkeys(sts + stops))
        route_stations += [(r, s, s in stops, i) for i, s in enumerate(order)]
    return {
        "rail_customer": customers, "rail_station": stations, "rail_train": trains,
        "rail_line": lines, "rail_line_station": line_stations, "rail_route": routes,
        "rail_route_station": route_stations,
        "rail_schedule": SCHEDULE + list(extra_schedule),
        "rail_reservation": RESERVATIONS, "rail_ticket": TICKETS,
    }


def make_db(spark, rows: dict) -> RailDB:
    frames = {TABLES[name][0]: spark.createDataFrame(data, TABLES[name][1])
              for name, data in rows.items()}
    return RailDB(**frames)


@pytest.fixture(scope="session")
def handmade(spark) -> RailDB:
    return make_db(spark, handmade_rows())


def none_last(row):
    """Sort key placing nulls after values, position by position."""
    return tuple((v is None, 0 if v is None else v) for v in row)


def ids(df, col=None):
    col = col or df.columns[0]
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, 0 if v is None else v))


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=none_last)


MONDAY = dt.datetime(2026, 3, 2)
