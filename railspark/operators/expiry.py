"""Time-driven and change-driven jobs: reservation expiry and line-change impact."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB
from railspark.functions.clock import expiry_limits, iso_weekday
from railspark.functions.requests import issue_order, of_kind


def unticketed(db: RailDB) -> DataFrame:
    """Reservations that no ticket names."""
    return db.reservation.join(db.ticket.select("reservation_id"), "reservation_id", "left_anti")


def expiring_departures(db: RailDB, limits: DataFrame) -> DataFrame:
    """Distinct (route_id, train_id) with a departure earlier than the limit of its day.

    ``limits`` has at most seven rows (one per weekday), so it is broadcast.
    """
    return (db.schedule.filter(F.col("day").isNotNull() & F.col("time_s").isNotNull())
            .join(F.broadcast(limits), "day")
            .filter(F.col("time_s") < F.col("limit"))
            .select("route_id", "train_id").distinct())


def _ticks_frame(db: RailDB, as_of) -> DataFrame:
    spark = db.reservation.sparkSession
    if isinstance(as_of, DataFrame):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return spark.createDataFrame([(as_of,)], "as_of timestamp_ntz")


def expire_reservations(db: RailDB, as_of, literal: bool = False) -> DataFrame:
    """Unticketed reservations whose weekly departure is less than two hours ahead.

    ``as_of`` is a naive timestamp (or a DataFrame of them in column
    ``as_of``: the union over all ticks). With ``literal=True`` every
    unticketed reservation departing on the current weekday is cancelled,
    whatever the time (the legacy rule).
    """
    ticks = _ticks_frame(db, as_of)
    if literal:
        days = ticks.select(iso_weekday(F.col("as_of")).alias("day")).distinct()
        hit = (db.schedule.join(F.broadcast(days), "day")
               .select("route_id", "train_id").distinct())
    else:
        hit = expiring_departures(db, expiry_limits(ticks))
    return (unticketed(db).join(hit, ["route_id", "train_id"], "left_semi")
            .select(*db.reservation.columns))


class Expiry(NamedTuple):
    cancelled: DataFrame
    reservation: DataFrame


def apply_expiry(db: RailDB, as_of, literal: bool = False) -> Expiry:
    """The cancelled rows and the reservation table without them."""
    cancelled = expire_reservations(db, as_of, literal)
    remaining = db.reservation.join(cancelled.select("reservation_id"), "reservation_id",
                                    "left_anti")
    return Expiry(cancelled, remaining)


def changed_lines(db: RailDB, requests: DataFrame) -> DataFrame:
    """Lines whose last logged update (issue order) sets a limit different from the stored one.

    Null differs from any value. Updates of unknown lines are ignored.
    """
    updates = of_kind(requests, "update_rail_line").join(
        db.line.select("line_id"), "line_id", "left_semi")
    last = (updates.groupBy("line_id")
            .agg(F.max(F.struct(issue_order().alias("o"), "speed_limit")).alias("_last")))
    return (db.line.join(last, "line_id")
            .filter(~F.col("speed_limit").eqNullSafe(F.col("_last.speed_limit")))
            .select("line_id"))


def routes_touching(db: RailDB, lines: DataFrame) -> DataFrame:
    """Distinct (line_id, route_id): the route passes a station listed on the line."""
    line_stations = (db.line_station.join(lines, "line_id", "left_semi")
                     .select("line_id", "station_id").distinct())
    return (line_stations.join(db.route_station.select("station_id", "route_id"), "station_id")
            .select("line_id", "route_id").distinct())


def reservations_on(db: RailDB, line_routes: DataFrame) -> DataFrame:
    """(line_id, route_id, reservation_id) for reservations on the given, distinct, routes."""
    return (line_routes.join(db.reservation.select("route_id", "reservation_id"), "route_id")
            .select("line_id", "route_id", "reservation_id"))


def line_change_impact(db: RailDB, requests: DataFrame) -> DataFrame:
    """Reservations on routes touching lines whose speed limit the logged updates change.

    A read-only report; nothing is modified.
    """
    return reservations_on(db, routes_touching(db, changed_lines(db, requests)))
