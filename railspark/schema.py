"""Declared schemas, keys and references of the railway tables.

The snapshot is exported without constraints, so keys and references are
declared here as data; the integrity operators and the booking checks are
driven by these declarations rather than by a database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER = _struct(("id", L), ("fname", S), ("lname", S), ("street", S), ("town", S), ("postal_code", S))
STATION = _struct(("id", L), ("name", S), ("open_time", S), ("close_time", S), ("stop_delay", I),
                  ("street", S), ("town", S), ("postal_code", S))
TRAIN = _struct(("id", L), ("name", S), ("description", S), ("seat_avail", I), ("top_speed", I),
                ("cost_per_km", I))
LINE = _struct(("line_id", L), ("speed_limit", I))
LINE_STATION = _struct(("line_id", L), ("station_id", L), ("distance", I))
ROUTE = _struct(("route_id", L))
ROUTE_STATION = _struct(("route_id", L), ("station_id", L), ("stops", B), ("seq", I))
SCHEDULE = _struct(("route_id", L), ("day", I), ("time_s", I), ("train_id", L))
RESERVATION = _struct(("reservation_id", L), ("customer_id", L), ("route_id", L), ("train_id", L),
                      ("price", I))
TICKET = _struct(("ticket_id", L), ("reservation_id", L), ("customer_id", L))

REQUEST = _struct(
    ("request_seq", L), ("issued_at", TS), ("received_at", TS), ("kind", S),
    ("customer_id", L), ("fname", S), ("lname", S), ("street", S), ("town", S), ("postal_code", S),
    ("reservation_id", L), ("route_id", L), ("train_id", L), ("price", I), ("ticket_id", L),
    ("amount", I), ("station_id", L), ("dest_station_id", L), ("day", I), ("time_s", I),
    ("line_id", L), ("speed_limit", I), ("clock_time", TS),
)

CUSTOMER_SIGNUP = _struct(("signup_id", L), ("fname", S), ("lname", S), ("street", S), ("town", S),
                          ("postal_code", S))
SEAT_REQUEST = _struct(("request_id", L), ("issued_at", TS), ("customer_id", L), ("route_id", L),
                       ("train_id", L), ("travel_date", T.DateType()))
FEED_LINE = _struct(("drop_id", L), ("file", S), ("line_no", L), ("value", S))

# Snapshot table name -> (attribute of RailDB, schema, primary key columns).
TABLES: dict[str, tuple[str, T.StructType, tuple[str, ...]]] = {
    "rail_customer": ("customer", CUSTOMER, ("id",)),
    "rail_station": ("station", STATION, ("id",)),
    "rail_train": ("train", TRAIN, ("id",)),
    "rail_line": ("line", LINE, ("line_id",)),
    "rail_line_station": ("line_station", LINE_STATION, ("line_id", "station_id")),
    "rail_route": ("route", ROUTE, ("route_id",)),
    "rail_route_station": ("route_station", ROUTE_STATION, ("route_id", "station_id")),
    "rail_schedule": ("schedule", SCHEDULE, ("route_id", "train_id")),
    "rail_reservation": ("reservation", RESERVATION, ("reservation_id",)),
    "rail_ticket": ("ticket", TICKET, ("ticket_id",)),
}

# Parents come before children, so a cascade can walk the list once.
TABLE_ORDER = tuple(TABLES)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child(columns)`` must match ``parent`` key."""

    child: str
    columns: tuple[str, ...]
    parent: str

    @property
    def fk(self) -> str:
        return ",".join(self.columns)

    @property
    def parent_key(self) -> tuple[str, ...]:
        return TABLES[self.parent][2]


# All eleven references; every one cascades on delete. The reservation's
# (route_id, train_id) points at the schedule pair that identifies its
# weekly departure.
REFERENCES: tuple[Reference, ...] = (
    Reference("rail_line_station", ("line_id",), "rail_line"),
    Reference("rail_line_station", ("station_id",), "rail_station"),
    Reference("rail_route_station", ("route_id",), "rail_route"),
    Reference("rail_route_station", ("station_id",), "rail_station"),
    Reference("rail_schedule", ("route_id",), "rail_route"),
    Reference("rail_schedule", ("train_id",), "rail_train"),
    Reference("rail_reservation", ("customer_id",), "rail_customer"),
    Reference("rail_reservation", ("train_id",), "rail_train"),
    Reference("rail_reservation", ("route_id", "train_id"), "rail_schedule"),
    Reference("rail_ticket", ("reservation_id",), "rail_reservation"),
    Reference("rail_ticket", ("customer_id",), "rail_customer"),
)


def references_of(child: str) -> tuple[Reference, ...]:
    return tuple(r for r in REFERENCES if r.child == child)


def columns(table: str) -> list[str]:
    return TABLES[table][1].fieldNames()
