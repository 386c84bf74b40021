"""Compare a Spark result with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

VIEW_TABLES = ("rail_customer", "rail_station", "rail_train", "rail_line", "rail_line_station",
               "rail_route", "rail_route_station", "rail_schedule", "rail_reservation",
               "rail_ticket", "booking_requests", "feed_lines", "feed_redelivery",
               "customer_signups", "seat_requests")


def duck(data_dir: str):
    con = duckdb.connect()
    for name in VIEW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def diff(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
            f"only in spark {extra}; only in sql {missing}")
