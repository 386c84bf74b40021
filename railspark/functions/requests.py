"""The client request log: kinds, copies and issue order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_KINDS = ("add_new_customer", "modify_customer_name", "modify_customer_address")
WRITE_KINDS = CUSTOMER_KINDS + ("add_reservation", "get_ticket", "update_rail_line")


# Arguments each kind of request carries, besides its identity and times.
ARGUMENTS = {
    "add_new_customer": ("customer_id", "fname", "lname", "street", "town", "postal_code"),
    "modify_customer_name": ("customer_id", "fname", "lname"),
    "modify_customer_address": ("customer_id", "street", "town", "postal_code"),
    "view_customer_data": ("customer_id",),
    "add_reservation": ("reservation_id", "customer_id", "route_id", "train_id", "price"),
    "get_ticket": ("ticket_id", "reservation_id", "amount"),
    "single_route_trip": ("station_id", "dest_station_id", "day"),
    "combination_route_trip": ("station_id", "dest_station_id", "day"),
    "train_passes_thru_station": ("station_id", "day", "time_s"),
    "route_schedule_display": ("route_id",),
    "route_availability": ("route_id", "day", "time_s"),
    "update_rail_line": ("line_id", "speed_limit"),
    "update_clock": ("clock_time",),
}
IDENTITY = ("request_seq", "issued_at", "received_at", "kind")


def of_kind(requests: DataFrame, *kinds: str, deduplicated: bool = False) -> DataFrame:
    """Requests of the given kinds, one row per ``request_seq``.

    Only the columns those kinds use are kept. Rows sharing a
    ``request_seq`` are exact copies (deliveries of the same call), so a
    ``distinct`` over the kept columns leaves one row per call; it is a hash
    aggregation that combines map-side before it shuffles. Pass
    ``deduplicated=True`` for input that already holds one row per call.
    """
    used = list(IDENTITY)
    for kind in kinds:
        used += [c for c in ARGUMENTS.get(kind, ()) if c not in used]
    used = [c for c in used if c in requests.columns]
    picked = requests.filter(F.col("kind").isin(*kinds)).select(*used)
    return picked if deduplicated else picked.distinct()


def issue_order() -> Column:
    """Sort key of issue order: ``issued_at``, then ``request_seq``."""
    return F.struct(F.col("issued_at").alias("at"), F.col("request_seq").alias("seq"))
