"""Booking reports: reservation status, customer summaries, departure load
and request volume.

Each report aggregates its detail table to one row per key *before* joining
it to the rows it describes, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB


_SLOT = 1 << 32


def tickets_per_reservation(db: RailDB) -> DataFrame:
    """(reservation_id, n_tickets) over tickets naming a reservation."""
    return (db.ticket.filter(F.col("reservation_id").isNotNull())
            .groupBy("reservation_id").agg(F.count("*").alias("n_tickets")))


def departures_per_pair(db: RailDB) -> DataFrame:
    """(route_id, train_id, n_departures, dep_day, dep_time_s) of the schedule.

    Only (day, time_s) pairs with both parts set count; the earliest is by
    day, then time.
    """
    timed = (db.schedule.filter(F.col("day").isNotNull() & F.col("time_s").isNotNull())
             .select("route_id", "train_id", "day", "time_s").distinct())
    # (day, time_s) ordered as one number, so the minimum is a hash aggregate.
    slot = F.col("day").cast("bigint") * _SLOT + F.col("time_s")
    return (timed.groupBy("route_id", "train_id")
            .agg(F.count("*").alias("n_departures"), F.min(slot).alias("first"))
            .select("route_id", "train_id", "n_departures",
                    F.floor(F.col("first") / _SLOT).cast("int").alias("dep_day"),
                    F.pmod(F.col("first"), F.lit(_SLOT)).cast("int").alias("dep_time_s")))


def reservation_status_report(db: RailDB) -> DataFrame:
    """Each reservation with its ticket count and its earliest weekly departure."""
    return (db.reservation
            .join(tickets_per_reservation(db), "reservation_id", "left")
            .join(departures_per_pair(db), ["route_id", "train_id"], "left")
            .select("reservation_id", "customer_id", "route_id", "train_id", "price",
                    F.coalesce("n_tickets", F.lit(0)).alias("n_tickets"),
                    F.coalesce("n_departures", F.lit(0)).alias("n_departures"),
                    "dep_day", "dep_time_s"))


def _ticketed(db: RailDB) -> DataFrame:
    """Reservations with a ``ticketed`` flag (at least one ticket names them)."""
    has_ticket = db.ticket.select("reservation_id").filter(F.col("reservation_id").isNotNull()) \
        .distinct().withColumn("ticketed", F.lit(True))
    return (db.reservation.join(has_ticket, "reservation_id", "left")
            .withColumn("ticketed", F.coalesce("ticketed", F.lit(False))))


def _load(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count("*").alias("n_reservations"),
                 F.count_if("ticketed").alias("n_ticketed"),
                 F.coalesce(F.sum(F.when(F.col("ticketed"), F.col("price"))), F.lit(0))
                 .cast("bigint").alias("ticketed_value")))


def customer_booking_summary(db: RailDB) -> DataFrame:
    """Per customer: reservations, ticketed reservations and their total price.

    Customer 7-style group accounts hold a large share of reservations; the
    aggregation combines map-side, so the hot key costs one row per task.
    """
    per_customer = _load(_ticketed(db).withColumnRenamed("customer_id", "id"), ["id"])
    out = db.customer.select("id").join(per_customer, "id", "left")
    return out.select(F.col("id").alias("customer_id"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_reservations", "n_ticketed", "ticketed_value")])


def departure_load(db: RailDB) -> DataFrame:
    """Per scheduled (route, train): reservations, ticketed ones and their value."""
    pairs = db.schedule.select("route_id", "train_id").distinct()
    per_pair = _load(_ticketed(db), ["route_id", "train_id"])
    out = pairs.join(per_pair, ["route_id", "train_id"], "left")
    return out.select("route_id", "train_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_reservations", "n_ticketed", "ticketed_value")])


def request_volume_by_hour(requests: DataFrame) -> DataFrame:
    """Requests per kind and hour of issue: distinct calls and delivered rows."""
    at = F.col("issued_at")
    # Built from the wall-clock fields, so no session time zone is involved.
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at),
                                F.lit(0), F.lit(0))
    return (requests.groupBy("kind", hour.alias("hour"))
            .agg(F.count_distinct("request_seq").alias("n_requests"),
                 F.count("*").alias("n_rows")))


def route_price_summary(db: RailDB) -> DataFrame:
    """Per route: reservations, priced ones, and min, max and mean price (exact)."""
    return (db.reservation.filter(F.col("route_id").isNotNull()).groupBy("route_id")
            .agg(F.count("*").alias("n_reservations"), F.count("price").alias("n_priced"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg("price").alias("mean_price")))


def unpaid_exposure_by_weekday(db: RailDB) -> DataFrame:
    """Per weekday: unticketed reservations departing that day and their total price.

    A reservation counts once for each weekday on which its (route, train)
    pair departs; this is the revenue that expiry would cancel that day if
    nobody paid.
    """
    unpaid = db.reservation.join(db.ticket.select("reservation_id"), "reservation_id", "left_anti")
    days = (db.schedule.filter(F.col("day").isNotNull())
            .select("route_id", "train_id", "day").distinct())
    return (unpaid.join(days, ["route_id", "train_id"])
            .groupBy("day").agg(F.count("*").alias("n_unpaid"),
                                F.coalesce(F.sum("price"), F.lit(0)).cast("bigint")
                                .alias("unpaid_value")))
