"""The whole request log replayed against the snapshot, clock included.

Bookings, payments and clock ticks decide each other: a tick cancels unpaid
bookings that depart within two hours, which makes payments for them fail and
frees their ids, while a payment keeps its booking from ever being cancelled.
What happens at one moment depends only on earlier ones. So everything is decided
at once from a guess of which reservations get paid, which gives a better guess,
until the guess no longer changes; each pass settles at least the next decision of
every chain, and chains are short.

Moments are counted in epochs: the number of ticks issued before. Tick ``n`` ends
epoch ``n``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.db import RailDB
from railspark.functions.clock import DAY_S, EXPIRY_WINDOW_S, iso_weekday, seconds_of_day
from railspark.functions.requests import WRITE_KINDS, issue_order, of_kind
from railspark.operators.booking import (
    RESERVATION_COLS, _customer_decisions, _flag, _has, _line_decisions, _reason, updated_lines,
    upsert_customers)

Keep = Callable[[DataFrame, str], DataFrame]


class Replay(NamedTuple):
    """Outcome of :func:`replay_booking_log`."""

    bookings: DataFrame    # every stored or accepted reservation and what became of it
    decisions: DataFrame   # request_seq, kind, reason (null when accepted)
    db: RailDB             # customer, reservation, ticket and line tables at the end


def with_epochs(events: DataFrame) -> DataFrame:
    """Add ``epoch``, the number of clock ticks issued before each event.

    Ticks are counted per minute and summed over the minutes of the log, so only
    the events of a minute are sorted together.
    """
    tick = F.col("kind") == "update_clock"
    events = events.withColumn("minute", F.date_trunc("minute", "issued_at"))
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("minute").agg(F.count_if(tick).alias("n")).select(
        "minute", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("before"))
    within = (Window.partitionBy("minute").orderBy("issued_at", "request_seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (events.join(before, "minute")
            .withColumn("epoch", F.col("before") + F.count_if(tick).over(within))
            .drop("minute", "before"))


def expiry_spans(schedule: DataFrame, ticks: DataFrame) -> DataFrame:
    """(route_id, train_id, since, until): ticks ``since`` to ``until`` - 1 cancel its unpaid bookings.

    A tick reaches all departures up to a limit on its own weekday and, before
    midnight, on the next. Only departures between the limits of one tick and the
    next change sides, and only those are looked up, by weekday and hour. ``until`` is
    null when the last tick still reaches the departure.
    """
    dow = iso_weekday(F.col("clock_time"))
    reach = (seconds_of_day(F.col("clock_time")) + EXPIRY_WINDOW_S).cast("double")
    limits = ticks.select("epoch", F.inline(F.array(
        F.struct(dow.alias("day"), reach.alias("limit")),
        F.struct((dow % 7 + 1).alias("day"), F.greatest(reach - DAY_S, F.lit(0.0)).alias("limit")))))
    none = F.lit(0.0)
    last = ticks.agg(F.max("epoch").alias("last"))
    moves = (limits.select("epoch", "day", F.col("limit").alias("now"), none.alias("was"))
             .unionAll(limits.join(F.broadcast(last), F.col("epoch") < F.col("last"))
                       .select(F.col("epoch") + 1, "day", none, "limit"))
             .groupBy("epoch", "day").agg(F.max("now").alias("now"), F.max("was").alias("was"))
             .filter("now <> was"))
    low, high = F.least("now", "was"), F.greatest("now", "was")
    hour = F.explode(F.sequence(F.floor(low / 3600), F.floor(high / 3600)))
    departures = (schedule.filter("day is not null and time_s is not null")
                  .select("day", "time_s", "route_id", "train_id").distinct())
    slots = departures.select("day", "time_s", F.floor(F.col("time_s") / 3600).alias("hour")).distinct()
    turns = moves.withColumn("hour", hour).join(slots, ["day", "hour"]).filter(
        (F.col("time_s") >= low) & (F.col("time_s") < high))
    order = Window.partitionBy("day", "time_s").orderBy("epoch")
    spans = (turns.withColumn("until", F.lead("epoch").over(order)).filter("now > was")
             .select("day", "time_s", F.col("epoch").alias("since"), "until"))
    return (departures.join(spans, ["day", "time_s"])
            .select("route_id", "train_id", "since", "until").distinct())


def _bookings(db: RailDB, requests: DataFrame, timed: DataFrame, spans: DataFrame,
              presence: DataFrame) -> DataFrame:
    """Booking requests with the reason of a refusal that no reservation can change, and the
    tick (``cancel``) that cancels the booking if nobody pays."""
    checked = (timed.filter("kind = 'add_reservation'").join(presence, "customer_id", "left")
               .join(_flag(db.train.select(F.col("id").alias("train_id")), ["train_id"], "_train_ok"),
                     "train_id", "left")
               .join(_flag(db.schedule, ["route_id", "train_id"], "_departure_ok"),
                     ["route_id", "train_id"], "left"))
    customer_ok = _has("_cust_found") & F.coalesce(
        F.col("_since").isNull() | (issue_order() > F.col("_since")), F.lit(False))
    tagged = checked.withColumn("reason", _reason(
        (F.col("reservation_id").isNull(), "null reservation id"),
        (~customer_ok, "unknown customer"),
        (~_has("_train_ok"), "unknown train"),
        (~_has("_departure_ok"), "train does not run that route")))
    cancel = (tagged.filter("reason is null").select("request_seq", "epoch", "route_id", "train_id")
              .join(spans, ["route_id", "train_id"]).filter("until is null or until > epoch")
              .groupBy("request_seq").agg(F.min(F.greatest("since", "epoch")).alias("cancel")))
    return tagged.join(cancel, "request_seq", "left").select(
        *RESERVATION_COLS, "request_seq", "issued_at", "epoch", "cancel", "reason")


LIFE = ("epoch", "issued_at", "request_seq", "cancel", "customer_id", "route_id", "train_id", "price")


def _lives(options: DataFrame, paid: DataFrame) -> DataFrame:
    """The bookings that hold their id in turn, given the epoch in which each id is paid.

    A booking ends with its ``cancel`` tick unless paid by then; the next one
    for the same id counts only after that.
    """
    def next_life(lives: Column, option: Column) -> Column:
        ends = F.when(F.coalesce(F.col("paid") <= option["cancel"], F.lit(False)), F.lit(None)).otherwise(
            option["cancel"])
        free = (F.size(lives) == 0) | F.coalesce(F.get(lives, F.size(lives) - 1)["cancel"] < option["epoch"],
                                                 F.lit(False))
        return F.when(free, F.concat(lives, F.array(option.withField("cancel", ends)))).otherwise(lives)

    none = F.filter("options", lambda o: F.lit(False))
    return (options.join(paid, "reservation_id", "left")
            .select("reservation_id", F.inline(F.aggregate("options", none, next_life))))


def _decide_payments(payments: DataFrame, lives: DataFrame) -> DataFrame:
    """Payments with the reason of a refusal, given who holds each reservation id when."""
    holder = lives.select("reservation_id", F.lit(True).alias("_found"),
                          F.struct(F.col("issued_at").alias("at"), F.col("request_seq").alias("seq")).alias("_booked"),
                          F.col("cancel").alias("_cancel"), F.col("price").alias("_price"),
                          F.col("customer_id").alias("_customer"))
    held = F.coalesce((F.col("_booked.seq").isNull() | (F.col("_booked") < issue_order()))
                      & (F.col("_cancel").isNull() | (F.col("epoch") <= F.col("_cancel"))), F.lit(False))
    # At most one booking holds the id at the moment of a payment.
    found = (payments.join(holder, "reservation_id").filter(held)
             .select("request_seq", "_found", "_price", "_customer"))
    tagged = payments.join(found, "request_seq", "left").withColumn("reason", _reason(
        (F.col("ticket_id").isNull(), "null ticket id"),
        (_has("_ticket_stored"), "ticket id already exists"),
        (~_has("_found"), "unknown reservation"),
        (F.col("_price").isNull(), "reservation has no price"),
        (F.col("amount").isNull() | (F.col("amount") < F.col("_price")), "payment below the price")))
    first = tagged.filter("reason is null").groupBy("ticket_id").agg(
        F.min(issue_order()).alias("_first"))
    return tagged.join(first, "ticket_id", "left").withColumn("reason", F.coalesce(
        "reason", F.when(issue_order() != F.col("_first"), F.lit("ticket id issued earlier in the log"))))


def _with_cancelling_tick(lives: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``cancelled_seq``, the request of the tick that cancelled each booking, or null.

    Most bookings are never cancelled. They stay out of the join, where their null
    ``cancel`` would bring them all to one task.
    """
    ends = ticks.select(F.col("epoch").alias("cancel"), F.col("request_seq").alias("cancelled_seq"))
    never = lives.filter("cancel is null").withColumn("cancelled_seq", F.lit(None).cast("bigint"))
    return lives.filter("cancel is not null").join(ends, "cancel", "left").unionByName(never)


def replay_booking_log(db: RailDB, requests: DataFrame, keep: Keep) -> Replay:
    """Apply every logged write and clock tick in issue order, starting from the snapshot.

    Customer and line changes follow ``apply_booking_requests``. A reservation id
    is free while no live reservation has it, so a cancelled one can be booked
    again; a ticket id is used up for good. A tick cancels the reservations that
    ``expire_reservations`` names at its clock time, whether stored or booked
    earlier in the log; a reservation with any ticket is never cancelled. Ticks
    without a time are ignored. ``keep(df, name)`` stores a table in a shared folder
    and returns it read back.
    """
    requests = keep(of_kind(requests, *WRITE_KINDS, "update_clock"), "requests")
    timed = keep(with_epochs(requests.filter(
        F.col("kind").isin("add_reservation", "get_ticket")
        | ((F.col("kind") == "update_clock") & F.col("clock_time").isNotNull()))), "timed")
    ticks = timed.filter("kind = 'update_clock'").select("epoch", "clock_time", "request_seq")
    spans = keep(expiry_spans(db.schedule, ticks), "spans")
    customers, presence = _customer_decisions(db, requests, deduplicated=True)
    bookings = keep(_bookings(db, requests, timed, spans, presence), "bookings")

    # A stored reservation behaves like one booked before the log.
    ever = spans.groupBy("route_id", "train_id").agg(F.min("since").alias("cancel"))
    of_log = timed.select("reservation_id").dropna().distinct()
    ticketed = db.ticket.select("reservation_id").dropna().distinct()
    types = bookings.schema
    stored = keep(db.reservation.join(ever, ["route_id", "train_id"], "left")
                  .join(of_log.withColumn("_in_log", F.lit(True)), "reservation_id", "left")
                  .join(ticketed.withColumn("_ticketed", F.lit(True)), "reservation_id", "left")
                  .select("reservation_id", F.lit(-1).cast("bigint").alias("epoch"),
                          *(F.lit(None).cast(types[c].dataType).alias(c) for c in ("issued_at", "request_seq")),
                          F.when(~_has("_ticketed"), F.col("cancel")).alias("cancel"),
                          "customer_id", "route_id", "train_id", "price", _has("_in_log").alias("_in_log")),
                  "stored")

    # Of the bookings for one id between two ticks only the first can succeed.
    options = keep(stored.filter("_in_log").select("reservation_id", *LIFE)
                   .unionByName(bookings.filter("reason is null").select("reservation_id", *LIFE))
                   .groupBy("reservation_id", "epoch").agg(F.min(F.struct(*LIFE)).alias("option"))
                   .groupBy("reservation_id").agg(F.array_sort(F.collect_list("option")).alias("options")),
                   "options")
    payments = keep(timed.filter("kind = 'get_ticket'").join(
        _flag(db.ticket, ["ticket_id"], "_ticket_stored"), "ticket_id", "left")
        .select("request_seq", "kind", "issued_at", "epoch", "ticket_id", "reservation_id", "amount",
                "_ticket_stored"), "payments")

    before = ticketed.select("reservation_id", F.lit(-1).cast("bigint").alias("paid"))
    before = keep(before.join(of_log, "reservation_id", "left_semi"), "paid")
    paid, seen = before, None
    while True:
        lives = keep(_lives(options, paid), "lives")
        decided = keep(_decide_payments(payments, lives), "decided")
        paid = keep(decided.filter("reason is null").select("reservation_id", F.col("epoch").alias("paid"))
                    .unionAll(before).groupBy("reservation_id").agg(F.min("paid").alias("paid")), "paid")
        now = paid.agg(F.count("*"), F.sum(F.xxhash64("reservation_id", "paid").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now

    accepted = lives.filter("request_seq is not null").select("request_seq", F.lit(True).alias("_live"))
    booked = bookings.join(accepted, "request_seq", "left").select(
        "request_seq", F.lit("add_reservation").alias("kind"),
        F.coalesce("reason", F.when(~_has("_live"), F.lit("reservation id in use"))).alias("reason"))
    decisions = reduce(DataFrame.unionAll, [
        d.select("request_seq", "kind", "reason")
        for d in (customers, booked, decided, _line_decisions(db, requests))])

    all_lives = lives.unionByName(stored.filter("not _in_log").drop("_in_log"))
    outcome = _with_cancelling_tick(all_lives.withColumnRenamed("request_seq", "booked_seq"), ticks).select(
        *RESERVATION_COLS, "booked_seq", "cancelled_seq")
    return Replay(outcome, decisions, db.replace(
        rail_customer=upsert_customers(db, requests),
        rail_reservation=all_lives.filter("cancel is null").select(*RESERVATION_COLS),
        rail_ticket=db.ticket.unionByName(decided.filter("reason is null").select(
            "ticket_id", "reservation_id", F.col("_customer").alias("customer_id"))),
        rail_line=updated_lines(db, of_kind(requests, "update_rail_line", deduplicated=True))))
