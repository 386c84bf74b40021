"""The replayed request log equals the same calls made one at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from railspark.db import load_db, load_requests
from railspark.operators.replay import _with_cancelling_tick, replay_booking_log
from railspark.schema import REQUEST
from tests.conftest import data_dir, handmade_rows, make_db, rows


class OneByOne:
    """The four tables that requests change, written one call at a time."""

    def __init__(self, db):
        read = lambda df: [tuple(r) for r in df.collect()]
        self.customers = {r[0]: r[1:] for r in read(db.customer)}
        self.trains = {r[0] for r in read(db.train)}
        self.lines = dict(read(db.line))
        self.times = defaultdict(set)
        for route, day, time_s, train in read(db.schedule):
            self.times[route, train].add((day, time_s))
        self.reservations = {r[0]: r[1:] for r in read(db.reservation)}
        self.tickets = {r[0]: r[1:] for r in read(db.ticket)}
        self.paid = {r[0] for r in self.tickets.values()}
        self.cancelled = 0

    def add_new_customer(self, r):
        if r.customer_id is None or r.customer_id in self.customers:
            return False
        self.customers[r.customer_id] = (r.fname, r.lname, r.street, r.town, r.postal_code)
        return True

    def modify_customer_name(self, r):
        if r.customer_id not in self.customers:
            return False
        self.customers[r.customer_id] = (r.fname, r.lname, *self.customers[r.customer_id][2:])
        return True

    def modify_customer_address(self, r):
        if r.customer_id not in self.customers:
            return False
        self.customers[r.customer_id] = (*self.customers[r.customer_id][:2], r.street, r.town, r.postal_code)
        return True

    def add_reservation(self, r):
        if (r.reservation_id is None or r.reservation_id in self.reservations
                or r.customer_id not in self.customers or r.train_id not in self.trains
                or (r.route_id, r.train_id) not in self.times):
            return False
        self.reservations[r.reservation_id] = (r.customer_id, r.route_id, r.train_id, r.price)
        return True

    def get_ticket(self, r):
        customer, _, _, price = self.reservations.get(r.reservation_id, (None,) * 4)
        if (r.ticket_id is None or r.ticket_id in self.tickets or price is None or r.amount is None
                or r.amount < price):
            return False
        self.tickets[r.ticket_id] = (r.reservation_id, customer)
        self.paid.add(r.reservation_id)
        return True

    def update_rail_line(self, r):
        if r.line_id not in self.lines:
            return False
        self.lines[r.line_id] = r.speed_limit
        return True

    def update_clock(self, r):
        if r.clock_time is None:
            return
        today = r.clock_time.isoweekday()
        now = r.clock_time.hour * 3600 + r.clock_time.minute * 60 + r.clock_time.second
        soon = lambda day, time_s: (day is not None and time_s is not None
                                    and (day - today) % 7 * 86400 + time_s < now + 7200)
        due = {pair for pair, times in self.times.items() if any(soon(*t) for t in times)}
        for key in [k for k, v in self.reservations.items() if k not in self.paid and v[1:3] in due]:
            del self.reservations[key]
            self.cancelled += 1


def check(db, log, work_dir):
    plain = OneByOne(db)
    calls = {r.request_seq: r for r in log.collect()}
    decided = {}
    for r in sorted(calls.values(), key=lambda r: (r.issued_at, r.request_seq)):
        if hasattr(plain, r.kind):
            decided[r.request_seq] = getattr(plain, r.kind)(r)
    decided = {k: v for k, v in decided.items() if v is not None}
    count = iter(range(10_000))

    def keep(df, name):
        path = f"{work_dir}/{next(count)}-{name}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    got = replay_booking_log(db, log, keep)
    assert {r.request_seq: r.reason is None for r in got.decisions.collect()} == decided
    for table, want in (("customer", plain.customers), ("reservation", plain.reservations),
                        ("ticket", plain.tickets)):
        assert rows(getattr(got.db, table)) == rows_of(want), table
    assert dict(map(tuple, got.db.line.collect())) == plain.lines
    assert got.bookings.filter("cancelled_seq is not null").count() == plain.cancelled
    return plain, got


def rows_of(table: dict) -> list:
    return sorted(((k, *v) for k, v in table.items()), key=lambda r: tuple((v is None, v or 0) if not isinstance(
        v, str) else (False, v) for v in r))


def test_odd_log_replays_like_single_calls(spark, work_dir):
    db, log = load_db(spark, data_dir("odd")), load_requests(spark, data_dir("odd"))
    plain, _ = check(db, log, work_dir)
    assert plain.cancelled > 100


@pytest.mark.parametrize("final_tick", [None, 40])
def test_cancelled_ids_are_booked_again(spark, work_dir, final_tick):
    # A made-up log; the clock stands still between ticks and once moves back.
    monday = dt.datetime(2026, 3, 2)
    book = lambda key, route, train: ("add_reservation", dict(reservation_id=key, customer_id=1, route_id=route,
                                                              train_id=train, price=10))
    pay = lambda ticket, key: ("get_ticket", dict(ticket_id=ticket, reservation_id=key, amount=60))
    tick = lambda hour: ("update_clock", dict(clock_time=monday + dt.timedelta(hours=hour)))
    calls = [book(500, 10, 1), book(500, 11, 2), tick(5), pay(1, 500), pay(2, 101), tick(7), pay(3, 500),
             book(500, 12, 3), book(500, 11, 2), pay(3, 500), tick(23), tick(6), book(502, 10, 1), tick(7),
             pay(4, 502), book(502, 11, 2), pay(1, 502), pay(5, 502), tick(24), tick(25), pay(6, 102),
             ("update_clock", dict(clock_time=None)), book(102, 12, 3), tick(30)]
    calls += [tick(final_tick)] if final_tick else []
    log = spark.createDataFrame(
        [{f.name: None for f in REQUEST.fields} | dict(
            request_seq=i, kind=kind, issued_at=monday + dt.timedelta(seconds=25 * i), received_at=monday, **args)
         for i, (kind, args) in enumerate(calls)], REQUEST)
    check(make_db(spark, handmade_rows()), log, work_dir)


def test_an_empty_log_changes_nothing(spark, handmade, work_dir):
    check(handmade, spark.createDataFrame([], REQUEST), work_dir)


def test_bookings_never_cancelled_do_not_meet_in_one_task(spark):
    lives = spark.range(1000, numPartitions=4).select(
        "id", F.when(F.col("id") < 10, F.col("id") % 2).alias("cancel"))
    ticks = spark.createDataFrame([(0, 70), (1, 71)], "epoch bigint, request_seq bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = _with_cancelling_tick(lives, ticks).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.id: r.cancelled_seq for r in got} == {i: 70 + i % 2 if i < 10 else None for i in range(1000)}
    assert max(Counter(r.task for r in got).values()) <= 250
