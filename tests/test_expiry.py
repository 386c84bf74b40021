"""Reservation expiry and line-change impact on the hand-made network."""

from __future__ import annotations

import datetime as dt

from railspark.operators import expiry as T
from railspark.schema import REQUEST
from tests.conftest import MONDAY, ids


def test_monday_morning(handmade):
    at = MONDAY + dt.timedelta(hours=8)
    assert ids(T.expire_reservations(handmade, at)) == [101, 104, 105]
    assert ids(T.expire_reservations(handmade, at, literal=True)) == [101, 102, 104, 105]


def test_two_hours_exactly_survives(handmade):
    before = MONDAY + dt.timedelta(hours=8, microseconds=1)
    assert 102 in ids(T.expire_reservations(handmade, before))


def test_monday_night_crosses_midnight(handmade):
    at = MONDAY + dt.timedelta(hours=23)
    assert ids(T.expire_reservations(handmade, at)) == [101, 102, 103, 104, 105]


def test_sunday_night_crosses_the_week(handmade):
    at = MONDAY + dt.timedelta(days=6, hours=23)
    assert ids(T.expire_reservations(handmade, at)) == [105]


def test_expiry_is_idempotent_and_spares_tickets(handmade):
    at = MONDAY + dt.timedelta(hours=23)
    first = T.apply_expiry(handmade, at)
    again = T.expire_reservations(handmade.replace(rail_reservation=first.reservation), at)
    assert again.count() == 0
    assert 100 not in ids(first.cancelled)


def test_many_ticks_equal_the_union(spark, handmade):
    ticks = [MONDAY + dt.timedelta(hours=8), MONDAY + dt.timedelta(days=6, hours=23)]
    frame = spark.createDataFrame([(t,) for t in ticks], "as_of timestamp_ntz")
    union = set()
    for t in ticks:
        union |= set(ids(T.expire_reservations(handmade, t)))
    assert ids(T.expire_reservations(handmade, frame)) == sorted(union)


def _updates(spark, items):
    base = dt.datetime(2026, 3, 2)
    out = []
    for seq, line, limit in items:
        row = {f.name: None for f in REQUEST.fields}
        row.update(request_seq=seq, kind="update_rail_line", issued_at=base + dt.timedelta(seconds=seq),
                   received_at=base + dt.timedelta(seconds=seq), line_id=line, speed_limit=limit)
        out.append(row)
    return spark.createDataFrame(out, REQUEST)


def test_line_change_impact(spark, handmade):
    log = _updates(spark, [(1, 2, 100), (2, 1, 999), (3, 1, 120)])
    got = {(r["line_id"], r["reservation_id"]) for r in T.line_change_impact(handmade, log).collect()}
    assert {r for _, r in got} == {100, 101, 102, 103}
    assert {line for line, _ in got} == {2}


def test_unchanged_limit_is_not_a_change(spark, handmade):
    log = _updates(spark, [(1, 2, 160), (2, 3, None)])
    got = T.line_change_impact(handmade, log)
    assert {r["line_id"] for r in got.collect()} == {3}
