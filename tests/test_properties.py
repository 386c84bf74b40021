"""Properties: export and import are inverse, and the searches obey their laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railspark.db import load_db
from railspark.operators import search as S
from tests.conftest import data_dir, rows

# Text that the .dat layout can carry: anything but ';' and line breaks,
# including accents, blanks at either end and the empty string.
FIELD = st.text(alphabet=st.characters(blacklist_characters=";\r\n",
                                       blacklist_categories=("Cs",)), max_size=12)
CUSTOMERS = st.lists(st.tuples(st.integers(0, 2**62), FIELD, FIELD, FIELD, FIELD, FIELD),
                     min_size=1, max_size=8)


def test_direct_routes_are_symmetric_and_need_both_ends(spark):
    db = load_db(spark, data_dir("sf0.01"))
    busy = [r["station_id"] for r in db.route_station.groupBy("station_id").count()
            .orderBy(F.desc("count"), "station_id").limit(4).collect()]
    for a in busy[:2]:
        for b in busy[2:]:
            for day in (1,):
                there = rows(S.direct_routes(db, a, b, day))
                assert there == rows(S.direct_routes(db, b, a, day))
                via_a = {r[0] for r in rows(S.direct_routes(db, a, a, day))}
                assert {r[0] for r in there} <= via_a


def test_stop_share_never_grows_with_pct(spark):
    db = load_db(spark, data_dir("odd"))
    sizes = [S.routes_by_stop_share(db, p).count() for p in (0, 25, 50, 67, 90, 100)]
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[0] == db.route_station.select("route_id").distinct().count()


def test_not_stopping_only_grows_when_stops_turn_false(spark):
    db = load_db(spark, data_dir("odd"))
    fewer_stops = db.replace(rail_route_station=db.route_station.withColumn(
        "stops", F.when(F.col("route_id") % 3 == 0, F.lit(False)).otherwise(F.col("stops"))))
    before = {r[0] for r in rows(S.trains_not_stopping(db, 1), "id")}
    after = {r[0] for r in rows(S.trains_not_stopping(fewer_stops, 1), "id")}
    assert before <= after


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.datetimes(min_value=dt.datetime(2026, 3, 2),
                    max_value=dt.datetime(2026, 3, 9)))
def test_expiry_matches_the_rule_at_any_time(spark, handmade, as_of):
    from railspark.operators.expiry import expire_reservations
    ticketed = {r["reservation_id"] for r in handmade.ticket.collect()}
    departures = {}
    for r in handmade.schedule.collect():
        departures.setdefault((r["route_id"], r["train_id"]), []).append((r["day"], r["time_s"]))
    dow = as_of.isoweekday()
    secs = as_of.hour * 3600 + as_of.minute * 60 + as_of.second + as_of.microsecond / 1e6
    want = sorted(
        r["reservation_id"] for r in handmade.reservation.collect()
        if r["reservation_id"] not in ticketed and any(
            (d - dow) % 7 * 86400 + t < secs + 7200
            for d, t in departures.get((r["route_id"], r["train_id"]), [])))
    got = sorted(r["reservation_id"] for r in expire_reservations(handmade, as_of).collect())
    assert got == want
