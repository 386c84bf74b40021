"""Streaming jobs equal their batch forms across batching, stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railspark.db import load_db, load_feed_lines, load_requests
from railspark.operators import answers as A
from railspark.operators import expiry as T
from railspark.schema import REQUEST, RESERVATION
from railspark.streaming import jobs as J
from tests.conftest import data_dir, rows

N_FILES = 4


def land(spark, df, schema, order, folder, name, parts):
    """Write ``df`` as ``len(parts)`` files of ``folder``, in ``order``; ``parts`` picks which."""
    table = df.orderBy(*order).toArrow()
    size = -(-table.num_rows // N_FILES)
    for k in parts:
        pq.write_table(table.slice(k * size, size), os.path.join(folder, f"{name}-{k:02d}.parquet"),
                       coerce_timestamps="us", allow_truncated_timestamps=True)


def stream_of(spark, folder, name, schema):
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
            .option("maxFilesPerTrigger", 1).parquet(folder))


@pytest.fixture(scope="module")
def odd(spark):
    folder = data_dir("odd")
    return load_db(spark, folder), load_requests(spark, folder), load_feed_lines(spark, folder)


def run_in_two_halves(spark, source, schema, order, name, start):
    """Land half the files, run to the end, land the rest, restart from the checkpoint."""
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    cp = os.path.join(out, "_checkpoint")
    land(spark, source, schema, order, src, name, range(N_FILES // 2))
    start(stream_of(spark, src, name, schema), out, cp).awaitTermination()
    land(spark, source, schema, order, src, name, range(N_FILES // 2, N_FILES))
    start(stream_of(spark, src, name, schema), out, cp).awaitTermination()
    return out


ARRIVAL = ("received_at", "request_seq")


def test_expiry_stream_equals_union_of_ticks(spark, odd):
    db, requests, _ = odd
    out = run_in_two_halves(spark, requests, REQUEST, ARRIVAL, "booking_requests",
                            lambda s, o, c: J.expire_reservations_stream(spark, db, s, o, c))
    ticks = (requests.filter((F.col("kind") == "update_clock") & F.col("clock_time").isNotNull())
             .select(F.col("clock_time").alias("as_of")))
    want = rows(T.expire_reservations(db, ticks))
    got = J.cancelled_reservations(spark, out)
    assert rows(got) == want
    assert got.count() == got.select("reservation_id").distinct().count()
    live = J.live_reservations(spark, db, out)
    assert live.count() + len(want) == db.reservation.count()


def test_trip_search_stream_answers_each_request_once(spark, odd):
    db, requests, _ = odd
    out = run_in_two_halves(spark, requests, REQUEST, ARRIVAL, "booking_requests",
                            lambda s, o, c: J.trip_search_stream(spark, db, s, o, c))
    got = J.trip_answers(spark, out)
    assert rows(got) == rows(A.answer_direct_trip_requests(db, requests))
    assert got.count() == got.distinct().count()


def test_line_disruption_stream(spark, odd):
    db, requests, _ = odd
    out = run_in_two_halves(spark, requests, REQUEST, ARRIVAL, "booking_requests",
                            lambda s, o, c: J.line_disruption_stream(spark, db, s, o, c))
    # Brute force: walk the updates in arrival order with each line's current limit.
    current = {r["line_id"]: r["speed_limit"] for r in db.line.collect()}
    seen, disrupted = set(), set()
    for r in sorted(requests.filter("kind = 'update_rail_line'").collect(),
                    key=lambda x: (x["received_at"], x["request_seq"])):
        if r["request_seq"] in seen or r["line_id"] not in current:
            continue
        seen.add(r["request_seq"])
        if r["speed_limit"] != current[r["line_id"]]:
            disrupted.add(r["line_id"])
        current[r["line_id"]] = r["speed_limit"]
    lines = spark.createDataFrame([(x,) for x in sorted(disrupted)], "line_id bigint")
    want = rows(T.reservations_on(db, T.routes_touching(db, lines)))
    got = J.disruption_impact(spark, out)
    assert rows(got) == want
    assert got.count() == got.distinct().count()


def test_replayed_batch_replaces_itself(spark):
    out = tempfile.mkdtemp(prefix="out-")
    path = os.path.join(out, "t")
    first = spark.createDataFrame([(1, 1, 1, 1, 1), (2, 2, 2, 2, 2)], RESERVATION)
    again = spark.createDataFrame([(1, 1, 1, 1, 1)], RESERVATION)
    J.write_batch(first, path, 0)
    J.write_batch(first, path, 1)
    J.write_batch(again, path, 1)
    got = J.read_batches(spark, path, RESERVATION)
    assert rows(got, "reservation_id", "batch_id") == [(1, 0), (1, 1), (2, 0)]
