"""Whole tables through streams, repeated imports and settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railspark.db import SchemaMismatch, load_requests, read_table
from railspark.operators.answers import answer_direct_trip_requests
from railspark.operators.components import connected_components
from railspark.plans import streams
from railspark.plans.common import db_of
from railspark.schema import REQUEST, TABLES
from railspark.session import build_session, shared_dir
from railspark.streaming import jobs
from tests.conftest import data_dir


def test_trip_stream_answers_late_requests_from_a_folder(spark, work_dir):
    folder = data_dir("odd")
    db = db_of(spark, folder)
    log = load_requests(spark, folder)
    log.repartition(4).write.parquet(f"{work_dir}/booking_requests.parquet")
    source = streams.table_stream(spark, work_dir, "booking_requests", REQUEST, files_per_batch=1)
    jobs.trip_search_stream(spark, db, source, f"{work_dir}/out",
                            f"{work_dir}/state").awaitTermination()
    got = sorted(map(tuple, jobs.trip_answers(spark, f"{work_dir}/out").collect()))
    want = answer_direct_trip_requests(db, log.dropDuplicates(["request_seq"]))
    assert got == sorted(map(tuple, want.collect())) and got


def test_every_part_file_is_checked(spark, work_dir):
    schema = TABLES["rail_line"][1]
    path = f"{work_dir}/rail_line.parquet"
    spark.createDataFrame([(1, 80)], schema).coalesce(1).write.parquet(path)
    read_table(spark, path, schema, strict=True)
    spark.createDataFrame([(2,)], "line_id bigint").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schema, strict=True)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 101).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    parts = connected_components(links.unionAll(spark.createDataFrame([(200, 300)], links.schema)))
    assert {tuple(r) for r in parts.collect()} == {(i, 1) for i in range(1, 102)} | {(200, 200), (300, 200)}


def test_session_keeps_given_settings(spark):
    assert shared_dir(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(master=None).conf.get("spark.sql.shuffle.partitions") == before
