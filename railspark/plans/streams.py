"""Runnable streaming jobs over the stored request log and feed lines.

Each job streams its table file from the data folder with a declared
schema, runs until everything available has been processed (a restart with
the same checkpoint resumes from where it stopped) and returns the final
result read from the job's output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.plans import answers, booking, expiry, ingest
from railspark.plans.common import db_of, run_dir
from railspark.schema import CUSTOMER, FEED_LINE, REQUEST
from railspark.streaming import jobs as J


def table_stream(spark: SparkSession, data_dir: str, table: str, schema,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream ``<data_dir>/<table>.parquet``, a file or a folder of part files.

    Part files and files like ``<table>-2.parquet`` that land later are read too.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


def _request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "booking_requests", REQUEST)


def expire_reservations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations made by every logged clock tick, each reservation once.

    Once the stream has caught up, the live reservation table (snapshot
    without the cancellations) is written beside them.
    """
    out = run_dir(spark, "expire_reservations_stream")
    db = db_of(spark, data_dir)
    J.expire_reservations_stream(spark, db, _request_stream(spark, data_dir),
                                 out, f"{out}/_checkpoint").awaitTermination()
    J.live_reservations(spark, db, out).write.mode("overwrite").parquet(f"{out}/rail_reservation")
    return J.cancelled_reservations(spark, out)


EXPIRE_RESERVATIONS_STREAM_SQL = """WITH
ticks AS (SELECT DISTINCT clock_time FROM booking_requests
          WHERE kind = 'update_clock' AND clock_time IS NOT NULL),
tk AS (SELECT isodow(clock_time) AS dow,
              epoch(clock_time) - epoch(date_trunc('day', clock_time)) AS secs FROM ticks)
SELECT r.* FROM rail_reservation r
WHERE NOT EXISTS (SELECT 1 FROM rail_ticket t WHERE t.reservation_id = r.reservation_id)
  AND EXISTS (SELECT 1 FROM rail_schedule s, tk
              WHERE s.route_id = r.route_id AND s.train_id = r.train_id
                AND s.day IS NOT NULL AND s.time_s IS NOT NULL
                AND ((s.day - tk.dow + 7) % 7) * 86400 + s.time_s < tk.secs + 7200)"""


def trip_search_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged single-route trip search, each exactly once."""
    out = run_dir(spark, "trip_search_stream")
    J.trip_search_stream(spark, db_of(spark, data_dir), _request_stream(spark, data_dir),
                         out, f"{out}/_checkpoint").awaitTermination()
    return J.trip_answers(spark, out)


TRIP_SEARCH_STREAM_SQL = answers.ANSWER_DIRECT_TRIP_REQUESTS_SQL


def customer_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after streaming every logged customer request,
    written as a table once the stream has caught up."""
    db = db_of(spark, data_dir)
    out = run_dir(spark, "customer_change_stream")
    J.customer_change_stream(spark, db, _request_stream(spark, data_dir), out,
                             f"{out}/_checkpoint").awaitTermination()
    J.current_customers(spark, db, out).write.mode("overwrite").parquet(f"{out}/rail_customer")
    return spark.read.schema(CUSTOMER).parquet(f"{out}/rail_customer")


CUSTOMER_CHANGE_STREAM_SQL = booking.UPSERT_CUSTOMERS_SQL


def line_disruption_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations on routes touching every line a streamed update changes."""
    out = run_dir(spark, "line_disruption_stream")
    J.line_disruption_stream(spark, db_of(spark, data_dir), _request_stream(spark, data_dir),
                             out, f"{out}/_checkpoint").awaitTermination()
    return J.disruption_impact(spark, out)


LINE_DISRUPTION_STREAM_SQL = f"""WITH
u AS (SELECT DISTINCT request_seq, line_id, speed_limit FROM booking_requests
      WHERE kind = 'update_rail_line'),
ch AS (SELECT DISTINCT l.line_id FROM rail_line l JOIN u ON u.line_id = l.line_id
       WHERE l.speed_limit IS DISTINCT FROM u.speed_limit)
{expiry.IMPACT_SQL}"""


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per drop and table after streaming every feed line."""
    out = run_dir(spark, "ingest_feed_stream")
    J.ingest_feed_stream(spark, table_stream(spark, data_dir, "feed_lines", FEED_LINE), out,
                         f"{out}/_checkpoint").awaitTermination()
    return J.ingested_counts(spark, out)


INGEST_FEED_STREAM_SQL = ingest.INGEST_FEED_DROPS_SQL
