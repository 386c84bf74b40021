"""Change-driven jobs as Structured Streaming queries.

Every job reads a streaming DataFrame (any source: files landing in a
folder, a message bus) and writes through ``foreachBatch`` into tables
partitioned by ``batch_id``. Each micro-batch overwrites only its own
partition (dynamic partition overwrite), so a batch replayed after a
failure replaces its earlier attempt instead of adding to it; progress and
any operator state live in the query's checkpoint, so a restarted query
resumes where it stopped. Together that gives exactly-once output.

Where the result must not depend on delivery order, the stream keeps only
order-free state: minimum and maximum over issue order, or "seen at least
once" flags. Copies of a request then change nothing, and a late request is
merged exactly as if it had come on time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from railspark.db import RailDB
from railspark.functions.clock import expiry_limits
from railspark.functions.requests import CUSTOMER_KINDS, issue_order
from railspark.operators.answers import answer_direct_trip_requests
from railspark.operators.booking import ADDRESS_FIELDS, CUSTOMER_FIELDS, NAME_FIELDS, final_customers
from railspark.operators.expiry import reservations_on, routes_touching, unticketed
from railspark.parallel import run_all
from railspark.schema import CUSTOMER, RESERVATION
from railspark.sources import feed as P

BATCH = "batch_id"


# ------------------------------------------------------------------ plumbing

def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing an earlier attempt."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All batch partitions of ``path`` (only those below ``before`` if given)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], full)
    return df.filter(F.col(BATCH) < before) if before is not None else df


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", once: bool = True, trigger_seconds: int = 60) -> StreamingQuery:
    """Start ``stream`` into ``handle(batch, batch_id)``.

    With ``once`` the query processes what is available and stops
    (``availableNow``); otherwise it polls every ``trigger_seconds``.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def arrival_watermark(requests: DataFrame, delay: str) -> DataFrame:
    """Add ``arrived`` (arrival time as a zoned timestamp) with a watermark.

    Requests land in arrival order, so the watermark trails the newest
    arrival by ``delay`` and lets de-duplication state expire.
    """
    return (requests.withColumn("arrived", F.col("received_at").cast("timestamp"))
            .withWatermark("arrived", delay))


# ------------------------------------------------------------------ expiry

def expiry_candidates(db: RailDB) -> DataFrame:
    """Unticketed reservations with each timed weekly departure of their pair,
    and ``deps``, the list of all those departures.

    Computed once per run: tickets and schedule are fixed while the clock
    moves. A pair has a handful of departures, so ``deps`` is small.
    """
    departures = (db.schedule.filter(F.col("day").isNotNull() & F.col("time_s").isNotNull())
                  .select("route_id", "train_id", "day", "time_s").distinct())
    per_pair = departures.groupBy("route_id", "train_id").agg(
        F.collect_list(F.struct("day", "time_s")).alias("deps"))
    # One join only: adaptive execution can then split a pair with very many reservations.
    return (unticketed(db).join(per_pair, ["route_id", "train_id"])
            .select(*RESERVATION.fieldNames(), "deps", F.explode("deps").alias("_dep"))
            .select(*RESERVATION.fieldNames(), "_dep.day", "_dep.time_s", "deps"))


_DEPARTURE = [T.StructField("day", T.IntegerType()), T.StructField("time_s", T.IntegerType())]
CANDIDATE = T.StructType([*RESERVATION.fields, T.StructField("time_s", T.IntegerType()),
                          T.StructField("deps", T.ArrayType(T.StructType(_DEPARTURE))),
                          T.StructField("day", T.IntegerType())])


LIMITS = T.StructType([T.StructField("day", T.IntegerType()),
                       T.StructField("limit", T.DecimalType(20, 6))])


def expire_reservations_stream(spark: SparkSession, db: RailDB, requests: DataFrame,
                               out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Cancel unticketed reservations each time the clock moves.

    ``requests`` is the request log as a stream; its ``update_clock`` rows
    are the ticks. Everything the ticks so far have cancelled is exactly
    what the *latest expiring departure time per weekday* over all of them
    cancels, so the stream keeps those (at most seven) maxima as state. A
    batch that raises the maximum of a weekday from ``p`` to ``n`` cancels
    the candidates of that weekday departing in ``[p, n)`` (a partition and
    range scan of the candidates stored by weekday), minus those that an
    earlier maximum already covered through another of their departures.
    Cancellations go to ``out_dir/cancelled``; the live table is
    :func:`live_reservations`.
    """
    out = out_dir.rstrip("/")
    candidates_path = f"{out}/_candidates"
    try:
        spark.read.schema(CANDIDATE).parquet(candidates_path).limit(1).count()
    except AnalysisException:
        expiry_candidates(db).write.mode("overwrite").partitionBy("day").parquet(candidates_path)
    candidates = spark.read.schema(CANDIDATE).parquet(candidates_path)
    cancelled_path, limits_path = f"{out}/cancelled", f"{out}/limits"
    ticks = requests.filter((F.col("kind") == "update_clock") & F.col("clock_time").isNotNull())
    state = expiry_limits(ticks.select(F.col("clock_time").alias("as_of")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both sides hold at most one row per weekday.
        raised = {r["day"]: r["limit"] for r in batch.collect()}
        before = {r["day"]: r["limit"] for r in
                  read_batches(spark, limits_path, LIMITS, before=batch_id)
                  .groupBy("day").agg(F.max("limit").alias("limit")).collect()}
        write_batch(spark.createDataFrame(list(raised.items()), LIMITS), limits_path, batch_id)
        windows = [(F.col("day") == d) & (F.col("time_s") < n)
                   & (F.col("time_s") >= before[d] if d in before else F.lit(True))
                   for d, n in raised.items() if d not in before or n > before[d]]
        if not windows:
            write_batch(spark.createDataFrame([], RESERVATION), cancelled_path, batch_id)
            return
        earlier = F.create_map(*[x for d, v in before.items() for x in (F.lit(d), F.lit(v))]) \
            if before else None
        hit = candidates.filter(reduce(lambda a, b: a | b, windows))
        if earlier is not None:
            hit = hit.filter(~F.exists("deps", lambda x: F.coalesce(
                x["time_s"] < earlier[x["day"]], F.lit(False))))
        write_batch(hit.select(*RESERVATION.fieldNames()).distinct(), cancelled_path, batch_id)

    return run(state, handle, checkpoint, output_mode="update", once=once)


def live_reservations(spark: SparkSession, db: RailDB, out_dir: str) -> DataFrame:
    """The reservation table without every cancellation written so far."""
    done = read_batches(spark, f"{out_dir.rstrip('/')}/cancelled", RESERVATION)
    return db.reservation.join(done.select("reservation_id"), "reservation_id", "left_anti")


def cancelled_reservations(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/cancelled", RESERVATION).drop(BATCH)


# ------------------------------------------------------------------ trip search

TRIP_ANSWER = T.StructType([T.StructField("request_seq", T.LongType()),
                            T.StructField("route_id", T.LongType())])


def trip_search_stream(spark: SparkSession, db: RailDB, requests: DataFrame, out_dir: str,
                       checkpoint: str, once: bool = True) -> StreamingQuery:
    """Answer single-route trip searches as they arrive.

    Every request is answered once, however late or often it is delivered:
    the stream remembers the ``request_seq`` of all requests so far, one key
    each. Each batch's answers go to ``out_dir/answers``.
    """
    answers_path = f"{out_dir.rstrip('/')}/answers"
    trips = requests.filter(F.col("kind") == "single_route_trip").dropDuplicates(["request_seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer_direct_trip_requests(db, batch), answers_path, batch_id)

    return run(trips, handle, checkpoint, once=once)


def trip_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/answers", TRIP_ANSWER).drop(BATCH)


# ------------------------------------------------------------------ customers

HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ins", T.StructType([T.StructField("o", T.StructType([
        T.StructField("at", T.TimestampNTZType()), T.StructField("seq", T.LongType())]))]
        + [T.StructField(c, T.StringType()) for c in CUSTOMER_FIELDS])),
])


def customer_change_stream(spark: SparkSession, db: RailDB, requests: DataFrame, out_dir: str,
                           checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the customer table current from a stream of customer requests.

    State per customer id is the earliest insert and the latest name and
    address change in *issue* order (a streaming aggregation kept in the
    checkpoint). Those facts decide the id's final row whatever order the
    requests arrive in, so a late request is merged as if on time. Each
    batch writes the new rows of the ids it touched to ``out_dir/updates``;
    :func:`current_customers` merges them over the snapshot.
    """
    updates_path = f"{out_dir.rstrip('/')}/updates"
    order = issue_order().alias("o")
    kind = F.col("kind")
    state = (requests.filter(kind.isin(*CUSTOMER_KINDS) & F.col("customer_id").isNotNull())
             .groupBy(F.col("customer_id").alias("id"))
             .agg(F.min(F.when(kind == "add_new_customer", F.struct(order, *CUSTOMER_FIELDS)))
                  .alias("ins"),
                  F.max(F.when(kind == "modify_customer_name", F.struct(order, *NAME_FIELDS)))
                  .alias("nm"),
                  F.max(F.when(kind == "modify_customer_address",
                               F.struct(order, *ADDRESS_FIELDS))).alias("ad")))
    stored = db.customer.select("id", F.struct(*CUSTOMER_FIELDS).alias("stored"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        history = batch.join(stored, "id", "left")
        write_batch(final_customers(history), updates_path, batch_id)

    return run(state, handle, checkpoint, output_mode="update", once=once)


def current_customers(spark: SparkSession, db: RailDB, out_dir: str) -> DataFrame:
    """Snapshot customers overlaid with the newest streamed row of each id."""
    updates = read_batches(spark, f"{out_dir.rstrip('/')}/updates", CUSTOMER)
    latest = (updates.groupBy("id")
              .agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in CUSTOMER_FIELDS]))
                   .alias("u"))
              .select("id", *[F.col(f"u.{c}").alias(c) for c in CUSTOMER_FIELDS]))
    kept = db.customer.join(latest.select("id"), "id", "left_anti")
    return kept.unionByName(latest)


# ------------------------------------------------------------------ line disruption

IMPACT = T.StructType([T.StructField("line_id", T.LongType()),
                       T.StructField("route_id", T.LongType()),
                       T.StructField("reservation_id", T.LongType())])
LINE_STATE = T.StructType([T.StructField("line_id", T.LongType()),
                           T.StructField("speed_limit", T.IntegerType()),
                           T.StructField("disrupted", T.BooleanType())])


def line_disruption_stream(spark: SparkSession, db: RailDB, requests: DataFrame, out_dir: str,
                           checkpoint: str, once: bool = True) -> StreamingQuery:
    """Report reservations on routes touching each line whose limit changes.

    State per stored line: its current limit (the latest update in arrival
    order) and whether any update differed from the limit before it. A line
    has such an update exactly when some update differs from the *stored*
    limit (if none differed, every value still equals the stored one), so
    the flag is order-free. Lines are reported once, in the batch where
    they are first flagged; ``out_dir/lines`` keeps every line's current
    limit per batch.
    """
    out = out_dir.rstrip("/")
    impact_path, lines_path = f"{out}/impact", f"{out}/lines"
    stored = db.line.select("line_id", F.col("speed_limit").alias("_stored"))
    updates = (requests.filter(F.col("kind") == "update_rail_line")
               .join(stored, "line_id")
               .withColumn("_differs", ~F.col("speed_limit").eqNullSafe(F.col("_stored"))))
    state = (updates.groupBy("line_id")
             .agg(F.max(F.struct("received_at", "request_seq", "speed_limit")).alias("_current"),
                  F.max("_differs").alias("disrupted")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = batch.select("line_id", F.col("_current.speed_limit").alias("speed_limit"),
                           "disrupted")
        write_batch(now, lines_path, batch_id)
        earlier = read_batches(spark, lines_path, LINE_STATE, before=batch_id).filter("disrupted")
        fresh = (now.filter("disrupted").select("line_id")
                 .join(earlier.select("line_id"), "line_id", "left_anti"))
        write_batch(reservations_on(db, routes_touching(db, fresh)), impact_path, batch_id)

    return run(state, handle, checkpoint, output_mode="update", once=once)


def disruption_impact(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/impact", IMPACT).drop(BATCH)


# ------------------------------------------------------------------ feed ingest

def ingest_feed_stream(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Import raw feed lines as they land into the eight tables and the quarantine.

    Every line is parsed on its own, so the stream keeps no state: each
    batch appends its rows as its own ``batch_id`` partition of
    ``out_dir/<table>`` and ``out_dir/quarantine``.
    """
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = P.check_lines(batch).persist()
        outputs = dict((name, parse(checked)) for name, parse in P.PARSERS.items())
        outputs["quarantine"] = P.quarantine_feed_rejects(checked)
        try:
            run_all([lambda name=name, df=df: write_batch(df, f"{out}/{name}", batch_id)
                     for name, df in outputs.items()])
        finally:
            checked.unpersist()

    return run(feed, handle, checkpoint, once=once)


def ingested_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(drop_id, table_name, n_rows) over everything the stream wrote, zeros included."""
    out, key = out_dir.rstrip("/"), T.StructType([T.StructField("drop_id", T.LongType())])
    tables = {name: read_batches(spark, f"{out}/{name}", key).select("drop_id") for name in P.PARSERS}
    counts = reduce(DataFrame.unionAll, [
        df.groupBy("drop_id").agg(F.count("*").alias("n_rows")).withColumn("table_name", F.lit(name))
        for name, df in tables.items()])
    drops = reduce(DataFrame.unionAll, tables.values(),
                   read_batches(spark, f"{out}/quarantine", key).select("drop_id"))
    names = F.array(*[F.lit(n) for n in P.PARSERS])
    grid = drops.distinct().select("drop_id", F.explode(names).alias("table_name"))
    return (grid.join(counts, ["drop_id", "table_name"], "left")
            .select(F.col("drop_id").cast("bigint"), "table_name",
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
