"""Ticketing propensity: the chance that a reservation is paid before it expires.

A logistic regression (``pyspark.ml``, trained with distributed gradient
aggregation) over features of the reservation, its departure, its route and
its customer. The customer's own ticketing rate is target-encoded from the
training rows only, leaving each training row's own label out, so the model
never sees the label it predicts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB
from railspark.operators.reports import departures_per_pair
from railspark.session import fresh_dir, shared_dir

# Share of reservations held out for evaluation, chosen by a hash of the id
# so that a rerun splits the same way.
TEST_PCT = 20
# Pseudo-count pulling a customer's observed rate towards the overall rate.
PRIOR_WEIGHT = 5.0

NUMERIC = ["log_price", "price_missing", "dep_hour", "n_departures", "log_customer_res",
           "log_route_res", "customer_rate"]


class Propensity(NamedTuple):
    scored: DataFrame        # reservation_id, ticketed, p_ticketed, split
    model: PipelineModel
    test_auc: float | None   # area under the ROC curve on the held-out split
    labelled: DataFrame      # the rows the model was trained and tested on


def reservation_features(db: RailDB, reservations: DataFrame, stored: DataFrame) -> DataFrame:
    """Raw features of ``reservations``, counted over the ``stored`` ones.

    Both have ``ticketed`` and ``split``. ``rate_tickets`` and ``rate_rows`` count the
    training rows of the customer, found in the same join as all its reservations.
    """
    train = F.col("split") == "train"
    per_customer = stored.groupBy("customer_id").agg(
        F.count("*").alias("customer_res"), F.count_if(train).alias("rate_rows"),
        F.sum(F.when(train, F.col("ticketed")).otherwise(0.0)).alias("rate_tickets"))
    per_route = db.reservation.groupBy("route_id").agg(F.count("*").alias("route_res"))
    return (reservations
            .join(departures_per_pair(db), ["route_id", "train_id"], "left")
            .join(per_customer, "customer_id", "left")
            .join(per_route, "route_id", "left")
            .select("reservation_id", "customer_id",
                    F.log1p(F.coalesce(F.col("price"), F.lit(0)).cast("double")).alias("log_price"),
                    F.col("price").isNull().cast("double").alias("price_missing"),
                    (F.coalesce("dep_time_s", F.lit(0)) / 3600.0).alias("dep_hour"),
                    F.coalesce("dep_day", F.lit(0)).alias("dep_day"),
                    F.coalesce("n_departures", F.lit(0)).cast("double").alias("n_departures"),
                    F.log1p(F.coalesce("customer_res", F.lit(0)).cast("double"))
                    .alias("log_customer_res"),
                    F.log1p(F.coalesce("route_res", F.lit(0)).cast("double")).alias("log_route_res"),
                    "ticketed", "split", F.coalesce("rate_tickets", F.lit(0.0)).alias("rate_tickets"),
                    F.coalesce("rate_rows", F.lit(0)).alias("rate_rows")))


def labelled_reservations(db: RailDB) -> DataFrame:
    """Stored reservations with ``ticketed`` (0/1), raw features and a train/test ``split``."""
    ticketed = (db.ticket.select("reservation_id").dropna().distinct()
                .withColumn("ticketed", F.lit(1.0)))
    held_out = F.pmod(F.xxhash64("reservation_id"), F.lit(100)) < TEST_PCT
    labels = db.reservation.join(ticketed, "reservation_id", "left").withColumns(
        {"ticketed": F.coalesce("ticketed", F.lit(0.0)),
         "split": F.when(held_out, "test").otherwise("train")})
    return reservation_features(db, labels, labels)


def with_customer_rate(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``customer_rate``: smoothed ticketing rate of the customer's training rows.

    ``rows`` that are training rows themselves leave their own label out; the
    overall training rate of ``labelled`` is a scalar subquery.
    """
    prior = labelled.filter(F.col("split") == "train").select(F.avg("ticketed")).scalar()
    own = F.when(F.col("split") == "train", F.col("ticketed")).otherwise(F.lit(0.0))
    own_n = F.when(F.col("split") == "train", F.lit(1)).otherwise(F.lit(0))
    s, n = F.col("rate_tickets") - own, F.col("rate_rows") - own_n
    rate = (s + prior * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)
    return rows.withColumn("customer_rate", rate).drop("rate_tickets", "rate_rows")


def ticketing_propensity(db: RailDB, max_iter: int = 20, evaluate: bool = True) -> Propensity:
    """Train on the training split, score every reservation and, with
    ``evaluate``, report the held-out AUC.

    The labelled rows are written once as Parquet (below the shared checkpoint
    folder), so the customer rates, fitting, scoring and evaluation read the few
    columns they need instead of repeating the joins behind them.
    """
    labelled = labelled_reservations(db)
    spark, path = labelled.sparkSession, fresh_dir(shared_dir(labelled.sparkSession), "labelled")
    labelled.write.parquet(path)
    labelled = spark.read.schema(labelled.schema).parquet(path)
    rows = with_customer_rate(labelled, labelled)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["dep_day"], outputCols=["dep_day_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["dep_day_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="ticketed", maxIter=max_iter,
                           regParam=0.001),
    ])
    model = pipeline.fit(rows.filter(F.col("split") == "train"))
    scored = model.transform(rows)
    auc = None
    if evaluate:
        auc = BinaryClassificationEvaluator(labelCol="ticketed", rawPredictionCol="rawPrediction") \
            .evaluate(scored.filter(F.col("split") == "test"))
    out = scored.select("reservation_id", F.col("ticketed").cast("int").alias("ticketed"),
                        vector_to_array("probability")[1].alias("p_ticketed"), "split")
    return Propensity(out, model, auc, labelled)


def score_new_reservations(db: RailDB, fitted: Propensity, new: DataFrame) -> DataFrame:
    """(reservation_id, p_ticketed) for reservations that are not stored yet.

    ``new`` has the columns of ``rail_reservation``. Its features come from
    the stored reservations alone; an unknown customer gets the overall rate.
    """
    new = new.withColumns({"ticketed": F.lit(None).cast("double"), "split": F.lit("new")})
    rows = reservation_features(db, new, fitted.labelled)
    return fitted.model.transform(with_customer_rate(rows, fitted.labelled)).select(
        "reservation_id", vector_to_array("probability")[1].alias("p_ticketed"))
