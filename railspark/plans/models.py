"""Runnable model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.operators.booking import add_reservations
from railspark.operators.propensity import score_new_reservations, ticketing_propensity
from railspark.plans.common import db_of, requests_of
from railspark.session import ensure_shared_dir


def ticketing_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticketing probability of every reservation from a model trained on 80% of them."""
    ensure_shared_dir(spark)
    return ticketing_propensity(db_of(spark, data_dir), evaluate=False).scored


def new_reservation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticketing probability of every logged new reservation that can be booked."""
    ensure_shared_dir(spark)
    db = db_of(spark, data_dir)
    booked = add_reservations(db, requests_of(spark, data_dir)).rows
    return score_new_reservations(db, ticketing_propensity(db, evaluate=False), booked)
