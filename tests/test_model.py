"""The ticketing model ranks held-out reservations better than chance."""

from __future__ import annotations

from railspark.db import load_db
from railspark.operators.propensity import (
    labelled_reservations, score_new_reservations, ticketing_propensity, with_customer_rate)
from tests.conftest import data_dir


def test_held_out_auc(spark):
    db = load_db(spark, data_dir("sf0.01"))
    result = ticketing_propensity(db, max_iter=20)
    assert result.test_auc > 0.52
    scored = result.scored
    assert scored.count() == db.reservation.count()
    assert scored.filter("p_ticketed < 0 OR p_ticketed > 1").count() == 0
    splits = dict(scored.groupBy("split").count().collect())
    assert 0.1 < splits["test"] / (splits["test"] + splits["train"]) < 0.3

    # Customer 7 tickets far more of its reservations than others do; -1 is unknown.
    new = spark.createDataFrame([(-1, 7, 1, 1, 50), (-2, -1, 1, 1, 50), (-3, None, None, None, None)],
                                db.reservation.schema)
    chance = dict(score_new_reservations(db, result, new).collect())
    assert set(chance) == {-1, -2, -3} and all(0 < p < 1 for p in chance.values())
    assert chance[-1] > scored.agg({"p_ticketed": "avg"}).first()[0] > 0
    assert chance[-1] > chance[-2]


def test_labelled_rows_are_kept_in_columns(handmade):
    labelled = ticketing_propensity(handmade, max_iter=1, evaluate=False).labelled
    assert labelled.count() == 6
    files = labelled.inputFiles()
    assert files and all(f.endswith(".parquet") for f in files)


def test_customer_rates_need_no_further_shuffle_of_the_rows(spark):
    labelled = labelled_reservations(load_db(spark, data_dir("sf0.001"))).checkpoint()
    rated = with_customer_rate(labelled, labelled)
    assert "Join" not in rated._jdf.queryExecution().optimizedPlan().toString()
    rows = labelled.select("reservation_id", "customer_id", "ticketed", "split").collect()
    train = [r for r in rows if r.split == "train"]
    prior = sum(r.ticketed for r in train) / len(train)
    got = {r.reservation_id: r.customer_rate for r in rated.collect()}
    for r in rows[:200]:
        others = [x.ticketed for x in train if x.customer_id == r.customer_id and x.reservation_id != r.reservation_id]
        assert abs(got[r.reservation_id] - (sum(others) + 5 * prior) / (len(others) + 5)) < 1e-9
