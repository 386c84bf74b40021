"""Key, reference and cascade rules on the hand-made network with planted faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from railspark.operators import constraints
from railspark.operators import integrity as K
from railspark.schema import REFERENCES
from tests.conftest import handmade_rows, make_db, rows


def faulty(spark):
    data = handmade_rows()
    data["rail_customer"] = data["rail_customer"] + [
        (2, "Dup", "Dup", "x", "y", "z"), (None, "No", "Id", "x", "y", "z")]
    data["rail_schedule"] = data["rail_schedule"] + [(10, 3, 3600, 1), (10, 3, 3600, 1)]
    data["rail_reservation"] = data["rail_reservation"] + [(106, 42, 10, 1, 5), (107, 1, 10, 3, 5),
                                                           (108, None, 10, 1, 5)]
    data["rail_ticket"] = data["rail_ticket"] + [(901, 555, 1), (902, 101, 1), (903, 101, None)]
    return make_db(spark, data)


def test_key_violations(spark):
    got = set(rows(K.key_violations(faulty(spark))))
    assert got == {("rail_customer", 2, None, 2), ("rail_customer", None, None, 1),
                   ("rail_schedule", 10, 1, 3)}


def test_orphan_references(spark):
    got = rows(K.orphan_references(faulty(spark)))
    assert got == [("rail_reservation", "customer_id", 42, None, 1),
                   ("rail_reservation", "route_id,train_id", 10, 3, 1),
                   ("rail_ticket", "reservation_id", 555, None, 1)]


def test_clean_snapshot_has_no_faults(handmade):
    assert K.key_violations(handmade).count() == 0
    assert K.orphan_references(handmade).count() == 0


def test_snapshot_report(spark):
    report, quarantine = K.snapshot_report(faulty(spark))
    got = {r["table_name"]: (r["n_rows"], r["n_key_bad"], r["n_orphan"]) for r in report.collect()}
    assert got["rail_customer"] == (5, 3, 0)
    assert got["rail_schedule"] == (10, 3, 0)
    assert got["rail_reservation"] == (9, 0, 2)
    assert got["rail_ticket"] == (4, 0, 1)
    assert got["rail_station"] == (7, 0, 0)
    assert quarantine.count() == 3 + 3 + 2 + 1


def test_ticket_customer_mismatches(spark):
    got = rows(K.ticket_customer_mismatches(faulty(spark)))
    assert got == [(902, 101, 1, 2), (903, 101, None, 2)]


def test_conform_rejects_values_that_do_not_convert(spark):
    raw = spark.createDataFrame([("1", "a", "b", "c", "d", "e"), ("x", "a", "b", "c", "d", "e"),
                                 (None, "a", "b", "c", "d", "e")],
                                "id string, fname string, lname string, street string, "
                                "town string, postal_code string")
    valid, rejected = K.conform(raw, "rail_customer")
    assert rows(valid, "id") == [(1,), (None,)]
    assert [r["id"] for r in rejected.collect()] == ["x"]
    assert valid.schema["id"].dataType.simpleString() == "bigint"


def test_cascade_delete_train(spark, handmade, work_dir):
    new, report = K.cascade_delete(spark, handmade, "rail_train", [1], work_dir)
    assert dict(rows(report)) == {"rail_train": 1, "rail_schedule": 3, "rail_reservation": 3,
                                  "rail_ticket": 1}
    assert sorted(r["reservation_id"] for r in new.reservation.collect()) == [102, 103, 105]
    assert new.ticket.count() == 0
    assert K.orphan_references(new).count() == 0


def test_cascade_keeps_rows_still_matched_and_old_orphans(spark, work_dir):
    data = handmade_rows()
    data["rail_reservation"] = data["rail_reservation"] + [(106, 42, 10, 1, 5)]
    db = make_db(spark, data)
    # Customer 42 never existed: its reservation is an orphan, not a dependant.
    new, report = K.cascade_delete(spark, db, "rail_customer", [1], work_dir)
    left = sorted(r["reservation_id"] for r in new.reservation.collect())
    assert left == [101, 102, 103, 105, 106]
    assert dict(rows(report)) == {"rail_customer": 1, "rail_reservation": 2, "rail_ticket": 1}


def test_cascade_leaves_no_new_orphans(spark, work_dir):
    db = faulty(spark)
    before = {(r["table_name"], r["fk"], r["key_1"], r["key_2"])
              for r in K.orphan_references(db).collect()}
    new, _ = K.cascade_delete(spark, db, "rail_route", [10, 12], work_dir)
    after = {(r["table_name"], r["fk"], r["key_1"], r["key_2"])
             for r in K.orphan_references(new).collect()}
    assert after <= before
    assert new.schedule.filter(F.col("route_id").isin(10, 12)).count() == 0


def test_every_reference_is_declared_once():
    assert len(REFERENCES) == 11
    assert len({(r.child, r.columns) for r in REFERENCES}) == 11


def test_refusals_spread_and_one_row_per_key_stays(spark, work_dir):
    data = handmade_rows()
    # Train 77 is unknown: its departure goes, then the reservation on it, then the ticket.
    data["rail_schedule"] = data["rail_schedule"] + [(10, 5, 3600, 77), (10, 2, 60, 1), (10, 2, 60, 1)]
    data["rail_reservation"] = data["rail_reservation"] + [(106, 1, 10, 77, 5), (107, None, 10, 1, 5)]
    data["rail_ticket"] = data["rail_ticket"] + [(901, 106, 1), (902, 107, None), (902, 555, 1)]
    data["rail_customer"] = data["rail_customer"] + [(2, None, "Dup", "x", "y", "z")]
    clean, refused = constraints.enforce_constraints(make_db(spark, data), work_dir + "/first")
    assert rows(constraints.refusal_report(refused)) == [
        ("rail_customer", 2, None, "repeat", 1), ("rail_reservation", 106, None, "reference", 1),
        ("rail_schedule", 10, 1, "repeat", 2), ("rail_schedule", 10, 77, "reference", 1),
        ("rail_ticket", 901, None, "reference", 1), ("rail_ticket", 902, None, "reference", 1)]
    assert rows(clean.ticket, "ticket_id", "reservation_id") == [(900, 100), (902, 107)]
    _, again = constraints.enforce_constraints(clean, work_dir + "/second")
    assert rows(constraints.refusal_report(again)) == []


def test_values_that_seldom_repeat_are_dealt_to_tasks_by_rows(spark, monkeypatch):
    data = handmade_rows()
    data["rail_ticket"] = [(1, 100, 1), (2, 777, 1), (3, 777, 1), (4, None, 1)]
    db = make_db(spark, data)
    ref = next(r for r in REFERENCES if r.parent == "rail_reservation")
    monkeypatch.setattr(K, "ROWS_PER_TASK", 2)
    missing = K.dangling_values(db, ref)
    assert rows(missing) == [(777, 2)]
    assert missing.rdd.getNumPartitions() == 6
