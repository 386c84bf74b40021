"""``.dat`` export: the text layout, refusals and the round trip back to tables."""

from __future__ import annotations

import pytest

from railspark.db import load_db
from railspark.sources import dat as D
from tests.conftest import data_dir, handmade_rows, make_db, none_last, rows


def test_layout(spark, handmade):
    lines, refused = D.dat_lines(handmade)
    got = {(r["table_name"], r["value"]) for r in lines.collect()}
    assert ("rail_route_station", "11;2;False") in got
    assert ("rail_schedule", "12;2;00:30;3") in got
    assert ("rail_line", "1;120") in got
    assert refused.count() == 0


def test_seconds_and_nulls(spark):
    data = handmade_rows()
    data["rail_schedule"] = [(10, 1, 9 * 3600 + 5 * 60 + 7, 1), (11, None, None, 2)]
    data["rail_customer"] = [(1, "Ada ", None, "1;2", "T", "P"), (2, "Bo", "X", "S", "T", "P")]
    lines, refused = D.dat_lines(make_db(spark, data))
    got = {(r["table_name"], r["value"]) for r in lines.collect()}
    assert ("rail_schedule", "10;1;09:05:07;1") in got
    assert ("rail_schedule", "11;;;2") in got
    assert ("rail_customer", "2;Bo;X;S;T;P") in got
    assert [r["table_name"] for r in refused.collect()] == ["rail_customer"]


def test_round_trip(spark, work_dir):
    db = load_db(spark, data_dir("sf0.01"))
    refused = D.write_dat(db, work_dir)
    assert refused.count() == 0
    for table, file in D.DAT_FILES.items():
        back = D.read_dat(spark, f"{work_dir}/{file}", table)
        cols = D.dat_columns(table)
        # An empty string comes back as null; nothing else changes.
        want = sorted((tuple(None if v == "" else v for v in r)
                       for r in db.table(table).select(*cols).collect()), key=none_last)
        assert rows(back) == want, table


def test_delimited_reader_keeps_blanks(spark, work_dir):
    path = f"{work_dir}/c.txt"
    with open(path, "w") as fh:
        fh.write("1;Ada ;Vale;4 Elm St, Apt 2;Norton;PA 15001\n")
    got = D.read_delimited(spark, path, "rail_customer").collect()[0]
    assert got["fname"] == "Ada " and got["street"] == "4 Elm St, Apt 2"


@pytest.mark.parametrize("line", ["7;1;08:00", "7;1;08:00;3;9", "7;x;08:00;3", "7;1;8 am;3"])
def test_lines_that_do_not_fit_fail_the_read(spark, work_dir, line):
    spark.createDataFrame([("7;1;08:00;3",), (line,)], "value string").write.text(work_dir + "/bad")
    with pytest.raises(Exception, match="not a line of rail_schedule"):
        D.read_schedule(spark, work_dir + "/bad").collect()
