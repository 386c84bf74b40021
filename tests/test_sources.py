"""JDBC partitioning, schedule text read-back and the job listing."""

from __future__ import annotations
from railspark.sources import dat as D
from railspark.sources.jdbc import partitioning
from tests.conftest import rows


def test_jdbc_partitioning():
    assert partitioning(None, None, 64) == {"numPartitions": 1}
    assert partitioning(10, 10, 64) == {"lowerBound": 10, "upperBound": 11, "numPartitions": 1}
    opts = partitioning(1, 1_000_000, 64)
    assert opts == {"lowerBound": 1, "upperBound": 1_000_001, "numPartitions": 64}


def test_schedule_text_round_trip(spark, handmade, work_dir):
    D.write_dat(handmade, work_dir)
    back = D.read_schedule(spark, f"{work_dir}/Route_Schedule.dat")
    assert rows(back) == rows(handmade.schedule.select("route_id", "day", "time_s", "train_id"))
    stations = D.read_dat(spark, f"{work_dir}/Passes_Thru_SR.dat", "rail_route_station")
    assert rows(stations) == rows(handmade.route_station.select("route_id", "station_id", "stops"))
