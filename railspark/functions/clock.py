"""Weekly timetable arithmetic: ISO weekdays, seconds after midnight, HH:MM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86400
# An unticketed reservation lapses this long before its departure.
EXPIRY_WINDOW_S = 7200


def iso_weekday(ts: Column) -> Column:
    """Monday 1 ... Sunday 7 (``weekday`` counts from Monday 0)."""
    return F.weekday(ts) + 1


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight, fractions included, as a decimal."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def format_time_s(time_s: Column) -> Column:
    """``HH:MM``, zero-padded, with ``:SS`` appended when seconds are not zero."""
    hh = F.lpad((time_s / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((time_s % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((time_s % 60).cast("string"), 2, "0")
    return F.when(time_s % 60 == 0, F.concat(hh, F.lit(":"), mm)).otherwise(
        F.concat(hh, F.lit(":"), mm, F.lit(":"), ss))


def expiry_limits(ticks, ts_col: str = "as_of"):
    """Per weekday, the latest departure time that a set of clock ticks expires.

    A departure ``(day, time_s)`` expires at tick ``t`` when
    ``pmod(day - dow(t), 7) * 86400 + time_s < secs(t) + 7200``. Only the
    tick's own weekday and the next one can satisfy that, so every tick
    becomes two ``(day, limit)`` rows and the set reduces to at most seven
    rows, ``departure expires  <=>  time_s < limit`` on the equal day.
    """
    dow = iso_weekday(F.col(ts_col))
    reach = seconds_of_day(F.col(ts_col)) + EXPIRY_WINDOW_S
    pairs = F.array(
        F.struct(dow.alias("day"), reach.alias("limit")),
        F.struct((F.pmod(dow, F.lit(7)) + 1).alias("day"), (reach - DAY_S).alias("limit")),
    )
    return (ticks.filter(F.col(ts_col).isNotNull())
            .select(F.inline(pairs))
            .groupBy("day").agg(F.max("limit").alias("limit")))
