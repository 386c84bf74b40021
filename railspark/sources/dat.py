"""Headerless ``;``-delimited ``.dat`` text: the network tables' interchange layout.

Each row becomes one line of its fields joined by ``;`` with no quoting:
integers in plain decimal, booleans as ``True`` / ``False``, the schedule's
time as ``HH:MM`` (``:SS`` added when not zero) and null as an empty field.
The layout has no escaping, so a row whose text contains ``;``, a line feed
or a carriage return is refused rather than written ambiguously.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.db import RailDB
from railspark.functions.clock import format_time_s
from railspark.functions.text import null_if_empty
from railspark.parallel import run_all
from railspark.schema import TABLES

# Output file of each table in the .dat layout, and the columns written.
DAT_FILES = {
    "rail_customer": "Customer.dat",
    "rail_station": "Station.dat",
    "rail_train": "Train.dat",
    "rail_line": "Rail_Line.dat",
    "rail_line_station": "Passes_Thru_SRL.dat",
    "rail_route": "Route.dat",
    "rail_route_station": "Passes_Thru_SR.dat",
    "rail_schedule": "Route_Schedule.dat",
}
DAT_COLUMNS = {
    "rail_route_station": ("route_id", "station_id", "stops"),
    "rail_schedule": ("route_id", "day", "time_s", "train_id"),
}


def dat_columns(table: str) -> tuple[str, ...]:
    return DAT_COLUMNS.get(table, tuple(TABLES[table][1].fieldNames()))


def _text(df: DataFrame, col: str) -> Column:
    kind = df.schema[col].dataType
    c = F.col(col)
    if isinstance(kind, T.BooleanType):
        out = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif col == "time_s":
        out = format_time_s(c)
    else:
        out = c.cast("string")
    return F.coalesce(out, F.lit(""))


def _unsafe(df: DataFrame, cols: tuple[str, ...]) -> Column:
    strings = [F.col(c) for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    if not strings:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(s.rlike("[;\r\n]"), F.lit(False))
                                       for s in strings])


def to_dat_lines(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``(lines, refused)``: (table_name, value) per writable row, and refused rows as JSON."""
    cols = dat_columns(table)
    flagged = df.withColumn("_unsafe", _unsafe(df, cols))
    lines = flagged.filter(~F.col("_unsafe")).select(
        F.lit(table).alias("table_name"),
        F.concat_ws(";", *[_text(df, c) for c in cols]).alias("value"))
    refused = flagged.filter(F.col("_unsafe")).select(
        F.lit(table).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"),
        F.lit("text contains ';' or a line break").alias("reason"))
    return lines, refused


def dat_lines(db: RailDB) -> tuple[DataFrame, DataFrame]:
    """:func:`to_dat_lines` over the eight network and customer tables."""
    pairs = [to_dat_lines(db.table(t), t) for t in DAT_FILES]
    return (reduce(DataFrame.unionByName, [p[0] for p in pairs]),
            reduce(DataFrame.unionByName, [p[1] for p in pairs]))


def write_dat(db: RailDB, out_dir: str) -> DataFrame:
    """Write one text folder per table (``<out_dir>/Customer.dat/`` ...).

    Refused rows go to ``<out_dir>/_refused`` and are returned.
    """
    refused_all, writes = [], []
    for table, file in DAT_FILES.items():
        lines, refused = to_dat_lines(db.table(table), table)
        writes.append(lambda lines=lines, file=file: lines.select("value").write
                      .mode("overwrite").text(f"{out_dir.rstrip('/')}/{file}"))
        refused_all.append(refused)
    run_all(writes)
    refused = reduce(DataFrame.unionByName, refused_all)
    refused.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_refused")
    return refused


def read_dat(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a ``.dat`` folder back into the table's declared types.

    Splitting each line on ``;`` gives the fields; empty text becomes null,
    ``True`` / ``False`` become booleans and ``HH:MM[:SS]`` becomes seconds.
    A line with another number of fields, or a value that does not convert,
    fails the read with a message that quotes the line.
    """
    schema = TABLES[table][1]
    cols = dat_columns(table)
    fields = F.split(F.col("value"), ";", -1)
    out, unfit = [], F.size(fields) != len(cols)
    for i, name in enumerate(cols):
        raw = null_if_empty(F.try_element_at(fields, F.lit(i + 1)))
        kind = schema[name].dataType
        if isinstance(kind, T.BooleanType):
            value = F.when(raw == "True", True).when(raw == "False", False)
        elif name == "time_s":
            hours, minutes, seconds = (F.try_element_at(F.split(raw, ":"), F.lit(n)).try_cast("int")
                                       for n in (1, 2, 3))
            value = F.when(raw.rlike("^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"),
                           hours * 3600 + minutes * 60 + F.coalesce(seconds, F.lit(0)))
        else:
            value = raw if isinstance(kind, T.StringType) else raw.try_cast(kind)
        out.append(value.alias(name))
        unfit = unfit | (raw.isNotNull() & value.isNull())
    message = F.concat(F.lit(f"not a line of {table}: "), F.col("value"))
    fits = F.when(unfit, F.raise_error(message).cast("boolean")).otherwise(True)
    return spark.read.text(path).filter(fits).select(*out)


def read_delimited(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read headerless ``;`` text with the table's schema (customers, stations, trains).

    Quoting is off and the whole text of each field is kept, blanks
    included; a record that does not fit the schema fails the read.
    """
    return (spark.read.schema(TABLES[table][1])
            .option("sep", ";").option("quote", "").option("escape", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST").csv(path))


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """``Customer.dat`` / ``Customers.txt``: six ``;`` fields, text kept exactly."""
    return read_delimited(spark, path, "rail_customer")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """``Station.dat`` / ``Stations.txt``: eight ``;`` fields; hours stay text."""
    return read_delimited(spark, path, "rail_station")


def read_trains(spark: SparkSession, path: str) -> DataFrame:
    """``Train.dat`` / ``Trains.txt``: six ``;`` fields; descriptions keep commas."""
    return read_delimited(spark, path, "rail_train")


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """``Route_Schedule.dat`` / ``RouteSched.txt``: ``route;day;HH:MM[:SS];train``,
    with the time turned into ``time_s``."""
    return read_dat(spark, path, "rail_schedule")
