"""The snapshot as one immutable bundle of DataFrames."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from railspark.parallel import run_all
from railspark.schema import FEED_LINE, REQUEST, TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared column names and types."""


@dataclass(frozen=True)
class RailDB:
    """The ten snapshot tables. Operators that write return a new RailDB."""

    customer: DataFrame
    station: DataFrame
    train: DataFrame
    line: DataFrame
    line_station: DataFrame
    route: DataFrame
    route_station: DataFrame
    schedule: DataFrame
    reservation: DataFrame
    ticket: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, TABLES[name][0])

    def replace(self, **tables: DataFrame) -> "RailDB":
        renamed = {TABLES[k][0] if k in TABLES else k: v for k, v in tables.items()}
        return dataclasses.replace(self, **renamed)

    def items(self):
        for name in TABLES:
            yield name, self.table(name)


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types equal the declaration."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored {df.schema.simpleString()} "
                             f"but declared {declared.simpleString()}")


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str = "",
               strict: bool = False) -> DataFrame:
    """Read one Parquet table with its declared schema.

    With ``strict`` the stored schema of every file is compared first and a
    mismatch fails; otherwise the declared schema is handed to the reader, which skips
    schema inference (cheap on tables of many files).
    """
    if strict:
        # Only footers are read here, several files at a time.
        run_all([lambda file=file: check_schema(spark.read.parquet(file), declared, name or path)
                 for file in spark.read.parquet(path).inputFiles()], max_workers=16)
    return spark.read.schema(declared).parquet(path)


def load_db(spark: SparkSession, data_dir: str, strict: bool = False) -> RailDB:
    """Load ``<data_dir>/<table>.parquet`` for the ten snapshot tables."""
    frames = {attr: read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schema, name, strict)
              for name, (attr, schema, _) in TABLES.items()}
    return RailDB(**frames)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client request log, ``booking_requests``."""
    return read_table(spark, f"{data_dir.rstrip('/')}/booking_requests.parquet", REQUEST)


def load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text drops, ``feed_lines``."""
    return read_table(spark, f"{data_dir.rstrip('/')}/feed_lines.parquet", FEED_LINE)
