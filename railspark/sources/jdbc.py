"""Move railway tables to and from an outside relational database over JDBC.

Reads are split into key ranges so every executor pulls its own slice in
parallel: the key's bounds come from one ``min``/``max`` query pushed to
the database, then ``numPartitions`` range predicates are generated by the
JDBC reader. Writes go out in batches from each partition. The caller
supplies the URL, the driver class and the credentials in ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.db import RailDB
from railspark.schema import TABLES


def partitioning(lower: int | None, upper: int | None, num_partitions: int) -> dict:
    """Options of a key-range partitioned read; a single read when the table is empty."""
    if lower is None or upper is None:
        return {"numPartitions": 1}
    parts = max(1, min(num_partitions, int(upper) - int(lower) + 1))
    return {"lowerBound": int(lower), "upperBound": int(upper) + 1, "numPartitions": parts}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict):
    """(min, max) of ``key``, computed by the database."""
    row = (spark.read.format("jdbc").option("url", url)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .options(**properties).load().first())
    return (row["lo"], row["hi"]) if row else (None, None)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              num_partitions: int = 64) -> DataFrame:
    """Read one railway table, split into key ranges on its first key column."""
    key = TABLES[table][2][0]
    opts = partitioning(*key_bounds(spark, url, table, key, properties), num_partitions)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**properties))
    if "lowerBound" in opts:
        reader = reader.option("partitionColumn", key)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load().select(*TABLES[table][1].fieldNames())


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
               num_partitions: int | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` to ``table``; ``num_partitions`` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**properties).mode(mode).save())


def transfer_to(db: RailDB, url: str, properties: dict, mode: str = "append",
                num_partitions: int | None = None) -> None:
    """Write all ten tables, parents before children."""
    for name, df in db.items():
        write_jdbc(df, url, name, properties, mode, num_partitions)


def transfer_from(spark: SparkSession, url: str, properties: dict,
                  num_partitions: int = 64) -> RailDB:
    """Read all ten tables back as a snapshot."""
    return RailDB(**{attr: read_jdbc(spark, url, name, properties, num_partitions)
                     for name, (attr, _, _) in TABLES.items()})
