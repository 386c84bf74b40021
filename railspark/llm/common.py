"""Reading tables and cutting lineage for the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.session import fresh_dir, shared_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then read files that every executor sees instead of
    repeating the work, also after an executor is lost.
    """
    spark = df.sparkSession
    path = fresh_dir(shared_dir(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
