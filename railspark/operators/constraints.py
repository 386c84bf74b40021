"""The database that the declared keys and references allow, out of an unchecked snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB, read_table
from railspark.parallel import run_all
from railspark.schema import TABLES, references_of


def levels() -> list[list[str]]:
    """Tables in groups: each group refers only to tables of the groups before it."""
    found: list[list[str]] = []
    placed: set[str] = set()
    while len(placed) < len(TABLES):
        found.append([t for t in TABLES if t not in placed
                      and all(r.parent in placed for r in references_of(t))])
        placed.update(found[-1])
    return found


def _same_key(left: DataFrame, right: DataFrame, key: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def _references_hold(df: DataFrame, table: str, clean: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``_holds``: every filled reference matches a clean row.

    Clean keys are unique, so the left joins keep the number of rows, and a
    reference value shared by many rows can be split over tasks.
    """
    holds = F.lit(True)
    for i, ref in enumerate(references_of(table)):
        parent = clean[ref.parent].select(
            *[F.col(p).alias(c) for p, c in zip(ref.parent_key, ref.columns)],
            F.lit(True).alias(f"_found{i}"))
        df = df.join(parent, list(ref.columns), "left")
        empty = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ref.columns])
        holds = holds & (empty | F.col(f"_found{i}").isNotNull())
    return df.withColumn("_holds", holds)


def enforce_constraints(db: RailDB, out_dir: str) -> tuple[RailDB, dict[str, DataFrame]]:
    """Write the clean tables and the refused rows; return both.

    A row is refused when one of its filled references matches no clean row,
    so refusals spread from parents to children. Of the other rows with one
    key the greatest stays and the rest are repeats; null counts as a key value
    like any other. Clean tables go to ``out_dir/<table>``, refused rows with
    their ``reason`` to ``out_dir/refused/<table>``. Tables are settled parents
    first, those of one level together.
    """
    spark = db.customer.sparkSession
    clean: dict[str, DataFrame] = {}
    refused: dict[str, DataFrame] = {}

    def settle(table: str) -> None:
        _, schema, key = TABLES[table]
        names = schema.fieldNames()
        checked_path, kept_path = f"{out_dir}/_checked/{table}", f"{out_dir}/_kept/{table}"
        _references_hold(db.table(table), table, clean).select(*names, "_holds").write.parquet(checked_path)
        checked = spark.read.parquet(checked_path)
        valid = checked.filter("_holds").select(*names)
        (valid.groupBy(*key).agg(F.max(F.struct(*names)).alias("row"), F.count("*").alias("n"))
         .select("row", "n").write.parquet(kept_path))
        kept = spark.read.parquet(kept_path)
        # Only the rows of repeated keys are compared with the row that stays.
        several = kept.filter("n > 1").select("row.*")
        repeats = valid.join(several, _same_key(valid, several, key), "left_semi").exceptAll(several)
        kept.select("row.*").write.parquet(f"{out_dir}/{table}")
        (checked.filter("not _holds").select(*names, F.lit("reference").alias("reason"))
         .unionByName(repeats.withColumn("reason", F.lit("repeat")))
         .write.parquet(f"{out_dir}/refused/{table}"))

    for level in levels():
        run_all([lambda table=table: settle(table) for table in level])
        for table in level:
            schema = TABLES[table][1]
            clean[table] = read_table(spark, f"{out_dir}/{table}", schema, table)
            refused[table] = spark.read.parquet(f"{out_dir}/refused/{table}")
    return RailDB(**{TABLES[t][0]: df for t, df in clean.items()}), refused


def refusal_report(refused: dict[str, DataFrame]) -> DataFrame:
    """Per table and key value with refused rows: the reason and how many there are.

    A key counts as ``reference`` when a reference fails in any of its rows.
    """
    def report(table: str) -> DataFrame:
        key = TABLES[table][2]
        failed = F.count_if(F.col("reason") == "reference") > 0
        second = F.col(key[1]) if len(key) > 1 else F.lit(None).cast("bigint")
        return (refused[table].groupBy(*key)
                .agg(F.when(failed, "reference").otherwise("repeat").alias("reason"),
                     F.count("*").alias("n_rows"))
                .select(F.lit(table).alias("table_name"), F.col(key[0]).alias("key_1"),
                        second.alias("key_2"), "reason", "n_rows"))

    return reduce(DataFrame.unionByName, [report(table) for table in TABLES])
