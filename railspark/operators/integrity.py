"""Table-wide data-quality jobs for a snapshot exported without constraints.

Parquet tables cannot enforce keys or references, so the rules declared in
:mod:`railspark.schema` are checked in bulk: conforming types, repeated or
null keys, dangling references, and cascading deletes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.db import RailDB, read_table
from railspark.parallel import run_all
from railspark.schema import REFERENCES, TABLE_ORDER, TABLES, Reference, references_of


def conform(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Apply a table's declared column order and types.

    Returns ``(valid, rejected)``. A row is rejected when a non-null value
    does not convert to its declared type; ``rejected`` keeps the input
    columns and adds ``reason``.
    """
    schema = TABLES[table][1]
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    bad = [F.when(F.col(n).isNotNull() & c.isNull(), F.lit(n)) for n, c in casts.items()]
    reason = F.concat_ws(",", *bad)
    tagged = df.withColumn("_bad", reason)
    valid = tagged.filter(F.col("_bad") == "").select(*[c.alias(n) for n, c in casts.items()])
    rejected = (tagged.filter(F.col("_bad") != "")
                .withColumn("reason", F.concat(F.lit("not a valid value in: "), F.col("_bad")))
                .drop("_bad"))
    return valid, rejected


def _key_cols(table: str, key: tuple[str, ...]) -> list[Column]:
    k1 = F.col(key[0]).cast("bigint").alias("key_1")
    k2 = (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("bigint").alias("key_2")
    return [F.lit(table).alias("table_name"), k1, k2]


def key_violations(db: RailDB) -> DataFrame:
    """Key values that are null in some part or held by two or more rows.

    One row per (table_name, key_1, key_2) with ``n_rows``; rows that repeat
    exactly count separately and equal nulls group together. The counts are
    aggregated map-side, so a hot key costs one partial row per task.
    """
    parts = []
    for name, (_, _, key) in TABLES.items():
        counted = db.table(name).groupBy(*key).agg(F.count("*").alias("n_rows"))
        null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        parts.append(counted.filter(null_part | (F.col("n_rows") > 1))
                     .select(*_key_cols(name, key), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


# Rows of a reference's two tables that one task compares when their values seldom repeat.
ROWS_PER_TASK = 1_000_000


def table_rows(db: RailDB) -> dict[str, int]:
    """Number of rows of every table, read without any column."""
    return dict(reduce(DataFrame.unionByName, [
        db.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name in TABLES]).collect())


def _filled(ref: Reference) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ref.columns])


def dangling_values(db: RailDB, ref: Reference, n_rows: dict[str, int] | None = None) -> DataFrame:
    """Distinct non-null reference values of ``ref`` with no parent row, with ``n_rows``.

    Child rows are counted before they are shuffled, so a hot value stays small. With
    fewer child rows than parents that would only fill memory with single values:
    large tables are then dealt to as many tasks as their rows need, since the few
    bytes that ids take in a shuffle would have them merged into a few large tasks.
    ``n_rows`` is the result of :func:`table_rows`, if known.
    """
    n_rows = n_rows or table_rows(db)
    cols = list(ref.columns)
    child = db.table(ref.child).filter(_filled(ref)).select(*cols)
    parent = db.table(ref.parent).select(*[F.col(p).alias(c) for p, c in zip(ref.parent_key, cols)])
    tasks = 1 + (n_rows[ref.child] + n_rows[ref.parent]) // ROWS_PER_TASK
    if tasks > 1 and n_rows[ref.child] < n_rows[ref.parent]:
        child, parent = child.repartition(tasks, *cols), parent.repartition(tasks, *cols)
    return child.groupBy(*cols).agg(F.count("*").alias("n_rows")).join(parent, cols, "left_anti")


def orphan_references(db: RailDB) -> DataFrame:
    """Child rows whose reference matches no parent, for all eleven references.

    One row per (table_name, fk, key_1, key_2) with the number of child rows.
    A reference with a null part passes; a repeated parent key still counts
    as present.
    """
    parts, n_rows = [], table_rows(db)
    for ref in REFERENCES:
        cols = ref.columns
        parts.append(dangling_values(db, ref, n_rows).select(
            F.lit(ref.child).alias("table_name"), F.lit(ref.fk).alias("fk"),
            F.col(cols[0]).cast("bigint").alias("key_1"),
            (F.col(cols[1]) if len(cols) > 1 else F.lit(None)).cast("bigint").alias("key_2"),
            "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def flag_rows(db: RailDB, table: str, n_rows: dict[str, int] | None = None) -> DataFrame:
    """The table's rows with ``key_bad`` and ``orphan`` flags.

    ``key_bad``: a key part is null or another row shares the key.
    ``orphan``: some fully filled reference matches no parent row.
    Flags come from left joins with distinct key sets, so rows keep their
    multiplicity and a hot key is joined, not gathered into one group.
    """
    df = db.table(table)
    key = TABLES[table][2]
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    shared = (df.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("_n"))
              .filter(F.col("_n") > 1).select(*key, F.lit(True).alias("_shared")))
    out = df.join(shared, list(key), "left").select(
        *df.columns, (null_part | F.coalesce("_shared", F.lit(False))).alias("key_bad"))
    flags, n_rows = [], n_rows or table_rows(db)
    for i, ref in enumerate(references_of(table)):
        mark = f"_dangling{i}"
        missing = dangling_values(db, ref, n_rows).select(*ref.columns, F.lit(True).alias(mark))
        out = out.join(missing, list(ref.columns), "left")
        flags.append(F.coalesce(F.col(mark), F.lit(False)))
    orphan = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
    return out.select(*df.columns, "key_bad", orphan.alias("orphan"))


def snapshot_quarantine(db: RailDB) -> DataFrame:
    """Every row breaking a key or reference rule: table_name, key_bad, orphan
    and the row as JSON text."""
    bad_rows, n_rows = [], table_rows(db)
    for name in TABLES:
        row = F.to_json(F.struct(*db.table(name).columns))
        bad_rows.append(flag_rows(db, name, n_rows).filter(F.col("key_bad") | F.col("orphan"))
                        .select(F.lit(name).alias("table_name"), "key_bad", "orphan",
                                row.alias("row")))
    return reduce(DataFrame.unionByName, bad_rows)


def report_from_quarantine(db: RailDB, quarantine: DataFrame) -> DataFrame:
    """Per table: all rows, and the quarantined rows with a bad key or a
    dangling reference. Row counts read no columns; the flags come from the
    (small) quarantine, so the rules are evaluated once."""
    sizes = reduce(DataFrame.unionByName, [
        db.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name in TABLES])
    flags = quarantine.groupBy("table_name").agg(F.count_if("key_bad").alias("n_key_bad"),
                                                 F.count_if("orphan").alias("n_orphan"))
    return sizes.join(flags, "table_name", "left").select(
        "table_name", "n_rows", F.coalesce("n_key_bad", F.lit(0)).alias("n_key_bad"),
        F.coalesce("n_orphan", F.lit(0)).alias("n_orphan"))


def snapshot_report(db: RailDB) -> tuple[DataFrame, DataFrame]:
    """Per table: rows, rows with a bad key, rows with a dangling reference.

    Returns ``(report, quarantine)``. For large tables write the quarantine
    first and pass it, read back, to :func:`report_from_quarantine`.
    """
    quarantine = snapshot_quarantine(db)
    return report_from_quarantine(db, quarantine), quarantine


def ticket_customer_mismatches(db: RailDB) -> DataFrame:
    """Tickets whose customer is not their reservation's customer.

    Null against a value differs; null against null matches. Tickets of
    missing reservations are left out.
    """
    res = db.reservation.select("reservation_id",
                                F.col("customer_id").alias("reservation_customer_id"))
    return (db.ticket.join(res, "reservation_id")
            .filter(~F.col("customer_id").eqNullSafe(F.col("reservation_customer_id")))
            .select("ticket_id", "reservation_id", F.col("customer_id").alias("ticket_customer_id"),
                    "reservation_customer_id"))


def _distinct_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return df.select(*key).dropna().distinct()


def dependants(table: str) -> set[str]:
    """Tables whose rows can be deleted by a cascade starting at ``table``."""
    found, todo = {table}, [table]
    while todo:
        parent = todo.pop()
        for ref in REFERENCES:
            if ref.parent == parent and ref.child not in found:
                found.add(ref.child)
                todo.append(ref.child)
    return found


def _depth(table: str) -> int:
    parents = [r.parent for r in references_of(table)]
    return 0 if not parents else 1 + max(_depth(p) for p in parents)


def cascade_delete(spark: SparkSession, db: RailDB, table: str, keys: DataFrame | list,
                   out_dir: str) -> tuple[RailDB, DataFrame]:
    """Delete rows of a parent table and, transitively, every dependent row.

    ``keys`` holds key values of ``table`` (a DataFrame with its key columns,
    or a list of values / tuples). Every row holding one is deleted; then a
    child row is deleted when one of its references matched a deleted parent
    row and matches no remaining one. That set is the parent's *lost keys*:
    keys present before and absent after. Null references never cascade and
    earlier orphans are not deleted for being orphans.

    Tables the cascade cannot reach are copied unchanged; the others are
    written level by level (parents before children, tables of one level
    together), each read back so the next level plans against files. The
    new snapshot is ``out_dir/<table>``; the report of (table_name,
    n_deleted) for tables that lost rows is one aggregation over old and new
    files.
    """
    out = out_dir.rstrip("/")
    key = TABLES[table][2]
    if not isinstance(keys, DataFrame):
        rows = [k if isinstance(k, (tuple, list)) else (k,) for k in keys]
        keys = spark.createDataFrame(rows, T.StructType(
            [T.StructField(c, T.LongType(), True) for c in key]))
    reach = dependants(table)

    def path(name: str) -> str:
        return f"{out}/{name}"

    run_all([lambda n=n: db.table(n).write.mode("overwrite").parquet(path(n))
             for n in TABLE_ORDER if n not in reach])
    new_tables = {n: read_table(spark, path(n), TABLES[n][1], n)
                  for n in TABLE_ORDER if n not in reach}

    def lost(parent: str) -> DataFrame:
        tkey = TABLES[parent][2]
        return _distinct_keys(db.table(parent), tkey).join(
            _distinct_keys(new_tables[parent], tkey), list(tkey), "left_anti")

    def remaining(name: str) -> DataFrame:
        old = db.table(name)
        if name == table:
            return old.join(keys.select(*key).dropna().distinct(), list(key), "left_anti")
        out_df, flags = old, []
        for i, ref in enumerate(references_of(name)):
            if ref.parent not in reach:
                continue
            mark = f"_gone{i}"
            gone = lost(ref.parent).select(
                *[F.col(p).alias(c) for p, c in zip(ref.parent_key, ref.columns)],
                F.lit(True).alias(mark))
            out_df = out_df.join(gone, list(ref.columns), "left")
            flags.append(F.coalesce(F.col(mark), F.lit(False)))
        doomed = reduce(lambda a, b: a | b, flags)
        return out_df.filter(~doomed).select(*old.columns)

    for depth in sorted({_depth(n) for n in reach}):
        level = [n for n in TABLE_ORDER if n in reach and _depth(n) == depth]
        run_all([lambda n=n: remaining(n).write.mode("overwrite").parquet(path(n))
                 for n in level])
        for n in level:
            new_tables[n] = read_table(spark, path(n), TABLES[n][1], n)
    new_db = RailDB(**{TABLES[n][0]: df for n, df in new_tables.items()})
    sizes = reduce(DataFrame.unionByName, [
        db.table(n).select(F.lit(n).alias("table_name"), F.lit(1).alias("_d"))
        .unionByName(new_tables[n].select(F.lit(n).alias("table_name"), F.lit(-1).alias("_d")))
        for n in TABLE_ORDER if n in reach])
    report = (sizes.groupBy("table_name").agg(F.sum("_d").cast("bigint").alias("n_deleted"))
              .filter(F.col("n_deleted") > 0))
    return new_db, report
