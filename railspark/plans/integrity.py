"""Runnable integrity jobs, with result SQL built from the declared rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.db import load_db
from railspark.operators import constraints
from railspark.operators import integrity as K
from railspark.plans.common import CASCADE_CUSTOMER, db_of, run_dir
from railspark.schema import REFERENCES, TABLES, Reference, references_of


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary-key values of all ten tables."""
    return K.key_violations(db_of(spark, data_dir))


def _key_sql(table: str, key: tuple[str, ...]) -> str:
    k2 = key[1] if len(key) > 1 else "CAST(NULL AS BIGINT)"
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (f"SELECT '{table}' AS table_name, {key[0]} AS key_1, {k2} AS key_2, count(*) AS n_rows "
            f"FROM {table} GROUP BY {', '.join(key)} HAVING count(*) > 1 OR {nulls}")


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t, spec[2]) for t, spec in TABLES.items())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling values of all eleven references."""
    return K.orphan_references(db_of(spark, data_dir))


def _dangles(ref: Reference, alias: str = "c") -> str:
    filled = " AND ".join(f"{alias}.{c} IS NOT NULL" for c in ref.columns)
    match = " AND ".join(f"p.{pk} = {alias}.{c}" for pk, c in zip(ref.parent_key, ref.columns))
    return f"({filled} AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {match}))"


def _orphan_sql(ref: Reference) -> str:
    cols = ref.columns
    k2 = f"c.{cols[1]}" if len(cols) > 1 else "CAST(NULL AS BIGINT)"
    group = ", ".join(f"c.{c}" for c in cols)
    return (f"SELECT '{ref.child}' AS table_name, '{ref.fk}' AS fk, c.{cols[0]} AS key_1, "
            f"{k2} AS key_2, count(*) AS n_rows FROM {ref.child} c WHERE {_dangles(ref)} "
            f"GROUP BY {group}")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(r) for r in REFERENCES)


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table row, bad-key and dangling-reference counts of the snapshot.

    The tables are read strictly: a stored schema that differs from the
    declared one fails the job. Offending rows go to a quarantine table in a
    fresh folder below the shared folder; the report is written beside it.
    """
    db = load_db(spark, data_dir, strict=True)
    out = run_dir(spark, "validate_snapshot")
    K.snapshot_quarantine(db).write.mode("overwrite").parquet(f"{out}/quarantine")
    quarantine = spark.read.schema("table_name string, key_bad boolean, orphan boolean, "
                                   "row string").parquet(f"{out}/quarantine")
    K.report_from_quarantine(db, quarantine).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.schema("table_name string, n_rows bigint, n_key_bad bigint, "
                             "n_orphan bigint").parquet(f"{out}/report")


def _validate_sql(table: str) -> str:
    key = TABLES[table][2]
    part = ", ".join(key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    refs = references_of(table)
    orphan = " OR ".join(_dangles(r) for r in refs) if refs else "false"
    return (f"SELECT '{table}' AS table_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {nulls} OR _n > 1) AS n_key_bad, "
            f"count(*) FILTER (WHERE {orphan}) AS n_orphan "
            f"FROM (SELECT *, count(*) OVER (PARTITION BY {part}) AS _n FROM {table}) c")


VALIDATE_SNAPSHOT_SQL = "\nUNION ALL\n".join(_validate_sql(t) for t in TABLES)


def ticket_customer_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets issued to someone other than their reservation's customer."""
    return K.ticket_customer_mismatches(db_of(spark, data_dir))


TICKET_CUSTOMER_MISMATCHES_SQL = """
SELECT t.ticket_id, t.reservation_id, t.customer_id AS ticket_customer_id,
       r.customer_id AS reservation_customer_id
FROM rail_ticket t JOIN rail_reservation r ON t.reservation_id = r.reservation_id
WHERE t.customer_id IS DISTINCT FROM r.customer_id"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the group-travel customer and everything that depends on it.

    The new snapshot of all ten tables is written to a fresh folder below
    the shared folder; the result reports the rows each table lost.
    """
    db = db_of(spark, data_dir)
    _, report = K.cascade_delete(spark, db, "rail_customer", [CASCADE_CUSTOMER],
                                 run_dir(spark, "cascade_delete"))
    return report


CASCADE_DELETE_SQL = f"""WITH
gone_c AS (SELECT DISTINCT id FROM rail_customer WHERE id = {CASCADE_CUSTOMER}),
res_keep AS (SELECT * FROM rail_reservation
             WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM gone_c)),
lost_r AS (SELECT reservation_id FROM rail_reservation WHERE reservation_id IS NOT NULL
           EXCEPT SELECT reservation_id FROM res_keep),
tk_keep AS (SELECT * FROM rail_ticket
            WHERE (customer_id IS NULL OR customer_id NOT IN (SELECT id FROM gone_c))
              AND (reservation_id IS NULL OR reservation_id NOT IN (SELECT reservation_id FROM lost_r))),
n AS (
  SELECT 'rail_customer' AS table_name,
         (SELECT count(*) FROM rail_customer WHERE id = {CASCADE_CUSTOMER}) AS n_deleted
  UNION ALL SELECT 'rail_reservation',
         (SELECT count(*) FROM rail_reservation) - (SELECT count(*) FROM res_keep)
  UNION ALL SELECT 'rail_ticket', (SELECT count(*) FROM rail_ticket) - (SELECT count(*) FROM tk_keep))
SELECT table_name, CAST(n_deleted AS BIGINT) AS n_deleted FROM n WHERE n_deleted > 0"""


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the database that the keys and references allow and list what was refused.

    The ten clean tables and the refused rows are written to a fresh folder
    below the shared folder; the result counts refused rows per key value.
    """
    _, refused = constraints.enforce_constraints(db_of(spark, data_dir),
                                                 run_dir(spark, "enforce_constraints"))
    return constraints.refusal_report(refused)


def _checked_sql(table: str) -> str:
    """CTEs: the rows of a table with ``ok``, and the keys of those that pass."""
    holds = []
    for ref in references_of(table):
        empty = " OR ".join(f"c.{c} IS NULL" for c in ref.columns)
        match = " AND ".join(f"p.{pk} = c.{c}" for pk, c in zip(ref.parent_key, ref.columns))
        holds.append(f"({empty} OR EXISTS (SELECT 1 FROM {ref.parent}_keys p WHERE {match}))")
    key = ", ".join(TABLES[table][2])
    return (f"{table}_checked AS (SELECT c.*, {' AND '.join(holds) or 'true'} AS ok FROM {table} c),\n"
            f"{table}_keys AS (SELECT DISTINCT {key} FROM {table}_checked WHERE ok)")


def _refused_sql(table: str) -> str:
    key = TABLES[table][2]
    k2 = key[1] if len(key) > 1 else "CAST(NULL AS BIGINT)"
    n_rows = "count(*) - CASE WHEN bool_or(ok) THEN 1 ELSE 0 END"
    return (f"SELECT '{table}' AS table_name, {key[0]} AS key_1, {k2} AS key_2, "
            f"CASE WHEN bool_and(ok) THEN 'repeat' ELSE 'reference' END AS reason, {n_rows} AS n_rows "
            f"FROM {table}_checked GROUP BY {', '.join(key)} HAVING {n_rows} > 0")


ENFORCE_CONSTRAINTS_SQL = ("WITH " + ",\n".join(map(_checked_sql, TABLES)) + "\n"
                           + "\nUNION ALL\n".join(map(_refused_sql, TABLES)))
