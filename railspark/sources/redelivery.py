"""What changed between two deliveries of the same input drops."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions.text import strip_cr
from railspark.schema import TABLES
from railspark.sources.feed import PARSERS, check_lines


def changed_files(old: DataFrame, new: DataFrame) -> DataFrame:
    """(drop_id, file) of the drops in ``new`` whose lines differ, whatever their order and endings.

    A file's lines are summed up by their number and two independent sums of hashes,
    so files that did not change are never parsed or compared row by row.
    """
    def summed(feed: DataFrame, name: str) -> DataFrame:
        line = strip_cr(F.col("value"))
        total = lambda h: F.sum(h.cast("decimal(20,0)"))
        return feed.groupBy("drop_id", "file").agg(F.struct(
            F.count("*"), total(F.xxhash64(line)), total(F.xxhash64(F.lit(1), line))).alias(name))

    drops = new.select("drop_id").distinct()
    both = summed(old.join(drops, "drop_id", "left_semi"), "old").join(
        summed(new, "new"), ["drop_id", "file"], "full_outer")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select("drop_id", "file")


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose typed rows differ between the feed lines ``old`` and ``new``.

    Returns (drop_id, table_name, key_1, key_2, change) for the drops in ``new``;
    ``change`` is added, removed or changed. Rows with the same key are compared as a
    set, line numbers are ignored.
    """
    files = changed_files(old, new).checkpoint()
    # The last bit of the line number, which parsers hand on, tells new lines from old ones.
    lines = check_lines(reduce(DataFrame.unionAll, [
        feed.join(files, ["drop_id", "file"], "left_semi").select(
            "drop_id", "file", (F.col("line_no") * 2 + is_new).alias("line_no"), "value")
        for feed, is_new in ((old, 0), (new, 1))])).checkpoint()

    def differences(table: str) -> DataFrame:
        keys, is_new = TABLES[table][2], F.col("line_no") % 2 == 1
        rows = PARSERS[table](lines).withColumns({"_old": ~is_new, "_new": is_new}).drop("line_no")
        columns = [c for c in rows.columns if c not in ("_old", "_new")]
        either = lambda: (F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        per_row = rows.groupBy(*columns).agg(*either())
        per_key = per_row.groupBy("drop_id", *keys).agg(
            *either(), F.bool_and(F.col("_old") & F.col("_new")).alias("same"))
        return per_key.filter("not same").select(
            "drop_id", F.lit(table).alias("table_name"), F.col(keys[0]).alias("key_1"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("bigint")).alias("key_2"),
            F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed").otherwise("changed").alias("change"))

    return reduce(DataFrame.unionAll, map(differences, PARSERS))


def latest_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """All feed lines, with the drops in ``new`` in their new version only."""
    return old.join(new.select("drop_id").distinct(), "drop_id", "left_anti").unionByName(new)
