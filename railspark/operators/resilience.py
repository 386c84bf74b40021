"""How much of the network hangs on single lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.db import RailDB
from railspark.operators.components import connected_components


def _search_tree(edges: DataFrame) -> DataFrame:
    """(node, path): lines and stations with a shortest way from the smallest station they can reach.

    A path holds both ends. Every station starts as its own root; in each round a line
    takes over the best path of its stations and a station that of its lines, until the
    smallest root has reached everything: one round per change of line.
    """
    def best(of: str) -> Column:
        return F.min(F.struct(F.get("path", F.lit(0)), F.size("path"), of, "path")).getField("path").alias("path")

    def lines_of(stations: DataFrame) -> DataFrame:
        return (stations.join(edges, "station").groupBy("line").agg(best("station"))
                .select("line", F.concat("path", F.array("line")).alias("path")))

    own = edges.select("station", F.array("station").alias("path")).distinct()
    stations, seen = own, None
    while True:
        onward = lines_of(stations).join(edges, "line").select(
            "station", "line", F.concat("path", F.array("station")).alias("path"))
        stations = (own.select("station", F.lit(None).cast("bigint").alias("line"), "path").unionAll(onward)
                    .groupBy("station").agg(best("line")).checkpoint())
        now = stations.agg(F.sum(F.xxhash64("station", "path").cast("decimal(20,0)"))).first()
        if now == seen:
            return stations.unionAll(lines_of(stations)).toDF("node", "path").checkpoint()
        seen = now


def critical_lines(db: RailDB) -> DataFrame:
    """Lines whose closure splits their part of the network: (line_id, n_parts, n_cut_off).

    Stations on no other line vanish with a line. ``n_parts`` counts the parts that
    the other stations fall into, ``n_cut_off`` the stations outside the largest.

    All lines are judged from one search tree over lines and stations. Closing a
    line cuts the branches below it from the rest, unless links outside the tree hold
    them: such a link joins the two branches it leaves at the lowest line or station
    above both ends, and ties every branch further down to the rest. A path is as long as
    the number of line changes it needs, so the work grows with the links times that.
    """
    # One number line for both: even numbers are stations, odd ones lines.
    edges = db.line_station.select((F.col("line_id") * 2 + 1).alias("line"),
                                   (F.col("station_id") * 2).alias("station")).distinct().checkpoint()
    tree = _search_tree(edges)

    paths = (edges.join(tree.select(F.col("node").alias("line"), F.col("path").alias("a")), "line")
             .join(tree.select(F.col("node").alias("station"), F.col("path").alias("b")), "station"))
    in_tree = (F.get("a", F.size("a") - 2).eqNullSafe(F.col("station"))
               | F.get("b", F.size("b") - 2).eqNullSafe(F.col("line")))
    # The number of nodes that both paths share; the last of them is the meeting point.
    shared = F.size(F.filter("a", lambda x, i: F.get("b", i) == x))
    outside = paths.filter(~in_tree).select("a", "b", shared.alias("shared"))

    def tied(path: str) -> Column:
        """Every line below the meeting point with the branch that the path takes from it."""
        steps = F.transform(path, lambda x, i: F.struct(
            x.alias("line"), F.get(path, i + 1).alias("branch"), i.alias("at")))
        return F.filter(steps, lambda s: (s["at"] >= F.col("shared")) & (s["line"] % 2 != 0)
                        & s["branch"].isNotNull())

    up = outside.select(F.explode(F.concat(tied("a"), tied("b"))).alias("s")).select("s.line", "s.branch")
    siblings = (outside.filter(F.get("a", F.col("shared") - 1) % 2 != 0)
                .select(F.get("a", "shared"), F.get("b", "shared")).dropna())
    # The closed line's own number stands for the rest of the network above it.
    parts = connected_components(up.unionAll(siblings).toDF("a", "b").distinct())

    degree = edges.groupBy("station").agg(F.count("*").alias("lines"))
    below = (tree.filter("node % 2 = 0").select(F.explode("path").alias("branch"))
             .filter("branch % 2 = 0").groupBy("branch").agg(F.count("*").alias("n")))
    branches = (tree.filter("node % 2 = 0 and size(path) > 1")
                .select(F.col("node").alias("branch"), F.get("path", F.size("path") - 2).alias("line"),
                        F.get("path", F.lit(0)).alias("root"))
                .join(below, "branch").join(degree.withColumnRenamed("station", "branch"), "branch"))
    total = below.select(F.col("branch").alias("root"), F.col("n").alias("total"))
    root_lines = degree.select(F.col("station").alias("root"), F.col("lines").alias("root_lines"))
    rest = (branches.groupBy("line", "root").agg(F.sum("n").alias("n"))
            .join(total, "root").join(root_lines, "root")
            .select("line", F.col("line").alias("branch"), (F.col("total") - F.col("n")).alias("n"),
                    F.when(F.col("total") - F.col("n") == 1, F.col("root_lines")).otherwise(2).alias("lines")))
    # A single station on no other line vanishes.
    left = branches.select("line", "branch", "n", "lines").unionAll(rest).filter("n > 1 or lines > 1")
    sizes = (left.join(parts.withColumnRenamed("node", "branch"), "branch", "left")
             .groupBy("line", F.coalesce("component", "branch").alias("part")).agg(F.sum("n").alias("n")))
    return (sizes.groupBy("line").agg(F.count("*").alias("n_parts"), (F.sum("n") - F.max("n")).alias("n_cut_off"))
            .filter("n_parts > 1").select(F.expr("(line - 1) div 2").alias("line_id"), "n_parts", "n_cut_off"))
