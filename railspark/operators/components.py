"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import fresh_dir, shared_dir


def _staged(df: DataFrame) -> DataFrame:
    path = fresh_dir(shared_dir(df.sparkSession), "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the far end of every (node, other) to the node's smallest neighbour or the node.

    The smallest ends are written first, so the join below reads two plain
    shuffles and adaptive execution can split a node with very many links.
    """
    smallest = _staged(links.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")))
    return links.join(smallest, "node").select("node", "other", "least")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component), the smallest id each linked node can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours to
    that. The number of steps grows with the logarithm of the longest chain.
    Null ends and loops are ignored; nodes without links are not returned.
    """
    edges = _staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                    .distinct())
    before = None
    while True:
        both = (edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
                .unionAll(edges.select("low", "high")))
        large = _staged(_to_smallest(both).filter("other > node")
                        .select(F.col("other").alias("node"), F.col("least").alias("other"))
                        .distinct())
        small = _to_smallest(large)
        edges = _staged(small.select(F.col("other").alias("high"), F.col("least").alias("low"))
                        .unionAll(small.select("node", "least"))
                        .filter("high <> low").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionAll(edges.select("low", "low").distinct()))
