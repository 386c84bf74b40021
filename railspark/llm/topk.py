"""Exact top-k search by inner product, dimension block by dimension block.

Vectors are cut into blocks of rows, and every block of queries meets every
block of candidates in a group of its own. There the candidates lie in
columns: one block of dimensions after the other adds to the partial scores,
and candidates that cannot reach a query's k best any more, judged by the
length of what remains of both vectors, leave the block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
BLOCK_DIMENSIONS = 16
GROUP_QUERIES = 64


def _matrix(vectors: pd.Series, width: int, scale: float) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(out * scale)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray,
                  candidate_ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query id, candidate id, score) of each query's k best; candidates are sorted by id."""
    columns = np.ascontiguousarray(candidates.T)
    cuts = range(0, columns.shape[0], BLOCK_DIMENSIONS)
    # Length of what remains of each vector after a block, with room for rounding.
    rest = [(np.sqrt((queries[:, c + BLOCK_DIMENSIONS:] ** 2).sum(1)) * (1 + 1e-9),
             np.sqrt((columns[c + BLOCK_DIMENSIONS:] ** 2).sum(0)) * (1 + 1e-9)) for c in cuts]
    found = []
    for first in range(0, len(queries), GROUP_QUERIES):
        group = slice(first, first + GROUP_QUERIES)
        alive = np.arange(len(candidate_ids))
        partial = np.where(query_ids[group, None] == candidate_ids[None], -np.inf, 0.0)
        for c, (query_rest, rest_length) in zip(cuts, rest):
            dims = slice(c, c + BLOCK_DIMENSIONS)
            partial = partial + queries[group, dims] @ columns[dims][:, alive]
            if len(alive) <= k:
                continue
            slack = np.outer(query_rest[group], rest_length[alive])
            least = np.partition(partial - slack, -k, axis=1)[:, -k]
            keep = (partial + slack >= least[:, None]).any(0)
            alive, partial = alive[keep], partial[:, keep]
        for query, scores in zip(query_ids[group].tolist(), partial):
            order = np.argsort(-scores, kind="stable")[:k]
            found += [(query, int(candidate_ids[alive[i]]), scores[i]) for i in order
                      if scores[i] > -np.inf]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return (query_id, rank, id, score) with the k best rows for each query row.

    Components are first scaled and rounded down to whole numbers; scores are
    exact below 2**53. Equal scores go to the smaller id, a row never finds its
    own id, and shorter vectors count as padded with zeros. Rows without an id,
    without a vector, or with a null or non-finite component take no part.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          is_query.alias("asks")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // BLOCK_ROWS) or 1, -(-asking // BLOCK_ROWS) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = rows.select("id", "vector", block(blocks).alias("c"), every(query_blocks).alias("q"))
    queries = rows.filter("asks").select("id", "vector", block(query_blocks).alias("q"),
                                         every(blocks).alias("c"))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "id", "score"]
        if asked.empty or offered.empty:
            return pd.DataFrame([], columns=names).astype("int64")
        offered = offered.sort_values("id")
        width = max(asked["vector"].map(len).max(), offered["vector"].map(len).max(), 1)
        found = best_in_block(
            _matrix(asked["vector"], width, scale), asked["id"].to_numpy(),
            _matrix(offered["vector"], width, scale), offered["id"].to_numpy(), k)
        out = pd.DataFrame(found, columns=names)
        out["score"] = out["score"].clip(-2.0**62, 2.0**62)
        return out.astype("int64")

    found = (queries.groupBy("c", "q").cogroup(candidates.groupBy("c", "q"))
             .applyInPandas(search, "query_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
