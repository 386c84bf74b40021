"""Best-fit packing of pieces into sequences of bounded length.

Pieces and gaps are kept sorted by size. Pieces of one length are
interchangeable, and so are gaps of one size, so each sorted list is a list of
runs (size, count) with at most one run per token of capacity. Sweeps go from
the longest pieces down: a run of pieces takes its successor among the gaps,
the smallest size that fits, one piece per gap by rank; the gaps shrink, and
the sweep repeats until all pieces are placed. This plan is small whatever the
data. The rows find their places in it by their rank among equal lengths: every
task counts its own while it writes them, and the tasks' counts, added up, say
where each task begins. Pieces therefore never move between tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from railspark.llm.common import staged

TASK, RANK = "_task", "_rank"


def plan_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length.

    Returns runs (length, first rank, count, first sequence, offset): piece
    number ``first rank + i`` of that length lies in sequence ``first sequence
    + i`` at ``offset``. No sequence exceeds ``capacity``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    placed, sequences = [], 0

    def leave(size: int, first: int, count: int) -> None:
        if size:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                opened = -(-left // (capacity // length))
                leave(capacity, sequences, opened)
                sequences += opened
                continue
            size = sizes[at]
            first, count = gaps[size].pop()
            if not gaps[size]:
                del gaps[size]
                sizes.pop(at)
            taken = min(left, count)
            placed.append((length, rank, taken, first, capacity - size))
            if count > taken:
                leave(size, first + taken, count - taken)
            leave(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return placed


def number(batches: Iterator[pa.RecordBatch], capacity: int, length_col: str = "length") -> Iterator[pa.RecordBatch]:
    """Add the task and the rank among the task's pieces of the same length to every piece."""
    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        lengths = batch.column(length_col).to_numpy(zero_copy_only=False)
        if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"piece lengths must lie between 1 and {capacity}")
        order = np.argsort(lengths, kind="stable")
        first = np.searchsorted(lengths[order], lengths[order])
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order)) - first
        ranks += seen[lengths]
        seen += np.bincount(lengths, minlength=capacity + 1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ranks), task)), pa.array(ranks)],
                                         [*batch.schema.names, TASK, RANK])


def numbered_type(pieces: StructType) -> StructType:
    """Schema of ``pieces`` after :func:`number`."""
    return StructType([*pieces.fields]).add(TASK, LongType()).add(RANK, LongType())


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; columns of these names are replaced.

    Lengths must lie between 1 and ``capacity``. Which of several equally long
    pieces goes where is open. An empty table stays empty.
    """
    return place(staged(pieces.mapInArrow(lambda batches: number(batches, capacity, length_col),
                                          numbered_type(pieces.schema)), "numbered"), capacity, length_col)


def place(numbered: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """:func:`pack` for a written table of pieces that went through :func:`number`."""
    counts = numbered.groupBy(F.col(length_col).alias("_length"), F.col(TASK).alias("_of")).agg(
        F.count("*").alias("_size"))
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    # A row per task and length. Written, so that Spark knows its size and broadcasts it while it is small.
    shifts = staged(counts.withColumn("_shift", F.coalesce(F.sum("_size").over(before), F.lit(0))), "shifts")
    totals = {r[0]: r[1] for r in shifts.groupBy("_length").agg(F.sum("_size")).collect()}
    # A run of the plan per length and gap size at most: small, so it is broadcast.
    plan = numbered.sparkSession.createDataFrame(
        plan_runs(totals, capacity),
        "_length bigint, _first bigint, _count bigint, _sequence bigint, _offset bigint")
    ranked = (numbered.join(shifts, (F.col(length_col) == F.col("_length")) & (F.col(TASK) == F.col("_of")))
              .withColumn("_place", F.col(RANK) + F.col("_shift")).drop("_length"))
    kept = [c for c in numbered.columns if c not in (TASK, RANK, "sequence_id", "offset")]
    return (ranked.join(F.broadcast(plan), (F.col(length_col) == F.col("_length"))
                        & (F.col("_place") >= F.col("_first"))
                        & (F.col("_place") < F.col("_first") + F.col("_count")))
            .select(*kept, (F.col("_sequence") + F.col("_place") - F.col("_first")).alias("sequence_id"),
                    F.col("_offset").alias("offset")))


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short."""
    head = n_tokens % capacity or min(n_tokens, capacity)
    cuts = [0, *range(head, n_tokens + 1, capacity)] if n_tokens else []
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]
