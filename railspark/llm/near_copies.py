"""Groups of near-identical documents.

Documents are compared by their runs of five words (case and spacing do not
matter), each run weighted by how often it occurs. DartMinHash signatures are
cut into bands; documents that agree in a band form a bucket.

Exact copies are folded into one document first. In each bucket every document
is a candidate for the most central one, which makes one pair per document
however large the bucket is; documents linked so far form components. What is left are
pairs within a bucket whose ends still lie in different components. Of those,
the ones that share enough runs to be alike are compared as well. Signatures settle clear cases; the others are
decided by the runs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from railspark.llm.common import staged
from railspark.llm.dartminhash import mix, signatures
from railspark.llm.words import CACHE_WORDS, in_parts
from railspark.operators.components import connected_components

BANDS, BAND_ROWS = 24, 6
# An estimate from 144 coordinates strays by 0.033 on average at 0.8; beyond
# these distances from the threshold it decides alone.
DOUBT_BELOW, DOUBT_ABOVE = 0.16, 0.13
# Runs in up to so many documents are joined pair by pair; affects cost, not results.
RARE_DOCS = 10
_POWER = np.uint64(0x100000001B3)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_runs(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the runs of ``size`` words, and how often each occurs.

    A shorter text is one run; a text without words has none.
    """
    words = (text or "").lower().split()
    hashed = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(max(len(words) - size + 1, 0) if size else 0, np.uint64)
    for i in range(size):
        runs = runs * _POWER + hashed[i:i + len(runs)]
    return np.unique(mix(runs), return_counts=True)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_parts(text.as_py() for text in batch.column(1)):
                runs = [word_runs(text, size) for text in part]
                owners = np.repeat(np.arange(len(part)), [len(r) for r, _ in runs])
                signs = signatures(np.concatenate([r for r, _ in runs]),
                                   np.concatenate([n for _, n in runs]).astype(float),
                                   owners, len(part), BANDS * BAND_ROWS)
                bands = np.zeros((len(part), BANDS), np.uint64)
                for row in range(BAND_ROWS):
                    bands = mix(bands * _POWER + signs[:, row::BAND_ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                some = [len(r) > 0 for r, _ in runs]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)),
                    pa.array([xxhash.xxh3_128_digest(" ".join(t.lower().split())) if ok else None
                              for t, ok in zip(part, some)], pa.binary()),
                    pa.array([s.astype(np.uint8).tobytes() for s in signs], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([int(n.sum()) for _, n in runs], pa.int64())],
                    ["id", "content", "sketch", "bands", "size"])
                at += len(part)
    return sketch


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal signature bytes, less the share that is equal by chance."""
    if a.empty:
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series(((left == right).mean(1) - 1 / 256) / (1 - 1 / 256))


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of packed runs and counts."""
    def one(x: bytes, y: bytes) -> float:
        x, y = (np.frombuffer(v, np.uint64).reshape(2, -1) for v in (x, y))
        _, i, j = np.intersect1d(x[0], y[0], True, return_indices=True)
        shared = int(np.minimum(x[1][i], y[1][j]).sum())
        return shared / (int(x[1].sum()) + int(y[1].sum()) - shared)
    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def _linked(pairs: DataFrame, kept: DataFrame, docs: DataFrame, size: int,
            threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose documents are at least ``threshold`` alike."""
    sketch = kept.select("id", "sketch")
    # Otherwise the filter on the estimate would repeat it, in workers of its own.
    estimate = _estimate.asNondeterministic()
    judged = staged(
        pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
        .select("a", "b", estimate("sketch_a", "sketch_b").alias("likely"))
        .filter(F.col("likely") > threshold - DOUBT_BELOW), "near-pairs")
    clear = F.col("likely") >= threshold + DOUBT_ABOVE
    doubtful = judged.filter(~clear).select("a", "b")
    wanted = doubtful.select(F.col("a").alias("id")).unionAll(doubtful.select("b")).distinct()

    @F.pandas_udf("binary")
    def runs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.stack(word_runs(text, size)).astype(np.uint64).tobytes())

    bags = staged(docs.join(wanted, "id", "left_semi").select("id", runs("text").alias("runs")),
                  "near-runs")
    checked = (doubtful.join(bags.toDF("a", "runs_a"), "a").join(bags.toDF("b", "runs_b"), "b")
               .filter(_similarity("runs_a", "runs_b") >= threshold).select("a", "b"))
    return judged.filter(clear).select("a", "b").unionAll(checked)


def _run_rows(docs: DataFrame, size: int) -> DataFrame:
    """(id, run, n): every distinct run of a document and how often it occurs there."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs, counts = word_runs(text.as_py(), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(runs), doc, np.int64)), pa.array(runs.view(np.int64)),
                     pa.array(counts.astype(np.int64))], ["id", "run", "n"])

    return docs.select("id", "text").mapInArrow(explode, "id bigint, run bigint, n bigint")


def _possible_pairs(open_buckets: DataFrame, kept: DataFrame, texts: DataFrame, size: int,
                    threshold: float) -> DataFrame:
    """Pairs (a, b) of different components in ``open_buckets`` that can be alike by ``threshold``.

    Documents are alike only if their sizes add up to at most ``share`` times
    the runs they share. Runs that few documents have are joined and counted
    pair by pair, which makes a bounded number of rows per run. All other runs
    are taken as shared. No pair at the threshold is lost.
    """
    share = (1 + threshold) / threshold
    involved = staged(open_buckets.select("id", "component").distinct(), "near-involved")
    runs = staged(_run_rows(texts.join(involved, "id", "left_semi"), size), "near-run-rows")
    few = runs.groupBy("run").agg(F.count("*").alias("docs")).filter(F.col("docs") <= RARE_DOCS)
    rare = staged(runs.join(few, "run"), "near-rare-runs")
    facts = staged(involved.join(kept.select("id", "size"), "id")
                   .join(rare.groupBy("id").agg(F.sum("n").alias("rare")), "id", "left")
                   .select("id", "component", "size",
                           (F.col("size") - F.coalesce("rare", F.lit(0))).alias("common")), "near-facts")
    a, b = (facts.select(*(F.col(c).alias(f"{c}_{end}") for c in facts.columns)) for end in "ab")

    def alike(shared: Column) -> Column:
        return F.col("size_a") + F.col("size_b") <= shared * share + 1e-6

    common = F.least("common_a", "common_b")
    held = rare.filter("docs > 1").join(facts.select("id", "component"), "id")
    by_run = (held.select("run", F.col("id").alias("id_a"), F.col("n").alias("n_a"),
                          F.col("component").alias("c_a"))
              .join(held.select("run", F.col("id").alias("id_b"), F.col("n").alias("n_b"),
                                F.col("component").alias("c_b")), "run")
              .filter("id_a < id_b and c_a <> c_b")
              .groupBy("id_a", "id_b").agg(F.sum(F.least("n_a", "n_b")).alias("shared"))
              .join(a, "id_a").join(b, "id_b").filter(alike(common + F.col("shared"))))

    # Without a rare run in common, a document needs a partner small enough for its other runs.
    reach = F.col("common") * share + 1e-6 - F.col("size")
    able = open_buckets.select("band", "id", "main").join(facts, "id").withColumn("reach", reach)
    smallest = able.groupBy("band").agg(F.min("size").alias("smallest"))
    able = staged(able.join(smallest, "band").filter("reach >= smallest"), "near-able")
    left, right = (able.select("band", F.col("main").alias(f"main_{end}"), *(
        F.col(c).alias(f"{c}_{end}") for c in facts.columns)) for end in "ab")
    by_band = (left.filter("component_a <> main_a").join(right, "band")
               .filter(F.expr("component_a <> component_b and (component_b = main_b or id_a < id_b)")
                       & alike(common)))
    return (by_run.select("id_a", "id_b").unionAll(by_band.select("id_a", "id_b"))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def near_copy_groups(docs: DataFrame, threshold: float = 0.8, words: int = 5,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (``id_col``, group_id) for every document.

    ``group_id`` is the smallest id among the documents reachable through
    pairs at least ``threshold`` alike. Null texts and texts without words stay
    alone. Ids must be distinct; a row without one is a group of its own, with
    a null ``group_id``. Other columns are not read.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    texts = named.filter("id is not null")
    unnamed = named.filter("id is null").select(F.col("id").alias(id_col), F.col("id").alias("group_id"))
    sketched = staged(texts.mapInArrow(
        _sketches(words), "id bigint, content binary, sketch binary, bands array<bigint>, size bigint"),
        "near-sketches")
    # Exact copies share content, sketch and bands: one row stands for all of them.
    kept = staged(sketched.filter("content is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.first("sketch").alias("sketch"),
        F.first("bands").alias("bands"), F.first("size").alias("size")), "near-kept")
    in_bands = kept.select("id", F.explode("bands").alias("band"))
    sizes = staged(in_bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "near-sizes")
    crowded = staged(in_bands.join(sizes, "band"), "near-crowded")
    # The text that others were copied from shares a bucket with most of them.
    central = staged(crowded.groupBy("id").agg(F.sum("n").alias("company")), "near-company")
    heads = staged(crowded.join(central, "id").groupBy("band").agg(
        F.max(F.struct("company", (-F.col("id")).alias("minus_id"))).alias("head"))
        .select("band", (-F.col("head.minus_id")).alias("head"), "head.company"), "near-heads")
    buckets = staged(crowded.join(heads, "band"), "near-buckets")
    pairs = staged(buckets.filter("id <> head").select(
        F.col("head").alias("a"), F.col("id").alias("b"), "company").distinct(), "near-candidates")

    # One comparison per document joins most groups; pairs joined by then need no other.
    links = staged(_linked(pairs.groupBy("b").agg(F.max_by("a", F.struct("company", "a")).alias("a"))
                           .select("a", "b"),
                           kept, texts, words, threshold), "near-links")
    components = staged(connected_components(links), "near-components")
    apart = (pairs.join(components.toDF("a", "component_a"), "a", "left")
             .join(components.toDF("b", "component_b"), "b", "left")
             .filter(F.coalesce("component_a", "a") != F.coalesce("component_b", "b"))
             .select("a", "b"))
    links = staged(links.unionAll(_linked(apart, kept, texts, words, threshold)), "near-links")
    components = staged(connected_components(links), "near-components")

    # Pairs in one bucket, neither end its head, that no link has joined so far.
    placed = staged(
        buckets.filter("n > 2").join(components.toDF("id", "component"), "id", "left")
        .join(components.toDF("head", "main"), "head", "left")
        .select("band", "id", "head", F.coalesce("component", "id").alias("component"),
                F.coalesce("main", "head").alias("main")), "near-placed")
    split = placed.filter("component <> main").select("band").distinct()
    open_buckets = staged(placed.filter("id <> head").join(split, "band", "left_semi"), "near-open")
    missing = staged(_possible_pairs(open_buckets, kept, texts, words, threshold), "near-missing")
    more = staged(_linked(missing, kept, texts, words, threshold), "near-links")
    if not more.isEmpty():
        components = staged(connected_components(links.unionAll(more)), "near-components")

    classes = (kept.select("content", "id").join(components.toDF("id", "component"), "id", "left")
               .select("content", F.coalesce("component", "id").alias("group_id")))
    return (sketched.select("id", "content").join(staged(classes, "near-classes"), "content", "left")
            .select(F.col("id").alias(id_col), F.coalesce("group_id", "id").alias("group_id"))
            .unionAll(unnamed))
