"""Removal of every passage that stands anywhere else, byte for byte.

A byte goes if a window of ``WINDOW`` bytes around it also starts somewhere
else. Equal windows hold the same smallest hash of ``GRAM`` bytes, so this hash
is a key under which all their occurrences meet. Neighbouring windows that hold
it in one place make a segment. Segments that are alike under all of a key need
no closer look. Others are cut into blocks of neighbouring windows. All windows
of a block share its core, so only blocks with the same core can share a window,
and one symbol can stand for the core: what is left of a block are the few bytes
on either side. Their suffixes are sorted, in batches of bounded size, which
brings equal windows together. Where very many different blocks share a core,
such as the edge of a widespread passage, they are first cut into narrower ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import staged
from railspark.llm.dartminhash import mix
from railspark.llm.suffixes import suffix_array

WINDOW, GRAM = 200, 32
BLOCK = 29               # places that the core can take in the windows of a block
BATCH_BYTES = 200_000    # suffixes sorted together
LARGE_CORE = 8_000       # different blocks around one core from which on they are cut again
CORE, END = b"\xff", b"\xfe"      # occur in no UTF-8 text
_POWER = 0x100000001B3


def segments(raw: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows that share one smallest hash: first window, number of windows, key, place of the gram."""
    if len(raw) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    hashed, size = np.frombuffer(raw, np.uint8).astype(np.uint64), 1
    while size < GRAM:
        hashed = hashed[:-size] * np.uint64(pow(_POWER, size, 2**64)) + hashed[size:]
        size *= 2
    least, size, width = mix(hashed), 1, WINDOW - GRAM + 1
    place = np.arange(len(least))      # where a window's smallest hash first stands
    while size < width:
        step = min(size, width - size)
        lower = least[step:] < least[:-step]
        place = np.where(lower, place[step:], place[:-step])
        least = np.where(lower, least[step:], least[:-step])
        size += step
    starts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
    return starts, np.diff(np.append(starts, len(least))), least[starts].view(np.int64), place[starts]


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = text.as_py().encode()
            starts, windows, keys, grams = segments(raw)
            at = starts.tolist()
            digests = [xxhash.xxh3_64_intdigest(raw[a:a + n + WINDOW - 1])
                       for a, n in zip(at, windows.tolist())]
            for column, values in zip(columns, (
                    keys, np.array(digests, np.uint64).view(np.int64), np.full(len(at), doc, np.int64),
                    starts, windows, grams - starts)):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                                         ["key", "digest", "doc", "start", "windows", "gram"])


def blocks(text: bytes, core: int, size: int, places: int, narrow: int,
           seed: int = 0) -> Iterator[tuple[int, int, bytes]]:
    """Cut the windows of ``text`` that hold the ``size`` bytes at ``core`` into blocks.

    The core can take ``places`` places in a window, and ``narrow`` in those of a
    block. Yields the first window of each block, the hash of its own core, and
    its text with ``CORE`` in place of that.
    """
    least, most = max(core + size + places - 1 - len(text), 0), min(core, places - 1)
    for at in range(least - least % narrow, most + 1, narrow):
        low, high, base = max(at, least), min(at + narrow - 1, most), min(at, places - narrow)
        first, stop = core - base, core + size + places - narrow - base
        yield (core - high, xxhash.xxh3_64_intdigest(text[first:stop], seed + at & 2**64 - 1) - 2**63,
               text[core - high:first] + CORE + text[stop:core + size + places - 1 - low])


def _repeated(frame: pd.DataFrame, places: int) -> pd.DataFrame:
    """Runs of windows that occur twice among the blocks of a batch."""
    parts = frame["bytes"].tolist()
    sizes = np.array([len(p) + 1 for p in parts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.frombuffer(END.join(parts) + END, np.uint8).astype(np.int64)
    # A symbol of its own for every core.
    text[text == CORE[0]] = 256 + np.unique(frame["core"].to_numpy(), return_inverse=True)[1]
    whole = np.arange(len(text)) + places < np.repeat(bounds[1:], sizes)
    order = np.array(suffix_array(text.tolist()))
    order = order[whole[order]]
    # Equal windows are neighbours now.
    a, b = order[:-1], order[1:]
    for at in range(places):
        same = text[a + at] == text[b + at]
        a, b = a[same], b[same]
    hit = np.zeros(len(text) + 1, bool)
    hit[a] = hit[b] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit]).astype(np.int8)))
    first, stop = edges[::2], edges[1::2]
    owner = np.searchsorted(bounds, first, "right") - 1
    return pd.DataFrame({"core": frame["core"].to_numpy()[owner], "bytes": [parts[i] for i in owner],
                         "offset": first - bounds[owner], "count": stop - first})


def _repeated_runs(cut: DataFrame, places: int) -> DataFrame:
    """The columns of ``cut`` but core and bytes, with ``offset`` and ``count`` of repeated windows in each block."""
    kind = "core bigint, bytes binary, offset bigint, count bigint"
    met = cut.groupBy("core").count().filter("count > 1").select("core")
    alike = staged(cut.join(met, "core"), "passage-alike")
    different = staged(alike.groupBy("core", "bytes").agg(F.count("*").alias("n")), "passage-blocks")
    sizes = different.groupBy("core").agg(F.count("*").alias("size")).filter("size > 1")
    # Blocks that occur twice as a whole are covered from end to end.
    runs = different.filter("n > 1").select(
        "core", "bytes", F.lit(0).cast("bigint").alias("offset"),
        (F.length("bytes") - places + 1).cast("bigint").alias("count"))
    if places > 1:
        mixed = staged(different.join(sizes, "core").select("core", "bytes", "size"), "passage-mixed")
        few, many = mixed.filter(F.col("size") <= LARGE_CORE), mixed.filter(F.col("size") > LARGE_CORE)
        total = few.agg(F.sum(F.length("bytes"))).first()[0] or 0
        batch = F.pmod(F.xxhash64("core"), F.lit(total // BATCH_BYTES + 1))
        runs = runs.unionAll(few.groupBy(batch.alias("batch")).applyInPandas(
            lambda frame: _repeated(frame, places), kind))
        if not many.isEmpty():
            narrow = (places + 1) // 2

            def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    rows = [(core, text, *block) for core, text in zip(*(c.to_pylist() for c in batch.columns))
                            for block in blocks(text, text.index(CORE), 1, places, narrow, core)]
                    yield _block_batch(rows, ["of", "whole", "start", "core", "bytes"])

            again = many.select("core", "bytes").mapInArrow(
                halves, "of bigint, whole binary, start bigint, core bigint, bytes binary")
            runs = runs.unionAll(_repeated_runs(again, narrow).select(
                F.col("of").alias("core"), F.col("whole").alias("bytes"),
                (F.col("start") + F.col("offset")).alias("offset"), "count"))
    return alike.join(staged(runs, "passage-runs"), ["core", "bytes"]).drop("core", "bytes")


def _block_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.binary() if name in ("whole", "bytes") else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names)


def _segment_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, wanted in zip(*batch.columns):
            raw, rows, doc = text.as_py().encode(), [], doc.as_py()
            for w in wanted.as_py():
                start = w["start"]
                part = raw[start:start + w["windows"] + WINDOW - 1]
                rows += [(doc, start + first, core, left) for first, core, left
                         in blocks(part, w["gram"], GRAM, WINDOW - GRAM + 1, BLOCK)]
            yield _block_batch(rows, ["doc", "start", "core", "bytes"])


def _remove(raw: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``raw`` without the spans, and the number of runs they leave when merged."""
    kept, at, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not runs:
            kept.append(raw[at:start])
            runs += 1
        at = max(at, stop)
    return b"".join(kept) + raw[at:], runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (``id_col``, n_bytes, n_removed, n_spans, kept binary) for every document.

    ``kept`` is the text's UTF-8 bytes without all windows that also start
    elsewhere, in the same document or another; they may overlap, and all are
    judged on the input. Null text counts as empty; shorter texts than a window
    stay whole. Ids must be distinct and not null. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    rows = staged(texts.mapInArrow(
        _segment_rows, "key bigint, digest bigint, doc bigint, start bigint, windows bigint, gram bigint"),
        "passage-segments")
    keys = staged(rows.groupBy("key").agg(
        F.count("*").alias("n"), (F.min("digest") < F.max("digest")).alias("mixed"))
        .filter("n > 1").select("key", "mixed"), "passage-keys")
    shared = staged(rows.join(keys, "key"), "passage-shared")
    mixed = shared.filter("mixed")
    wanted = mixed.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "gram")).alias("wanted"))
    cut = staged(texts.join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(
        _segment_blocks, "doc bigint, start bigint, core bigint, bytes binary"), "passage-cuts")
    spans = (shared.filter("not mixed").select("doc", "start", "windows").unionAll(
        _repeated_runs(cut, BLOCK).select("doc", F.col("start") + F.col("offset"), "count"))
        .select("doc", F.struct("start", (F.col("start") + F.col("windows") + WINDOW - 1)
                                .alias("stop")).alias("span"))
        .groupBy("doc").agg(F.collect_list("span").alias("spans")))

    @F.pandas_udf("kept binary, n_spans bigint")
    def remove(found: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_remove(text.encode(), [(s["start"], s["stop"]) for s in every])
                             for text, every in zip(found, spans)], columns=["kept", "n_spans"])

    some = F.coalesce("spans", F.array().cast("array<struct<start:bigint,stop:bigint>>"))
    return (texts.join(spans, "doc", "left").withColumn("_r", remove("text", some))
            .select(F.col("doc").alias(id_col), F.octet_length("text").cast("bigint").alias("n_bytes"),
                    (F.octet_length("text") - F.octet_length("_r.kept")).cast("bigint").alias("n_removed"),
                    "_r.n_spans", "_r.kept"))
