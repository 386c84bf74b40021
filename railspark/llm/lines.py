"""Removal of lines that many documents share.

Each document sends one row per distinct line: the line's hash and the places
where it stands. The rows are range-partitioned and sorted by hash and
document, so a task reads a line's documents as one run and keeps nothing but
the last few rows. A run that a partition border cuts is settled afterwards
from the counts on both sides; a line that fills whole partitions is thus
spread over many tasks. The result is a compressed bitmap of kept lines per
document that loses any.

A line's key is the line without white space at its ends and with A-Z in lower
case. Lines with an empty key always stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import staged

BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    return [line.strip(BLANKS).lower() for line in (text or "").encode().split(b"\n")]


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct line: (hash, document, places packed as int32)."""
    for batch in batches:
        docs, hashes, places = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found: dict[bytes, list[int]] = {}
            for i, key in enumerate(line_keys(text.as_py())):
                if key:
                    found.setdefault(key, []).append(i)
            docs += [doc] * len(found)
            hashes += map(xxhash.xxh3_128_digest, found)
            places += [np.array(at, "<i4").tobytes() for at in found.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.binary()), pa.array(docs, pa.int64()),
             pa.array(places, pa.binary())], ["hash", "doc", "places"])


def _shared_runs(least: int, keep_first: bool):
    """Stream sorted rows; return dropped places, and what is open at the borders.

    Output rows: ``dropped`` true (the line has enough documents), false (too
    few in this partition, but the run touches its border; with ``keep_first``
    also the run's first document here) or null (only ``n`` and ``doc``, the
    run's count and first document, for a run at a border).
    """

    def shared(rows: pd.DataFrame, leads) -> pd.DataFrame:
        return rows.assign(dropped=~(rows["doc"] == leads) if keep_first else True, n=0)

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()          # rows of the last run while they are fewer than least
        run, lead, count, first = None, None, 0, True
        columns = ["hash", "doc", "places", "dropped", "n"]

        def ends(key, doc, n):
            return pd.DataFrame([[key, doc, None, None, n]], columns=columns)

        for frame in frames:
            if frame.empty:
                continue
            key = frame["hash"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.concatenate([starts, [len(key)]]))
            out = []
            joined = key[0] == run
            leads = frame["doc"].to_numpy()[starts].astype(object)    # may hold nulls
            if not joined and run is not None:       # the run ended with the last frame
                if first:
                    out += [ends(run, lead, count), held.assign(dropped=False, n=0)]
                first = False
                count, held = 0, held.iloc[:0]
            totals = sizes.copy()
            totals[0] += count
            if joined:
                leads[0] = lead
            if joined and totals[0] >= least and len(held):
                out.append(shared(held, lead))
                held = held.iloc[:0]
            enough = np.repeat(totals >= least, sizes)
            out.append(shared(frame[enough], np.repeat(leads, sizes)[enough]))
            if len(starts) > 1:
                if first:                            # the partition's first run ends here
                    out.append(ends(key[0], leads[0], int(totals[0])))
                    if totals[0] < least:
                        out += [held.assign(dropped=False, n=0),
                                frame[:sizes[0]].assign(dropped=False, n=0)]
                first = False
                held = held.iloc[:0]
            run, lead, count = key[-1], leads[-1], int(totals[-1])
            if count < least:
                held = pd.concat([held, frame[starts[-1]:]]) if len(held) else frame[starts[-1]:]
            yield from (f[columns] for f in out if len(f))
        if run is not None:                          # the last run touches the border
            yield ends(run, lead, count)
            if len(held):
                yield held.assign(dropped=False, n=0)[columns]

    return stream


def shared_line_bitmaps(docs: DataFrame, least_docs: int = 10, id_col: str = "doc_id",
                        text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """Return (``id_col``, keep) for each document with a line found in ``least_docs`` documents.

    ``keep`` is a zlib-compressed bitmap with a set bit for each line to keep,
    up to the last dropped one. With ``keep_first`` a shared line stays in the
    first document that has it, so no line is lost altogether; rows without an
    id come first, then the smallest id. Document ids must be distinct; a row
    without an id counts as one document and keeps its lines. Null text has one
    empty line.
    """
    rows = (docs.select(F.col(id_col).cast("bigint"), text_col)
            .mapInArrow(_line_rows, "hash binary, doc bigint, places binary"))
    found = staged(
        rows.repartitionByRange("hash", "doc").sortWithinPartitions("hash", "doc")
        .mapInPandas(_shared_runs(least_docs, keep_first),
                     "hash binary, doc bigint, places binary, dropped boolean, n bigint"),
        "shared-lines")
    # Two runs per partition at most are open, with fewer than least_docs rows each.
    open_lines = (found.filter("dropped is null").groupBy("hash")
                  .agg(F.sum("n").alias("total"), F.min(F.struct("doc")).alias("first"))
                  .filter(F.col("total") >= least_docs).select("hash", "first"))
    late = ~F.col("doc").eqNullSafe(F.col("first.doc")) if keep_first else F.lit(True)
    dropped = (found.filter("dropped").select("doc", "places")
               .unionAll(found.filter("not dropped").join(open_lines, "hash").filter(late)
                         .select("doc", "places")).filter("doc is not null"))

    @F.pandas_udf("binary")
    def bitmap(places: pd.Series) -> pd.Series:
        def pack(parts) -> bytes:
            at = np.frombuffer(b"".join(parts), "<i4")
            keep = np.ones(at.max() // 8 * 8 + 8, bool)
            keep[at] = False
            return zlib.compress(np.packbits(keep).tobytes(), 1)
        return places.map(pack)

    return (dropped.groupBy(F.col("doc").alias(id_col))
            .agg(bitmap(F.collect_list("places")).alias("keep")))


def kept_text(text: str | None, keep: bytes | None) -> str:
    """``text`` without the lines whose bit in ``keep`` is clear."""
    if not text or keep is None:
        return text or ""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    lines = text.split("\n")
    bits += [1] * (len(lines) - len(bits))
    return "\n".join(compress(lines, bits))


def drop_shared_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Add ``kept``, ``n_lines`` and ``n_dropped`` to ``docs``; null text gives an empty ``kept``."""

    @F.pandas_udf("string")
    def kept(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        return pd.Series([kept_text(t, k) for t, k in zip(texts, keeps)], dtype=object)

    @F.pandas_udf("bigint")
    def dropped(keeps: pd.Series) -> pd.Series:
        return keeps.map(lambda k: 0 if k is None else int(
            np.unpackbits(~np.frombuffer(zlib.decompress(k), np.uint8)).sum()))

    # Bitmaps grow with the documents, so they are never broadcast.
    joined = docs.join(bitmaps.select(id_col, F.col("keep").alias("_keep")).hint("merge"), id_col, "left")
    text = F.coalesce(text_col, F.lit(""))
    # In one step, so that filters on either column do not repeat the functions in further workers.
    return joined.withColumns({
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint"),
        "n_dropped": dropped.asNondeterministic()("_keep"),
        "kept": F.when(F.col("_keep").isNull(), text).otherwise(
            kept.asNondeterministic()(F.when(F.col("_keep").isNotNull(), text), "_keep")),
    }).drop("_keep")
