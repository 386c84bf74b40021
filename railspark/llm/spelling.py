"""Words grouped with the spelling they are most likely a slip of.

Two spellings are near if one inserted, deleted or replaced code point turns one
into the other; that is so exactly if their common prefix and common suffix
together reach the longer length less one. The edit lies in one of ``PARTS`` equal
parts of the longer word, and both words agree before and after this part, which
deals them into small groups. Groups are laid out as matrices of code points,
padded once on the right and once on the left, and blocks of pairs are compared at
once. A group with many words is cut into tiles, each a pair of its blocks, for
different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.common import staged

PARTS = 3
GROUP = ["longer", "part", "key", "tile"]
# Words, and code points, of a block of a group; further blocks go to other tiles.
BLOCK_WORDS, BLOCK_CHARS = 2048, 1 << 20
# Code points compared at once; bounds a task's memory, not the results.
COMPARED_CHARS = 1 << 22


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``; short, rare and null ones are left out."""
    return (words.filter(F.length("word") >= min_length).groupBy("word")
            .agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def _matrix(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points of the words, padded to ``width`` on one side with a value that is none."""
    padded = (w.rjust(width) if right else w.ljust(width) for w in words)
    out = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").reshape(len(words), width).copy()
    room = width - np.array([len(w) for w in words])[:, None]
    places = np.arange(width) if right else np.arange(width)[::-1]
    out[places < room] = 0x110000
    return out


def near_pairs(words: list[str], longer: int, part: int, groups: np.ndarray,
               blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of near words of the same group whose edit lies in ``part``.

    ``groups`` ascends. Words are ``longer`` code points long or one less, and
    ``blocks`` is -1 where all words of the group are compared, else the block, of
    which only different ones are.
    """
    low, high = longer * part // PARTS, longer * (part + 1) // PARTS
    ends = np.searchsorted(groups, groups, "right")
    partners = ends - np.arange(len(words)) - 1
    if not partners.any():
        return
    starts, stops = _matrix(words, longer, False), _matrix(words, longer, True)
    full = np.array([len(w) == longer for w in words])
    total = np.concatenate([[0], np.cumsum(partners)])
    step = max(1, COMPARED_CHARS // longer)
    for at in range(0, int(total[-1]), step):
        pair = np.arange(at, min(at + step, total[-1]))
        a = np.searchsorted(total, pair, "right") - 1
        b = a + 1 + pair - total[a]
        use = (full[a] | full[b]) & ((blocks[a] < 0) | (blocks[a] != blocks[b]))
        a, b = a[use], b[use]
        prefix = np.argmin(starts[a] == starts[b], axis=1)      # the words differ, so some place does
        suffix = np.argmin((stops[a] == stops[b])[:, ::-1], axis=1)
        near = (prefix + suffix >= longer - 1) & (low <= prefix) & (prefix < high)
        yield a[near], b[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs, in both directions, of rows sorted by ``GROUP``."""
    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [rows[c].to_numpy() for c in GROUP]
        longer, part, tile = columns[0], columns[1], columns[3]
        new = np.any([np.diff(c, prepend=c[:1]) != 0 for c in columns], axis=0)
        groups = np.cumsum(new)
        blocks = np.where(tile >> 32 != tile & 0xffffffff, rows["block"].to_numpy(), -1)
        # Stretches of whole groups with one length and part, as far as a matrix may grow.
        edges = np.flatnonzero(np.diff(longer, append=0) | np.diff(part, append=-1)) + 1
        at = 0
        while at < len(rows):
            stop = edges[np.searchsorted(edges, at, "right")]
            most = at + max(1, COMPARED_CHARS // int(longer[at]))
            if most < stop:
                stop = max(np.searchsorted(groups, groups[most]), np.searchsorted(groups, groups[at], "right"))
            piece = rows.slice(at, stop - at)
            for a, b in near_pairs(piece["word"].to_pylist(), int(longer[at]), int(part[at]),
                                   groups[at:stop], blocks[at:stop]):
                ends, others = np.concatenate([a, b]), np.concatenate([b, a])
                yield from pa.table({
                    "word": piece["word"].take(ends), "near": piece["word"].take(others),
                    "near_n": piece["n"].take(others)}).combine_chunks().to_batches()
            at = stop

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows]).combine_chunks()
        if len(rows):
            # The last group may go on in the next batch.
            columns = [rows[c].to_numpy() for c in GROUP]
            others = np.flatnonzero(np.any([c != c[-1] for c in columns], axis=0))
            whole = int(others[-1]) + 1 if len(others) else 0
            yield from compared(rows.slice(0, whole))
            rest = rows.slice(whole)
    if rest is not None:
        yield from compared(rest)


def _dealt(counts: DataFrame) -> DataFrame:
    """Every word once per part and longer length, and per tile in which it meets others."""
    edges = [F.floor(F.col("longer") * i / PARTS).cast("int") for i in range(PARTS + 1)]

    def group(part: int) -> Column:
        return F.struct(F.lit(part).alias("part"), F.xxhash64(
            F.left("word", edges[part]), F.right("word", F.col("longer") - edges[part + 1])).alias("key"))

    length, keys = F.length("word"), GROUP[:3]
    rows = (counts.withColumn("longer", F.explode(F.array(length, length + 1)))
            .select("word", "n", "longer", F.inline(F.array(*map(group, range(PARTS))))))
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_CHARS) / F.col("longer"))))
    crowded = (rows.groupBy(*keys).count().withColumn("blocks", F.ceil(F.col("count") / room))
               .filter("blocks > 1").drop("count"))
    blocks = F.coalesce("blocks", F.lit(1))
    tile = F.shiftleft(F.least("block", "other"), 32) + F.greatest("block", "other")
    return (rows.join(crowded, keys, "left")
            .withColumn("block", F.pmod(F.xxhash64("word", F.lit("block")), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .select(*keys, tile.alias("tile"), "block", "word", "n"))


def near_words(counts: DataFrame) -> DataFrame:
    """Per ``word`` that has near ones: their number, and the most frequent (``near``, ``near_n``).

    Takes distinct words with their number ``n``. The first in code-point order
    wins a tie.
    """
    dealt = _dealt(counts).repartition(*GROUP).sortWithinPartitions(*GROUP)
    pairs = dealt.mapInArrow(_compare, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def group_spellings(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Name for every word the one it is taken for a slip of.

    Takes distinct, non-null words with their number ``n``, such as from
    :func:`count_words`. ``form`` is the most frequent near word if at least
    ``ratio`` (2 or more) times as frequent, else null, and ``form_n`` its number;
    ``n_near`` counts near words. ``root`` is where following forms from word to word
    ends: the word itself if it has none.
    """
    counts = staged(counts.select("word", "n"), "words")
    is_slip = F.col("near_n") >= ratio * F.col("n")
    forms = staged(counts.join(near_words(counts), "word", "left").select(
        "word", F.when(is_slip, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_slip, F.col("near_n")).alias("form_n")), "forms")
    # Every step doubles the way followed; numbers grow along it, so it is short.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = staged(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.select("word", "root")
        if followed.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
