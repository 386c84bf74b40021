"""Stretches of text that repeat the same words over and over.

Words are read one by one. At powers of two, the words read so far form blocks
of 1, 2, 4, ... words, and every completed block is a catcher: it waits for the
last words read to equal it again at a distance of about two to four block
lengths. Any text written twice in a row contains such a block. From there on
each new word is compared with the one a distance back, until they differ.
Catches inside a stretch that is already followed belong to it.

A block is named by the names of its halves, so comparing two blocks of any
length takes one step and never confuses different words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Run = tuple[int, int, int]
# Results that a task gathers before it hands them on; bounds its memory, not the results.
PART_BYTES = 1 << 20


def find_runs(words: Iterable, min_length: int = 6, min_repeats: int = 4) -> list[Run]:
    """All longest stretches with a period, as (start, length, period) by start and period.

    The period is the smallest one of the stretch, which spans at least
    ``min_length`` words and ``min_repeats`` (2 or more) periods.
    """
    known: dict = {}
    text: list[int] = []
    # Per block length above 1: the length, names of blocks by those of their halves, the blocks'
    # names in order, and for as many last words: where a block was met again, and its name.
    levels: list[tuple[int, dict, list, list]] = []
    followed: dict[int, int] = {}          # period: start of the stretch
    found: list[Run] = []

    def close(period: int, end: int) -> None:
        length = end - followed.pop(period)
        if length >= min_length and length >= min_repeats * period:
            found.append((end - length, length, period))

    def catch(place: int, distance: int) -> None:
        for period, start in followed.items():
            if distance % period == 0 and start <= place:
                return
        while place and text[place - 1] == text[place - 1 + distance]:
            place -= 1
        followed[distance] = place

    last = last_but_one = -1
    inside = since = 0                     # the shortest period followed, and its start
    for at, word in enumerate(words):
        name = word_name = known.setdefault(word, len(known))
        text.append(name)
        if followed:
            for period in [p for p in followed if text[at - p] != name]:
                close(period, at)
            inside, since = min(followed.items(), default=(0, 0))
        if name == last and inside != 1:
            catch(at - 1, 1)
        if name == last_but_one and not 0 < inside < 3:
            catch(at - 2, 2)

        # The last 2, 4, ... words equal a block if both their halves do.
        before = last
        for width, names, blocks, met in levels:
            name = names.get((before, name))
            if name is None:
                break
            start = at - width + 1
            first = max(0, start // width - 3)
            # A block as long as a followed period recurs only at its multiples.
            if not (0 < inside <= width and since <= first * width):
                for block, other in enumerate(blocks[first:first + 3], first):
                    distance = start - block * width
                    if other == name and 2 * width - 1 <= distance <= 4 * width - 2:
                        catch(block * width, distance)
            slot = at & (width - 1)
            then, before = met[slot]
            met[slot] = (at, name)
            if then != at - width:
                break

        # Blocks that this word completes.
        if at & 1:
            end, left, right = at + 1, last, word_name
            for width, names, blocks, met in levels:
                right = names.setdefault((left, right), len(names))
                blocks.append(right)
                if end & width:
                    break
                left = blocks[-2]
            else:
                width = 2 << len(levels)
                levels.append((width, {(left, right): 0}, [0], [(-1, -1)] * width))
        last_but_one, last = last, word_name
    for period in list(followed):
        close(period, len(text))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[Run]) -> list:
    """The words without those that some run holds after its first period."""
    kept, done = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, stop)
    return kept + words[done:]


def repeated_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``.

    Words end at blanks, tabs and line ends (ASCII white space). ``runs`` lists
    start, length and period in words, see :func:`find_runs`. ``collapsed`` has
    one blank between the words left when each run keeps its first period only.
    Null, empty and blank texts have no runs and collapse to an empty text. A
    column of either name is replaced; others, and repeated rows, stay as they are.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    names = [f.name for f in docs.schema.fields if f.name not in ("runs", "collapsed")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, runs, texts = 0, 0, [], []
            for at, text in enumerate(batch.column("text"), 1):
                words = (text.as_py() or "").encode().split()
                found = find_runs(words, min_length, min_repeats)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(collapse(words, found)).decode())
                size += len(texts[-1])
                if size >= PART_BYTES or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [*batch.select(names).slice(first, at - first).columns,
                         pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                        [*names, "runs", "collapsed"])
                    first, size, runs, texts = at, 0, [], []

    kept = docs.select(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(scan, f"{schema}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                                 "collapsed string")
