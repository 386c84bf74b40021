"""Document fingerprints from closed syncmers.

A text is read as a sequence of short letter groups that start afresh at every
word. Of all runs of ``RUN`` groups, those are anchors whose smallest inner run
of ``INNER`` groups, by hash, lies at an edge. Whether a run is an anchor
depends on nothing around it, so two texts choose the same anchors wherever
they agree. The anchors of the whole text, in the order of their places, form the
fingerprint, and two fingerprints are matched by hash and by place.

Everything here is a column expression that Spark evaluates itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP = r"\S{1,4}"
# About two anchors in nine groups: one per 16 letters of prose.
RUN, INNER = 10, 2


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once instead of once per array element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column) -> Column:
    """Anchors of a text: array of (place, hash), ``place`` counting letter groups from 0.

    A text with fewer than ``RUN`` groups has itself as its only anchor; null,
    empty and blank texts have none.
    """
    def inner_runs(groups: Column) -> Column:
        return F.transform(groups, lambda g, i: F.xxhash64(
            g, *(F.get(groups, i + n) for n in range(1, INNER))))

    def choose(groups: Column, runs: Column) -> Column:
        last = RUN - INNER

        def anchor(first: Column, i: Column) -> Column:
            edges = F.least(first, F.get(runs, i + last))
            middle = F.least(*(F.get(runs, i + n) for n in range(1, last)))
            return F.when((i <= F.size(runs) - RUN) & (edges <= middle), F.struct(
                i.alias("place"), F.xxhash64(F.slice(groups, i + 1, RUN)).alias("hash")))

        return F.filter(F.transform(runs, anchor), lambda a: a.isNotNull())

    groups = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(GROUP), F.lit(0))
    return _with(groups, lambda g: F.when(F.size(g) >= RUN, _with(inner_runs(g), lambda r: choose(g, r))).when(
        F.size(g) > 0, F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(g).alias("hash"))))
        .otherwise(F.array().cast("array<struct<place:int,hash:bigint>>")))


def fingerprint(text: Column) -> Column:
    """The distinct anchor hashes in hexadecimal, each at its first place; '' without anchors."""
    low = F.transform(anchors(text), lambda a: F.shiftrightunsigned(a["hash"], 32))
    return F.array_join(F.transform(
        F.array_distinct(low), lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two fingerprinted texts have in common, from 0 to 1.

    Numbered among the common anchors of its text, an anchor counts in full if it
    has the same number in both, and the less the farther its numbers are apart: two
    passages that changed places count half. Texts without anchors are alike; null
    gives null.
    """
    def numbers(these: Column, those: Column) -> Column:
        return F.array_sort(F.transform(F.array_intersect(these, those),
                                        lambda h, i: F.struct(h.alias("hash"), i.alias("i"))))

    def matched(apart: Column) -> Column:
        moved = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, n: total + n)
        return F.size(apart) - moved / F.greatest(F.size(apart), F.lit(1))

    def share(both: Column) -> Column:
        x, y = both["x"], both["y"]
        apart = F.zip_with(numbers(x, y), numbers(y, x), lambda p, q: F.abs(p["i"] - q["i"]))
        return 2 * _with(apart, matched) / (F.size(x) + F.size(y))

    split = F.struct(F.split(a, " ").alias("x"), F.split(b, " ").alias("y"))
    return F.when(a == b, F.lit(1.0)).when(a != b, _with(split, share))
