"""Secrets in text: plain patterns, and credentials in several parts.

Strong patterns (assignments to a secret's name, access key ids, long
hexadecimal strings) count wherever they stand. Weak ones (account names,
mixed tokens, addresses) are common in clean text. They count only as parts of
one credential: an identifier, a secret and an endpoint, each within ``SCOPE``
characters of the part in question. Strong finds take part as secrets and
identifiers. Parts are joined to their neighbours by one sweep over a
document's finds in text order, whatever their number.

All of this is one column expression over the text, so a scan needs no shuffle
and no join. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 200

# kind: (pattern, group whose length counts, least length, part of a credential)
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK = {
    "account": (r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
                r"[A-Za-z0-9._@-]+", 0, 1, "identifier"),
    "mixed": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])"
              r"[A-Za-z0-9+/_-]{16,}", 0, 16, "secret"),
    "address": (r"""https?://[^\s"'<>]+|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])""",
                0, 1, "endpoint"),
}
KINDS = list(STRONG | WEAK)


PARTS = ("identifier", "secret", "endpoint")
# Array items that a running total gathers before it starts a new block; affects cost, not results.
BLOCK = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``merge``.

    Arrays can only grow by copying, so totals are formed in blocks that the
    totals of the blocks before them then shift.
    """
    def totals(part: Column) -> Column:
        return F.aggregate(F.slice(part, 2, F.size(part)), F.slice(part, 1, 1), lambda done, item: F.concat(
            done, F.array(merge(F.element_at(done, -1), item))))

    def joined(blocks: Column) -> Column:
        shifts = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return _once(shifts, lambda shift: F.flatten(F.transform(blocks, lambda block, i: F.when(
            i == 0, block).otherwise(F.transform(block, lambda total: merge(shift[i - 1], total))))))

    starts = F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))
    return F.when(F.size(items) > 0, _once(
        F.transform(starts, lambda start: totals(F.slice(items, start, F.lit(BLOCK)))), joined)
    ).otherwise(items)


def _matches(text: Column, kind: str) -> Column:
    """Finds of a kind in text order: array of (start, stop, kind)."""
    pattern, group, least, _ = (STRONG | WEAK)[kind]
    between = F.transform(F.split(text, pattern, -1), lambda s: F.length(s).cast("bigint"))
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)

    def placed(matches: Column) -> Column:
        stops = _running(F.transform(matches, lambda m: m["gap"] + m["length"]), lambda a, b: a + b)
        return F.filter(F.zip_with(matches, stops, lambda m, stop: F.when(m["counted"] >= least, F.struct(
            (stop - m["length"]).alias("start"), stop.alias("stop"),
            F.lit(KINDS.index(kind)).alias("kind")))), lambda find: find.isNotNull())

    matches = F.filter(F.arrays_zip(between.alias("gap"), whole.alias("length"), counted.alias("counted")),
                       lambda m: m["length"].isNotNull())
    return F.when(text.rlike(pattern), _once(matches, placed)).otherwise(
        F.array().cast("array<struct<start:bigint,stop:bigint,kind:int>>"))


def _near(finds: Column, groups: dict[str, Callable[[Column], Column]], distance: int,
          use: Callable[[Column, Column], Column]) -> Column:
    """Apply ``use(find, near)`` to every find of a sorted array.

    ``near`` has a field per group: whether another find of that group lies
    less than ``distance`` away.
    """
    def ends(end: str) -> Column:
        return F.transform(finds, lambda f: F.struct(*(
            F.when(has(f["kind"]), f[end]).alias(name) for name, has in groups.items())))

    def merged(pick: Callable[..., Column]) -> Callable[[Column, Column], Column]:
        return lambda a, b: F.struct(*(pick(a[name], b[name]).alias(name) for name in groups))

    before = _running(ends("stop"), merged(F.greatest))
    after = F.reverse(_running(F.reverse(ends("start")), merged(F.least)))
    return _once(F.struct(before.alias("before"), after.alias("after")), lambda around: F.transform(
        finds, lambda f, i: use(f, F.struct(*(
            (F.coalesce(F.get(around["before"], i - 1)[name] > f["start"] - distance, F.lit(False))
             | F.coalesce(F.get(around["after"], i + 1)[name] < f["stop"] + distance, F.lit(False))
             ).alias(name) for name in groups)))))


def secrets_in(text: Column) -> Column:
    """All secrets of a text in text order: array of (start, stop, kind).

    Positions count characters from 0, ``stop`` is exclusive. Matches of one
    kind do not overlap; a weak find that overlaps a strong one is left out.
    Null and empty texts have none.
    """
    def strong(kind: Column) -> Column:
        return kind < len(STRONG)

    def is_part(name: str) -> Callable[[Column], Column]:
        kinds = [i for i, v in enumerate((STRONG | WEAK).values()) if v[3] == name]
        return lambda kind: kind.isin(kinds)

    def present(finds: Column) -> Column:
        return F.filter(finds, lambda f: f.isNotNull())

    def uncovered(finds: Column) -> Column:
        return present(_near(finds, {"strong": strong}, 0, lambda f, near: F.when(
            strong(f["kind"]) | ~near["strong"], f)))

    def linked(finds: Column) -> Column:
        parts = {name: is_part(name) for name in PARTS}
        return present(_near(finds, parts, SCOPE, lambda f, near: F.when(
            strong(f["kind"]) | reduce(and_, (
                has(f["kind"]) | near[name] for name, has in parts.items())), f)))

    found = F.array_sort(F.concat(*(_matches(text, kind) for kind in KINDS)))
    names = F.array(*map(F.lit, KINDS))
    # Only weak finds need their neighbours.
    kept = _once(found, lambda finds: F.when(
        F.exists(finds, lambda f: ~strong(f["kind"])), _once(uncovered(finds), linked)).otherwise(finds))
    return F.transform(kept, lambda f: F.struct(
        f["start"].alias("start"), f["stop"].alias("stop"), names[f["kind"]].alias("kind")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (``id_col``, text_hash, kind, start, stop) for every secret found.

    Rows with the same id and text give their finds once; rows that share an id
    but not the text, or have no id, are told apart by ``text_hash``. An empty
    table gives none. Other columns are not read.
    """
    text = F.coalesce(text_col, F.lit(""))
    return (docs.select(id_col, F.xxhash64(text).alias("text_hash"),
                        F.explode(secrets_in(text)).alias("_find"))
            .select(id_col, "text_hash", "_find.kind", "_find.start", "_find.stop").distinct())


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of every secret; overlapping secrets share one mark."""
    def between(start: Column, stop: Column) -> Column:
        return F.when(start <= stop, F.substring(text, (start + 1).cast("int"), (stop - start).cast("int")))

    def cut(finds: Column) -> Column:
        """Join what lies between the secrets, each measured from the furthest end before it."""
        return _once(_running(finds["stop"], F.greatest), lambda reach: F.array_join(F.concat(
            F.transform(finds, lambda f, i: between(F.coalesce(F.get(reach, i - 1), F.lit(0)), f["start"])),
            F.array(between(F.element_at(reach, -1), F.length(text)))), mark))

    return _once(secrets_in(F.coalesce(text, F.lit(""))), lambda finds: F.when(
        F.size(finds) > 0, cut(finds)).otherwise(text))


def redact(docs: DataFrame, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mark``; null texts stay null, other columns as they are."""
    return docs.withColumn(text_col, redacted(F.col(text_col), mark))
