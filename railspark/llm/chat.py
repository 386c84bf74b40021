r"""Conversations as training text that can be read back without loss.

Every turn is written as ``### role: text</turn>`` and a line feed. A text may
hold such marks itself. So each written turn is read again by the parser that
readers use, and where the result is not the turn it came from, the marks
inside its text get a backslash after their first character (``<\/turn>``),
which the parser takes off again. Texts that read back as they are stay as
they are.

A conversation is returned in parts of whole turns, so that a conversation of
any length can be written by several tasks with bounded memory; its text is that
of its parts in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = re.compile(r"#(\\*)## ([\w.~%-]*): |<(\\*)/turn>", re.ASCII)
END = "</turn>"
TRAINED_ROLE = "assistant"
# Characters after which a part is closed; bounds a task's memory, not the results.
PART_CHARS = 1 << 20

Turn = tuple[str, str]
Span = tuple[int, int]


def escape(text: str) -> str:
    """Add one backslash inside every mark of ``text``."""
    return MARK.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Take one backslash off every mark that has any."""
    return MARK.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


def parse(text: str) -> Iterator[tuple[str, str, Span]]:
    """Read turns as (role, text, place of the written text).

    A mark without a backslash opens or closes a turn; everything outside of
    turns is skipped.
    """
    role, start = None, 0
    for mark in MARK.finditer(text):
        if mark[1] or mark[3]:
            continue
        if role is not None:
            yield unquote(role), unescape(text[start:mark.start()]), (start, mark.start())
        role, start = mark[2], mark.end()


def write_turns(turns: Iterable[Turn]) -> tuple[str, list[Span]]:
    """The text of consecutive turns, and where the texts to be learned stand in it."""
    written, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"### {quote(role, safe='')}: ", text
        while [turn[:2] for turn in parse(head + body + END)] != [(role, text)]:
            body = escape(body)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        written.append(f"{head}{body}{END}\n")
        at += len(written[-1])
    return "".join(written), spans


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans).

    ``loss_spans`` lists start and end, in code points of the part, of the texts
    of assistant turns. Turns are ordered by ``turn``, unknown ones last, and
    equal ones by role and text; repeated rows are repeated turns. Null roles and
    texts count as empty, null ids as one conversation; other columns are ignored.
    """
    order = ["conv_id", F.col("turn").asc_nulls_last()]
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, waiting, size = None, [], 0
        parts, held, ids = [], 0, None

        def close_part() -> None:
            text, spans = write_turns(waiting)
            parts.append((conversation, text, [{"start": a, "stop": b} for a, b in spans]))

        def batch_of_parts() -> pa.RecordBatch:
            types = [ids, pa.string(), pa.list_(span)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), types)],
                                              ["conv_id", "text", "loss_spans"])

        for batch in batches:
            ids = batch.schema.field(0).type
            for key, role, text in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if waiting and (key != conversation or size >= PART_CHARS):
                    close_part()
                    held += size
                    waiting, size = [], 0
                    if held >= PART_CHARS:
                        yield batch_of_parts()
                        parts, held = [], 0
                conversation = key
                waiting.append((role.as_py(), text.as_py()))
                size += len(waiting[-1][1])
        if waiting:
            close_part()
            yield batch_of_parts()

    # Ranges follow the order of turns, so the running row id orders the parts of a conversation.
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(write, f"conv_id {id_type}, text string, "
                               "loss_spans array<struct<start:bigint,stop:bigint>>")
            .select("conv_id", F.monotonically_increasing_id().alias("part"), "text", "loss_spans"))
