"""Conversation format, repeated words and spelling groups against brute-force versions."""

from __future__ import annotations

import random

import pytest

from railspark.llm import chat, jobs, runs, spelling

# Made-up turns full of pieces of the format's own marks.
PIECES = ["### ", "#", "\\", "</turn>", "<", "/turn>", "assistant: ", "user", ": ", "\n", "<\\/turn>", "#\\## a: ", "é"]


def test_written_turns_read_back():
    pick = random.Random(1)
    text = lambda most: "".join(pick.choices(PIECES, k=pick.randint(0, most)))
    for _ in range(3000):
        turns = [(pick.choice(["user", "assistant", text(2)]), text(9)) for _ in range(pick.randint(0, 4))]
        written, spans = chat.write_turns(turns)
        assert [turn[:2] for turn in chat.parse(written)] == turns
        assert [chat.unescape(written[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_conversations_of_any_length_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 50)
    # Made-up turns: one long conversation, unknown turns and roles, a repeated row, a null id.
    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i} </turn>") for i in range(200)]
    rows += [(2, None, "user", "last"), (2, 0, None, None), (2, 0, None, None), (None, 0, "user", "x" * 5000)]
    turns = spark.createDataFrame([(*r, "other") for r in rows],
                                  "conv_id bigint, turn bigint, role string, text string, part string")
    parts = chat.format_conversations(turns.repartition(5)).orderBy("part").collect()
    read: dict = {}
    for part in parts:
        read.setdefault(part.conv_id, []).extend(t[:2] for t in chat.parse(part.text))
    assert len(parts) > 50
    assert read[1] == [(r, t) for _, _, r, t in rows[:200]]
    assert read[2] == [("", ""), ("", ""), ("user", "last")] and read[None] == [("user", "x" * 5000)]
    digests = {r.conv_id: r for r in jobs.conversation_digests(turns).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars) == (200, sum(len(t) for _, _, r, t in rows[:200:1] if r == "assistant"))
    assert jobs.conversation_digests(turns.limit(0)).count() == 0


def plain_runs(words: list, min_length: int, min_repeats: int) -> list:
    found: dict = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(min_length, min_repeats * period):
                found.setdefault((start, stop), period)         # the smallest period comes first
            start = stop - period + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    pick = random.Random(2)
    for _ in range(1500):
        words: list = []
        while len(words) < pick.choice([5, 20, 80, 200]):
            piece = [pick.randrange(3) for _ in range(pick.randint(1, 17))]
            words += (piece * 7)[:pick.randint(1, 6 * len(piece))]
        for limits in ((6, 4), (2, 2)):
            assert runs.find_runs(words, *limits) == plain_runs(words, *limits)


def test_repeated_words_collapse_to_one_period(spark):
    # Made-up texts, among them null, blank and very long ones, and a clashing column.
    texts = [None, "", " \n ", "a b", "so " * 50_000, "x " + "go on\t" * 5 + "now", "a b " * 6]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*texts, texts[5]])],
                                 "doc_id bigint, text string, runs string")
    out = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in runs.repeated_runs(docs).collect()}
    assert [out[i] for i in range(4)] == [([], ""), ([], ""), ([], ""), ([], "a b")]
    assert out[4] == ([(0, 50_000, 1)], "so")
    assert out[5] == out[7] == ([(1, 10, 2)], "x go on now")
    assert out[6] == ([(0, 6, 1)], "a b")
    assert jobs.run_digests(docs).filter("doc_id = 5").first()[1:6] == (1, 1, 10, 2, 5000)
    assert runs.repeated_runs(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cuts = {b[:i] + b[i + 1:] for i in range(len(b))}
    return a != b and (a in cuts if len(a) < len(b)
                       else sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else False)


@pytest.mark.parametrize("block", [4, 2048])
def test_spellings_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)         # crowded groups meet in tiles
    pick = random.Random(4)
    counts = {"".join(pick.choices("abé", k=pick.randint(1, 7))): pick.choice([1, 2, 30, 400, 9000])
              for _ in range(500)} | {"z" * 3000: 5, "z" * 3001: 80, "\U0001f600 ok": 1, "\U0001f601 ok": 10}
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(
        spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert got == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
                   for w, n in counts.items()}


def test_short_and_rare_words_are_not_counted(spark):
    words = spark.createDataFrame([(w,) for w in ["letters"] * 3 + ["station", None, "", "of", "of"]], "word string")
    assert [tuple(r) for r in spelling.count_words(words).collect()] == [("letters", 3)]
    assert spelling.group_spellings(spelling.count_words(words.limit(0))).count() == 0
