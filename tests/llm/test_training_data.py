"""Training-data operators against brute-force versions on small tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from railspark.llm import (
    jobs, language, lines, near_copies, packing, passages, secrets, token_files, topk, words)
from railspark.llm.bpe import SPLIT_PATTERN, BytePairEncoder, decode_ids, encode_texts
from railspark.llm.fingerprints import INNER, RUN, fingerprint, likeness
from railspark.llm.suffixes import suffix_array
from railspark.llm.tokens import TextTokenizer

ALPHABET = "the of and river stone light under seven walked green quiet market letter".split()


def prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(ALPHABET) + str(pick.randrange(90)) * (pick.random() < .4)
                    for _ in range(words))


# Texts made up for these tests: null, empty, blank, repeated, very long and odd ones.
ODD = [None, "", "   ", "\n\n", "a", "x" * 30_000, "日本語 テスト　é", " a  b \n  c ", "<|endoftext|>",
       prose(1), prose(1), "ha " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", f"row {i}") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, id string")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_reference_encoder_and_round_trip(docs):
    encoder = BytePairEncoder.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert sorted(map(encoder.hash.slot, encoder.ranks)) == list(range(len(encoder.ranks)))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks,
                              special_tokens={})
    for row in decode_ids(encode_texts(docs, encoder), encoder).collect():
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    assert encode_texts(docs.limit(0), encoder).count() == 0


def test_pieces_of_words_are_merged_once():
    # A made-up word that is no token, with different signs behind it.
    text = " ".join(["so", *(f"qzxvkwj{sign}" for sign in ("", ",", ".", "!", "?", ";"))])
    encoder = BytePairEncoder.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    merge, merged = encoder.merge, []
    encoder.merge = lambda piece: merged.append(piece) or merge(piece)
    assert encoder.decode(encoder.encode(text)) == text.encode()
    assert merged == [b" qzxvkwj"]


def test_new_words_reach_the_tokenizer_by_distinct_piece():
    pick, path = random.Random(5), tokenizer_path("byte_bpe_50k.json")
    # Made-up texts of letters, digits, signs and blanks in common and other alphabets.
    signs = [*map(chr, range(128)), *" " * 40, *"'stremvdl" * 3, *"éßжΩ²½\x85\xa0\u3000中٣"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(80))) for _ in range(3000)]
    tokenizer, whole = TextTokenizer.from_file(path), Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    encode, seen = tokenizer._encode_pieces, []
    tokenizer._encode_pieces = lambda pieces: seen.extend(pieces) or encode(pieces)
    wanted = whole.encode_batch(texts, add_special_tokens=False)
    assert list(tokenizer.encode(texts)) == [np.array(e.ids, "<u4").tobytes() for e in wanted]
    assert seen and len(seen) == len(set(seen))


def test_many_new_pieces_are_merged_side_by_side():
    pick = random.Random(6)
    # Made-up texts: syllables, digits, signs and blanks in common and other alphabets, and a few very long words.
    parts = [*"the ing tion er an é ß жи 中文 ٣ 12 's 're ' , . … \x85 \xa0 \u3000 \x1c".split(" "), "\n", "\t", *" " * 9]
    texts = ["".join(pick.choices(parts, k=pick.randrange(90))) for _ in range(2000)] + ["", None, "  ", "xyz" * 40]
    encoder = BytePairEncoder.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    merge, alone = encoder.merge, []
    encoder.merge = lambda piece: alone.append(piece) or merge(piece)
    found = list(encoder.encode_many(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain.encode_ordinary(t or "") for t in texts]
    assert [encoder.decode(ids).decode() for ids in found] == [t or "" for t in texts]
    assert len([piece for piece in alone if len(piece) <= 32]) < 100


def test_pieces_of_many_texts_reach_the_tokenizer_together():
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [" ".join(f"{sign}{i % 70_000}" for i in range(200_000)) for sign in "abc"]
    tokenizer, whole = TextTokenizer.from_file(path), Tokenizer.from_file(path)
    encode, calls = tokenizer._encode_pieces, []
    tokenizer._encode_pieces = lambda pieces: calls.append(len(pieces)) or encode(pieces)
    wanted = whole.encode_batch(texts, add_special_tokens=False)
    assert list(tokenizer.encode(texts)) == [np.array(e.ids, "<u4").tobytes() for e in wanted]
    assert len(calls) == 1


def test_parts_of_a_table_do_not_change_its_ids(monkeypatch):
    # Texts made up for this test: empty ones, blanks at either end, long words.
    texts = [*ODD, " x", "  x ", "\n x\n", "é" * 50, *map(prose, range(40))]
    tokenizer = TextTokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = list(tokenizer.encode(texts))
    for characters in (1, 40, 3000):
        monkeypatch.setattr(words, "PART_CHARACTERS", characters)
        assert list(tokenizer.encode(texts)) == found
    assert found == [next(tokenizer.encode([text])) for text in texts]


def test_token_files_keep_order_and_ids(spark, docs, work_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{work_dir}/ids", TextTokenizer.from_file(path), end_id=2)
    plain, start = Tokenizer.from_file(path), 0
    plain.encode_special_tokens = True
    for row in token_files.read_token_files(spark, f"{work_dir}/ids").orderBy("doc_id").collect():
        want = plain.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(want), want)
        start += len(want)


def test_packing_fills_sequences_without_gaps(spark):
    pick = random.Random(3)
    lengths = [pick.choice([1, 7, 30, 30, 30, 64, pick.randint(1, 64)]) for _ in range(500)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id bigint, length bigint")
    sequences: dict[int, list] = {}
    for row in packing.pack(pieces, 64).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(map(len, sequences.values())) == 500
    for found in sequences.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 64
    gaps: list[int] = []                       # plain best fit, longest pieces first
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 64) - length)
    assert len(sequences) <= len(gaps)
    assert packing.pack(pieces.limit(0), 64).count() == 0
    named = pieces.withColumns({"offset": F.lit("x"), "sequence_id": F.lit("y")})
    assert packing.pack(named, 64).dtypes == packing.pack(pieces, 64).dtypes
    assert packing.cut_pieces(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)]


def test_packed_sequences_hold_the_token_ids(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    plain, pieces = Tokenizer.from_file(path), {}
    plain.encode_special_tokens = True
    for row in corpus_pipeline.pack_documents(docs, 64).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length
        pieces.setdefault(row.doc_id, []).append((row.start, ids))
    for i, text in enumerate(ODD):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((ids for _, ids in sorted(pieces[i])), []) == want


def test_shared_lines(spark):
    pick = random.Random(4)
    texts = ["\n".join(pick.choice(["Common", " common\t", "rare", "", f"own {i}", "x"])
                       for _ in range(pick.randint(0, 12))) for i in range(60)] + [None]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    key = [[line.strip(" \t").lower() for line in (t or "").split("\n")] for t in texts]
    often = {k for k in sum(map(list, map(set, key)), []) if k and sum(k in x for x in key) >= 20}
    assert often
    for row in lines.drop_shared_lines(found, lines.shared_line_bitmaps(found, 20)).collect():
        text = (texts[row.doc_id] or "").split("\n")
        want = [line for line, k in zip(text, key[row.doc_id]) if k not in often]
        assert (row.kept, row.n_lines, row.n_dropped) == ("\n".join(want), len(text), len(text) - len(want))


def test_first_document_keeps_shared_lines(spark):
    # Few distinct lines over many partitions, so that runs of one line cross their borders.
    pick = random.Random(41)
    texts = ["\n".join(pick.choice(["one", "two", "three", f"own {i}"]) for _ in range(4)) for i in range(300)]
    unnamed = [(None, "three")] * 8
    found = spark.createDataFrame([*enumerate(texts), *unnamed], "doc_id bigint, text string").repartition(5)
    first: dict[str, int | None] = {"three": None}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(line, i)
    for batch in ("10000", "7"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        try:
            bitmaps = lines.shared_line_bitmaps(found, 10, keep_first=True)
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        for row in lines.drop_shared_lines(found, bitmaps).collect():
            text = "three" if row.doc_id is None else texts[row.doc_id]
            assert row.kept == "\n".join(x for x in text.split("\n") if first[x] == row.doc_id)


def test_pipeline_keeps_prose_without_language_labels(spark, work_dir):
    texts = [None, "", "12 34", prose(35), "é"]
    found = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, found, work_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4] and kept.columns == found.columns


def test_pipeline_keeps_one_of_many_copies(spark, work_dir):
    rows = [(i, prose(33) + "\n" + prose(34), "en", "web", 0) for i in range(12)]
    found = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, work_dir)
    assert [(r.doc_id, r.text) for r in found.collect()] == [(0, rows[0][1])]


def test_near_copies(spark):
    base = prose(7, 300).split()
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:150] + ["new"] + base[151:]),
             prose(8, 300), None, "", " ".join(base[:100]) + " " + prose(9, 200)]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(found).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6}
    assert near_copies.near_copy_groups(found.limit(0)).count() == 0


def test_rows_without_id_are_no_copies(spark, work_dir):
    text = prose(15)
    found = spark.createDataFrame([(None, text), (None, prose(16)), (3, text), (4, text)],
                                  "doc_id bigint, text string")
    groups = [(r.doc_id, r.group_id) for r in near_copies.near_copy_groups(found).collect()]
    assert sorted(groups, key=str) == [(3, 3), (4, 3), (None, None), (None, None)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, found, work_dir).collect()
    assert sorted((r.doc_id for r in kept), key=str) == [3, None, None]


def test_no_alike_pair_is_ruled_out(spark):
    pick, base = random.Random(13), prose(14, 200).split()

    def edited(words: list[str], count: int) -> list[str]:
        words = list(words)
        for at in pick.sample(range(len(words)), count):
            words[at] = f"new{pick.randrange(40)}"
        return words

    far = [edited(base, pick.randint(2, 9)) for _ in range(30)]
    texts = [" ".join(words) for words in far + [edited(words, 2)[:pick.randint(180, 200)] for words in far]]
    bags = [dict(zip(*(x.tolist() for x in near_copies.word_runs(text, 5)))) for text in texts]

    def similarity(x: dict, y: dict) -> float:
        shared = sum(min(n, y.get(run, 0)) for run, n in x.items())
        return shared / (sum(x.values()) + sum(y.values()) - shared)

    want = {(i, j) for j in range(len(texts)) for i in range(j) if similarity(bags[i], bags[j]) >= .8}
    found = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    # One bucket in which no document is linked yet.
    bucket = found.select(F.lit(1).alias("band"), "id", F.col("id").alias("component"),
                          F.lit(-1).cast("bigint").alias("main"))
    sizes = spark.createDataFrame([(i, sum(b.values())) for i, b in enumerate(bags)], "id bigint, size bigint")
    got = {(r.a, r.b) for r in near_copies._possible_pairs(bucket, sizes, found, 5, .8).collect()}
    assert want and want <= got and len(got) < len(texts) * (len(texts) - 1) / 2


def test_secrets_and_redaction(spark):
    # Credentials made up for this test.
    key, mixed = "AKIA" + "Q7" * 9, "Zk3" * 8
    texts = [f"token = abcdef1 and {key}", f"user: ann {mixed} https://host.example/x",
             f"nothing but {mixed} here", None, "password: abc", "f" * 30]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = secrets.find_secrets(found)
    got: dict[int, list] = {}
    for row in spans.collect():
        got.setdefault(row.doc_id, []).append((row.kind, texts[row.doc_id][row.start:row.stop]))
    assert {k: sorted(v) for k, v in got.items()} == {
        0: [("access", key), ("assign", "token = abcdef1")],
        1: [("account", "user: ann"), ("address", "https://host.example/x"), ("mixed", mixed)],
        5: [("hex", "f" * 30)]}
    clean = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert clean[0] == "[SECRET] and [SECRET]" and clean[2] == texts[2] and clean[3] is None


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    """Secrets of a text, every find compared with every other one."""
    kinds, finds = secrets.STRONG | secrets.WEAK, []
    for kind, (pattern, group, least, _) in kinds.items():
        finds += [(*m.span(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]

    def near(f, g, distance):
        return f is not g and g[1] > f[0] - distance and g[0] < f[1] + distance

    finds = [f for f in finds if f[2] in secrets.STRONG or not any(
        g[2] in secrets.STRONG and near(f, g, 0) for g in finds)]
    return sorted((f for f in finds if f[2] in secrets.STRONG or all(
        kinds[f[2]][3] == part or any(kinds[g[2]][3] == part and near(f, g, secrets.SCOPE) for g in finds)
        for part in secrets.PARTS)), key=lambda f: (f[0], f[1], secrets.KINDS.index(f[2])))


def test_secrets_equal_every_pair_compared(spark):
    # Credentials made up for this test; the last texts hold hundreds of them.
    parts = ["token=abcdef1", "secret: 'x9'", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "user=ann", "api_key: Zk3Zk3Zk3Zk3Zk3Zk3",
             "https://host.example/token=abcdef12", "10.0.0.7", "Zk3" * 8, "clean words here", "é" * 150, "\n" * 90]
    pick = random.Random(6)
    texts = [" ".join(pick.choices(parts, k=pick.choice([2, 5, 9]))) for _ in range(300)]
    texts += ["", "token", *(" ".join(pick.choices(parts, k=n)) for n in (127, 128, 129, 900))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in rows.select("doc_id", secrets.secrets_in(F.col("text")).alias("found"),
                           secrets.redacted(F.col("text"), "*").alias("clean")).collect():
        text, reach, clean = texts[row.doc_id], 0, ""
        want = plain_secrets(text)
        assert [tuple(f) for f in row.found] == want
        for start, stop, _ in want:
            clean += text[reach:start] + "*" if start >= reach else ""
            reach = max(reach, stop)
        assert row.clean == clean + text[reach:]


def test_secrets_of_repeated_rows(spark, work_dir):
    # Credentials made up for this test.
    one, other = "token = abcdef1 and more", "so password: hunter22 it is"
    rows = [(1, one), (1, one), (1, other), (None, one), (None, other), (2, "clean")]
    found = spark.createDataFrame(rows, "doc_id bigint, text string")
    spans = secrets.find_secrets(found)
    assert {(r.doc_id, r.start, r.stop) for r in spans.collect()} == {
        (1, 0, 15), (1, 3, 21), (None, 0, 15), (None, 3, 21)} and spans.count() == 4
    clean = sorted(r.text for r in secrets.redact(found).collect())
    assert clean == ["[SECRET] and more"] * 3 + ["clean"] + ["so [SECRET] it is"] * 2
    found.write.parquet(f"{work_dir}/documents.parquet")
    counts = [(r.doc_id, r.n_assign, r.spans) for r in jobs.secret_scan(spark, work_dir).collect()]
    assert sorted(counts, key=str) == sorted(
        [(i, int(t != "clean"), {one: "assign:0:15", other: "assign:3:21"}.get(t, "")) for i, t in rows], key=str)


def test_fingerprints_follow_shared_text(spark):
    a, b = prose(11, 400), prose(12, 400)
    row = spark.createDataFrame([(a, a, a[:len(a) // 2] + b[:len(b) // 2], b, None)],
                                "a string, same string, half string, other string, none string")
    prints = [fingerprint(F.col(c)) for c in row.columns]
    same, half, other, none = row.select(*(likeness(prints[0], p) for p in prints[1:])).first()
    assert same == 1 and .3 < half < .7 and other < .2 and none == 0


def plain_anchors(text: str) -> list[str]:
    """Look at every run of letter groups in turn."""
    def hashed(groups: list[str]) -> int:
        seed = 42
        for group in groups:
            seed = xxhash.xxh64_intdigest(group.encode(), seed)
        return seed

    def signed(groups: list[str]) -> int:
        return (hashed(groups) + 2**63) % 2**64 - 2**63

    groups, found = re.findall(r"[^ \n]{1,4}", text), []
    for i in range(len(groups) - RUN + 1):
        inner = [signed(groups[j:j + INNER]) for j in range(i, i + RUN - INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append(groups[i:i + RUN])
    if 0 < len(groups) < RUN:
        found = [groups]
    return list(dict.fromkeys(f"{hashed(f) >> 32:08x}" for f in found))


def test_fingerprints_equal_looking_at_every_run(spark):
    texts = [t or "" for t in ODD if t is None or len(t) < 5000] + [prose(i, 5 * i) for i in range(20, 30)]
    rows = spark.createDataFrame([(t, u) for t in texts for u in (texts[-1], texts[-2] + t)], "a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    for row in rows.select("a", "b", a.alias("x"), b.alias("y"), likeness(a, b).alias("near")).collect():
        x, y = plain_anchors(row.a), plain_anchors(row.b)
        assert (row.x.split(), row.y.split()) == (x, y)
        same_x, same_y = [h for h in x if h in y], [h for h in y if h in x]
        apart = sum(abs(i - same_y.index(h)) for i, h in enumerate(same_x))
        want = 2 * (len(same_x) - apart / max(len(same_x), 1)) / max(len(x) + len(y), 1)
        assert row.near == pytest.approx(1 if x == y else want)


def test_passages_in_another_order_are_told_apart(spark):
    parts = [prose(i, 80) for i in range(60, 64)]
    row = spark.createDataFrame([(" ".join(parts), " ".join(parts[2:] + parts[:2]), " ".join(parts[:3]))],
                                "text string, turned string, less string")
    turned, less = row.select(*(likeness(fingerprint(F.col("text")), fingerprint(F.col(c)))
                                for c in ("turned", "less"))).first()
    assert turned < .6 and less > .75


def test_passages_seen_elsewhere_go(spark):
    assert all(suffix_array(t) == sorted(range(len(t)), key=lambda i: t[i:])
               for t in (b"", b"banana", b"abab" * 9, bytes(random.Random(1).choices(b"ab", k=300))))
    shared = prose(21, 80)
    texts = [prose(22, 40) + shared + prose(23), prose(24) + shared, "ha " * 300, None, prose(25)]
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in raw:
        for i in range(len(text) - passages.WINDOW + 1):
            seen[text[i:i + passages.WINDOW]] = seen.get(text[i:i + passages.WINDOW], 0) + 1
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in passages.remove_repeats(found).collect():
        text, drop = raw[row.doc_id], set()
        for i in range(len(text) - passages.WINDOW + 1):
            if seen[text[i:i + passages.WINDOW]] > 1:
                drop.update(range(i, i + passages.WINDOW))
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in drop)
        assert row.n_removed == len(drop)


def test_edges_of_a_widespread_passage(spark, monkeypatch):
    # Many texts share a passage but no longer edge; few blocks may share a core before it is cut again.
    monkeypatch.setattr(passages, "LARGE_CORE", 3)
    pick, shared = random.Random(8), prose(31, 60)
    raw = [(prose(100 + i, 30) + shared[pick.randrange(9):len(shared) - pick.randrange(9)]
            + prose(200 + i, 30)).encode() for i in range(40)]
    found = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(raw)], "doc_id bigint, text string")
    windows = [[t[i:i + passages.WINDOW] for i in range(len(t) - passages.WINDOW + 1)] for t in raw]
    seen = Counter(w for every in windows for w in every)
    for row in passages.remove_repeats(found).collect():
        drop = {j for i, w in enumerate(windows[row.doc_id]) if seen[w] > 1 for j in range(i, i + passages.WINDOW)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(raw[row.doc_id]) if i not in drop)


def test_blocks_of_a_text_are_few_and_short():
    # As many blocks as places need, whatever the windows' number, and only the bytes beside the core.
    text = prose(32, 90).encode()[:passages.WINDOW + 168]
    cut = list(passages.blocks(text, 168, passages.GRAM, 169, passages.BLOCK))
    assert len(cut) == 6 and all(len(left) < 2 * passages.BLOCK for *_, left in cut)
    assert sum(len(left) - passages.BLOCK + 1 for *_, left in cut) == 169


def test_language_of_unseen_words():
    endings = {"aa": "la", "bb": "ik", "cc": "os"}
    pick = random.Random(5)

    def text(end: str) -> str:
        return " ".join("".join(pick.choices("mnrst", k=4)) + end for _ in range(40))

    model = language.LanguageChain(sorted(endings)).fit(
        [(text(end), name) for name, end in endings.items() for _ in range(20)])
    assert [name for name, _ in model.predict([text(e) for e in endings.values()])] == sorted(endings)
    assert list(model.predict([None, "", "12 ²"])) == [("und", 0.0)] * 3
    # A long run of letters is judged by all of it, not by its beginning.
    run = text("la").replace(" ", "")[:40] + text("os").replace(" ", "")
    assert next(model.predict([run]))[0] == "cc"


def test_top_k_with_ties_and_odd_vectors(spark):
    pick = random.Random(6)
    vectors = [[pick.choice([-.5, 0.25, .75]) for _ in range(20)] for _ in range(80)]
    vectors += [None, [float("nan")] * 20, [None] * 20, vectors[0]]
    found = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score)
           for r in topk.top_k(found, F.col("vec_id") % 10 == 0).collect()}
    usable = {i: np.floor(np.array(v) * 256) for i, v in enumerate(vectors)
              if v and all(x is not None and x == x for x in v)}
    want = {}
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_pipeline_keeps_columns_and_clean_documents(spark, work_dir):
    texts = [None, "", prose(31), prose(31), prose(32) + " password = hunter22x", "12 34"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    found = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, work_dir)
        assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in found.collect()}
    assert set(kept) == {2, 4} and kept[4].endswith("[SECRET]")
    assert re.search("hunter", kept[4]) is None
