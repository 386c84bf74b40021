"""Language identification, word by word, with a linear-chain conditional random field.

A word's features are its beginnings and endings, its letter trigrams and the
word itself; learned transitions tie neighbouring words together, so a text
may switch languages. Forward-backward gives each word's probabilities, and a
document's language is the one with the largest share of them.

The model is trained on a bounded sample of labelled documents: their words
are dealt into short sequences that switch between languages.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.words import CACHE_WORDS, in_parts

# Longer runs of letters count as several words.
WORD = re.compile(r"[^\W\d_]{1,40}")
BUCKETS = 1 << 17
UNKNOWN = "und"


def features(word: str) -> list[int]:
    """Hashed affixes, letter trigrams and the word itself."""
    framed = f"<{word}>"
    parts = [f"p{framed[:n]}" for n in (2, 3, 4)] + [f"s{framed[-n:]}" for n in (2, 3, 4)]
    parts += [framed[i:i + 3] for i in range(len(framed) - 2)] + ["w" + word]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


class LanguageChain:
    """Weights of the field, and forward-backward over many chains at once."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((BUCKETS, len(languages)))
        self.transitions = np.zeros((len(languages),) * 2)
        self._prepare()

    def _prepare(self) -> None:
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((1024, len(self.languages)), np.float32)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of language scores per word; distinct words are scored once."""
        rows = self._rows
        for word in set(words).difference(rows):
            if len(rows) == len(self._scores):
                self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
            self._scores[len(rows)] = self.weights[features(word)].sum(0)
            rows[word] = len(rows)
        found = self._scores[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))]
        if len(rows) > CACHE_WORDS:
            self._prepare()
        return found

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities, and the expected transitions.

        ``scores`` holds the chains one after the other. All chains advance
        together, longest first, so a step touches those that still run.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        local = np.exp(scores - scores.max(1, keepdims=True))
        move = np.exp(self.transitions - self.transitions.max())
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
        ahead = np.empty_like(local)
        state = np.ones((running[0], len(self.languages)), local.dtype)
        for t, n in enumerate(running):
            at = starts[:n] + t
            state = local[at] * (state[:n] @ move if t else 1)
            state /= state.sum(1, keepdims=True)
            ahead[at] = state
        pairs = np.zeros_like(move)
        back = np.ones_like(local)
        for t in range(len(running) - 1, 0, -1):
            at = starts[:running[t]] + t
            coming = local[at] * back[at]
            state = coming @ move.T
            before = ahead[at - 1]
            total = (before * state).sum(1, keepdims=True)
            pairs += (before / total).T @ coming * move
            back[at - 1] = state / state.sum(1, keepdims=True)
        both = ahead * back
        return both / both.sum(1, keepdims=True), pairs

    def fit(self, texts: list[tuple[str, str]], epochs: int = 4, span: int = 12,
            chain: int = 48, batch: int = 256) -> LanguageChain:
        """Learn from (text, language) pairs by gradient steps with per-weight rates."""
        spans = []
        for text, language in texts:
            words = WORD.findall(text.lower())
            label = self.languages.index(language)
            spans += [(words[i:i + span], label) for i in range(0, len(words), span)]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for ws, _ in spans for w in ws))}
        known = [features(w) for w in distinct]
        width = max(map(len, known), default=1)
        padded = np.full((len(known), width), BUCKETS)
        for row, found in zip(padded, known):
            row[:len(found)] = found
        random = np.random.default_rng(0)
        weights = np.zeros((BUCKETS + 1, len(self.languages)))
        seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(self.transitions, 1e-6)
        for _ in range(epochs):
            random.shuffle(spans)
            words = np.array([distinct[w] for ws, _ in spans for w in ws], np.int64)
            labels = np.array([y for ws, y in spans for _ in ws], np.int64)
            for first in range(0, len(words), chain * batch):
                part, gold = words[first:first + chain * batch], labels[first:first + chain * batch]
                lengths = np.diff([*range(0, len(part), chain), len(part)])
                used = padded[part]
                guess, moves = self.marginals(weights[used].sum(1), lengths)
                guess[np.arange(len(part)), gold] -= 1
                inside = np.arange(1, len(part)) % chain != 0
                np.subtract.at(moves, (gold[:-1][inside], gold[1:][inside]), 1)
                slope = np.stack([np.bincount(used.ravel(), np.repeat(g, width), BUCKETS + 1)
                                  for g in guess.T], 1) / len(part) + 1e-7 * weights
                slope[BUCKETS] = 0
                moves /= len(part)
                seen += slope**2
                seen_moves += moves**2
                weights -= 0.3 * slope / np.sqrt(seen)
                self.transitions -= 0.1 * moves / np.sqrt(seen_moves)
        self.weights = weights[:BUCKETS].astype(np.float32)
        self._prepare()
        return self

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """(language, share of the words' probability) of each text; lines are chains."""
        for part in in_parts(texts, 1 << 20):
            chains = [[ws for line in text.lower().split("\n") if (ws := WORD.findall(line))]
                      for text in part]
            words = [w for found in chains for ws in found for w in ws]
            if words:
                lengths = np.array([len(ws) for found in chains for ws in found])
                sums = np.cumsum(np.vstack([np.zeros(len(self.languages)), self.marginals(
                    self.word_scores(words), lengths)[0]]), 0)
            at = 0
            for found in chains:
                size = sum(map(len, found))
                if any(c.isalpha() for ws in found for w in ws for c in w):
                    share = (sums[at + size] - sums[at]) / size
                    best = int(share.argmax())
                    yield self.languages[best], float(min(max(share[best], 0.0), 1.0))
                else:
                    yield UNKNOWN, 0.0
                at += size


def train(labelled: DataFrame, per_language: int = 150, id_col: str = "doc_id",
          text_col: str = "text", language_col: str = "lang") -> LanguageChain | None:
    """Train on ``per_language`` documents of each language, chosen by a hash of their id.

    Rows without a language or a letter are left out; None if none remain.
    """
    first = Window.partitionBy(language_col).orderBy(F.xxhash64(id_col), id_col)
    sample = (labelled.select(id_col, text_col, language_col)
              .filter(F.col(language_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
              .withColumn("_place", F.row_number().over(first))
              .filter(F.col("_place") <= per_language)
              .select(text_col, language_col).collect())
    if not sample:
        return None
    texts = sorted((r[0], r[1]) for r in sample)
    return LanguageChain(sorted({language for _, language in texts})).fit(texts)


def identify(docs: DataFrame, model: LanguageChain | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    Null text, text without a letter, or a missing model give ``und`` and 0.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(shared.value.predict(texts.tolist())),
                            columns=["lang_pred", "score"])

    return (docs.withColumn("_guess", guess(F.coalesce(text_col, F.lit(""))))
            .withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")})
            .drop("_guess"))
