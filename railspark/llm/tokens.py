"""Whole-text tokenisation with a ``tokenizers`` vocabulary inside Spark tasks."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from railspark.llm.words import encode_by_piece, in_parts, packed, unpacked

# Spark's tasks use all cores already; more threads only cost memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Pieces that the library gets at once; bounds its memory.
_PIECES = 1 << 15


class TextTokenizer:
    """Packed little-endian ids of a text, by a vocabulary in ``tokenizers`` JSON.

    With the usual byte-level pre-tokenizer each distinct piece of many texts
    is encoded once; with any other one whole texts are encoded. A worker keeps
    the tokenizer from one task to the next. Words in common alphabets are cut
    here, and their pieces reach the vocabulary's model joined into one text,
    which spares the library its bookkeeping for each of them. Words with other
    letters are left to the library.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, spec: str):
        self.spec = spec
        self._prepare()

    def __reduce__(self):
        return _kept_tokenizer, (self.spec,)

    @classmethod
    def from_file(cls, path: str) -> TextTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def _prepare(self) -> None:
        spec = json.loads(self.spec)
        cutter = spec.get("pre_tokenizer") or {}
        by_word = (cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
                   and not cutter.get("add_prefix_space") and not spec.get("normalizer")
                   and all(t["special"] for t in spec.get("added_tokens", [])))
        self._tokenizer = Tokenizer.from_str(self.spec)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._joined_model(spec["model"]) if by_word else None

    def _joined_model(self, model: dict) -> Tokenizer | None:
        """The model alone, for pieces in the byte-level alphabet; None if it may lose or add characters."""
        if (model.get("type") != "BPE" or any(model.get(k) for k in (
                "dropout", "continuing_subword_prefix", "end_of_word_suffix"))
                or not all(c in model["vocab"] for c in ByteLevel.alphabet())):
            return None
        # The letter of every byte: visible ones stand for themselves, the others are numbered from 256.
        own = [i for i in range(256) if chr(i) in ByteLevel.alphabet()]
        self._letters = np.zeros(256, "<u2")
        self._letters[own] = own
        self._letters[self._letters == 0] = np.arange(256, 512 - len(own))
        self._sizes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
        for token, i in model["vocab"].items():
            self._sizes[i] = len(token)
        alone = Tokenizer(self._tokenizer.model)
        alone.pre_tokenizer = CharDelimiterSplit(" ")
        return alone

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Packed ids of distinct ``pieces`` in common alphabets."""
        offsets, data = unpacked(pieces)
        letters, found = self._letters[np.frombuffer(data, np.uint8)], []
        for at in range(0, len(pieces), _PIECES):
            ends = offsets[at:at + _PIECES + 1]
            text = np.insert(letters[ends[0]:ends[-1]], ends[1:-1] - ends[0], ord(" ")).tobytes().decode("utf-16-le")
            ids = np.array(self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            # A token stands for as many bytes as it has letters, so lengths tell where each piece ends.
            stops = np.searchsorted(np.cumsum(self._sizes[ids]), ends[1:] - ends[0]) + 1
            found.append(packed(ids, 4 * np.concatenate([[0], stops])))
        return pa.concat_arrays(found) if found else pieces

    def _encode(self, texts: list[str]) -> pa.LargeBinaryArray:
        """Packed ids of ``texts``, which the library cuts itself."""
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([struct.pack(f"<{len(e)}I", *e.ids) for e in found], pa.large_binary())

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; null counts as empty."""
        if self._model:
            yield from encode_by_piece(texts, self._encode_pieces, self._encode)
        else:
            for part in in_parts(texts):
                yield from self._encode(part).to_pylist()


@lru_cache(maxsize=2)
def _kept_tokenizer(spec: str) -> TextTokenizer:
    return TextTokenizer(spec)
