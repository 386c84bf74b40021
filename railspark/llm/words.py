"""Encoding many texts at once by the pieces that a byte-level tokenizer encodes independently.

The usual split pattern always starts a new piece at a blank that a non-blank
character follows. Texts are therefore cut there first, and only their
distinct words are cut into pieces, of which again only the distinct ones
reach the tokenizer. Arrow finds the distinct values and puts the ids together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa

# Distinct words a Python worker remembers before it starts afresh (about 50 MB).
CACHE_WORDS = 200_000
# Characters of text whose words are looked up together; bounds a worker's memory.
PART_CHARACTERS = 1 << 22

# Latin, Greek and Cyrillic text, whose letters and numbers are the same in every Unicode version in use.
_KNOWN = [chr(i) for i in range(0x500)]
_OTHER_BYTE = chr(0x500).encode()[0]       # all other characters start with this byte or a higher one
_L, _N, _S = (re.escape("".join(filter(test, _KNOWN))) for test in (
    lambda c: category(c)[0] == "L", lambda c: category(c)[0] == "N",
    lambda c: c.isspace() and not "\x1c" <= c <= "\x1f"))
# The usual split pattern, for such text.
_known_pieces = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+"
                           f"|[{_S}]+(?![^{_S}])|[{_S}]+").findall

_BLANK = ord(" ")
# First bytes that no white-space character has in UTF-8.
_STARTS_WORD = np.ones(256, bool)
_STARTS_WORD[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def packed(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The values that lie between ``offsets`` in ``data``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def unpacked(values: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Offsets and data of ``values``."""
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(1, np.int64), pa.py_buffer(b"")
    return np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1], data or pa.py_buffer(b"")


def joined(values: pa.LargeBinaryArray, counts: np.ndarray) -> pa.LargeBinaryArray:
    """Join the first ``counts[0]`` values, the next ``counts[1]`` and so on."""
    offsets, data = unpacked(values)
    return packed(data, offsets[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)])


def words_of(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Words of all texts, each with the blank before it, and their number in each text."""
    offsets, data = unpacked(texts)
    raw = np.frombuffer(data, np.uint8)[:offsets[-1]]
    starts = np.zeros(len(raw) + 1, bool)
    starts[:-2] = (raw[:-1] == _BLANK) & _STARTS_WORD[raw[1:]]
    starts[offsets[1:] - 1] = False        # a text's last blank has nothing behind it
    starts[:offsets[0]] = False
    starts[offsets] = True
    bounds = np.flatnonzero(starts)
    return packed(data, bounds), np.diff(np.searchsorted(bounds, offsets))


def _apart(words: pa.LargeBinaryArray) -> np.ndarray:
    """Which of ``words`` have letters of less common alphabets or, as first words of a text, do not begin like others."""
    offsets, data = unpacked(words)
    if not len(words):
        return np.zeros(0, bool)
    raw = np.frombuffer(data, np.uint8)[:offsets[-1]]
    first, second = offsets[:-1], np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
    return (np.logical_or.reduceat(raw >= _OTHER_BYTE, first)
            | (raw[first] != _BLANK) | ~_STARTS_WORD[raw[second]])


def encode_by_piece(texts: Iterable[str | None], encode_pieces: Callable[[pa.LargeBinaryArray], pa.LargeBinaryArray],
                    encode_words: Callable[[list[str]], pa.LargeBinaryArray]) -> Iterator[bytes]:
    """Packed ids of each text; null counts as empty.

    ``encode_pieces`` gets distinct pieces in UTF-8. ``encode_words`` gets the
    words that are not cut into pieces here: the first ones of texts and those
    with letters of less common alphabets.
    """
    for part in in_parts(texts, PART_CHARACTERS):
        words, in_text = words_of(pa.array(part, pa.large_string()).cast(pa.large_binary()))
        words = words.dictionary_encode()
        apart = _apart(words.dictionary)
        offsets, data = unpacked(words.dictionary.filter(pa.array(~apart)))
        pieces = pa.array(_known_pieces(str(data[:offsets[-1]], "utf-8")), pa.large_string()).cast(pa.large_binary())
        in_word = np.diff(np.searchsorted(unpacked(pieces)[0], offsets))
        pieces = pieces.dictionary_encode()
        others = words.dictionary.filter(pa.array(apart)).cast(pa.large_string())
        ids = pa.concat_arrays([joined(encode_pieces(pieces.dictionary).take(pieces.indices), in_word),
                                encode_words(others.to_pylist())])
        place = np.argsort(np.argsort(apart, kind="stable"))
        yield from joined(ids.take(pa.array(place[words.indices])), in_text).to_pylist()


def in_parts(texts: Iterable[str | None], characters: int = 1 << 19) -> Iterator[list[str]]:
    """Split ``texts`` into runs of about ``characters``, to bound a task's memory."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part
