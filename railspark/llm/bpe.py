"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into pre-tokens by the vocabulary's split pattern. A minimal
perfect hash over the vocabulary resolves a pre-token that is itself a token
with one probe. Any other pre-token is merged bottom-up: short ones side by
side, one merge in each at a time; long ones with a heap of candidate pairs
over linked byte positions, in O(n log n) also for a pre-token of a million
letters.

Ids travel as binary columns of little-endian unsigned 32-bit integers, so a
digest or a length needs no unpacking. Null text counts as empty and gives no
ids; null ids decode to null.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from railspark.llm.words import encode_by_piece, joined, packed, unpacked

# The split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Pre-tokens up to this many bytes are merged side by side, so many at a time; fewer than the least are not worth it.
SHORT, MOST, LEAST = 32, 1 << 16, 100
NO_PAIR = 2**31 - 1

# Displaced hashes wrap at this prime before they are cut to the table size.
PRIME = 2**31 - 1


class PerfectHash:
    """Minimal perfect hash: n keys fill exactly the slots 0..n-1.

    Keys are thrown into buckets of about four; each bucket, largest first,
    gets the smallest displacement that sends its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        self.buckets = n // 4 + 1
        digests = [xxhash.xxh3_128_intdigest(k) for k in keys]
        low = np.array([d & PRIME for d in digests], np.int64)
        step = np.array([d >> 32 & PRIME for d in digests], np.int64)
        groups: dict[int, list[int]] = {}
        for i, d in enumerate(digests):
            groups.setdefault((d >> 64) % self.buckets, []).append(i)
        free = np.ones(n, bool)
        displacement = np.zeros(self.buckets, np.int64)
        placed = [b""] * n
        singles = []
        for bucket, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            if len(members) == 1:
                singles.append((bucket, members[0]))
                continue
            first, count = 0, 8
            while True:
                tries = np.arange(count, dtype=np.int64)[:, None]
                slots = (low[members] + (first + tries) * step[members]) % PRIME % n
                ordered = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (np.diff(ordered, axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                first, count = first + count, min(2 * count, 4096)
            at = int(fits.argmax())
            displacement[bucket] = first + at
            free[slots[at]] = False
            for slot, i in zip(slots[at].tolist(), members):
                placed[slot] = keys[i]
        # A lone key names its slot directly, as a negative displacement.
        for (bucket, i), slot in zip(singles, np.flatnonzero(free).tolist()):
            displacement[bucket] = -slot - 1
            placed[slot] = keys[i]
        self.displacement, self.keys = displacement, pa.array(placed, pa.large_binary())

    def slots(self, keys: pa.LargeBinaryArray) -> np.ndarray:
        """The slot of each of ``keys``, or -1 for those that are not in the table."""
        if not self.size:
            return np.full(len(keys), -1)
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys.to_pylist())), ">u8").reshape(-1, 2)
        high, low = digests[:, 0].astype(np.uint64), digests[:, 1].astype(np.uint64)
        shift = self.displacement[high % np.uint64(self.buckets)]
        base, step = (low & PRIME).astype(np.int64), (low >> 32 & PRIME).astype(np.int64)
        slots = np.where(shift < 0, -shift - 1, (base + shift * step) % PRIME % self.size)
        return np.where(pc.equal(self.keys.take(pa.array(slots)), keys), slots, -1)

    def slot(self, key: bytes) -> int:
        """The slot of ``key``, or -1 when it is not one of the keys."""
        return int(self.slots(pa.array([key], pa.large_binary()))[0])


class BytePairEncoder:
    """Encoder and decoder for one vocabulary of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.hash = PerfectHash(list(ranks))
        self.slot_ids = np.array([ranks[k] for k in self.hash.keys.to_pylist()], np.int64)
        # All pairs of tokens that make up another one, as numbers in ascending order, and that token.
        pairs = sorted((ranks[left] << 32 | ranks[right], i) for token, i in ranks.items()
                       for at in range(1, len(token))
                       if (left := token[:at]) in ranks and (right := token[at:]) in ranks)
        self.pairs, self.pair_ids = np.array([*pairs, (2**63 - 1, NO_PAIR)], np.int64).T.copy()
        self._prepare()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def _prepare(self) -> None:
        self._pieces = regex.compile(self.pattern).findall
        self._bytes = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)])
        self._byte_pairs = self._pair(self._bytes[:, None], self._bytes)
        tokens: list[bytes | None] = [None] * (max(self.ranks.values(), default=-1) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked neighbouring pair, leftmost first, until none is a token."""
        n, rank = len(piece), self.ranks.get
        stop = list(range(1, n + 1))      # end of the symbol that starts here; 0 once absorbed
        before = list(range(-1, n))       # start of the symbol left of this position
        heap = [(r, i, i + 2) for i in range(n - 1)
                if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = stop[i]
            if not middle or middle >= n or stop[middle] != end:
                continue
            stop[i], stop[middle], before[end] = end, 0, i
            if end < n and (r := rank(piece[i:stop[end]])) is not None:
                heappush(heap, (r, i, stop[end]))
            if i and (r := rank(piece[before[i]:end])) is not None:
                heappush(heap, (r, before[i], end))
        return [self.ranks[piece[i:end]] for i, end in enumerate(stop) if end]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of tokens make up, or ``NO_PAIR``."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ids[at], NO_PAIR)

    def _merge_short(self, raw: np.ndarray, starts: np.ndarray,
                     sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """:meth:`merge` for many pieces of ``raw`` at once.

        Yields numbers of pieces and, as a row for each, their ids. A round makes
        one merge in each unfinished piece; a piece joins in when the longer ones
        have come down to its size, so all rows have the same length.
        """
        which = np.zeros(0, np.int64)
        ids = ranks = np.zeros((0, 0), np.int64)
        for size in range(int(sizes.max()), 0, -1):
            new = np.flatnonzero(sizes == size)
            letters = raw[starts[new][:, None] + np.arange(size)]
            which = np.concatenate([which, new])
            ids = np.concatenate([ids.reshape(len(ids), size), self._bytes[letters]])
            ranks = np.concatenate([ranks.reshape(len(ids) - len(new), size - 1),
                                    self._byte_pairs[letters[:, :-1], letters[:, 1:]]])
            if size == 1:
                yield which, ids
                return
            at = ranks.argmin(axis=1)          # the leftmost of the lowest ranks
            token = ranks[np.arange(len(at)), at]
            left = token < NO_PAIR
            yield which[~left], ids[~left]
            which, ids, ranks, at, token = which[left], ids[left], ranks[left], at[left], token[left]
            row = np.arange(len(at))
            ids = ids[np.arange(size) != at[:, None] + 1].reshape(len(at), size - 1)
            ids[row, at] = token
            ranks = ranks[np.arange(size - 1) != at[:, None]].reshape(len(at), size - 2)
            follows, leads = at > 0, at < size - 2
            before, after = (row[follows], at[follows] - 1), (row[leads], at[leads])
            ranks[before] = self._pair(ids[before], token[follows])
            ranks[after] = self._pair(token[leads], ids[after[0], after[1] + 1])

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Packed ids of distinct ``pieces``."""
        offsets, data = unpacked(pieces)
        sizes, slots = np.diff(offsets), self.hash.slots(pieces)
        whole = np.flatnonzero(slots >= 0)
        found = [(whole, self.slot_ids[slots[whole]][:, None])]
        short = np.flatnonzero((slots < 0) & (sizes <= SHORT))
        if len(short) < LEAST or self._bytes.min() < 0:
            short = short[:0]
        for first in range(0, len(short), MOST):
            part = short[first:first + MOST]
            found += [(part[which], ids) for which, ids in self._merge_short(
                np.frombuffer(data, np.uint8), offsets[part], sizes[part])]
        slots[short] = 0
        found += [(np.array([i]), np.array([self.merge(pieces[i].as_py())])) for i in np.flatnonzero(slots < 0).tolist()]
        counts = np.zeros(len(pieces), np.int64)
        for which, ids in found:
            counts[which] = ids.shape[1]
        stops = np.concatenate([[0], np.cumsum(counts)])
        flat = np.empty(stops[-1], "<u4")
        for which, ids in found:
            flat[stops[which][:, None] + np.arange(ids.shape[1])] = ids
        return packed(flat, 4 * stops)

    def _encode_words(self, words: list[str]) -> pa.LargeBinaryArray:
        """Packed ids of ``words``, which the split pattern cuts."""
        cut = list(map(self._pieces, words))
        pieces = pa.array([piece.encode() for pieces in cut for piece in pieces], pa.large_binary()).dictionary_encode()
        return joined(self._encode_pieces(pieces.dictionary).take(pieces.indices), np.array([*map(len, cut)], int))

    def encode_many(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; null counts as empty."""
        return encode_by_piece(texts, self._encode_pieces, self._encode_words)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        return next(self.encode_many([text]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        tokens = self._tokens.take(pa.array(np.frombuffer(ids, "<u4")))
        if tokens.null_count:
            raise KeyError("an id that is no token")
        offsets, data = unpacked(tokens)
        return data.to_pybytes()[:offsets[-1]]


def encode_texts(docs: DataFrame, encoder: BytePairEncoder, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Return (``id_col``, token_ids binary), one row per row of ``docs``.

    Other columns of ``docs`` are not read. The encoder is sent to every
    executor; its size is that of the vocabulary, whatever the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = shared.value.encode_many(text.as_py() for text in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary(), size=len(batch))], [id_col, "token_ids"])

    return docs.select(id_col, text_col).mapInArrow(
        encode, StructType([docs.schema[id_col]]).add("token_ids", BinaryType()))


def decode_ids(tokens: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to ``tokens``."""
    shared = tokens.sparkSession.sparkContext.broadcast(encoder)
    tokens = tokens.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = (shared.value.decode(ids.as_py()) if ids.is_valid else None
                       for ids in batch.column("token_ids"))
            yield batch.append_column("decoded", pa.array(decoded, pa.binary(), size=len(batch)))

    return tokens.mapInArrow(decode, StructType([*tokens.schema.fields]).add("decoded", BinaryType()))
