"""Byte-level BPE encoding and decoding with a public rank file.

Pre-tokens are found on whole batches of bytes by character class. A minimal
perfect hash resolves those that are vocabulary entries themselves; the rest
are merged pair by pair, lowest rank first, from a heap over linked bytes.

The split pattern is the one the rank files are published with:
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
Null texts are empty and have no ids. No special tokens are used.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import add_columns, blocks, span_hashes

LETTER, NUMBER, SPACE, OTHER = range(4)
# Merged pre-tokens a worker remembers before it starts afresh.
KEPT_WORDS = 500_000
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@cache
def _character_classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for number, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            first, last = ord(found[0][0]), ord(found[0][-1])
            classes[first : last + 1] = number
    classes[0xD800:0xE000] = OTHER
    return classes


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and code point of every character."""
    if not (data & 0x80).any():
        return np.arange(len(data)), data
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.uint32)
    points = lead.copy()
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        high = {2: 0xE0, 3: 0xF0, 4: 0x100}[size]
        these = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[these] & mask
        for k in range(1, size):
            value = value << 6 | data[at[these] + k] & 0x3F
        points[these] = value
    return at, points


def split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every pre-token, and each row's offsets into the pre-tokens."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    at, points = _code_points(data)
    kind = _character_classes()[points]
    n = len(at)
    row_start = np.zeros(n + 1, bool)
    row_start[np.searchsorted(at, offsets)] = True
    row_start[n] = True
    space = kind == SPACE
    run = row_start[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    begins = run.copy()
    # The last space character before a text character starts a pre-token: with
    # that text if it is a plain space, else alone.
    next_text = np.zeros(n, bool)
    next_text[:-1] = space[:-1] & ~space[1:] & ~row_start[1:n]
    begins |= next_text
    joined = next_text & (points == 32)
    after = np.flatnonzero(joined) + 1
    begins[after] = False
    # Contractions: an apostrophe that starts a pre-token, directly before its letters.
    marks = np.flatnonzero((points == 39) & begins)
    marks = marks[marks + 1 < n]
    marks = marks[(kind[marks + 1] == LETTER) & ~row_start[marks + 1]]
    if len(marks):
        second = points[marks + 1]
        third = np.where((marks + 2 < n) & ~row_start[np.minimum(marks + 2, n)], points[np.minimum(marks + 2, n - 1)], 0)
        length = np.zeros(len(marks), np.int64)
        for ending in CONTRACTIONS:
            fits = second == ending[0] if len(ending) == 1 else (second == ending[0]) & (third == ending[1])
            length[fits] = len(ending)
        marks, length = marks[length > 0], length[length > 0]
        begins[marks + 1] = False
        inside = marks[length == 2] + 2
        begins[inside] = False
        rest = marks + 1 + length
        begins[rest[rest < n]] = True
    starts = at[begins]
    return starts, np.searchsorted(starts, offsets)


class PerfectHash:
    """A minimal perfect hash of 64-bit keys onto 0 .. n - 1, by levels of bit arrays.

    Keys alone in their slot at a level are settled there; the others go on to
    the next level. A key's number is the count of settled slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.uint64, np.ndarray, int]] = []
        settled = 0
        factors = np.random.default_rng(5)
        while len(keys):
            size = 2 * len(keys) + 1
            factor = factors.integers(1, 2**64, dtype=np.uint64) | np.uint64(1)
            slots = self._slots(keys, factor, size)
            alone = np.bincount(slots, minlength=size) == 1
            numbers = np.where(alone, np.cumsum(alone) - 1 + settled, -1).astype(np.int32)
            self.levels.append((factor, numbers, size))
            settled += int(alone.sum())
            keys = keys[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, factor: np.uint64, size: int) -> np.ndarray:
        return (((keys * factor) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; a key that was not there at the start gets any number or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for factor, numbers, size in self.levels:
            got = numbers[self._slots(keys[open_], factor, size)]
            found[open_] = got
            open_ = open_[got < 0]
            if not len(open_):
                break
        return found


class Encoder:
    """A vocabulary prepared for encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [t for t in ranks if t]
        data = np.frombuffer(b"".join(tokens), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        keys = span_hashes(data, bounds[:-1], bounds[1:], fold=False)
        self.hash = PerfectHash(keys)
        self.keys, self.ids = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64)
        numbers = self.hash(keys)
        self.keys[numbers], self.ids[numbers] = keys, [ranks[t] for t in tokens]
        self.of_byte = [ranks[bytes([b])] for b in range(256)]
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.text_of = {rank: b"%d" % rank for rank in ranks.values()}
        # Adjacent tokens merge if their bytes together are a token.
        self.merges = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        }
        self.merged: dict[int, tuple[int, ...]] = {}

    def merge_bytes(self, word: bytes) -> list[int]:
        """The ids of a pre-token that is no token itself: always merge the pair of
        lowest rank, the leftmost first."""
        ids = [self.of_byte[b] for b in word]
        n = len(ids)
        merge = self.merges.get
        # Heap entries hold the rank above the position, so they sort in merge order.
        heap = [rank << 32 | k for k in range(n - 1) if (rank := merge(ids[k] << 32 | ids[k + 1])) is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            entry = heappop(heap)
            rank, k = entry >> 32, entry & 0xFFFFFFFF
            right = after[k]
            # An entry is out of date if either side has merged since.
            if ids[k] < 0 or right >= n or merge(ids[k] << 32 | ids[right]) != rank:
                continue
            ids[k], ids[right] = rank, -1
            after[k] = right = after[right]
            if right < n:
                before[right] = k
                if (next_rank := merge(rank << 32 | ids[right])) is not None:
                    heappush(heap, next_rank << 32 | k)
            left = before[k]
            if left >= 0 and (next_rank := merge(ids[left] << 32 | rank)) is not None:
                heappush(heap, next_rank << 32 | left)
        return [i for i in ids if i >= 0]

    def _merged(self, keys: list[int], words: Iterator[bytes]) -> list[tuple[int, ...]]:
        """Ids of pre-tokens by their hashes; earlier results are kept up to a bound."""
        known = self.merged
        if len(known) > KEPT_WORDS:
            known.clear()
        found = []
        for key, word in zip(keys, words):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = tuple(self.merge_bytes(word))
            found.append(ids)
        return found

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, _, data, offsets in blocks(column):
            starts, rows = split(data, offsets)
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            distinct, where, back = np.unique(span_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
            numbers = self.hash(distinct)
            whole = (numbers >= 0) & (self.keys[numbers] == distinct)
            lengths = np.ones(len(distinct), np.int64)
            raw = data.tobytes()
            missed = where[~whole]
            words = (raw[a:b] for a, b in zip(starts[missed].tolist(), ends[missed].tolist()))
            pieces = self._merged(distinct[~whole].tolist(), words)
            lengths[~whole] = [len(p) for p in pieces]
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            flat = np.zeros(bounds[-1], np.int64)
            flat[bounds[:-1][whole]] = self.ids[numbers[whole]]
            if pieces:
                flat[np.repeat(~whole, lengths)] = np.fromiter(chain.from_iterable(pieces), np.int64)
            sizes = lengths[back]
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            ids = flat[np.repeat(bounds[back] - cuts[:-1], sizes) + np.arange(cuts[-1])]
            yield from np.split(ids, cuts[rows[1:-1]])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


_encoders: dict[str, Encoder] = {}


def _encoder(name: str, ranks: dict[bytes, int]) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    if name not in _encoders:
        _encoders[name] = Encoder(ranks)
    return _encoders[name]


def _with_vocabulary(docs: DataFrame, ranks_path: str, column: str, fields: str, compute: Callable[[Encoder, pa.Array], list[pa.Array]]) -> DataFrame:
    """Replace the text column by what `compute` derives with the vocabulary's encoder."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary file: of fixed size
    return add_columns(docs, column, fields, lambda texts: compute(_encoder(ranks_path, shared.value), texts))


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Replace each text by its token ids: `ids`, `n_tokens`, and `decodes`, whether the
    ids give back exactly the text's bytes."""

    def columns(encoder: Encoder, texts: pa.Array) -> list[pa.Array]:
        found = [ids.astype(np.int32) for ids in encoder.encode(texts)]
        sizes = np.array([len(x) for x in found], np.int64)
        flat = pa.array(np.concatenate([np.zeros(0, np.int32), *found]))
        decodes = [encoder.decode(ids.tolist()) == (value.as_py() or "").encode() for ids, value in zip(found, texts)]
        return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat), pa.array(sizes), pa.array(decodes, pa.bool_())]

    return _with_vocabulary(docs, ranks_path, text, "ids array<int>, n_tokens long, decodes boolean", columns)


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add the `text` that token ids stand for; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("string")
    def text_of(lists: pd.Series) -> pd.Series:
        encoder = _encoder(ranks_path, shared.value)
        return lists.map(lambda found: encoder.decode([] if found is None else list(found)).decode("utf-8", "replace"))

    return docs.withColumn("text", text_of(ids))


def round_trip_digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Encode and decode each text, returning `n_tokens` and the SHA-256 of its ids
    (decimal, joined by spaces) and of the decoded bytes."""

    def columns(encoder: Encoder, texts: pa.Array) -> list[pa.Array]:
        sizes, ids_digest, text_digest = [], [], []
        for found in encoder.encode(texts):
            ids = found.tolist()
            sizes.append(len(ids))
            ids_digest.append(hashlib.sha256(b" ".join(map(encoder.text_of.__getitem__, ids))).hexdigest())
            text_digest.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return [pa.array(sizes, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())]

    return _with_vocabulary(docs, ranks_path, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)
