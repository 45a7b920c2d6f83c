"""Whole Arrow text columns as byte arrays: word spans and span hashes in numpy.

The word rules used here only name ASCII separators, and no byte of a longer
UTF-8 character equals an ASCII byte, so words can be found on the encoded
bytes of a whole batch at once, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes handled at once: bounds the working memory of a task, not the texts.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about `limit` bytes: first row, end row, bytes, offsets."""
    data, offsets = column_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = max(first + 1, end)
        part = offsets[first : end + 1]
        yield first, end, data[part[0] : part[-1]], part - part[0]
        first = end


def byte_class(separators: bytes, non_ascii: bool = True) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside[128:] = non_ascii
    return inside


# Words are runs of anything but space, tab and the line breaks U+000A to U+000D.
SPACED = byte_class(b" \t\n\x0b\x0c\r")


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's offsets into the words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = inside[data]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    opens[first], closes[last] = word[first], word[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@cache
def _byte_values(fold: bool) -> np.ndarray:
    """A fixed random value for each byte; with `fold`, A-Z have those of a-z."""
    values = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n + 1 of them."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        tables = []
        for base in (int(_BASE), pow(int(_BASE), -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_sums(data: np.ndarray, fold: bool = True) -> np.ndarray:
    """Prefix sums from which `hashes_between` takes the hash of any span."""
    powers, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold)[data] * powers[: len(data)], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, inverses = _power_tables(len(sums) - 1)
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; with `fold`, equal for A-Z and a-z."""
    return hashes_between(byte_sums(data, fold), starts, ends)


def add_columns(docs: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]], keep_text: bool = False) -> DataFrame:
    """Add the columns that `compute` derives from a batch of texts.

    `fields` names and types them (`"n_tokens long, score double"`). They
    replace columns of the same name, whatever its case. The text column itself
    is dropped unless `keep_text`.
    """
    new = [field.split()[0] for field in fields.split(", ")]
    taken = {name.lower() for name in new}
    kept = [f for f in docs.schema if f.name.lower() not in taken and f.name != text]
    source = docs.select(F.col(_quoted(text)).cast("string").alias("text"), *(F.col(_quoted(f.name)) for f in kept))
    names = [f"c{k}" for k in range(len(kept) + keep_text)] + new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *batch.columns[: int(keep_text)], *compute(batch.column(0))], names=names)

    types = [f"c{k} {f.dataType.simpleString()}" for k, f in enumerate(kept)] + [f"c{len(kept)} string"] * keep_text
    found = source.mapInArrow(run, ", ".join([*types, fields]))
    return found.toDF(*(f.name for f in kept), *[text] * keep_text, *new)


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
