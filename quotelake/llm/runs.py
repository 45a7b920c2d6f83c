"""Counting 64-bit keys in Spark as sorted runs.

A task counts its keys in numpy and sends one sorted run per shard; the task
that owns a shard merges the runs. A key that is frequent in the input
arrives at most once per run, however many rows held it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUN_SCHEMA = "shard int, high binary, low binary, counts binary"

# Keys gathered before a run is sent: bounds a task's memory.
RUN_KEYS = 4_000_000


def shard_of(scrambled: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of the 64-bit space, numbered from 0 in ascending order."""
    return ((scrambled >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _pack(keys: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending keys as small steps of the upper half and the plain lower half,
    which compresses far better than the keys themselves."""
    high = (keys >> np.uint64(32)).astype(np.uint32)
    return np.diff(high, prepend=np.uint32(0)).tobytes(), keys.astype(np.uint32).tobytes()


def unpack(high: bytes, low: bytes) -> np.ndarray:
    """The keys of a run's row."""
    upper = np.cumsum(np.frombuffer(high, np.uint32), dtype=np.uint32).astype(np.uint64)
    return upper << np.uint64(32) | np.frombuffer(low, np.uint32)


def run_rows(keys: np.ndarray, counts: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """One row per shard for keys that are in ascending order."""
    order = np.argsort(shards, kind="stable")
    keys, counts, shards = keys[order], counts[order], shards[order]
    cuts = np.flatnonzero(np.diff(shards)) + 1
    rows = [(int(s[0]), *_pack(k), c.astype(np.uint64).tobytes()) for k, c, s in zip(np.split(keys, cuts), np.split(counts, cuts), np.split(shards, cuts)) if len(k)]
    columns = list(zip(*rows)) or [[], [], [], []]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["shard", "high", "low", "counts"])


def count_runs(keys: Iterable[np.ndarray], sharding: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count a task's keys and yield its runs."""
    waiting: list[np.ndarray] = []
    size = 0

    def flush() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return run_rows(found, counts, sharding(found))

    for part in keys:
        waiting.append(part)
        size += len(part)
        if size >= RUN_KEYS:
            yield flush()
            waiting, size = [], 0
    if size:
        yield flush()


def merge_runs(runs: DataFrame, shards: int, finish: Callable[[int, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Merge every shard's runs in the one task that owns it and pass the shard's
    distinct keys and total counts to `finish`, whose rows are returned."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, shard, pending = np.zeros(0, np.uint64), np.zeros(0, np.uint64), None, []

        def settle() -> None:
            nonlocal keys, counts
            keys, counts = add_up(np.concatenate([keys, *(k for k, _ in pending)]), np.concatenate([counts, *(c for _, c in pending)]))
            pending.clear()

        for batch in batches:
            for number, high, low, n in zip(*(batch.column(i).to_pylist() for i in range(4))):
                shard = number
                pending.append((unpack(high, low), np.frombuffer(n, np.uint64)))
                if sum(len(k) for k, _ in pending) > max(RUN_KEYS, len(keys)):
                    settle()
        if shard is not None:
            settle()
            yield from finish(shard, keys, counts)

    return runs.repartitionById(shards, "shard").mapInArrow(merge, schema)
