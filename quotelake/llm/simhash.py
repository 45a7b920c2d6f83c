"""Near duplicates by SimHash: fingerprints that meet in the middle.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Two fingerprints that differ in at most 2 * HALF bits have a value between them
that is within HALF bits of both. So every fingerprint emits all its variants
within HALF bits, and equal variants bring together all linked fingerprints and
no others.

Variants are shuffled by their leading bits. A fingerprint is sent once to every
value of those bits within reach, with the bits already spent known from the
value itself; the task that owns the value makes the variants of the remaining
bits. That moves some dozens of numbers per fingerprint instead of 2,081, and the
number of leading bits grows with the input, so a task's share does not.

Equal fingerprints are merged before and share one node. Fingerprints that share a variant are
joined at once, so a crowd of near copies gives one link each and not one per pair.

Null and wordless texts have fingerprint zero and are linked like any other.
Rows with a null id keep their fingerprint and get the component of the others.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import components
from quotelake.llm.text import SPACED, add_columns, blocks, word_spans
from quotelake.session import fresh_dir

SEED = 42
HALF = 2
# Variants that one task compares at a time.
MEETING = 1_000_000

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The text with single spaces between words, start and end of every shingle in
    it, and each row's offsets into the shingles."""
    starts, ends, rows = word_spans(data, offsets)
    kept = SPACED[data]
    inner = np.ones(len(ends), bool)
    inner[rows[1:][np.diff(rows) > 0] - 1] = False
    kept[ends[inner]] = True
    text = _LOWERED[data]
    text[ends[inner]] = 32
    places = np.cumsum(kept)
    starts, ends = places[starts] - 1, places[ends - 1]

    per_row = np.diff(rows)
    shingles = np.where(per_row >= words, per_row - words + 1, np.minimum(per_row, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], shingles)
    last = first + np.repeat(np.minimum(per_row, words), shingles) - 1
    return text[kept].tobytes(), starts[first], ends[last], bounds


def fingerprints(column: pa.Array, words: int = 4) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; repeated shingles vote each time."""
    found = [np.zeros(0, np.uint64)]
    digest = xxhash.xxh64_intdigest
    for _, _, data, offsets in blocks(column):
        text, starts, ends, bounds = _shingles(data, offsets, words)
        hashes = np.fromiter((digest(text[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
        votes = np.zeros((len(offsets) - 1, 64), np.int64)
        filled = np.flatnonzero(np.diff(bounds))
        for bit in range(64 if len(filled) else 0):
            votes[filled, bit] = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), bounds[:-1][filled])
        over = votes * 2 > np.diff(bounds)[:, None]
        found.append(np.packbits(over, axis=1, bitorder="little").view("<u8").reshape(-1))
    return np.concatenate(found)


@cache
def _masks(bits: int, flips: int) -> np.ndarray:
    """All numbers of `bits` bits with at most `flips` of them set."""
    values = [sum(1 << bit for bit in chosen) for n in range(flips + 1) for chosen in combinations(range(bits), n)]
    return np.array(values, np.uint64)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the smallest node that the links a-b connect it to."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
    return root


def _meet(prints: np.ndarray, spent: np.ndarray, low: int, half: int, meeting: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between places in `prints` that share a variant of their `low` last bits,
    when `spent` of `half` flips are used up. Large sets are taken apart by further bits."""
    sizes = [len(_masks(low, flips)) if low else 1 for flips in range(half + 1)]
    if low > 8 and len(prints) > 1 and sum(sizes[half - s] * int((spent == s).sum()) for s in range(half + 1)) > 2 * meeting:
        links = []
        tops = (prints >> np.uint64(low - 4)) & np.uint64(15)
        for value in range(16):
            total = spent + np.bitwise_count(tops ^ np.uint64(value))
            near = np.flatnonzero(total <= half)
            a, b = _meet(prints[near], total[near], low - 4, half, meeting)
            links.append((near[a], near[b]))
        return tuple(np.concatenate(side) for side in zip(*links))
    last = prints & np.uint64((1 << low) - 1)
    keys, owners = [], []
    for used in range(half + 1):
        here = np.flatnonzero(spent == used)
        masks = _masks(low, half - used)
        keys.append((last[here][:, None] ^ masks).reshape(-1))
        owners.append(np.repeat(here, len(masks)))
    key, owner = np.concatenate(keys), np.concatenate(owners)
    ordered = np.sort(key)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(again, key), len(again) - 1)
    shared = np.flatnonzero(again[at] == key)
    order = shared[np.argsort(at[shared], kind="stable")]
    same = at[order][1:] == at[order][:-1]
    return owner[order][:-1][same], owner[order][1:][same]


def links(prints: DataFrame, half: int = HALF, meeting: int = MEETING) -> DataFrame:
    """Links (a, b) that connect all of the distinct `fingerprint` values which chains of
    steps of at most 2 * half bits connect."""
    total = prints.count()
    variants = len(_masks(64, half))
    lead = int(np.clip(np.ceil(np.log2(max(total * variants / meeting, 1))), 1, 24))
    low = 64 - lead
    flips = _masks(lead, half)

    def send(batches):
        for batch in batches:
            own = np.asarray(batch.column(0)).view(np.uint64)
            groups = ((own >> np.uint64(low))[:, None] ^ flips).reshape(-1)
            order = np.argsort(groups, kind="stable")
            cuts = np.flatnonzero(np.diff(groups[order])) + 1
            sent = own[order // len(flips)]
            names = groups[order][np.concatenate([[0], cuts])] if len(order) else groups
            parts = np.split(sent, cuts) if len(order) else []
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], names=["lead", "prints"])

    def join(key: tuple, table: pa.Table) -> pa.Table:
        here = np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("prints").to_pylist()])
        spent = np.bitwise_count((here >> np.uint64(low)) ^ np.uint64(key[0].as_py())).astype(np.int64)
        a, b = _meet(here, spent, low, half, meeting)
        if (np.bitwise_count(here[a] ^ here[b]) > 2 * half).any():
            raise ValueError("fingerprints met that are too far apart")
        root = _roots(len(here), a, b)
        moved = np.flatnonzero(root != np.arange(len(here)))
        return pa.table({"a": here[moved].view(np.int64), "b": here[root[moved]].view(np.int64)})

    return prints.select("fingerprint").mapInArrow(send, "lead int, prints binary").groupBy("lead").applyInArrow(join, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, words: int = 4, half: int = HALF, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id within reach over steps of at most 2 * half differing bits."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "simhash")
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    add_columns(narrow, "text", "fingerprint long", lambda texts: [pa.array(fingerprints(texts, words).view(np.int64))]).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    linked = components(links(distinct, half)).toDF("fingerprint", "component")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
