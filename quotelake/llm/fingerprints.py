"""Document fingerprints from prefix polynomial hashes.

A text's characters become two arrays of modular prefix sums. They give the
hash of any span in constant time, so any two spans can be compared for
equality, and the longest common extension of two positions is found by
binary search. A fingerprint is the hash of the whole text followed by the
smallest hashes of its short spans, which makes fingerprints of similar texts
alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import mix
from quotelake.session import shuffle_partitions

PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
SPAN = 16  # characters of the spans in a fingerprint
KEPT = 64  # span hashes in a fingerprint
DIGITS = 10  # hexadecimal digits of each

_tables: list[list[np.ndarray]] = []


def _powers(n: int) -> list[list[np.ndarray]]:
    """For each prime, the powers of the base and of its inverse up to n."""
    if not _tables or len(_tables[0][0]) <= n:
        fresh = []
        for prime in PRIMES:
            pair = []
            for base in (BASE, pow(BASE, -1, prime)):
                table = np.ones(1, np.uint64)
                while len(table) <= max(n, 1 << 16):
                    table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
                pair.append(table)
            fresh.append(pair)
        _tables[:] = fresh
    return _tables


class PrefixHashes:
    """Prefix arrays of one text, in characters."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.sums = []
        for prime, (powers, _) in zip(PRIMES, _powers(self.length)):
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(points * powers[: self.length] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per span; equal spans of any texts have equal hashes."""
        found = np.zeros(len(starts), np.uint64)
        for prime, sums, (_, inverses) in zip(PRIMES, self.sums, _powers(self.length)):
            p = np.uint64(prime)
            found = found << np.uint64(31) | (sums[ends] + p - sums[starts]) * inverses[starts] % p
        return found

    def span(self, start: int, end: int) -> int:
        found = 0
        for prime, sums, (_, inverses) in zip(PRIMES, self.sums, _powers(self.length)):
            found = found << 31 | (int(sums[end]) - int(sums[start])) * int(inverses[start]) % prime
        return found

    @cached_property
    def short_spans(self) -> np.ndarray:
        """Scrambled hashes of the spans of SPAN characters from each position on; a shorter text is one span."""
        starts = np.arange(max(self.length - SPAN, 0) + 1)
        return mix(self.spans(starts, np.minimum(starts + SPAN, self.length)))


def common_extension(one: PrefixHashes, i: int, other: PrefixHashes, j: int) -> int:
    """How many characters from position i of one text and j of the other agree."""
    low, high = 0, min(one.length - i, other.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        if one.span(i, i + middle) == other.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def _printed(length: int, whole: int, short_spans: np.ndarray) -> str:
    # The first few hashes nearly always hold enough different ones, and sort much faster than all.
    few = np.partition(short_spans, 2 * KEPT)[: 2 * KEPT] if len(short_spans) > 4 * KEPT else short_spans
    low = np.unique(few)
    if len(low) < KEPT and len(few) < len(short_spans):
        low = np.unique(short_spans)
    digits = low[:KEPT].astype(">u8").view(np.uint8).reshape(-1, 8)[:, : DIGITS // 2]
    return f"{length:x}-{whole:016x}-{digits.tobytes().hex()}"


def fingerprint(hashes: PrefixHashes) -> str:
    """Equal for equal texts only, up to a hash collision; an empty text has no span part."""
    n = hashes.length
    return _printed(n, hashes.span(0, n), hashes.short_spans if n else np.zeros(0, np.uint64))


def joined_fingerprint(one: PrefixHashes, kept: int, other: PrefixHashes, taken: int, text: str) -> str:
    """The fingerprint of `text`, which is the first `kept` characters of one text and the first `taken` of another.

    Only spans across the seam are hashed; the two texts have all others.
    """
    if min(kept, taken) < SPAN:
        return fingerprint(PrefixHashes(text))
    whole = 0
    for prime, start, end, (powers, _) in zip(PRIMES, one.sums, other.sums, _powers(one.length)):
        whole = whole << 31 | (int(start[kept]) + int(powers[kept]) * int(end[taken])) % prime
    seam = PrefixHashes(text[kept - SPAN + 1 : kept + SPAN - 1]).short_spans
    return _printed(kept + taken, whole, np.concatenate([one.short_spans[: kept - SPAN + 1], seam, other.short_spans[: taken - SPAN + 1]]))


def likeness(one: str, other: str) -> float:
    """Estimated share (0 to 1) of two texts' spans that both have, from their fingerprints."""
    if one == other:
        return 1.0
    spans = [{x[k : k + DIGITS] for k in range(0, len(x), DIGITS)} for x in (one.rsplit("-", 1)[1], other.rsplit("-", 1)[1])]
    lowest = sorted(spans[0] | spans[1])[:KEPT]
    return sum(x in spans[0] and x in spans[1] for x in lowest) / max(len(lowest), 1)


def map_with_next(docs: DataFrame, doc_id: str, function: Callable[[Iterator[tuple]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Give `function` (row, next row) pairs of (id, text) in descending order of id;
    the row after the last is the first.

    Ranges of ids are sorted in parallel. Each range also gets the first row of
    the next one, so every row meets its successor in the task that has it.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"), order.alias("order"), order.cast("double").alias("at"))
    parts = shuffle_partitions(spark)
    cuts = docs.agg(F.percentile_approx(order, [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(x) for x in cuts}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(rows).withColumn("range", -F.col("range").cast("int"))
    heads = sorted(ranged.groupBy("range").agg(F.max("order")).collect())  # one row per range
    if not heads:
        return spark.createDataFrame([], schema)
    before = spark.createDataFrame([(heads[k - 1][0], head) for k, (_, head) in enumerate(heads)], "range int, order long")
    guests = rows.join(F.broadcast(before), "order").select("range", "id", "text", "order", F.lit(True).alias("guest"))
    placed = ranged.select("range", "id", "text", "order", F.lit(False).alias("guest")).union(guests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple]:
            held = None
            for row in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
                if held:
                    yield held[:2], row[:2]
                held = row
                if row[2]:
                    return

        yield from function(pairs())
        for _ in batches:  # further rows with the same id as the next range's first
            pass

    numbered = placed.repartitionById(len(splits) - 1, -F.col("range")).sortWithinPartitions("guest", F.desc("order"), "text")
    return numbered.select("id", "text", "guest").mapInArrow(run, schema)


EDIT_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, common_start long"


def _edit_rows(pairs: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    names = [field.split()[0] for field in EDIT_SCHEMA.split(", ")]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) if k else pa.array(c, pa.int64()) for k, c in enumerate(zip(*rows))], names=names)

    following: tuple[PrefixHashes, str] | None = None
    for (number, text), (_, after) in pairs:
        hashes, own = following or (h := PrefixHashes(text), fingerprint(h))
        half = len(text) // 2
        kept, taken = len(text) - half, min(half, len(after))
        edited = text[:kept] + after[:taken]
        following = (h := PrefixHashes(after), fingerprint(h))
        changed_print = joined_fingerprint(hashes, kept, h, taken, edited)
        common = kept + common_extension(hashes, kept, h, 0)
        digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
        rows.append((number, len(text), digest, own, changed_print, likeness(own, changed_print), likeness(own, following[1]), common))
        if len(rows) == 1_000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last half (rounded
    down, in characters) is replaced by the start of the next document.

    The next document is the one with the next smaller id; the smallest is
    followed by the largest. Null texts are empty; null ids come last, and rows
    with equal ids are ordered by their text. `common_start` is the length of
    the longest common start of text and edited text.
    """
    return map_with_next(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), "doc_id", _edit_rows, EDIT_SCHEMA)
