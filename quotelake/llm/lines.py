"""Removing repeated and nearly repeated lines across documents.

Lines within a small edit distance are found by a segment-partition join: of
two lines within `EDITS` edits, one of the `EDITS` + 1 equal segments of the
shorter one occurs unchanged in the longer one, near its old place. Segments
are indexed by line length and number, and each line probes the few substrings
that can match by length and position. Lines that meet at a key are compared, each
until an earlier one is found, with a banded bit-parallel edit distance.

Equal lines are one line from the start, so a line in a third of all documents
costs as much as any other. Edits count in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.runs import RUN_SCHEMA, run_rows, shard_of, unpack
from quotelake.llm.text import blocks, byte_sums, hashes_between, mix, span_hashes
from quotelake.session import fresh_dir, shuffle_partitions

EDITS = 2
# Shorter lines (headings, list items, closings) are left alone.
LEAST_BYTES = 30
# Lines whose ids may be broadcast: 16 MB of them.
BROADCAST_LINES = 2_000_000


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, document and number of every line of at least LEAST_BYTES."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort([starts, row])
    starts, row = starts[order], row[order]
    first = np.searchsorted(row, np.arange(len(offsets) - 1))
    number = np.arange(len(row)) - first[row]
    ends = np.append(starts[1:] - 1, offsets[-1])
    last = np.append(row[1:] != row[:-1], True)
    ends[last] = offsets[1:][row[last]]
    long = ends - starts >= LEAST_BYTES
    return starts[long], ends[long], row[long], number[long]


def _names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A line's name in all tables: an even 64-bit hash of its bytes."""
    return (span_hashes(data, starts, ends, fold=False) & ~np.uint64(1)).view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in blocks(batch.column(2)):
            starts, ends, row, number = _lines(data, offsets)
            own = [batch.column(k).slice(first, end - first).take(pa.array(row)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(number.astype(np.int32)), pa.array(_names(data, starts, ends))], names=["id", "key", "number", "line"])


def segments(length: np.ndarray) -> np.ndarray:
    """Bounds of the segments of lines of the given lengths: rows x (EDITS + 2)."""
    return length[:, None] * np.arange(EDITS + 2) // (EDITS + 1)


def segment_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line index, key, whether it probes) for every indexed segment and probed substring."""
    lengths = ends - starts
    every = np.arange(len(starts))

    def keys(which: np.ndarray, at: np.ndarray, size: np.ndarray, of_length: np.ndarray, segment: int) -> np.ndarray:
        place = (of_length * (EDITS + 1) + segment).astype(np.uint64)
        return mix(hashes_between(sums, starts[which] + at, starts[which] + at + size) ^ mix(place))

    found = []
    for segment in range(EDITS + 1):
        bounds = segments(lengths)
        at, size = bounds[:, segment], bounds[:, segment + 1] - bounds[:, segment]
        found.append((every, keys(every, at, size, lengths, segment), np.zeros(len(every), bool)))
        for shorter in range(EDITS + 1):
            other = lengths - shorter
            which = np.flatnonzero(other >= LEAST_BYTES)
            bounds = segments(other[which])
            at, size = bounds[:, segment], bounds[:, segment + 1] - bounds[:, segment]
            # Before the segment at most `segment` edits can lie, after it at most the
            # rest; both bounds hold at once, which leaves few shifts.
            for shift in range(-EDITS, EDITS + 1):
                if abs(shift) > segment or abs(shift - shorter) > EDITS - segment:
                    continue
                moved = at + shift
                fits = (moved >= 0) & (moved + size <= lengths[which])
                some = which[fits]
                found.append((some, keys(some, moved[fits], size[fits], other[some], segment), np.ones(len(some), bool)))
    return tuple(np.concatenate(x) for x in zip(*found))


def within_edits(one: bytes, other: bytes, edits: int = EDITS) -> bool:
    """Whether the edit distance is at most `edits`, by bit-parallel steps over the
    diagonals that can matter."""
    if abs(len(one) - len(other)) > edits:
        return False
    places: dict[int, int] = {}
    for k, byte in enumerate(one):
        places[byte] = places.get(byte, 0) | 1 << (k + edits)
    full = (1 << (2 * edits + 1)) - 1
    # levels[d] has a bit per diagonal reached with at most d edits.
    levels = [((1 << (d + 1)) - 1) << edits for d in range(edits + 1)]
    for k, byte in enumerate(other):
        equal = places.get(byte, 0) >> k & full
        above = fresh = 0
        for d, level in enumerate(levels):
            reached = level & equal
            if d:
                reached |= above | above >> 1 | fresh << 1
            above, fresh = level, reached & full
            levels[d] = fresh
        if not fresh:
            return False
    return bool(levels[edits] >> (len(one) - len(other) + edits) & 1)


def _differ_little(one: bytes, other: bytes) -> bool:
    """`within_edits` on what is left between the common start and end."""
    for step in (1, -1):
        x, y = (np.frombuffer(b, np.uint8)[::step] for b in (one, other))
        n = min(len(x), len(y))
        apart = np.flatnonzero(x[:n] != y[:n])[:1]
        same = int(apart[0]) if len(apart) else n
        one, other = (b[same:] if step == 1 else b[: len(b) - same] for b in (one, other))
    return within_edits(one, other)


def _keyed(shards: int):
    """Sorted runs of segment keys, each with its line; the lowest bit marks a probe."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                starts, ends, _, _ = _lines(data, offsets)
                sums = byte_sums(data, fold=False)
                hashes, once = np.unique(hashes_between(sums, starts, ends), return_index=True)
                which, keys, probes = segment_keys(sums, starts[once], ends[once])
                order = np.argsort(keys)
                keys, lines = keys[order], (hashes[which] & ~np.uint64(1) | probes)[order]
                yield run_rows(keys, lines, shard_of(keys, shards))

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For segment keys where different lines meet: each line and whether it is indexed (1),
    probes (2) or both (3)."""
    runs = [(unpack(high, low), np.frombuffer(lines, np.uint64)) for b in batches for high, low, lines in zip(*(b.column(k).to_pylist() for k in (1, 2, 3)))]
    if not runs:
        return
    keys, lines = (np.concatenate(x) for x in zip(*runs))
    order = np.lexsort([lines, keys])
    keys, lines = keys[order], lines[order]
    names, roles = lines & ~np.uint64(1), (lines & np.uint64(1)).astype(np.int32) + 1
    entry = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])))
    keys, names, roles = keys[entry], names[entry], np.bitwise_or.reduceat(roles, entry)
    group = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(group, len(keys)))
    kept = np.repeat((sizes > 1) & (np.bitwise_or.reduceat(roles, group) == 3), sizes)
    yield pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(names[kept].view(np.int64)), pa.array(roles[kept])], names=["segment", "line", "role"])


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that have an earlier one within EDITS edits, from rows (segment, line, role,
    text) sorted by segment and first occurrence. A line is compared until one is found."""
    segment, earlier, later = None, [], set()
    for batch in batches:
        for key, line, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if key != segment:
                segment, earlier = key, []
            if line not in later and any((role | other) == 3 and _differ_little(text, before) for other, before in earlier):
                later.add(line)
            earlier.append((role, text))
    yield pa.RecordBatch.from_arrays([pa.array(sorted(later), pa.int64())], names=["line"])


def _texts_of(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, text) of the wanted lines."""
    few = lines.count() <= BROADCAST_LINES
    shared = docs.sparkSession.sparkContext.broadcast(np.sort([r.line for r in lines.collect()]) if few else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                starts, ends, _, _ = _lines(data, offsets)
                hashes, once = np.unique(_names(data, starts, ends), return_index=True)
                if shared.value is not None:
                    asked = np.isin(hashes, shared.value)
                    hashes, once = hashes[asked], once[asked]
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(starts[once].tolist(), ends[once].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(texts, pa.binary())], names=["line", "text"])

    found = docs.select("text").mapInArrow(run, "line long, text binary")
    return (found if few else found.join(lines, "line", "left_semi")).dropDuplicates(["line"])


def later_near_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The distinct lines of `docs` (text) that have one within EDITS edits which occurs
    earlier. `firsts` holds the place (first) where each line first occurs."""
    spark = docs.sparkSession
    folder, shards = fresh_dir(spark, "near-lines"), shuffle_partitions(spark)
    met = docs.select("text").mapInArrow(_keyed(shards), RUN_SCHEMA).repartitionById(shards, "shard").mapInArrow(_meetings, "segment long, line long, role int")
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    texts = _texts_of(docs, met.select("line").distinct())
    rows = met.join(texts.join(firsts.select("line", "first"), "line"), "line").select("segment", "line", "role", "text", "first")
    return rows.repartition("segment").sortWithinPartitions("segment", "first").mapInArrow(_later_lines, "line long").distinct()


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with every line of 30 bytes or more kept only where it first occurs.

    First means the smallest document id, then the earliest line. A line also goes
    if one within two edits of it occurs first. Rows that agree in id and text
    are one document and lose the same lines; a null text stays null. Adds
    `removed_lines`, the number of lines taken out.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "lines")
    key = F.xxhash64(doc_id, text)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), key.alias("key"), F.col(text).alias("text"))
    texts.mapInArrow(_occurrences, "id long, key long, number int, line long").write.parquet(f"{folder}/occurrences")
    found = spark.read.parquet(f"{folder}/occurrences")

    place = F.struct("id", "key", "number")
    firsts = found.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    later = later_near_lines(texts, firsts).withColumn("later", F.lit(True))
    repeated = firsts.join(later, "line", "left").where("n > 1 or later")
    extra = found.join(repeated, "line").where(F.col("later").isNotNull() | (place != F.col("first")))
    removed = extra.groupBy(F.col("key").alias("_key")).agg(F.collect_set("number").alias("_removed"))

    kept = F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("_removed", k))
    joined = docs.withColumn("_key", key).join(removed, "_key", "left")
    cleaned = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({text: cleaned, "removed_lines": F.coalesce(F.size("_removed"), F.lit(0))}).drop("_key", "_removed")
