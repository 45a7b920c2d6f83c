"""Approximate nearest neighbours by cross-polytope hashing.

A hash turns unit vectors with a fast pseudo-rotation (three rounds of random
signs and a Hadamard transform) and assigns them to the nearest signed axis.
Each table combines several hashes, one more for every tenfold number of
vectors. A query probes all buckets whose axes lie close enough to its own
rotated coordinates, so a clear match in one hash makes up for a doubtful one
in another. Every vector found is ranked by its exact distance.

The vectors lie in blocks, each with its own tables, and every query visits
all blocks; vectors are shuffled once, however many tables there are. A query
that finds too few neighbours is compared with every vector.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part. Null ids take no part either. Rows that
repeat an id and its vector count once. An empty table has no neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

TABLES = 8
# Vectors, and queries, that meet in one task.
BLOCK_ROWS = 4_000
# Components held at once while distances are measured.
BLOCK_VALUES = 1 << 22


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The transform of every row; the width is a power of two."""
    width = x.shape[1]
    step = 1
    while step < width:
        pairs = x.reshape(len(x), width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def rotations(vectors: np.ndarray, hashes: int) -> Iterator[np.ndarray]:
    """The unit vectors under one pseudo-rotation after another: rows x width each."""
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    unit = np.zeros((len(vectors), width))
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    unit[:, : vectors.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    for rounds in np.random.default_rng(23).choice([-1.0, 1.0], (hashes, 3, width)):
        x = unit
        for flips in rounds:
            x = _hadamard(x * flips)
        yield x


def hashes_per_table(rows: int) -> int:
    """Two below 10,000 vectors, and one more for each further digit."""
    return max(2, len(str(rows)) - 2)


def reach(hashes: int) -> float:
    """How close a bucket's axes must lie to a query for it to be probed, in standard
    deviations of the closeness of unrelated vectors. It grows with the hashes, as
    related vectors then stand out more."""
    return 1.2 + 0.3 * hashes


def buckets(vectors: np.ndarray, hashes: int) -> np.ndarray:
    """The nearest signed axis of every vector under each hash of each table."""
    found = np.zeros((TABLES * hashes, len(vectors)), np.int32)
    for k, turned in enumerate(rotations(vectors, TABLES * hashes)):
        axis = np.abs(turned).argmax(axis=1)
        found[k] = np.where(turned[np.arange(len(turned)), axis] < 0, axis + turned.shape[1], axis)
    return found


def probed(queries: np.ndarray, members: np.ndarray, hashes: int) -> np.ndarray:
    """Whether each query (row) probes a bucket that holds each member (column), given
    the queries' vectors and the members' `buckets`."""
    hit = np.zeros((len(queries), members.shape[1]), bool)
    close = np.zeros(hit.shape, np.float32)
    for k, turned in enumerate(rotations(queries, TABLES * hashes)):
        axes = np.concatenate([turned, -turned], axis=1).astype(np.float32)
        close += np.take(axes, members[k], axis=1)
        if k % hashes == hashes - 1:
            hit |= close >= reach(hashes) * np.sqrt(hashes / turned.shape[1])
            close[:] = 0
    return hit


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest_in_block(k: int, hashes: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The `k` nearest members of a block for each query; without `hashes` all are compared."""

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(asked):
            names, members = block.column("id").to_numpy(), _matrix(block.column("vector"))
            query_ids, queries = asked.column("query_id").to_numpy(), _matrix(asked.column("query"))
            held = buckets(members, hashes) if hashes else None
            step = max(1, BLOCK_VALUES // members.size)
            for first in range(0, len(queries), step):
                some, own = queries[first : first + step], query_ids[first : first + step]
                hit = own[:, None] != names
                if hashes:
                    hit &= probed(some, held, hashes)
                who, which = np.nonzero(hit)
                away = np.sqrt(np.square(members[which] - some[who]).sum(axis=1))
                order = np.lexsort([names[which], away, who])
                who, near, away = who[order], names[which][order], away[order]
                fresh = np.append(True, (who[1:] != who[:-1]) | (near[1:] != near[:-1]) | (away[1:] != away[:-1]))[: len(who)]
                who, near, away = who[fresh], near[fresh], away[fresh]
                best = np.arange(len(who)) - np.searchsorted(who, who) < k
                found.append((own[who[best]], near[best], away[best]))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], (np.concatenate(x) for x in zip(*found)))))

    return run


def _search(members: DataFrame, asked: DataFrame, rows: int, queries: int, k: int, hashes: int | None) -> DataFrame:
    """(query_id, best): up to `k` neighbours found for every query, nearest first."""
    blocks, shares = (max(1, -(-n // BLOCK_ROWS)) for n in (rows, queries))
    position = F.monotonically_increasing_id()
    left = members.select((position % blocks).cast("int").alias("block"), "id", "vector")
    left = left.select("block", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "id", "vector")
    right = asked.select((position % shares).cast("int").alias("share"), F.col("id").alias("query_id"), F.col("vector").alias("query"))
    right = right.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "share", "query_id", "query")
    pairs = left.groupBy("block", "share").cogroup(right.groupBy("block", "share"))
    found = pairs.applyInArrow(_nearest_in_block(k, hashes), "query_id long, vec_id long, score double")
    # A query has at most k rows from each block.
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` nearest other vectors of every row for which `queries` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance of
    the original vectors in double precision; ties go to the smaller vec_id. All
    others are returned where there are fewer than `k`.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "neighbours")
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.where(F.col(vec_id).isNotNull() & usable).select(F.col(vec_id).cast("long").alias("id"), values.alias("vector"), queries.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("asked")).orderBy(F.desc("rows"), "n").first()
    size, total, asking = (length.n, length.rows, length.asked) if length else (0, 0, 0)
    rows = rows.where(F.size("vector") == size)
    asked = rows.where("asks")
    _search(rows, asked, total, asking, k, hashes_per_table(total)).write.parquet(f"{folder}/found")
    best = spark.read.parquet(f"{folder}/found")
    enough = best.where(F.size("best") == k)
    short = asked.join(enough.select(F.col("query_id").alias("id")), "id", "left_anti")
    missing = short.count()
    if missing:
        best = enough.union(_search(rows, short, total, missing, k, None))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
