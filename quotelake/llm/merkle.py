"""A Merkle manifest of documents: one root that every document can be checked against.

Each source's documents form a tree of their own, in order of their id, and the
sources' roots form one tree above them. A parent is the SHA-256 of up to FAN
children. While a parent is hashed, a copy of the hash state before each
child is kept. A changed document is folded into the root by resuming that state
with the new child and the siblings to its right, never hashing those to its left again.

Spark cuts every tree into subtrees of `levels` levels, each hashed within one task;
their roots are the leaves of the next cut. So a tree of any size takes a few
rounds, no task holds more than FAN ** levels leaves, and texts never leave their
partition: only their digests are shuffled.

Nulls in any column have a form of their own. Rows with equal ids are ordered by
their digest, a null id comes first.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import fresh_dir, shuffle_partitions

FAN = 3
LEVELS = 7

# Above a node: the digests left and right of it at each level up to the root.
ABOVE = "above array<struct<left: string, right: string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as byte count, colon and text, or `-` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """The nodes of a subtree level by level, with the hash state before every child."""

    def __init__(self, leaves: list[bytes], levels: int):
        self.rows, self.states = [leaves], []
        for _ in range(levels):
            states, above = [], []
            for first in range(0, len(self.rows[-1]), FAN):
                state = sha256()
                for child in self.rows[-1][first : first + FAN]:
                    states.append(state.copy())
                    state.update(child)
                above.append(state.hexdigest().encode())
            self.states.append(states)
            self.rows.append(above)

    def siblings(self, at: int) -> list[tuple[bytes, bytes]]:
        """Digests left and right of a leaf's ancestors, from the leaf up."""
        found = []
        for row in self.rows[:-1]:
            first = at - at % FAN
            found.append((b"".join(row[first:at]), b"".join(row[at + 1 : first + FAN])))
            at //= FAN
        return found

    def folded(self, at: int, leaf: bytes) -> bytes:
        """The root when the leaf at `at` is replaced."""
        for row, states in zip(self.rows, self.states):
            state = states[at].copy()
            state.update(leaf + b"".join(row[at + 1 : at - at % FAN + FAN]))
            leaf, at = state.hexdigest().encode(), at // FAN
        return leaf


def _ordered(table: pa.Table, levels: int) -> tuple[pa.Table, Subtree]:
    """One subtree's leaves in order, and the subtree: as high as its tree, `levels` at most."""
    table = table.sort_by("place")
    size = table.column("size")[0].as_py()
    height = next((n for n in range(levels) if FAN**n >= size), levels)
    return table, Subtree([x.encode() for x in table.column("digest").to_pylist()], height)


def with_places(rows: DataFrame, folder: str, order: Sequence[str]) -> DataFrame:
    """Add each row's `place` in its `tree` (from 0, by `order`) and the tree's `size`.

    Rows are ranged over tasks and numbered there; a tree's rows in earlier ranges are
    added from a table with one row per tree and range.
    """
    parts = shuffle_partitions(rows.sparkSession)
    ranged = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    ranged.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).write.parquet(folder)
    numbered = rows.sparkSession.read.parquet(folder)
    runs = numbered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")
    shifts = runs.select("tree", "part", earlier.alias("shift"), F.sum("n").over(whole).alias("size"))
    return numbered.join(shifts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _cut(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("chunk", F.floor(F.col("place") / FAN**levels))


def rise(leaves: DataFrame, folder: str, levels: int = LEVELS) -> list[DataFrame]:
    """The leaves (tree, place, digest, size) and above them the roots of their subtrees,
    round by round, up to one root per tree."""

    def root(key: tuple, table: pa.Table) -> pa.Table:
        table, subtree = _ordered(table, levels)
        size = -(-table.column("size")[0].as_py() // FAN**levels)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "digest": [subtree.rows[-1][0].decode()], "size": [size]})

    rounds = [leaves.select("tree", "place", "digest", "size")]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        path = f"{folder}/{len(rounds)}"
        _cut(rounds[-1], levels).groupBy("tree", "chunk").applyInArrow(root, "tree string, place long, digest string, size long").write.parquet(path)
        rounds.append(leaves.sparkSession.read.parquet(path))
    return rounds


def descend(rounds: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """What lies above each node of the lowest of `rounds`, given it for every tree's root
    as (tree, place, above)."""

    def extend(nodes: pa.Table, roots: pa.Table) -> pa.Table:
        nodes, subtree = _ordered(nodes, levels)
        rest = roots.column("above")[0].as_py()
        paths = [[{"left": a.decode(), "right": b.decode()} for a, b in subtree.siblings(k)] + rest for k in range(len(nodes))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"), "above": pa.array(paths, kind)})

    for nodes in reversed(rounds):
        roots = above.withColumnRenamed("place", "chunk").groupBy("tree", "chunk")
        above = _cut(nodes, levels).groupBy("tree", "chunk").cogroup(roots).applyInArrow(extend, f"tree string, place long, {ABOVE}")
    return above


def verify(docs: DataFrame, received: Column, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), source: str = "source", doc_id: str = "doc_id", text: str = "text", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of `docs` and check the texts as `received` against it.

    Returns doc_id, leaf, subroot (of the source), root, proof_sha256 (of the siblings from
    the leaf to the root), folded_root (with the received text) and verified.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "manifest")
    told = leaf_digest([received if name == text else F.col(name) for name in columns])
    # Null sources come first and differ from empty ones.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(doc_id).alias("doc_id"), leaf_digest([F.col(name) for name in columns]).alias("digest"), told.alias("told"))
    leaves = with_places(leaves, f"{folder}/leaves", ["doc_id", "digest"])
    rounds = rise(leaves, f"{folder}/sources", levels)

    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    subroots = with_places(subroots, f"{folder}/subroots", ["source"])
    tops = rise(subroots, f"{folder}/top", levels)
    root = tops[-1].select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("place"), F.array().cast(ABOVE.split(" ", 1)[1]).alias("above"))
    found = descend(tops[:-1], root, levels).join(subroots.select("place", "source"), "place")
    descend(rounds[1:-1], found.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "above"), levels).write.parquet(f"{folder}/above")
    above = spark.read.parquet(f"{folder}/above").withColumnRenamed("place", "chunk")
    top = tops[-1].first()
    ends = subroots.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), F.lit(top and top.digest).cast("string").alias("root"))

    def fold(rows: pa.Table, roots: pa.Table) -> pa.Table:
        rows, subtree = _ordered(rows, levels)
        higher = [(x["left"].encode(), x["right"].encode()) for x in roots.column("above")[0].as_py()]
        states = [(sha256(left), right) for left, right in higher]
        rest = b"".join(left + right for left, right in higher)
        proofs, folded = [], []
        for at, leaf in enumerate(rows.column("told").to_pylist()):
            proofs.append(sha256(b"".join(a + b for a, b in subtree.siblings(at)) + rest).hexdigest())
            node = subtree.folded(at, leaf.encode())
            for before, right in states:
                state = before.copy()
                state.update(node + right)
                node = state.hexdigest().encode()
            folded.append(node.decode())
        same = {name: pa.array([roots.column(name)[0].as_py()] * len(rows), pa.string()) for name in ("subroot", "root")}
        return pa.table({"doc_id": rows.column("doc_id"), "leaf": rows.column("digest"), **same, "proof_sha256": proofs, "folded_root": folded})

    kind = docs.schema[doc_id].dataType.simpleString()
    checked = _cut(leaves, levels).groupBy("tree", "chunk").cogroup(above.join(ends, "tree").groupBy("tree", "chunk"))
    result = checked.applyInArrow(fold, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
