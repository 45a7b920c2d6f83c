"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document's set of word shingles gets several short MinHash sequences,
one per tree. A tree is the sorted order of its sequences: documents that
share a longer prefix stand closer together, so a crowded region is searched
to a greater depth than a thin one without any setting for it. Neighbours in
the trees become candidates, and links are confirmed on the full sets.

Documents with equal sets are one node from the start, so a group of copies
of any size costs one comparison. Links are confirmed in three waves: each
node's best candidate; every candidate between nodes still in different
groups; and, for nodes in regions too crowded to meet everyone near them,
all partners that an exact prefix-filter join leaves possible.

That join orders shingles from rare to common. Sets that are alike enough must
share a shingle among the first few of each, so a passage that a whole crowd
shares brings no one together.

Null and wordless texts have an empty set and are linked with nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import components
from quotelake.llm.model_files import load, save
from quotelake.llm.runs import RUN_SCHEMA, count_runs, merge_runs, shard_of
from quotelake.llm.text import blocks, mix, span_hashes, word_spans
from quotelake.session import fresh_dir, shuffle_partitions

TREES = 16
DEPTH = 4
# Sorted neighbours each document is paired with in a tree, and the prefix they must share.
# Documents that share the prefix with more are searched exactly.
NEIGHBOURS = 4
SHARED = 2
# Nodes of one side in a block of the comparison within groups.
BLOCK_NODES = 500
# Size of the filter that keeps most texts without a candidate from being shuffled (4 MB).
FILTER_BITS = 1 << 25

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text with fewer
    words than a shingle has its whole sequence as the only one."""
    for _, _, data, offsets in blocks(column):
        starts, ends, rows = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        joined = hashes.copy()
        for k in range(1, words):
            joined[:-k] = mix(joined[:-k] * _STEP + hashes[k:])
        for first, end in zip(rows[:-1], rows[1:]):
            if end - first >= words:
                yield np.unique(joined[first : end - words + 1])
            elif end > first:
                whole = hashes[first : first + 1]
                for k in range(first + 1, end):
                    whole = mix(whole * _STEP + hashes[k])
                yield whole
            else:
                yield hashes[:0]


def _signed(words: int):
    """Rows of (id, set size, set identity, one sequence per tree)."""
    factors = np.random.default_rng(11).integers(1, 2**64, TREES * DEPTH, np.uint64) | np.uint64(1)

    def sign(sets: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        sizes = np.array([len(s) for s in sets])
        filled = np.flatnonzero(sizes)
        least = np.zeros((len(sets), TREES * DEPTH), ">u4")
        identity = np.zeros((len(sets), 2), np.int64)
        if len(filled):
            every = np.concatenate([sets[i] for i in filled])
            first = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
            for k, factor in enumerate(factors):
                least[filled, k] = np.minimum.reduceat((every * factor) >> np.uint64(32), first)
            identity[filled, 0] = np.add.reduceat(every, first).view(np.int64)
            identity[filled, 1] = np.add.reduceat(mix(every ^ _STEP), first).view(np.int64)
        return sizes, identity, least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: list[np.ndarray] = []
            at = held = 0
            for k, found in enumerate(shingle_sets(batch.column(1), words), 1):
                waiting.append(found)
                held += len(found)
                if held > 500_000 or k == len(batch):
                    sizes, identity, least = sign(waiting)
                    trees = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * DEPTH), len(waiting) * TREES, [None, pa.py_buffer(least.tobytes())]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(at, len(waiting)),
                            pa.array(sizes, pa.int64()),
                            pa.array(identity[:, 0]),
                            pa.array(identity[:, 1]),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(waiting) + 1) * TREES, pa.int32()), trees),
                        ],
                        names=["id", "size", "set_a", "set_b", "trees"],
                    )
                    at, held, waiting = at + len(waiting), 0, []

    return run


def _sorted_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes close together in a tree's order, with the depth they share.

    A node paired with itself may share the prefix with nodes farther away, or
    in the next partition.
    """
    reach = NEIGHBOURS + 1
    tail: list[np.ndarray] | None = None
    opening = reach

    def rows(one: np.ndarray, other: np.ndarray, depth: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other)), pa.array(depth.astype(np.int64))], names=["a", "b", "depth"])

    for batch in batches:
        if not len(batch):
            continue
        tree, ids = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        order = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, DEPTH)
        edge = ids[:opening]
        opening -= len(edge)
        if tail is not None:
            tree, order, ids = (np.concatenate([t, x]) for t, x in zip(tail, (tree, order, ids)))
        carried = len(tail[0]) if tail is not None else 0
        pairs = [(edge, edge, np.zeros(len(edge)))]
        for k in range(1, min(reach, len(ids) - 1) + 1):
            later = np.arange(max(carried, k), len(ids))
            same = (order[later] == order[later - k]) & (tree[later] == tree[later - k])[:, None]
            depth = np.minimum.accumulate(same, axis=1).sum(axis=1)
            close = later[depth >= SHARED]
            if k < reach:
                pairs.append((ids[close], ids[close - k], depth[depth >= SHARED]))
            else:
                unmet = np.unique(ids[np.concatenate([close, close - k])])
                pairs.append((unmet, unmet, np.zeros(len(unmet))))
        tail = [x[-reach:] for x in (tree, order, ids)]
        yield rows(*(np.concatenate(x) for x in zip(*pairs)))
    if tail is not None:
        yield rows(tail[2], tail[2], np.zeros(len(tail[2])))


def _probably_in(ids: DataFrame, column: str) -> Column:
    """Whether `column` is among the ids: true for all of them and for a few other values.

    The filter has a fixed size, so every task can have it.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    marked = ids.select((place(ids.columns[0]) + 1).alias("place"))
    parts = marked.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        found = np.frombuffer(row.bits, np.uint8)
        bits[(row.part - 1) * len(found) : row.part * len(found)] = found

    @F.arrow_udf("boolean")
    def marked_at(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return marked_at(place(column))


@contextmanager
def _stored_by_id(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """The rows, written in buckets of their id, so that joins on it don't shuffle them again."""
    spark, name = rows.sparkSession, f"sets_{uuid.uuid4().hex}"
    rows.write.bucketBy(shuffle_partitions(spark), "id").format("parquet").option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        # Only the name goes: the files belong to the folder of the run.
        spark.sql(f"DROP TABLE {name}")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, found in enumerate(shingle_sets(batch.column(1), words)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), pa.array([found.view(np.int64)], pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with the sizes of their full sets' intersection and union."""
    both = pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return shared.select("a", "b", "shared", (F.col("total") - F.col("shared")).alias("union"))


def _at_least(percent: int):
    return F.lit(100) * F.col("shared") >= F.lit(percent) * F.col("union")


def _block_links(percent: int):
    """Compare every visitor of a block with every member through the members' index."""

    def run(table: pa.Table) -> pa.Table:
        visits = table.column("visits").to_numpy()
        ids, sets = table.column("id").to_numpy(), table.column("shingles").combine_chunks()
        sizes, values = sets.value_lengths().to_numpy(), sets.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        indexed = ~visits[owner]
        order = np.argsort(values[indexed], kind="stable")
        keys, owners = values[indexed][order], owner[indexed][order]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        one, other = [], []
        for v in np.flatnonzero(visits):
            wanted = values[bounds[v] : bounds[v + 1]]
            first, end = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            hits = np.repeat(first - np.concatenate([[0], np.cumsum(end - first)[:-1]]), end - first) + np.arange((end - first).sum())
            shared = np.bincount(owners[hits], minlength=len(ids))
            linked = np.flatnonzero((100 * shared >= percent * (sizes[v] + sizes - shared)) & ~visits)
            one.append(np.full(len(linked[:1]), ids[v]))
            other.append(ids[linked[:1]])
        empty = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([empty, *one]), "b": np.concatenate([empty, *other])})

    return run


def _links_into_groups(visits: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links from nodes (id) to any member of the groups (component) they visit.

    Nodes and members meet in blocks of bounded size, and one link per node and
    block is returned, which is all that joining the groups takes.
    """
    members = groups.join(visits.select("component").distinct(), "component", "left_semi")
    blocks_of = lambda rows, name: rows.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias(name))
    counts = blocks_of(members, "m").join(blocks_of(visits, "v"), "component")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    met = (
        members.join(counts, "component").select("id", "component", part("m").alias("row"), every("v").alias("column"), F.lit(False).alias("visits"))
    ).union(visits.join(counts, "component").select("id", "component", every("m").alias("row"), part("v").alias("column"), F.lit(True).alias("visits")))
    return met.join(sets, "id").groupBy("component", "row", "column").applyInArrow(_block_links(percent), "a long, b long")


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, id, size, slack) for the first shingles of each set, from rare to common.

    Two sets that are alike at `percent` have a first common shingle where the
    slack of each is at least `percent` times the other's size. Shingles of a
    single set are left out.
    """
    folder, shards = fresh_dir(sets.sparkSession, "shingle-counts"), shuffle_partitions(sets.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_runs((b.column(0).flatten().to_numpy().view(np.uint64) for b in batches), lambda k: shard_of(k, shards))

    def store(shard: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        common = counts > 1
        if common.any():
            save(f"{folder}/shingles-{shard}.npy", keys[common])
            save(f"{folder}/counts-{shard}.npy", counts[common])
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32())], names=["shard"])

    stored = {r.shard for r in merge_runs(sets.select("shingles").mapInArrow(count, RUN_SCHEMA), shards, store, "shard int").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes, values = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy().view(np.uint64)
            distinct, back = np.unique(values, return_inverse=True)
            counts = np.ones(len(distinct), np.int64)
            cuts = np.searchsorted(shard_of(distinct, shards), np.arange(shards + 1))
            for s in stored:
                here = slice(cuts[s], cuts[s + 1])
                keys = load(f"{folder}/shingles-{s}.npy")
                at = np.minimum(np.searchsorted(keys, distinct[here]), len(keys) - 1)
                counts[here] = np.where(keys[at] == distinct[here], load(f"{folder}/counts-{s}.npy")[at], 1)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort([values, counts[back], owner])
            left = np.cumsum(sizes)[owner] - np.arange(len(values))
            size = sizes[owner]
            first = (counts[back][order] > 1) & (100 * left >= percent * size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[order][first].view(np.int64)), batch.column(0).take(pa.array(owner[first])), pa.array(size[first]), pa.array(((100 + percent) * left - percent * size)[first])],
                names=["shingle", "id", "size", "slack"],
            )

    return sets.select("id", "shingles").mapInArrow(run, "shingle long, id long, size long, slack long")


def _crowd_links(crowd: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between groups that nodes of the crowd (id) have with each other,
    or enough of them to join the same groups."""
    members = groups.groupBy("component").agg(F.count("*").alias("members"))
    first = _first_shingles(sets.join(crowd, "id", "left_semi"), percent).join(groups.join(members, "component"), "id", "left")
    first = first.withColumns({"component": F.coalesce("component", "id"), "members": F.coalesce("members", F.lit(1))})
    # Nodes visit groups larger than their own, so a large group is one row of a shingle.
    met = first.groupBy("shingle", "members", "component").agg(F.min("size").alias("least"), F.max("slack").alias("most"))
    other = met.toDF("shingle", "other_members", "other", "least", "most")
    larger = F.struct("members", "component") < F.struct(F.col("other_members").alias("members"), F.col("other").alias("component"))
    possible = (F.col("slack") >= percent * F.col("least")) & (F.col("most") >= percent * F.col("size"))
    path = f"{fresh_dir(sets.sparkSession, 'crowd-visits')}/visits"
    first.join(other, "shingle").where(larger & possible).select("id", F.col("other").alias("component"), "other_members").distinct().write.parquet(path)
    visits = sets.sparkSession.read.parquet(path)
    single = _compared(visits.where("other_members = 1").toDF("a", "b", "members"), sets).where(_at_least(percent)).select("a", "b")
    return single.union(_links_into_groups(visits.where("other_members > 1").select("id", "component"), groups, sets, percent))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id (the smallest id
    reachable over links) and kept (whether it is that smallest one).

    Two documents are linked when their sets of `words`-word shingles have a
    Jaccard similarity of at least `percent` percent. Each of the 16 trees
    finds an isolated pair at 80 percent with probability 0.64, so a link is
    missed about once in ten million. In a crowd of documents sharing long
    passages the trees only tell who belongs to it, and its links are found
    exactly.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    texts.mapInArrow(_signed(words), "id long, size long, set_a long, set_b long, trees array<binary>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    same_set = ["size", "set_a", "set_b"]
    nodes = signed.where("size > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("node"), F.min_by("trees", "id").alias("trees"))
    ordered = nodes.select("node", F.posexplode("trees").alias("tree", "order")).select("tree", "order", "node")
    candidates = ordered.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order", "node").mapInArrow(_sorted_neighbours, "a long, b long, depth long")
    candidates.groupBy("a", "b").agg(F.sum("depth").alias("weight")).write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates")
    pairs, crowd = found.where("a <> b"), found.where("a = b").select(F.col("a").alias("id"))

    found.select(F.col("a").alias("id")).union(found.select("b")).distinct().write.parquet(f"{folder}/involved")
    involved = spark.read.parquet(f"{folder}/involved")
    compared = texts.where(_probably_in(involved, "id")).join(involved, "id", "left_semi").dropDuplicates(["id"])
    with _stored_by_id(_sets(compared, words), f"{folder}/sets") as sets:
        best = pairs.groupBy(F.col("b").alias("node")).agg(F.max_by("a", F.struct("weight", -F.col("a"))).alias("a")).select("a", F.col("node").alias("b"))
        groups = components(_compared(best, sets).where(_at_least(percent)))
        group_of = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}"))
        apart = pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left").where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
        more = _compared(apart, sets).where(_at_least(percent))
        stars = lambda found: found.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = components(stars(groups).union(more.select("a", "b")))
        groups = components(stars(groups).union(_crowd_links(crowd, groups, sets, percent)))

    lowest = nodes.select(*same_set, "node").join(groups.withColumnRenamed("id", "node"), "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    return (
        signed.select("id", *same_set)
        .join(lowest, same_set, "left")
        .select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
    )
