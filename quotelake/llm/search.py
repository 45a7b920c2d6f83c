"""Ranked lexical search with per-term blocks of similar documents.

The index holds one sparse vector of term counts per document. A task
searches its documents in shards. Within a shard, each term's posting list is
clustered by the similarity of its documents, and every cluster keeps the largest
weight of each term that any of its documents reaches. For a query these
maxima bound the score of all documents in the block, so a block is
skipped only if no document of it can still enter the result: nothing is lost.

A query's terms are taken from the strongest to the weakest. A document that was not
met under an earlier term lacks it, so the bounds shrink from list to list,
and the search of a shard ends as soon as the terms left cannot reach the result.

Queries are answered in groups whose distinct terms are bounded; each group's terms
are the only columns of the shards, so memory does not depend on the vocabulary.

Terms are runs of ASCII letters and digits and of any non-ASCII characters, with A-Z
lowered, told apart by 64-bit hashes. Null and termless texts are never found.
Each query row is answered by itself, also when rows repeat; null document ids
count in the statistics but are not returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quotelake.llm.text import add_columns, blocks, byte_class, span_hashes, word_spans
from quotelake.session import fresh_dir

TERMS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
# Documents of one block, about.
BLOCK = 64
# Documents times query terms of a shard.
CELLS = 8_000_000
# Distinct terms after which a group of queries is complete.
GROUP_TERMS = 8_000
SKETCH = 16


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per text its distinct terms in ascending order, their counts and the number of all terms."""
    for _, _, data, offsets in blocks(column):
        starts, ends, rows = word_spans(data, offsets, TERMS)
        hashes = span_hashes(data, starts, ends)
        for first, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            yield *np.unique(hashes[first:end], return_counts=True), end - first


@dataclass
class Group:
    """Queries that are answered together. `terms` are their distinct terms, `columns`
    and `repeats` each query's places in `terms` and how often it uses them."""

    terms: np.ndarray
    columns: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    documents: int = 0
    length: int = 0

    def impacts(self, counts: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a term adds per unit of its weight, for its count in a document of n terms."""
        m = 100 - 25 + 25 * n * self.documents // self.length
        return 1_000_000_000 * counts // (1000 * counts + 12 * m)


class Shard:
    """Some documents as a matrix of impacts, with posting lists that are blocked when first used."""

    def __init__(self, group: Group, ids: np.ndarray, matrix: np.ndarray, partners: dict[int, np.ndarray]):
        self.group, self.ids, self.matrix, self.partners = group, ids, matrix, partners
        self.largest = matrix.max(axis=0).astype(np.int64)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        directions = np.random.default_rng(5).standard_normal((matrix.shape[1], SKETCH)).astype(np.float32)
        sketch = matrix.astype(np.float32) @ directions
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in order of their block, where each block starts, and its maxima
        over the terms that occur beside this one in a query."""
        if term not in self.lists:
            found = np.flatnonzero(self.matrix[:, term])
            centres = found[:: BLOCK]
            nearest = np.argmax(self.sketch[found] @ self.sketch[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            found = found[order]
            self.lists[term] = found, starts, np.maximum.reduceat(self.matrix[np.ix_(found, self.partners[term])], starts, axis=0)
        return self.lists[term]

    def search(self, query: int, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best k of `best` (scores and ids, best first) and this shard's documents."""
        columns = self.group.columns[query]
        weights = self.group.weights[columns] * self.group.repeats[query]
        order = np.argsort(-self.largest[columns] * weights, kind="stable")
        columns, weights = columns[order], weights[order]
        reach = np.cumsum((self.largest[columns] * weights)[::-1])[::-1]
        met = np.zeros(len(self.ids), bool)
        for at, term in enumerate(columns.tolist()):
            floor = best[0][-1] if len(best[0]) == k else 1
            if reach[at] < floor:
                break
            if not self.largest[term]:
                continue
            found, starts, maxima = self.blocks(term)
            bounds = maxima[:, np.searchsorted(self.partners[term], columns[at:])] @ weights[at:]
            ends = np.append(starts[1:], len(found))
            taken, step = np.argsort(-bounds, kind="stable"), 1
            while len(taken) and bounds[taken[0]] >= floor:
                some = taken[:step][bounds[taken[:step]] >= floor]
                rows = np.concatenate([found[starts[b] : ends[b]] for b in some.tolist()])
                rows = rows[~met[rows]]
                met[rows] = True
                best = top(*(np.concatenate(x) for x in zip(best, (self.matrix[np.ix_(rows, columns)] @ weights, self.ids[rows]))), k)
                floor = best[0][-1] if len(best[0]) == k else 1
                taken, step = taken[step:], step * 2
        return best


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


class LexicalIndex:
    """Term vectors of a corpus, written once and searched any number of times."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        self.documents, length = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        self.length = length or 0

    @classmethod
    def build(cls, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LexicalIndex:
        def vectors(texts: pa.Array) -> list[pa.Array]:
            found = [(terms.tobytes(), counts.astype(np.uint32).tobytes(), n) for terms, counts, n in term_counts(texts)]
            terms, counts, n = zip(*found) if found else ((), (), ())
            return [pa.array(terms, pa.binary()), pa.array(counts, pa.binary()), pa.array(n, pa.int64())]

        path = f"{fresh_dir(docs.sparkSession, 'lexical-index')}/vectors"
        narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        add_columns(narrow, "text", "terms binary, counts binary, n long", vectors).write.parquet(path)
        return cls(docs.sparkSession.read.parquet(path))

    def search(self, queries: DataFrame, k: int = 20, item_id: str = "item_id", text: str = "text") -> DataFrame:
        """The k best documents of every query: item_id, rank, doc_id and score.

        Higher scores come first, equal ones by ascending doc_id. The queries pass
        through Spark's driver group by group; each group's result is written before the next.
        """
        path = f"{fresh_dir(queries.sparkSession, 'lexical-search')}/found"
        kind = queries.schema[item_id].dataType.simpleString()
        schema = f"item_id {kind}, rank int, doc_id long, score long"
        queries.sparkSession.createDataFrame([], schema).write.parquet(path)
        waiting, terms = [], set()
        for row in queries.select(F.col(item_id).alias("item_id"), F.col(text).cast("string").alias("text")).toLocalIterator():
            found, repeats, _ = next(term_counts(pa.array([row.text or ""])), (np.zeros(0, np.uint64), np.zeros(0, np.int64), 0))
            waiting.append((row, found, repeats))
            terms.update(found.tolist())
            if len(terms) >= GROUP_TERMS:
                self._answer(waiting, k, kind).write.mode("append").parquet(path)
                waiting, terms = [], set()
        if terms and self.documents:
            self._answer(waiting, k, kind).write.mode("append").parquet(path)
        return queries.sparkSession.read.schema(schema).parquet(path)

    def _answer(self, queries: list[tuple[Row, np.ndarray, np.ndarray]], k: int, kind: str) -> DataFrame:
        terms = np.unique(np.concatenate([found for _, found, _ in queries]))
        group = Group(terms, [np.searchsorted(terms, found) for _, found, _ in queries], [repeats for _, _, repeats in queries], documents=self.documents, length=self.length)
        holding = np.zeros(len(terms), np.int64)
        for row in self.vectors.select("terms").mapInArrow(_holding(terms), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            holding[row.term] = row.n
        group.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

        found = self.vectors.where("n > 0 and doc_id is not null").mapInArrow(_searching(group, k), "query int, doc_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
        items = self.vectors.sparkSession.createDataFrame([(n, row.item_id) for n, (row, _, _) in enumerate(queries)], f"query int, item_id {kind}")
        return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def _holding(terms: np.ndarray):
    """Counts a task's documents that hold each of `terms`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            _, _, places = _known(batch.column("terms"), terms)
            total += np.bincount(places, minlength=len(terms))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["term", "n"])

    return count


def _known(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the terms in a column of vectors, those in `terms`: their place in the column's
    terms, their row and their place in `terms`."""
    parts = [np.frombuffer(x, np.uint64) for x in column.to_pylist()]
    every = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    places = np.minimum(np.searchsorted(terms, every), len(terms) - 1)
    here = np.flatnonzero(terms[places] == every)
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return here, rows[here], places[here]


def _searching(group: Group, k: int):
    """Searches a task's documents shard by shard and returns each query's best k of them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        using: dict[int, list[np.ndarray]] = {}
        for columns in group.columns:
            for term in columns.tolist():
                using.setdefault(term, []).append(columns)
        partners = {term: np.unique(np.concatenate(columns)) for term, columns in using.items()}
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in group.columns]
        size = max(1, CELLS // len(group.terms))
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                here, rows, places = _known(part.column("terms"), group.terms)
                counts = np.frombuffer(b"".join(part.column("counts").to_pylist()), np.uint32)[here].astype(np.int64)
                matrix = np.zeros((part.num_rows, len(group.terms)), np.uint32)
                matrix[rows, places] = group.impacts(counts, np.asarray(part.column("n"))[rows])
                shard = Shard(group, np.asarray(part.column("doc_id")), matrix, partners)
                best = [shard.search(query, known, k) for query, known in enumerate(best)]
        numbers = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([x[side] for x in best]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return search
