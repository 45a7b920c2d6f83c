"""An interpolated modified Kneser-Ney language model over word pairs.

Spark counts the training words and word pairs; each shard of the counts is
stored in the shared folder as sorted arrays, which scoring tasks
memory-map and search. A text is its words followed by one end token, and
the end token also stands before the first word.

Words are runs of anything but space, tab and line breaks, with A-Z lowered.
Null texts count as empty: just the end token. Repeated rows count each time
they occur. With no training text at all every token gets probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.model_files import load, save
from quotelake.llm.runs import RUN_SCHEMA, count_runs, merge_runs, run_rows, shard_of
from quotelake.llm.text import add_columns, blocks, mix, span_hashes, word_spans
from quotelake.session import children, fresh_dir, shuffle_partitions

END = np.uint64(0)
LOW = np.uint64(32)
PART_SCHEMA = "shard int, size long, total long, shape array<long>"
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of rows: the hash of every token in order, and each row's offsets into them."""
    for _, _, data, offsets in blocks(column):
        starts, ends, rows = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        yield np.insert(hashes, rows[1:], END), rows + np.arange(len(rows))


def _shape(counts: np.ndarray) -> list[int]:
    """How many keys were counted once, twice, three and four times."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _part(shard: int, size: int, total: int, shape: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"shard": pa.array([shard], pa.int32()), "size": [size], "total": [total], "shape": pa.array([shape], pa.list_(pa.int64()))}
    )


def discounts(shape: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from the counts of counts."""
    ones, twos = shape[0], shape[1]
    if not ones or not twos:
        return np.array([0, 0.5, 0.5, 0.5])
    ratio = ones / (ones + 2 * twos)
    taken = [0.0]
    for k in range(1, 4):
        value = k - (k + 1) * ratio * shape[k] / shape[k - 1] if shape[k - 1] else k / 2
        taken.append(min(max(value, 0.05), k - 0.05))
    return np.array(taken)


class _Vocabulary:
    """Word ids: positions in the sorted hashes of all training words."""

    def __init__(self, folder: str, sizes: list[int]):
        self.folder, self.sizes = folder, sizes
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def look_up(self, hashes: np.ndarray, arrays: tuple[str, ...] = ()) -> list[np.ndarray]:
        """Of hashes in ascending order: ids (-1 if unknown) and values of the named arrays (0 if unknown)."""
        found = [np.full(len(hashes), -1, np.int64), *(np.zeros(len(hashes), np.int64) for _ in arrays)]
        shards = len(self.sizes)
        cuts = np.searchsorted(shard_of(hashes, shards), np.arange(shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            if not self.sizes[s]:
                continue
            here = slice(cuts[s], cuts[s + 1])
            keys = load(f"{self.folder}/words-{s}.npy")
            at = np.minimum(np.searchsorted(keys, hashes[here]), len(keys) - 1)
            known = keys[at] == hashes[here]
            found[0][here][known] = at[known] + self.offsets[s]
            for out, name in zip(found[1:], arrays):
                out[here][known] = load(f"{self.folder}/{name}-{s}.npy")[at[known]]
        return found


def _pairs(ids: np.ndarray, rows: np.ndarray, end_id: int) -> np.ndarray:
    """Each token's id with the id before it in the upper half."""
    before = np.roll(ids, 1)
    before[rows[:-1]] = end_id
    return before.astype(np.uint64) << LOW | ids.astype(np.uint64)


@dataclass
class PairModel:
    """A trained model: the folder of its arrays and a few totals."""

    folder: str
    sizes: list[int]  # distinct words in each shard
    pair_sizes: list[int]  # distinct pairs in each shard
    tokens: int
    pairs: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    spare: float  # probability that words pass on to the uniform distribution

    @property
    def words(self) -> int:
        return sum(self.sizes)

    def _look_up_pairs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of distinct keys: their counts, their contexts' counts, and what the contexts pass on."""
        seen, context, passed = np.zeros(len(keys)), np.zeros(len(keys)), np.zeros(len(keys))
        shards = shard_of(mix(keys >> LOW), len(self.pair_sizes)).astype(np.uint16)
        order = np.argsort(shards, kind="stable")
        cuts = np.searchsorted(shards[order], np.arange(len(self.pair_sizes) + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            if not self.pair_sizes[s]:
                continue
            here = order[cuts[s] : cuts[s + 1]]
            wanted = keys[here]
            table, counts = load(f"{self.folder}/pairs-{s}.npy"), load(f"{self.folder}/pair_counts-{s}.npy")
            at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
            seen[here] = np.where(table[at] == wanted, counts[at], 0)
            table, stats = load(f"{self.folder}/contexts-{s}.npy"), load(f"{self.folder}/context_stats-{s}.npy")
            before = (wanted >> LOW).astype(np.uint32)
            at = np.minimum(np.searchsorted(table, before), len(table) - 1)
            found = (table[at] == before)[:, None] * stats[at]
            context[here], passed[here] = found[:, 0], found[:, 1:] @ self.pair_discounts[1:]
        return seen, context, passed

    def score_tokens(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether it is known, its add-one and its Kneser-Ney log10 probability."""
        distinct, back = np.unique(hashes, return_inverse=True)
        vocabulary = _Vocabulary(self.folder, self.sizes)
        ids, counts, left = vocabulary.look_up(distinct, ("word_counts", "left"))
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))
        kept = np.maximum(left - self.word_discounts[np.minimum(left, 3)], 0)
        single = kept / max(self.pairs, 1) + self.spare / (self.words + 1)
        unknown = 2**32 - 1  # never an id of a known word: it matches no pair and no context
        numbers = np.where(ids < 0, unknown, ids)
        end_id = numbers[0] if len(distinct) and distinct[0] == END else unknown
        keys, at = np.unique(_pairs(numbers[back], rows, end_id), return_inverse=True)
        seen, context, passed = (x[at] for x in self._look_up_pairs(keys))
        lower = single[back]
        kept = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3).astype(np.int64)], 0)
        full = np.where(context > 0, (kept + passed * lower) / np.maximum(context, 1), lower)
        return (ids >= 0)[back], base[back], np.log10(full)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """`docs` without its text, plus n_tokens, n_known, base_score and score
        (log10 probabilities of the whole text)."""

        def totals(texts: pa.Array) -> list[pa.Array]:
            parts = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]]
            for hashes, rows in _tokens(texts):
                known, base, full = self.score_tokens(hashes, rows)
                parts.append([np.diff(rows), *(np.add.reduceat(x, rows[:-1]) for x in (known.astype(np.int64), base, full))])
            return [pa.array(np.concatenate(x)) for x in zip(*parts)]

        return add_columns(docs, text, SCORE_SCHEMA, totals)


def _collect(parts: DataFrame, shards: int) -> tuple[list[int], int, list[int]]:
    """Sizes by shard, the total and the summed shape; one row per shard reaches the driver."""
    rows = parts.collect()
    sizes = [0] * shards
    for row in rows:
        sizes[row.shard] = row.size
    return sizes, sum(r.total for r in rows), [sum(r.shape[k] for r in rows) for k in range(4)] if rows else [0] * 4


def train(docs: DataFrame, text: str = "text", folder: str | None = None, shards: int | None = None) -> PairModel:
    """Count all words and word pairs of `docs` and store the model in `folder`
    (a fresh one in the shared checkpoint folder by default).

    Give `shards` so that one shard's pairs fit a task's memory; it defaults
    to the session's number of shuffle partitions.
    """
    spark: SparkSession = docs.sparkSession
    folder = folder or fresh_dir(spark, "word-pairs")
    shards = shards or shuffle_partitions(spark)
    texts = docs.select(F.col(text).cast("string").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_runs((hashes for b in batches for hashes, _ in _tokens(b.column(0))), lambda k: shard_of(k, shards))

    def store_words(shard: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        save(f"{folder}/words-{shard}.npy", keys)
        save(f"{folder}/word_counts-{shard}.npy", counts)
        yield _part(shard, len(keys), int(counts.sum()), _shape(counts))

    sizes, tokens, _ = _collect(merge_runs(texts.mapInArrow(count_words, RUN_SCHEMA), shards, store_words, PART_SCHEMA), shards)
    vocabulary = _Vocabulary(folder, sizes)
    offsets = vocabulary.offsets

    def pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for hashes, rows in _tokens(batch.column(0)):
                distinct, back = np.unique(hashes, return_inverse=True)
                ids = vocabulary.look_up(distinct)[0]
                yield _pairs(ids[back], rows, ids[0])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_runs(pair_keys(batches), lambda k: shard_of(mix(k >> LOW), shards))

    def store_pairs(shard: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        save(f"{folder}/pairs-{shard}.npy", keys)
        save(f"{folder}/pair_counts-{shard}.npy", counts.astype(np.min_scalar_type(int(counts.max()))))
        before = (keys >> LOW).astype(np.uint32)
        first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        stats = [np.add.reduceat(counts, first), *(np.add.reduceat((np.minimum(counts, 3) == k).astype(np.uint64), first) for k in (1, 2, 3))]
        save(f"{folder}/contexts-{shard}.npy", before[first])
        save(f"{folder}/context_stats-{shard}.npy", np.stack(stats, 1))
        save(f"{folder}/pair_shape-{shard}.npy", np.array([len(keys), *_shape(counts)]))
        words, left = np.unique(keys.astype(np.uint32), return_counts=True)
        yield run_rows(words.astype(np.uint64), left, np.searchsorted(offsets, words, "right") - 1)

    def store_left(shard: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Every training word follows some token, so this is in step with the shard's words.
        save(f"{folder}/left-{shard}.npy", counts.astype(np.uint32))
        yield _part(shard, len(keys), int(counts.sum()), _shape(counts))

    lefts = merge_runs(merge_runs(texts.mapInArrow(count_pairs, RUN_SCHEMA), shards, store_pairs, RUN_SCHEMA), shards, store_left, PART_SCHEMA)
    _, pairs, left_shape = _collect(lefts, shards)
    stored = {s: load(f"{folder}/pair_shape-{s}.npy") for s in _stored(folder, "pair_shape", shards)}
    pair_shape = [int(sum(x[k] for x in stored.values())) for k in range(1, 5)]
    words = sum(sizes)
    word_discounts = discounts(left_shape)
    groups = [left_shape[0], left_shape[1], words - left_shape[0] - left_shape[1]]
    spare = float(word_discounts[1:] @ groups) / pairs if pairs else 1.0 + words
    return PairModel(folder, sizes, [int(stored[s][0]) if s in stored else 0 for s in range(shards)], tokens, pairs, word_discounts, discounts(pair_shape), spare)


def _stored(folder: str, name: str, shards: int) -> list[int]:
    """The shards that have an array of this name."""
    present = set(children(folder))
    return [s for s in range(shards) if f"{name}-{s}.npy" in present]
