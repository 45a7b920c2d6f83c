"""Toxicity by compression distance to toxic and to ordinary text.

Two zstandard dictionaries are trained: one from words that stand out in
toxic documents, one from words that stand out in ordinary ones, each beside
the most common words. A window of text that compresses much better with the
toxic dictionary speaks for toxicity, also when it only shares a stem with
what was seen. Windows are single words in a fixed frame, written as UTF-16,
which makes the fixed cost of a match small against a short word.

A document's score is the calibrated probability of its counts of windows
beyond several gains. Null and wordless texts have no windows and get the
score of their counts, all zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm import logistic
from quotelake.llm.text import add_columns, blocks, byte_class, span_hashes, word_spans

# Words are runs of letters, taking every non-ASCII character for one.
LETTERS = byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))
WORD_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

GAINS = (4, 6, 8, 10, 12)  # bytes saved by the toxic dictionary from which a window counts
COMMON_WORDS = 300
MARKED_WORDS = 200
LEAST_DOCUMENTS = 3
KEPT_WORDS = 1_000_000


def _frame(words: list[str]) -> bytes:
    return "".join(f"{word} " for word in words).encode("utf-16-le", "surrogatepass")


@dataclass
class ToxicityModel:
    """The two dictionaries' contents, the window frame and the calibration."""

    toxic: bytes
    ordinary: bytes
    frame: bytes
    weights: np.ndarray

    def __post_init__(self) -> None:
        self._gains: dict[int, int] = {}
        self._compressors: list[zstandard.ZstdCompressor] | None = None

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "frame": self.frame, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def _open(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, min_match=6, strategy=zstandard.STRATEGY_GREEDY, window_log=18, hash_log=16, chain_log=16, search_log=6,
            write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        contents = (zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in (self.toxic, self.ordinary))
        return [zstandard.ZstdCompressor(dict_data=d, compression_params=settings) for d in contents]

    def gain(self, word: str) -> int:
        """Bytes by which the toxic dictionary shortens the word's window more than the ordinary one."""
        self._compressors = self._compressors or self._open()
        window = self.frame + _frame([word])
        toxic, ordinary = (len(c.compress(window)) for c in self._compressors)
        return ordinary - toxic

    def window_counts(self, column: pa.Array) -> np.ndarray:
        """Per text: the number of words, and of those with each of GAINS or more."""
        parts = [np.zeros((0, len(GAINS) + 1), np.int64)]
        for _, _, data, offsets in blocks(column):
            starts, ends, rows = word_spans(data, offsets, LETTERS)
            distinct, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self._gains) > KEPT_WORDS:
                self._gains.clear()
            known, raw = self._gains, data.tobytes()
            gains = np.zeros(len(distinct), np.int64)
            for k, (key, at) in enumerate(zip(distinct.tolist(), where.tolist())):
                found = known.get(key)
                if found is None:
                    found = known[key] = self.gain(raw[starts[at] : ends[at]].decode("utf-8", "replace").lower())
                gains[k] = found
            sums = np.zeros((len(starts) + 1, len(GAINS)), np.int64)
            np.cumsum(gains[back][:, None] >= np.array(GAINS), axis=0, out=sums[1:])
            parts.append(np.column_stack([np.diff(rows), np.diff(sums[rows], axis=0)]))
        return np.concatenate(parts)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """`docs` without its text plus `score`, the probability (0 to 1) of being toxic."""
        counted = _counts(docs, self, text)
        share = F.lit(float(self.weights[-1]))
        for k, weight in enumerate(self.weights[:-1]):
            share = share + F.log1p(F.col("windows")[k].cast("double")) * F.lit(float(weight))
        return counted.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-share))).drop("windows")


def _counts(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    def windows(texts: pa.Array) -> list[pa.Array]:
        counts = model.window_counts(texts)
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * counts.shape[1], pa.int32()), pa.array(counts.reshape(-1)))]

    return add_columns(docs, text, "windows array<long>", windows)


def train(labelled: DataFrame, label: str = "toxic", text: str = "text", most: int = 20_000) -> ToxicityModel:
    """Train on at most `most` rows of `labelled`, chosen by the hash of their text.

    Half of them give the dictionaries, the other half the calibration. Repeated
    texts count once, so copies do not make their words stand out. Rows with a
    null label or text are left out.
    """
    texts = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label is not null")
    chosen = texts.groupBy(F.xxhash64("text").alias("key")).agg(F.max("label").alias("label")).orderBy(F.hash("key"), "key").limit(most)
    sample = texts.select("text", F.xxhash64("text").alias("key")).join(chosen, "key").dropDuplicates(["key"]).select("key", "label", "text").persist()
    try:
        main: Column = F.pmod("key", F.lit(2)) == 0
        words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), F.lit(0)))).alias("word")
        seen = sample.where(main).select("label", words).groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
        sizes = sample.where(main).agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
        toxic, ordinary = (float(n or 0) + 1 for n in sizes)

        def marked(one: str, other: str, ratio: float) -> list[str]:
            weight = F.col(one) * F.log((F.col(one) + 0.5) / (F.col(other) + 0.5) * F.lit(ratio))
            found = seen.where(F.col(one) >= LEAST_DOCUMENTS).select("word", weight.alias("weight")).where("weight > 0")
            return [r.word for r in found.orderBy(F.desc("weight"), "word").limit(MARKED_WORDS).collect()]

        toxic_words = marked("toxic", "ordinary", ordinary / toxic)
        usual = seen.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(COMMON_WORDS + MARKED_WORDS)
        common = [r.word for r in usual.collect() if r.word not in toxic_words][:COMMON_WORDS]
        marks = toxic_words, [w for w in marked("ordinary", "toxic", toxic / ordinary) if w not in common]
        # The best words stand last, where a match costs least.
        frame = _frame(common[:8][::-1])
        contents = [_frame(m[::-1]) + _frame(common[::-1]) + frame for m in marks]
        model = ToxicityModel(*contents, frame, np.zeros(len(GAINS) + 2))
        rows = _counts(sample.where(~main).select("label", "text"), model, "text").collect()
    finally:
        sample.unpersist()
    counts = np.array([r.windows for r in rows], float).reshape(-1, len(GAINS) + 1)
    model.weights = logistic.fit(np.log1p(counts), np.array([r.label for r in rows], float))
    return model
