"""Document quality by hierarchical empirical Bayes.

A classifier gives each document evidence from its own text. Sites and the
paths below them have quality rates of their own, estimated from all their
documents and shrunk: a path towards its site, a site towards the whole
corpus, the more so the fewer documents they have. How strongly to shrink is
itself estimated from how much the groups differ. A document's posterior
combines its evidence with the rate of its path, leaving itself out.

Null and empty texts have no sign of bad quality besides their length. Nulls in
the site and path columns form a group of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm import logistic
from quotelake.llm.text import add_columns, blocks, byte_class, span_hashes, word_spans
from quotelake.session import fresh_dir

_UPPER = ~byte_class(bytes(range(65, 91)))
_LOWER = ~byte_class(bytes(range(97, 123)))
_SYMBOLS = ~byte_class(b"!#$%&*+/<=>@[]^_`{|}~\\")
SIGNS = 6


def text_signs(column: pa.Array) -> np.ndarray:
    """Per text, from 0 to 1: symbols per word, capitals among letters, words equal to
    the one before, words that occur again, pipes and braces per word, and shortness."""
    parts = [np.zeros((0, SIGNS))]
    for _, _, data, offsets in blocks(column):
        starts, ends, rows = word_spans(data, offsets)
        words = np.maximum(np.diff(rows), 1)
        hashes = span_hashes(data, starts, ends)

        def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return np.diff(sums[bounds])

        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        again[rows[:-1][rows[:-1] < len(hashes)]] = False
        upper, lower = (total(kind[data] & (data < 128), offsets) for kind in (_UPPER, _LOWER))
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1], rows[1:])], float)
        # Long texts repeat common words anyway; the square root allows for that.
        repeated = np.clip(1 - distinct / np.minimum(words, 8 * np.sqrt(words)), 0, 1)
        symbols = np.minimum(total(_SYMBOLS[data] & (data < 128), offsets) / words, 1)
        pipes = np.minimum(total((data == 124) | (data == 123), offsets) / words, 1)
        parts.append(np.column_stack([symbols, upper / np.maximum(upper + lower, 1), total(again, rows) / words, repeated, pipes, 1 / np.sqrt(words)]))
    return np.concatenate(parts)


def train(labelled: DataFrame, label: str = "quality", text: str = "text", most: int = 20_000) -> np.ndarray:
    """Weights of the text signs, from at most `most` labelled rows chosen by the hash
    of their text. Rows with a null label are left out."""
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    found = with_signs(rows, "text", keep_text=False).orderBy(F.hash("key"), "key").limit(most).select("label", "signs").collect()
    return logistic.fit(np.array([r.signs for r in found], float).reshape(-1, SIGNS), np.array([r.label for r in found], float), ridge=0.1)


def with_signs(docs: DataFrame, text: str, keep_text: bool) -> DataFrame:
    def lists(texts: pa.Array) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * SIGNS, pa.int32()), pa.array(text_signs(texts).reshape(-1)))]

    return add_columns(docs, text, "signs array<double>", lists, keep_text)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _prior_size(groups: DataFrame, parent_rate: Column) -> float:
    """How many documents a group's prior is worth, by the method of moments: the less
    the groups' shares differ beyond chance, the more."""
    chance = parent_rate * (1 - parent_rate)
    excess = F.pow(F.col("good") / F.col("n") - parent_rate, 2) - chance / F.col("n")
    spread, within = groups.agg(F.sum(F.col("n") * excess) / F.sum("n"), F.sum(F.col("n") * chance) / F.sum("n")).first()
    return float(np.clip((within or 0) / max(spread or 0, 1e-6) - 1, 2, 10_000))


def quality_posteriors(docs: DataFrame, weights: np.ndarray, site: str = "source", path: str = "lang", text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add `evidence` (log odds from the text alone), `site_rate` and `path_rate` (shares
    of good documents, without this one) and `quality`, the posterior probability."""
    spark = docs.sparkSession
    evidence = F.lit(float(weights[-1]))
    for k, weight in enumerate(weights[:-1]):
        evidence = evidence + F.col("signs")[k] * F.lit(float(weight))
    own = F.lit(1.0) / (1 + F.exp(-F.col("evidence")))

    folder = fresh_dir(spark, "quality")
    narrow = with_signs(docs.select(F.col(site).alias("site"), F.col(path).alias("path"), F.col(text).alias("text")), "text", keep_text=False)
    narrow.withColumn("evidence", evidence).groupBy("site", "path").agg(F.sum(own).alias("good"), F.count("*").alias("n")).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    sites = paths.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = sites.agg(F.sum("good"), F.sum("n")).first()
    whole = F.lit((good or 0) + 0.5) / F.lit((n or 0) + 1.0)
    site_prior = _prior_size(sites, whole)
    both = paths.alias("p").join(sites.toDF("above", "site_good", "site_n").alias("s"), F.col("site").eqNullSafe(F.col("above")))
    path_prior = _prior_size(both, F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("site_good") / F.col("site_n"))))
    # Written, so that its size is known and the texts stay where they are if it is small.
    both.select(*(F.col(c).alias(f"_{c}") for c in ("site", "path", "good", "n", "site_good", "site_n"))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    signed = with_signs(docs, text, keep_text).withColumn("evidence", evidence).drop("signs")
    joined = signed.join(groups, F.col(site).eqNullSafe(F.col("_site")) & F.col(path).eqNullSafe(F.col("_path")))
    site_rate = (site_prior * whole + F.col("_site_good") - own) / (F.lit(site_prior) + F.col("_site_n") - 1)
    path_rate = (path_prior * F.col("site_rate") + F.col("_good") - own) / (F.lit(path_prior) + F.col("_n") - 1)
    rated = joined.withColumn("site_rate", site_rate).withColumn("path_rate", path_rate)
    odds = F.col("evidence") - _log_odds(whole) + _log_odds(F.col("path_rate"))
    return rated.withColumn("quality", F.lit(1.0) / (1 + F.exp(-odds))).drop(*groups.columns)
