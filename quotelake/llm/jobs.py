"""One job per question over the text and vector tables.

Each takes (spark, root), where `root` holds the tables, and returns one row
per document, query hit or placement as its docstring says.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, mixing, ngram, quality, toxicity
from quotelake.llm.fingerprints import edited_fingerprints
from quotelake.llm.licenses import license_scan
from quotelake.llm.lines import without_repeated_lines
from quotelake.llm.merkle import verify
from quotelake.llm.near_duplicates import near_duplicate_groups
from quotelake.llm.neighbours import nearest
from quotelake.llm.search import LexicalIndex
from quotelake.llm.simhash import simhash_groups
from quotelake.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def fold(doc_id: str, folds: int):
    """A document's fold by the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def perplexity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a word-pair model trained on six
    of seven folds, beside an add-one word model; fold 2 is held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    docs = documents(spark, root).select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    model = ngram.train(docs.where(~F.col("held_out")))
    return model.score(docs).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by their four-word shingles at 80 percent.

    Returns doc_id, n_shingles, component_id, kept.
    """
    return near_duplicate_groups(documents(spark, root), words=4)


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again.

    The rank file lies in `tokenizer_dir`, by default the folder that the
    environment variable TOKENIZER_DIR names. Returns doc_id, n_tokens,
    ids_sha256 and decoded_sha256.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.round_trip_digests(documents(spark, root).select("doc_id", "text"), ranks)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of copies whose second half is replaced.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next and common_start.
    """
    return edited_fingerprints(documents(spark, root))


def labelled_documents(spark: SparkSession, root: str, label: str, usable: Column | None = None, most: int = 20_000) -> DataFrame:
    """Texts with a label (doc_id, text, `label`), at most `most` of them.

    The rows are chosen among the labels by the hash of their id. Only the chosen ids
    travel, so the documents are filtered where they lie.
    """
    labels = read_table(spark, root, "labels").where(F.col(label).isNotNull() & (F.lit(True) if usable is None else usable)).select("doc_id", label)
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most)
    return documents(spark, root).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside fold 0 of 5.

    Returns doc_id, held_out, score and predicted.
    """
    docs = documents(spark, root).select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    model = toxicity.train(labelled_documents(spark, root, "toxic", fold("doc_id", 5) != 0))
    return model.score(docs).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document.

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.
    """
    return license_scan(documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others.

    Returns query_id, rank, vec_id, score (Euclidean distance).
    """
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_model(spark: SparkSession, root: str) -> np.ndarray:
    """Text-sign weights learned from the labelled documents of `root`."""
    return quality.train(labelled_documents(spark, root, "quality"))


def quality_classes(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's languages.

    Returns doc_id, evidence, site_rate, path_rate, quality and good (quality of 0.5 or more).
    """
    docs = documents(spark, root).select("doc_id", "source", "lang", "text")
    rated = quality.quality_posteriors(docs, quality_model(spark, root))
    return rated.select("doc_id", "evidence", "site_rate", "path_rate", "quality", (F.col("quality") >= 0.5).alias("good"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources.

    Returns doc_id, source, n_chars (measured), slot and place.
    """
    docs = documents(spark, root).select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    return mixing.mix(docs, text="n_chars")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with each longer line kept only where it first occurs.

    Returns doc_id, text and removed_lines.
    """
    return without_repeated_lines(documents(spark, root).select("doc_id", "text"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that best match each benchmark item.

    Returns item_id, rank, doc_id and score.
    """
    return LexicalIndex.build(documents(spark, root)).search(read_table(spark, root, "benchmark"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by 64-bit SimHash, at up to four differing bits.

    Returns doc_id, fingerprint and component_id.
    """
    return simhash_groups(documents(spark, root))


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against texts of which about half
    have lost their line breaks on the way.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.
    """
    received = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verify(documents(spark, root), received)
