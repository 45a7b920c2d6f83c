"""From raw documents to a mixed, tokenized training corpus.

Five stages, each written as Parquet and read again by the next, so a lost
executor never repeats an earlier stage:

1. quality: documents whose posterior quality is below one half go.
2. lines: longer lines stay only where they first occur; documents that
   consisted of nothing else go.
3. near duplicates: one document of each group stays.
4. mixture: documents are put in an order that favours small sources.
5. tokens: each text becomes token ids, checked by decoding them.

Files are read back in any order, so the documents' slot and place in the
mixture stay beside them: sorting the result by both restores it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, jobs, mixing
from quotelake.llm.lines import without_repeated_lines
from quotelake.llm.near_duplicates import near_duplicate_groups
from quotelake.llm.quality import quality_posteriors
from quotelake.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of bad quality."""
    rated = quality_posteriors(docs, jobs.quality_model(spark, sf_dir), keep_text=True)
    return rated.where("quality >= 0.5").select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out repeated lines and the documents that had no others."""
    cleaned = without_repeated_lines(docs)
    left = cleaned.where("removed_lines = 0 or length(trim(text)) > 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that every source follows its target weight; adds slot and place."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, source, slot, place, ids, n_tokens and whether they decode to the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(docs.select("doc_id", "source", "slot", "place", "text"), ranks)


STAGES = [
    ("quality", keep_good),
    ("lines", keep_first_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = fresh_dir(spark, "corpus")
    docs = jobs.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
