"""The corpus pipeline's last stages, on rows that the test makes up."""

from __future__ import annotations

import corpus_pipeline
from quotelake.llm import mixing


def test_mixture_can_be_restored_from_the_token_table(spark, scratch):
    docs = spark.createDataFrame([(k, f"text {k} " * 3000, "ab"[k % 5 == 0]) for k in range(200)], "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    expected = [r.doc_id for r in mixing.mix(docs).orderBy("slot", "place").collect()]
    assert [r.doc_id for r in tokens.repartition(7).orderBy("slot", "place").collect()] == expected
