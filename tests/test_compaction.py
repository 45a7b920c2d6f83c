"""Compaction on small tables that the test writes."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.operators.maintenance import compact_table


def test_compaction_keeps_the_rows_of_a_file_together(spark, scratch):
    spark.range(0, 8000, numPartitions=8).write.parquet(f"{scratch}/many")
    old = spark.read.parquet(f"{scratch}/many")
    assert tuple(compact_table(spark, old, f"{scratch}/few", 3).first()) == (8000, 3)
    new = spark.read.parquet(f"{scratch}/few").select("id", F.input_file_name().alias("file"))
    assert new.select(F.floor(F.col("id") / 1000), "file").distinct().count() == 8
    assert sorted(r.id for r in new.collect()) == list(range(8000))


def test_a_table_of_one_small_file_still_fills_every_file(spark, scratch):
    spark.range(0, 900, numPartitions=1).write.parquet(f"{scratch}/one")
    old = spark.read.parquet(f"{scratch}/one")
    assert tuple(compact_table(spark, old, f"{scratch}/few", 3).first()) == (900, 3)
