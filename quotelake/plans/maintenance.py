"""Maintenance jobs: change feed, clustering, compaction, corrections, validation.

Jobs that write take an output folder; without one they use a fresh
folder under the session's shared checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import maintenance, quality
from quotelake.plans import defaults
from quotelake.session import fresh_dir
from quotelake.sources import tables
from quotelake.sources.sinks import write_parquet


def read_batches(
    spark: SparkSession, root: str, after: int = defaults.BATCHES_AFTER, upto: int = defaults.BATCHES_UPTO
) -> DataFrame:
    """Change feed of an append-only table: rows of batches after < batch_id <= upto.

    On a silver table partitioned by batch id this is partition pruning.
    """
    q = tables.quotes(spark, root)
    return q.where((F.col("batch_id") > F.lit(after)) & (F.col("batch_id") <= F.lit(upto)))


def cluster_quotes(
    spark: SparkSession, root: str, keys=maintenance.DEFAULT_CLUSTER_KEYS, out: str | None = None
) -> DataFrame:
    """A clustered copy of silver, readers repointed to it."""
    dest = os.path.join(out or fresh_dir(spark, "clustered"), "quotes")
    return maintenance.cluster_table(spark, tables.quotes(spark, root), dest, keys, view="quotes_clustered")


def compact_quotes(spark: SparkSession, root: str, n: int = defaults.COMPACT_FILES, out: str | None = None) -> DataFrame:
    """Silver rewritten into at most n files; one row of counts."""
    dest = os.path.join(out or fresh_dir(spark, "compacted"), "quotes")
    return maintenance.compact_table(spark, tables.quotes(spark, root), dest, n)


def upsert_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Revised quotes merged into silver as a new table, latest extraction winning."""
    dest = os.path.join(out or fresh_dir(spark, "merged"), "quotes")
    merged = maintenance.merge_latest(tables.quotes(spark, root), tables.corrections(spark, root))
    maintenance.write_table(merged, dest)
    return maintenance.repoint(spark, "quotes_merged", dest)


def validate_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every row with its failed rules; accepted and quarantined rows are written apart.

    One pass writes both tables, as the two partitions of `<out>/validated`
    (`outcome=accepted` and `outcome=quarantine`); each partition folder
    reads as a table of its own.
    """
    base = out or fresh_dir(spark, "validated")
    checked = quality.validate_quotes(tables.quotes(spark, root))
    outcome = F.when(F.array_size("failed_rules") == 0, F.lit("accepted")).otherwise(F.lit("quarantine"))
    write_parquet(checked.withColumn("outcome", outcome), f"{base}/validated", partition_by=("outcome",))
    return spark.read.parquet(f"{base}/validated").drop("outcome")
