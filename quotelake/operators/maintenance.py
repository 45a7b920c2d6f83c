"""Table maintenance for Parquet tables: clustering, compaction, merges.

A plain Parquet directory has no transaction log, so maintenance never
rewrites a table in place (a streaming writer may be appending to it).
Each operation writes a new table and readers are repointed to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.quality import failed_rules
from quotelake.sources.sinks import write_parquet

DEFAULT_CLUSTER_KEYS = ("asset_name", "ts")

CORRECTION, QUOTE = "correction", "quote"
MERGED_COLUMNS = ["asset_name", "ts", "price_usd", "volume", "extraction_date", "source", "source_file", "origin"]


def cluster(df: DataFrame, keys: Sequence[str] = DEFAULT_CLUSTER_KEYS) -> DataFrame:
    """Range-partition on the keys and sort within each partition.

    Every written file then holds a sorted, non-overlapping key range, so
    Parquet min/max statistics skip whole files on key filters.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_table(df: DataFrame, dest: str) -> None:
    write_parquet(df, dest)


def repoint(spark: SparkSession, view: str, dest: str) -> DataFrame:
    """Point readers of `view` at the table written under `dest`."""
    table = spark.read.parquet(dest)
    table.createOrReplaceTempView(view)
    return table


def cluster_table(spark: SparkSession, df: DataFrame, dest: str, keys: Sequence[str] = DEFAULT_CLUSTER_KEYS, view: str | None = None) -> DataFrame:
    """Write a clustered copy of `df` to `dest` and return it."""
    write_table(cluster(df, keys), dest)
    return repoint(spark, view, dest) if view else spark.read.parquet(dest)


def compact_table(spark: SparkSession, df: DataFrame, dest: str, n: int) -> DataFrame:
    """Rewrite `df` into at most `n` files; report rows and files written.

    Each task reads its share of the old files itself, as shuffled rows would be several
    times their size. Only a table too small to give every task a share is dealt out anew.
    """
    write_table(df.coalesce(n) if df.rdd.getNumPartitions() >= n else df.repartition(n), dest)
    written = spark.read.parquet(dest)
    return written.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


def merge_latest(quotes: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per (asset, instant): the latest extraction wins.

    Ties: a correction beats a quote; among corrections the highest id wins;
    among quotes the greatest (batch, file, position), then the lowest price
    with NULL first; rows equal on all of that are told apart by source and
    volume, so the result never depends on row order. One aggregation over a
    struct that begins with the rank and holds every value once, as each task
    sorts these structs; it is partially aggregated before the shuffle.
    """
    corrected_in = F.when(F.col("origin") == CORRECTION, F.col("source_file")).alias("corrected_in")
    ranked = ranked_candidates(quotes, corrections).select("asset_name", "ts", F.struct("_rank.*", "price_usd", corrected_in).alias("w"))
    winner = ranked.groupBy("asset_name", "ts").agg(F.max("w").alias("w"))
    is_quote = F.col("w.origin_rank") == 0
    return winner.select(
        "asset_name",
        "ts",
        "w.price_usd",
        "w.volume",
        "w.extraction_date",
        "w.source",
        F.when(is_quote, F.col("w.file")).otherwise(F.col("w.corrected_in")).alias("source_file"),
        F.when(is_quote, QUOTE).otherwise(CORRECTION).alias("origin"),
    )


def ranked_candidates(quotes: DataFrame, corrections: DataFrame) -> DataFrame:
    """All quotes and corrections that can be merged, with `_rank`, which the winner has highest."""
    price = F.col("price_usd")
    lowest_first = F.struct(price.isNull().alias("is_null"), F.when(~F.isnan(price), -price).alias("neg"))
    cand_q = quotes.where(F.col("asset_name").isNotNull() & F.col("ts").isNotNull()).select(
        *MERGED_COLUMNS[:-1],
        F.lit(QUOTE).alias("origin"),
        F.struct(
            F.col("extraction_date"),
            F.lit(0).alias("origin_rank"),
            F.lit(None).cast("long").alias("correction_id"),
            F.col("batch_id"),
            F.col("source_file").alias("file"),
            F.col("seq"),
            lowest_first.alias("price_rank"),
            F.col("source"),
            F.col("volume"),
        ).alias("_rank"),
    )
    cand_c = corrections.where(F.col("asset_name").isNotNull() & F.col("ts").isNotNull()).select(
        *MERGED_COLUMNS[:-1],
        F.lit(CORRECTION).alias("origin"),
        F.struct(
            F.col("extraction_date"),
            F.lit(1).alias("origin_rank"),
            F.col("correction_id"),
            F.lit(None).cast("long").alias("batch_id"),
            F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("long").alias("seq"),
            F.struct(F.lit(False).alias("is_null"), F.lit(None).cast("double").alias("neg")).alias("price_rank"),
            F.col("source"),
            F.col("volume"),
        ).alias("_rank"),
    )
    return cand_q.unionByName(cand_c)


def split_valid(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their failed rules)."""
    checked = quotes.withColumn("failed_rules", failed_rules())
    accepted = checked.where(F.array_size("failed_rules") == 0)
    rejected = checked.where(F.array_size("failed_rules") > 0)
    return accepted, rejected
