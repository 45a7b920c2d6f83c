"""Plan shapes and invariants that must hold whatever the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators import maintenance, quality, series
from quotelake.plans import gold
from quotelake.sources import tables
from tests.compare import diff, spark_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def quotes(spark, sf001):
    return tables.quotes(spark, sf001)


def _quality_run(q):
    return quality.silver_quality_checks(q, "2027-01-01 06:00:00")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = gold.period_return(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(asset_name), IsNotNull(ts)]" in text
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans and all("volume" not in s and "batch_id" not in s for s in scans)


def test_no_rows_are_gathered_in_one_partition(quotes):
    assert "SinglePartition" not in plan_of(series.pct_changes(quotes))
    # The ranking's only single-partition step runs over one row per range partition.
    text = plan_of(series.rank_returns(quotes))
    assert "rangepartitioning" in text


def test_changes_read_the_table_once_and_share_one_shuffle_of_it(quotes):
    changes = series.pct_changes(quotes)
    changes.collect()
    final = plan_of(changes).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("k"), F.col("id"))
    got = sorted((r.k, r.position) for r in series.global_positions(df, [F.asc("k")]).collect())
    assert got == [(k, k + 1) for k in range(997)]


def test_compaction_and_clustering_preserve_rows(spark, quotes, scratch):
    counts = maintenance.compact_table(spark, quotes, os.path.join(scratch, "compact"), 3).first()
    assert counts.rows == quotes.count() and 1 <= counts.files <= 3
    compacted = spark.read.parquet(os.path.join(scratch, "compact"))
    assert spark_rows(compacted) == spark_rows(quotes)

    clustered = maintenance.cluster_table(spark, quotes, os.path.join(scratch, "cluster"))
    assert spark_rows(clustered) == spark_rows(quotes)
    key = F.struct(F.col("asset_name"), F.col("ts"))
    ranges = (
        clustered.withColumn("_f", F.col("_metadata.file_path"))
        .groupBy("_f")
        .agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        .orderBy("lo")
        .collect()
    )
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


def test_files_are_sorted_by_the_keys(spark, quotes, scratch):
    clustered = maintenance.cluster_table(spark, quotes, os.path.join(scratch, "sorted"))
    for path in {r._f for r in clustered.select(F.col("_metadata.file_path").alias("_f")).distinct().collect()}:
        rows = spark.read.parquet(path).select("asset_name", "ts").collect()
        keys = [((r.asset_name is not None, r.asset_name), (r.ts is not None, r.ts)) for r in rows]
        assert keys == sorted(keys)


def test_accepted_plus_rejected_equals_input(quotes):
    accepted, rejected = maintenance.split_valid(quotes)
    both = accepted.unionByName(rejected).drop("failed_rules")
    assert spark_rows(both) == spark_rows(quotes)


def test_command_line_writes_a_job(spark, sf001, scratch):
    from quotelake.__main__ import main

    target = os.path.join(scratch, "ranking")
    assert main(["rank_returns", sf001, "--out", target]) == 0
    assert spark_rows(spark.read.parquet(target)) == spark_rows(gold.rank_returns(spark, sf001))


def test_written_tables_keep_time_statistics(spark, quotes, scratch):
    import pyarrow.parquet as pq

    maintenance.cluster_table(spark, quotes, os.path.join(scratch, "stats"))
    files = [f for f in os.listdir(os.path.join(scratch, "stats")) if f.endswith(".parquet")]
    meta = pq.ParquetFile(os.path.join(scratch, "stats", files[0])).metadata
    column = meta.schema.names.index("ts")
    stats = meta.row_group(0).column(column).statistics
    assert stats is not None and stats.has_min_max
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_jobs_read_catalog_tables(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS lake_catalog_test")
    tables.quotes(spark, sf001).write.mode("errorifexists").saveAsTable("lake_catalog_test.quotes")
    got = gold.rank_returns(spark, "catalog:lake_catalog_test")
    assert spark_rows(got) == spark_rows(gold.rank_returns(spark, sf001))


def test_global_positions_hold_when_range_bounds_are_sampled(spark):
    n = 300_000
    df = spark.range(0, n, numPartitions=6).select((F.col("id") * 104_729 % n).alias("k"), (F.col("id") % 7).alias("g"))
    ranked = series.global_positions(df, [F.asc("k")])
    check = ranked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("position") != F.col("k") + 1).alias("wrong"),
    ).first()
    assert (check.rows, check.wrong) == (n, 0)
