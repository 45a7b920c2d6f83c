"""Batch reads of the lakehouse tables by name.

A root is either a folder holding each table as a Parquet dataset
`<root>/<name>.parquet`, or `catalog:<namespace>` for tables registered in
the session's catalog as `<namespace>.<name>`. Reading by name keeps
filters and projections lazy, so Catalyst pushes them into the scan
(`PushedFilters`, pruned `ReadSchema`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.landing import allow_repeated_keys

QUOTES = "quotes"
REGISTRY = "asset_registry"
DAILY_BARS = "daily_bars"
PAYLOADS = "price_payloads"
LANDING = "landing_files"
CORRECTIONS = "quote_corrections"

# Columns of the unified (silver) quote table, in order.
QUOTE_COLUMNS = [
    "asset_name",
    "ts",
    "price_usd",
    "volume",
    "extraction_date",
    "source",
    "time_interval",
    "total_records",
    "source_type",
    "source_file",
    "seq",
    "batch_id",
]

# Floating-point columns of the quote table, where NaN counts as missing.
QUOTE_FLOAT_COLUMNS = ("price_usd", "volume")

# Labels of the two feeds in the unified table.
HISTORY = "historico"
INTRADAY = "intradiario"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a lakehouse root (a folder or `catalog:<namespace>`)."""
    if root.startswith(CATALOG_PREFIX):
        return spark.read.table(f"{root[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(table_path(root, name))


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, QUOTES)


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRY)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAILY_BARS)


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAYLOADS)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_table(spark, root, LANDING)


def corrections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CORRECTIONS)
