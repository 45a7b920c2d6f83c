"""Quality jobs over the unified quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.time import lit_utc, utc_date
from quotelake.operators import collection, landing, quality
from quotelake.plans import defaults
from quotelake.session import fresh_dir
from quotelake.sources import tables
from quotelake.sources.sinks import write_parquet


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column in one pass; NaN counts as missing in float columns."""
    return quality.null_profile(tables.quotes(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated on every column but the load bookkeeping, with their counts."""
    return quality.duplicate_rows(tables.quotes(spark, root))


def negative_prices(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose price is below zero."""
    return quality.negative_prices(tables.quotes(spark, root))


def future_quotes(spark: SparkSession, root: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Rows stamped after the check's run time."""
    return quality.future_quotes(tables.quotes(spark, root), as_of)


def rows_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC date over all assets."""
    return quality.rows_per_day(tables.quotes(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count, exact distinct assets, lowest and highest price."""
    return quality.summary_stats(tables.quotes(spark, root))


def approx_distinct_assets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct asset names by HyperLogLog++, within a few percent."""
    return quality.approx_distinct_assets(tables.quotes(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(asset, instant) pairs present more than once, redeliveries included."""
    return quality.duplicate_keys(tables.quotes(spark, root))


def coverage_gaps(spark: SparkSession, root: str, until: str = defaults.COVERAGE_UNTIL) -> DataFrame:
    """Days without rows since each asset first appeared, up to `until`."""
    return quality.coverage_gaps(tables.quotes(spark, root), until)


def hourly_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each intraday asset-day has 24 rows, one per UTC hour."""
    return quality.hourly_completeness(tables.quotes(spark, root))


def missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours without quotes of each intraday asset-day that lacks some."""
    return quality.missing_hours(tables.quotes(spark, root))


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file, the delay between the last day it covers and its listing."""
    return landing.landing_latency(tables.landing_files(spark, root))


def landing_silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landing files against silver: items that are missing, repeated or have no landed document."""
    return landing.landing_silver_reconciliation(tables.landing_files(spark, root), tables.quotes(spark, root))


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per landing file against the count the file declared."""
    return quality.file_lineage(tables.quotes(spark, root))


def silver_quality_checks(spark: SparkSession, root: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Every quality figure as one long (check, subject, value) table."""
    return quality.silver_quality_checks(tables.quotes(spark, root), as_of)


def new_assets(spark: SparkSession, root: str) -> DataFrame:
    """Intraday asset names the registry does not know, with first sighting."""
    return collection.new_assets(tables.quotes(spark, root), tables.registry(spark, root))


def new_asset_history(spark: SparkSession, root: str, as_of: str = defaults.AS_OF, out: str | None = None) -> DataFrame:
    """Daily history of newly detected assets, appended once to a history-load table.

    The rows go to `<out>/history_load`, partition `as_of=<run date>`,
    written with dynamic overwrite: rerunning a day replaces that day's
    selection instead of appending it twice.
    """
    selected = collection.new_asset_history(
        tables.quotes(spark, root), tables.registry(spark, root), tables.daily_bars(spark, root), as_of
    )
    dest = f"{out or fresh_dir(spark, 'history-load')}/history_load"
    run_date = F.date_format(utc_date(lit_utc(as_of)), "yyyy-MM-dd")
    write_parquet(selected.withColumn("as_of", run_date), dest, ("as_of",), replace_partitions=True)
    written = spark.read.schema(f"{', '.join(f'{n} {t}' for n, t in selected.dtypes)}, as_of string").parquet(dest)
    return written.where(F.col("as_of") == run_date).drop("as_of")

