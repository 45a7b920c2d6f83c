"""Quality checks of the unified quote table.

Each check is one aggregation or one filter, planned by Catalyst with
map-side partial aggregation, so a hot asset or a large group of repeated
rows is combined before the shuffle. The combined run computes every
single-row figure in one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import is_missing, nan_to_null
from quotelake.functions.time import lit_date, lit_utc, utc_date, utc_hour
from quotelake.sources.tables import INTRADAY, QUOTE_FLOAT_COLUMNS

# Columns that record how a row was loaded rather than what it says.
BOOKKEEPING = ("seq", "batch_id")

def rule_violations() -> list[tuple[str, Column]]:
    """Row rules planned for loads, in reporting order, as (name, broken-when)."""
    price = F.col("price_usd")
    return [
        ("price_invalid", price.isNull() | F.isnan(price) | (price < 0)),
        ("timestamp_invalid", F.col("ts").isNull()),
        ("asset_missing", F.col("asset_name").isNull()),
        ("source_missing", F.col("source").isNull()),
    ]


def failed_rules() -> Column:
    """Names of the rules a row breaks, in rule order; empty when accepted."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_violations()]))


def _missing_counts(df: DataFrame) -> list[Column]:
    return [
        F.count_if(is_missing(c, floating=c in QUOTE_FLOAT_COLUMNS)).alias(c)
        for c in df.columns
    ]


def null_profile(quotes: DataFrame) -> DataFrame:
    """Count of missing values in every column, NaN included for floats."""
    return quotes.agg(*_missing_counts(quotes))


def duplicate_rows(quotes: DataFrame) -> DataFrame:
    """Distinct rows, ignoring load bookkeeping, that occur more than once."""
    cols = [c for c in quotes.columns if c not in BOOKKEEPING]
    return quotes.groupBy(*cols).count().where(F.col("count") > 1)


def negative_prices(quotes: DataFrame) -> DataFrame:
    """Rows with a price below zero; zero, NULL and NaN pass."""
    price = F.col("price_usd")
    return quotes.where((price < 0) & ~F.isnan(price))


def future_quotes(quotes: DataFrame, as_of) -> DataFrame:
    """Rows stamped after the check's run time."""
    return quotes.where(F.col("ts") > lit_utc(as_of))


def rows_per_day(quotes: DataFrame) -> DataFrame:
    """Rows per UTC date over all assets; NULL day for rows without a time."""
    return quotes.groupBy(utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def summary_stats(quotes: DataFrame) -> DataFrame:
    """Row count, exact distinct assets, lowest and highest usable price."""
    price = nan_to_null("price_usd")
    return quotes.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("asset_name").alias("distinct_assets"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def approx_distinct_assets(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct asset names.

    The relative standard deviation defaults to 1%, so the 5% bound holds
    with a wide margin whatever the partitioning.
    """
    return quotes.agg(F.approx_count_distinct("asset_name", rsd).cast("double").alias("distinct_assets"))


def duplicate_keys(quotes: DataFrame) -> DataFrame:
    """(asset, instant) pairs present in more than one row."""
    return (
        quotes.where(F.col("asset_name").isNotNull() & F.col("ts").isNotNull())
        .groupBy("asset_name", "ts")
        .count()
        .where(F.col("count") > 1)
    )


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Every row plus the names of the load rules it breaks."""
    return quotes.withColumn("failed_rules", failed_rules())


def coverage_gaps(quotes: DataFrame, until) -> DataFrame:
    """Days without rows since each asset first appeared, up to `until`.

    The calendar per asset is generated with `sequence`, so its size is the
    number of asset-days; the present days are removed with an anti-join.
    """
    end = lit_date(until)
    days = quotes.where(F.col("asset_name").isNotNull() & F.col("ts").isNotNull()).select(
        "asset_name", utc_date("ts").alias("day")
    )
    present = days.where(F.col("day") <= end).distinct()
    calendar = (
        days.groupBy("asset_name")
        .agg(F.min("day").alias("first"))
        .where(F.col("first") <= end)
        .select("asset_name", F.explode(F.sequence("first", end)).alias("day"))
    )
    return calendar.join(present, ["asset_name", "day"], "left_anti")


def hourly_completeness(quotes: DataFrame) -> DataFrame:
    """Whether each intraday asset-day has 24 rows, one in each UTC hour."""
    return (
        quotes.where(
            (F.col("source_type") == INTRADAY) & F.col("asset_name").isNotNull() & F.col("ts").isNotNull()
        )
        .groupBy("asset_name", utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(utc_hour("ts")).alias("n_hours"))
        .withColumn("complete", (F.col("n_rows") == 24) & (F.col("n_hours") == 24))
    )


def missing_hours(quotes: DataFrame) -> DataFrame:
    """The UTC hours without any quote, per intraday asset-day that has quotes but not in every hour.

    An asset-day's hours are bits of one number, merged before the shuffle.
    """
    rows = quotes.where((F.col("source_type") == INTRADAY) & F.col("asset_name").isNotNull() & F.col("ts").isNotNull())
    days = rows.select("asset_name", utc_date("ts").alias("day"), utc_hour("ts").alias("hour"))
    seen = days.groupBy("asset_name", "day").agg(F.expr("bit_or(shiftleft(1, hour))").alias("seen"))
    missing = F.expr("filter(sequence(0, 23), h -> (shiftright(seen, h) & 1) = 0)")
    return seen.where(F.col("seen") != (1 << 24) - 1).select("asset_name", "day", missing.alias("hours"))


def file_lineage(quotes: DataFrame) -> DataFrame:
    """Rows loaded per landing file against the count the file declared."""
    return (
        quotes.groupBy("source_file", "source_type")
        .agg(F.max("total_records").alias("declared"), F.count(F.lit(1)).alias("loaded"))
        .withColumn("matches", F.col("declared") == F.col("loaded"))
    )


def silver_quality_checks(quotes: DataFrame, as_of) -> DataFrame:
    """All quality figures as one long (check, subject, value) table.

    Single-row figures come from one aggregation pass and are unpivoted;
    duplicate groups and rows per day are their own aggregations.
    """
    price = F.col("price_usd")
    usable = nan_to_null("price_usd")
    singles = quotes.agg(
        *[F.count_if(is_missing(c, floating=c in QUOTE_FLOAT_COLUMNS)).alias(f"null_count|{c}") for c in quotes.columns],
        F.count_if((price < 0) & ~F.isnan(price)).alias("negative_prices|"),
        F.count_if(F.col("ts") > lit_utc(as_of)).alias("future_rows|"),
        F.count(F.lit(1)).alias("total_rows|"),
        F.count_distinct("asset_name").alias("distinct_assets|"),
        F.min(usable).alias("min_price|"),
        F.max(usable).alias("max_price|"),
    )
    names = singles.columns
    long = singles.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n.split("|")[0]).alias("check"),
                        F.lit(n.split("|")[1]).alias("subject"),
                        F.col(f"`{n}`").cast("double").alias("value"),
                    )
                    for n in names
                ]
            )
        ).alias("r")
    ).select("r.*")
    dup = duplicate_rows(quotes).agg(
        F.lit("duplicate_groups").alias("check"), F.lit("").alias("subject"), F.count(F.lit(1)).cast("double").alias("value")
    )
    per_day = rows_per_day(quotes).select(
        F.lit("rows_on_day").alias("check"),
        F.date_format("day", "yyyy-MM-dd").alias("subject"),
        F.col("rows").cast("double").alias("value"),
    )
    return long.unionByName(dup).unionByName(per_day)
