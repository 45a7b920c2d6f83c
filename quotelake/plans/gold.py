"""Gold jobs: the market questions answered over the unified quote table.

Each job takes a session and the lakehouse root holding the tables, and
returns a lazy DataFrame. The gold run computes its four chart datasets
distributed and returns the appreciation ranking.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import distribution, forecast, market, series
from quotelake.plans import defaults
from quotelake.session import fresh_dir
from quotelake.sources import tables
from quotelake.sources.sinks import write_parquet
from quotelake.streaming.market_history import MarketHistory


def first_last_price(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest price of each asset, by position in quote order."""
    return series.first_last_price(tables.quotes(spark, root))


def period_return(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's appreciation in percent from its first to its last price."""
    return series.period_return(tables.quotes(spark, root))


def rank_returns(spark: SparkSession, root: str) -> DataFrame:
    """Which asset appreciated most over the period? Best first."""
    return series.rank_returns(tables.quotes(spark, root))


def canonical_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Silver with history rows renamed from ticker to registered asset name."""
    return series.canonical_quotes(tables.quotes(spark, root), tables.registry(spark, root))


def rank_returns_canonical(spark: SparkSession, root: str) -> DataFrame:
    """The ranking with history and intraday feeds joined under the asset name."""
    return series.rank_returns(canonical_quotes(spark, root))


def window_return(
    spark: SparkSession, root: str, start: str = defaults.WINDOW_START, end: str = defaults.WINDOW_END
) -> DataFrame:
    """Appreciation of each asset between two instants, start included, end excluded."""
    return series.window_return(tables.quotes(spark, root), start, end)


def price_series(spark: SparkSession, root: str) -> DataFrame:
    """One price per asset and instant, repeated instants averaged: the price chart's data."""
    return series.price_series(tables.quotes(spark, root))


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Row-to-row percent change per asset, missing prices carried forward."""
    return series.pct_changes(tables.quotes(spark, root))


def defined_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows with asset, time, own price and change all present: the change chart's data."""
    return series.defined_changes(tables.quotes(spark, root))


def change_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and sample standard deviation of each asset's defined changes."""
    return series.change_volatility(tables.quotes(spark, root))


def hourly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of price per asset and UTC hour, exact quartiles."""
    return distribution.hourly_distribution(tables.quotes(spark, root))


def approx_hourly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Hourly box-plot statistics with sketch quartiles, for very large groups."""
    return distribution.hourly_distribution(tables.quotes(spark, root), approx=True)


def hourly_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quotes beyond the fences of their asset-hour box plot."""
    return distribution.hourly_outliers(tables.quotes(spark, root))


def asset_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of price per asset, exact quartiles."""
    return distribution.asset_distribution(tables.quotes(spark, root))


def approx_asset_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset box-plot statistics with sketch quartiles, for very long series."""
    return distribution.asset_distribution(tables.quotes(spark, root), approx=True)


def asset_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quotes beyond the fences of their asset's box plot."""
    return distribution.asset_outliers(tables.quotes(spark, root))


def asset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, priced rows, minimum, maximum and mean price per asset."""
    return series.asset_stats(tables.quotes(spark, root))


def top_mean_price(spark: SparkSession, root: str, k: int = defaults.TOP_K) -> DataFrame:
    """The k assets with the highest mean price."""
    return series.top_mean_price(tables.quotes(spark, root), k)


def top_price_stddev(spark: SparkSession, root: str, k: int = defaults.TOP_K) -> DataFrame:
    """The k assets with the largest sample standard deviation of price."""
    return series.top_price_stddev(tables.quotes(spark, root), k)


def top_mean_volume(spark: SparkSession, root: str, k: int = defaults.TOP_K) -> DataFrame:
    """The k assets with the highest mean volume per quote."""
    return series.top_mean_volume(tables.quotes(spark, root), k)


def mean_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity: each asset's daily volume totals, averaged over its days with volume."""
    return series.mean_daily_volume(tables.quotes(spark, root))


def volume_price_corr(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of volume and price within each asset."""
    return series.volume_price_corr(tables.quotes(spark, root))


def volume_price_corr_across_assets(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of assets' mean volume with their mean price."""
    return series.volume_price_corr_across_assets(tables.quotes(spark, root))


def asset_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Size, mean price, volatility, appreciation, liquidity and correlation per asset."""
    return series.asset_scorecard(tables.quotes(spark, root))


def chronological_quotes(spark: SparkSession, root: str) -> DataFrame:
    """All quotes in time order, for exports that are read from the start; rows without a time come last."""
    return series.chronological(tables.quotes(spark, root))


def preview_quotes(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n quotes by asset and time: the same rows on every look at the same table."""
    return series.preview(tables.quotes(spark, root), n)


def forecast_daily_close(spark: SparkSession, root: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Each asset's next daily close, and forecasts of held-out days to judge them by."""
    return forecast.forecast_daily_close(tables.quotes(spark, root), as_of)


def asset_clusters(spark: SparkSession, root: str, k: int = 4, as_of: str = defaults.AS_OF) -> DataFrame:
    """Assets grouped by trend, volatility and traded volume."""
    return forecast.asset_clusters(tables.quotes(spark, root), as_of, k)


def market_history(spark: SparkSession, root: str, as_of: str = defaults.AS_OF, out: str | None = None) -> DataFrame:
    """The trusted daily close and volume of every registered asset, from both feeds and all corrections.

    `out` keeps the table from run to run; without it a fresh one is built.
    """
    history = MarketHistory(spark, out or fresh_dir(spark, "market-history"))
    history.refresh(tables.quotes(spark, root), tables.corrections(spark, root), tables.registry(spark, root), as_of)
    return history.read()


def co_moving_assets(spark: SparkSession, root: str, as_of: str = defaults.AS_OF, min_days: int = 30) -> DataFrame:
    """Correlation of daily price changes for every pair of assets."""
    return market.co_moving_assets(market_history(spark, root, as_of), min_days)


def similar_patterns(spark: SparkSession, root: str, as_of: str = defaults.AS_OF, w: int = 30, h: int = 7, k: int = 5) -> DataFrame:
    """Past price patterns most like each asset's current one, and what the price did next."""
    return market.similar_patterns(market_history(spark, root, as_of), w, h, k)


def feed_close_agreement(spark: SparkSession, root: str) -> DataFrame:
    """History close against the last intraday price, per registered asset and day."""
    return series.feed_close_agreement(tables.quotes(spark, root), tables.registry(spark, root))


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each asset's last known price per UTC day."""
    return series.daily_change(tables.quotes(spark, root))


def rolling_return(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Appreciation over the trailing `days` days of daily closes, per asset and day."""
    return series.rolling_return(tables.quotes(spark, root), days)


def liquidity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Assets ranked by mean daily volume, most liquid first."""
    return series.liquidity_ranking(tables.quotes(spark, root))


def intraday_day_range(spark: SparkSession, root: str) -> DataFrame:
    """Per intraday asset and day: open, close, low, high and range in percent."""
    return series.intraday_day_range(tables.quotes(spark, root))


@dataclass
class GoldViews:
    """The four chart datasets of the gold run."""

    price_series: DataFrame
    changes: DataFrame
    hourly_boxes: DataFrame
    hourly_outliers: DataFrame
    ranking: DataFrame


def gold_views(quotes: DataFrame) -> GoldViews:
    """All chart data over one quote table, each a distributed plan."""
    return GoldViews(
        price_series=series.price_series(quotes),
        changes=series.defined_changes(quotes),
        hourly_boxes=distribution.hourly_distribution(quotes),
        hourly_outliers=distribution.hourly_outliers(quotes),
        ranking=series.rank_returns(quotes),
    )


def gold_price_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The gold run: the side views are written under `out`; the ranking is returned.

    Without `out` the views go to a fresh folder under the session's shared
    checkpoint root.
    """
    dest = out or fresh_dir(spark, "gold")
    quotes = tables.quotes(spark, root)
    views = gold_views(quotes)
    write_parquet(views.price_series, f"{dest}/price_series")
    write_parquet(views.changes, f"{dest}/defined_changes")
    write_parquet(views.hourly_boxes, f"{dest}/hourly_distribution")
    # The outliers reuse the written box statistics instead of recomputing
    # the exact quartiles.
    boxes = spark.read.parquet(f"{dest}/hourly_distribution")
    write_parquet(distribution.hourly_outliers(quotes, stats=boxes), f"{dest}/hourly_outliers")
    return views.ranking
