"""Price-series analytics over the unified quote table.

Every function takes the quote table as a DataFrame and returns a lazy
DataFrame; nothing is gathered onto Spark's driver. Order within an asset is
the key (ts, source_file, seq) with remaining ties broken by price
ascending, NULL first, so results never depend on row arrival order.

Skew: one asset may hold a large share of all rows. Per-asset answers are
therefore built from hash aggregations with map-side partial aggregation
(`min`/`max` of time, `avg`, moments) instead of per-asset windows; the
first and last price come from the few rows at each asset's earliest and
latest instant; and the row-to-row change is windowed per asset *and day*,
with the carry between days taken from a small per-day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import is_number, nan_to_null, pct_change, pct_return, pearson
from quotelake.functions.time import lit_utc, utc_date
from quotelake.session import checkpoint_root, shuffle_partitions
from quotelake.sources.tables import HISTORY, INTRADAY


def order_key() -> Column:
    """Sort key of a quote within its asset; compares field by field, NULL first."""
    return F.struct("ts", "source_file", "seq", "price_usd")


def priced_points(quotes: DataFrame) -> DataFrame:
    """Rows with an asset and a time, NaN prices read as NULL."""
    return quotes.where(F.col("asset_name").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "price_usd", nan_to_null("price_usd")
    )


def positional_ends(points: DataFrame, keys: list[str], first: bool = True, last: bool = True) -> DataFrame:
    """First and/or last price per group in quote order (ts, file, seq, price).

    Ordering by a struct would force a sort-based aggregation that sorts
    every row. Instead the earliest and latest instants per group come from
    a hash aggregation, only the rows at those instants are kept (a semi-join
    with a table of two rows per group, broadcast once measured), and the
    remaining ties are broken among those few rows.
    """
    bounds = points.groupBy(*keys).agg(F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    wanted = [c for c, on in (("_t0", first), ("_t1", last)) if on]
    ends = bounds.select(*keys, F.explode(F.array_distinct(F.array(*wanted))).alias("ts"))
    candidates = points.join(ends, [*keys, "ts"], "left_semi")
    aggs = []
    if first:
        aggs.append(F.min_by("price_usd", order_key()).alias("first_price"))
    if last:
        aggs.append(F.max_by("price_usd", order_key()).alias("last_price"))
    return candidates.groupBy(*keys).agg(*aggs)


def first_last_price(quotes: DataFrame) -> DataFrame:
    """First and last price of each asset by position; either may be NULL."""
    return positional_ends(priced_points(quotes), ["asset_name"])


def period_return(quotes: DataFrame) -> DataFrame:
    """Appreciation in percent from each asset's first to its last price."""
    return first_last_price(quotes).withColumn("return_pct", pct_return("first_price", "last_price"))


def window_return(quotes: DataFrame, start, end) -> DataFrame:
    """Appreciation of each asset over the instants start <= ts < end."""
    lo, hi = lit_utc(start), lit_utc(end)
    return period_return(quotes.where((F.col("ts") >= lo) & (F.col("ts") < hi)))


def global_positions(df: DataFrame, ordering: list[Column], name: str = "position") -> DataFrame:
    """Add distinct 1-based positions in a global order, without one-task windows.

    The rows are range-partitioned on the ordering and sorted within each
    range; a row's rank inside its range is its place in the partition
    (`monotonically_increasing_id` minus the partition's base). That result
    is checkpointed once into the shared checkpoint folder, so the range
    sizes and the ranks come from the same partitioning (range bounds are
    sampled, and a second evaluation could draw others). Each range is then
    shifted by the rows of the ranges before it, from a table with one row
    per range partition (at most the shuffle partition count, so it is
    broadcast). The ordering must be total (end with a unique key).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(parts, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_range", F.spark_partition_id())
    )
    base = F.col("_range").cast("long") * F.lit(1 << 33)
    local = ranged.withColumn("_local", F.monotonically_increasing_id() - base + 1).checkpoint(eager=True)
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset")
    )


def rank_by_return(returns: DataFrame) -> DataFrame:
    """Add a distinct 1-based position, best return first, NULL returns last."""
    ranked = global_positions(returns, [F.desc_nulls_last("return_pct"), F.asc("asset_name")])
    return ranked.orderBy("position")


def rank_returns(quotes: DataFrame) -> DataFrame:
    """Which asset appreciated most? Assets ranked by period return."""
    return rank_by_return(period_return(quotes))


def price_series(quotes: DataFrame) -> DataFrame:
    """One price per asset and instant; repeated instants are averaged."""
    return (
        priced_points(quotes)
        .groupBy("asset_name", "ts")
        .agg(F.avg("price_usd").alias("price_usd"))
    )


# Copies of one quote are re-expanded in chunks of at most this size,
# spread over many tasks, so one hot group of copies never lands in a
# single task.
COPY_CHUNK = 10_000


def expand_copies(rows: DataFrame, count: str, chunk: int = COPY_CHUNK, most: str | None = None) -> DataFrame:
    """Repeat each row `count` times, adding the copy number `_copy` (from 1).

    Rows with few copies are repeated where they are. Only the copies of a row
    that has more than `chunk` are split into chunks, which are
    hash-partitioned over the cluster and expanded there: a row with a billion
    copies becomes many small tasks.

    `most` may name a column with the largest count in each row's group; groups
    are then spread as a whole. Where that column comes from a table joined to
    the rows, adaptive execution sees that no group is large before it
    computes the rows a second time, and leaves that part out.
    """
    parts = shuffle_partitions(rows.sparkSession)
    largest = F.col(most or count)
    here = rows.where(largest <= chunk).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(count))))
    chunked = rows.where(largest > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / chunk).cast("long")))
    )
    first = F.col("_chunk") * chunk + 1
    last = F.least((F.col("_chunk") + 1) * chunk, F.col(count))
    spread = (
        chunked.repartition(parts, *rows.columns, "_chunk")
        .withColumn("_copy", F.explode(F.sequence(first, last)))
        .drop("_chunk")
    )
    return here.unionByName(spread)


def pct_changes(quotes: DataFrame, fill_nulls: bool = True) -> DataFrame:
    """Row-to-row change in percent per asset, missing prices carried forward.

    Identical quotes (same asset, time, file, position and price) are first
    combined into one key with a copy count, map-side; a copy's change is
    against an identical predecessor, so only the first copy can differ.
    The window then runs over distinct keys per (asset, UTC day), so a hot
    asset spreads over its days and a hot group of copies is one row. The
    price carried into a day comes from a table with one row per asset-day,
    joined back on the window's own partitioning. Copies are expanded again at
    the end, and only days with a large group of copies are shuffled for it.

    With `fill_nulls=False` a missing price is not carried: each row is
    compared with the previous row's own price.
    """
    # Every time has a day. Said here, the filter that the join below asks for is part of
    # both its sides, which can then share one shuffle of the keys.
    keys = (
        priced_points(quotes)
        .groupBy("asset_name", "ts", "source_file", "seq", "price_usd")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("day", utc_date("ts"))
        .where(F.col("day").isNotNull())
    )
    price = F.col("price_usd")
    within = Window.partitionBy("asset_name", "day").orderBy(
        "ts", "source_file", "seq", F.asc_nulls_first("price_usd")
    )
    # The row whose price a later day carries: the day's last known price, or
    # without filling its last row.
    before = Window.partitionBy("asset_name").orderBy("day")
    if fill_nulls:
        here = F.last("price_usd", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
        position = F.when(price.isNotNull(), order_key())
        carried = F.last("_day_last", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1))
    else:
        here, position = price, order_key()
        carried = F.lag("_day_last").over(before)
    carry = (
        keys.groupBy("asset_name", "day")
        .agg(F.max_by("price_usd", position).alias("_day_last"), F.max("_copies").alias("_most"))
        .select("asset_name", "day", "_most", carried.alias("carry_in"))
    )
    rows = (
        keys.withColumn("filled_here", here)
        .withColumn("previous_here", F.lag("filled_here").over(within))
        .withColumn("_rank", F.row_number().over(within))
    )
    # The row before a day's first row is the previous day's last, whose
    # filled price is exactly the carry; inside a day (when filling) it is
    # the carry until the day's first known price.
    if fill_nulls:
        filled = F.coalesce(F.col("filled_here"), F.col("carry_in"))
        previous = F.coalesce(F.col("previous_here"), F.col("carry_in"))
    else:
        filled = F.col("filled_here")
        previous = F.when(F.col("_rank") == 1, F.col("carry_in")).otherwise(F.col("previous_here"))
    changed = rows.join(carry, ["asset_name", "day"]).select(
        "asset_name",
        "ts",
        "source_file",
        "seq",
        "price_usd",
        "_copies",
        "_most",
        pct_change(filled, previous).alias("_first"),
        pct_change(filled, filled).alias("_repeat"),
    )
    return expand_copies(changed, "_copies", most="_most").select(
        "asset_name",
        "ts",
        "source_file",
        "seq",
        "price_usd",
        F.when(F.col("_copy") == 1, F.col("_first")).otherwise(F.col("_repeat")).alias("pct_change"),
    )


def chronological(df: DataFrame) -> DataFrame:
    """All rows in time order, rows without a time last, for output only.

    A global sort range-partitions the rows, so it stays distributed.
    """
    return df.orderBy(F.asc_nulls_last("ts"), "asset_name", "source_file", "seq")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in quote order: a repeatable sample for inspection."""
    return df.orderBy("asset_name", "ts", "source_file", "seq").limit(n)


def defined_changes(quotes: DataFrame) -> DataFrame:
    """Change rows where asset, time, own price and change are all present."""
    return pct_changes(quotes).where(
        F.col("asset_name").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("price_usd").isNotNull()
        & F.col("pct_change").isNotNull()
    )


def change_volatility(quotes: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each asset's defined changes."""
    return defined_changes(quotes).groupBy("asset_name").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.avg("pct_change").alias("mean_change"),
        F.stddev_samp("pct_change").alias("stddev_change"),
    )


def asset_stats(quotes: DataFrame) -> DataFrame:
    """Rows, priced rows, minimum, maximum and mean price per asset."""
    price = nan_to_null("price_usd")
    return (
        quotes.where(F.col("asset_name").isNotNull())
        .groupBy("asset_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(price).alias("n_prices"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.avg(price).alias("mean_price"),
        )
    )


def _top_k(per_asset: DataFrame, value: str, k: int, nulls_last: bool = False) -> DataFrame:
    """The k best assets by a per-asset value, descending, ties by name.

    `orderBy(...).limit(k)` plans as a distributed top-k; the position
    window then runs over k rows only.
    """
    desc = F.desc_nulls_last(value) if nulls_last else F.desc(value)
    ordering = [desc, F.asc("asset_name")]
    top = per_asset.orderBy(*ordering).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*ordering))).select(
        "asset_name", value, "position"
    )


def _priced(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("asset_name").isNotNull() & is_number("price_usd"))


def top_mean_price(quotes: DataFrame, k: int = 1) -> DataFrame:
    """The k assets with the highest mean price."""
    per_asset = _priced(quotes).groupBy("asset_name").agg(F.avg("price_usd").alias("mean_price"))
    return _top_k(per_asset, "mean_price", k)


def top_price_stddev(quotes: DataFrame, k: int = 1) -> DataFrame:
    """The k most volatile assets by sample standard deviation of price."""
    per_asset = _priced(quotes).groupBy("asset_name").agg(F.stddev_samp("price_usd").alias("stddev_price"))
    return _top_k(per_asset, "stddev_price", k, nulls_last=True)


def top_mean_volume(quotes: DataFrame, k: int = 1) -> DataFrame:
    """The k assets with the highest mean volume per quote."""
    per_asset = (
        quotes.where(F.col("asset_name").isNotNull() & is_number("volume"))
        .groupBy("asset_name")
        .agg(F.avg("volume").alias("mean_volume"))
    )
    return _top_k(per_asset, "mean_volume", k)


def mean_daily_volume(quotes: DataFrame) -> DataFrame:
    """Liquidity: total volume per UTC day, averaged over days with volume."""
    daily = (
        quotes.where(F.col("asset_name").isNotNull() & F.col("ts").isNotNull() & is_number("volume"))
        .groupBy("asset_name", utc_date("ts").alias("day"))
        .agg(F.sum("volume").alias("daily"))
    )
    return daily.groupBy("asset_name").agg(
        F.count(F.lit(1)).alias("days"), F.avg("daily").alias("mean_daily_volume")
    )


def _complete_pair() -> Column:
    return is_number("price_usd") & is_number("volume")


def volume_price_corr(quotes: DataFrame) -> DataFrame:
    """Pearson correlation of volume and price within each asset."""
    pair = _complete_pair()
    return (
        quotes.where(F.col("asset_name").isNotNull())
        .groupBy("asset_name")
        .agg(
            F.count_if(pair).alias("n_pairs"),
            pearson(F.when(pair, F.col("volume")), F.when(pair, F.col("price_usd"))).alias("corr"),
        )
    )


def volume_price_corr_across_assets(quotes: DataFrame) -> DataFrame:
    """Correlation between assets' mean volume and mean price."""
    means = (
        quotes.where(F.col("asset_name").isNotNull() & _complete_pair())
        .groupBy("asset_name")
        .agg(F.avg("volume").alias("mean_volume"), F.avg("price_usd").alias("mean_price"))
    )
    return means.agg(
        F.count(F.lit(1)).alias("n_assets"),
        pearson("mean_volume", "mean_price").alias("corr"),
    )


def asset_scorecard(quotes: DataFrame) -> DataFrame:
    """Size, mean price, volatility, appreciation, liquidity and correlation per asset.

    One hash aggregation computes size, moments and correlation; the first
    and last price and the daily liquidity come from their own small
    per-asset results, joined on the asset.
    """
    price = nan_to_null("price_usd")
    pair = _complete_pair()
    main = (
        quotes.where(F.col("asset_name").isNotNull())
        .groupBy("asset_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(price).alias("mean_price"),
            F.stddev_samp(price).alias("stddev_price"),
            pearson(F.when(pair, F.col("volume")), F.when(pair, F.col("price_usd"))).alias("corr"),
        )
    )
    ends = first_last_price(quotes)
    liquidity = mean_daily_volume(quotes).select("asset_name", "mean_daily_volume")
    return (
        main.join(ends, "asset_name", "left")
        .join(liquidity, "asset_name", "left")
        .select(
            "asset_name",
            "n",
            "mean_price",
            "stddev_price",
            pct_return("first_price", "last_price").alias("return_pct"),
            "mean_daily_volume",
            "corr",
        )
    )


def daily_change(quotes: DataFrame) -> DataFrame:
    """Day-over-day change of each asset's last known price per UTC day.

    `close` is the last non-missing price of the day in quote order; the
    change compares it with the close of the asset's previous day that has
    one. The window runs over one row per asset-day.
    """
    closes = daily_closes(quotes)
    w = Window.partitionBy("asset_name").orderBy("day")
    return closes.select(
        "asset_name",
        "day",
        "close",
        pct_change(F.col("close"), F.lag("close").over(w)).alias("change_pct"),
    )


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Each asset's last known price per UTC day, in quote order."""
    points = priced_points(quotes).where(F.col("price_usd").isNotNull()).withColumn("day", utc_date("ts"))
    return positional_ends(points, ["asset_name", "day"], first=False).withColumnRenamed("last_price", "close")


def rolling_return(quotes: DataFrame, days: int = 7) -> DataFrame:
    """Appreciation over the trailing `days` days, per asset and UTC day.

    The base is the close of the asset's latest day at least `days` days
    earlier; NULL when there is none or it is 0. A range window over one row
    per asset-day.
    """
    closes = daily_closes(quotes).withColumn("_d", F.unix_date("day"))
    trailing = (
        Window.partitionBy("asset_name").orderBy("_d").rangeBetween(Window.unboundedPreceding, -days)
    )
    return closes.select(
        "asset_name",
        "day",
        "close",
        F.last("close").over(trailing).alias("base_close"),
    ).withColumn("return_pct", pct_return("base_close", "close"))


def liquidity_ranking(quotes: DataFrame) -> DataFrame:
    """Assets ranked by mean daily volume, most liquid first, ties by name."""
    ordering = [F.desc("mean_daily_volume"), F.asc("asset_name")]
    return global_positions(mean_daily_volume(quotes), ordering).orderBy("position")


def intraday_day_range(quotes: DataFrame) -> DataFrame:
    """Per intraday asset and UTC day: first, last, low and high price and the range.

    range_pct = (high - low) / low * 100, NULL when low is 0 or missing.
    """
    points = (
        priced_points(quotes.where(F.col("source_type") == INTRADAY))
        .where(F.col("price_usd").isNotNull())
        .withColumn("day", utc_date("ts"))
    )
    ends = positional_ends(points, ["asset_name", "day"])
    spread = points.groupBy("asset_name", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("price_usd").alias("low"), F.max("price_usd").alias("high")
    )
    return spread.join(ends, ["asset_name", "day"]).select(
        "asset_name",
        "day",
        "n",
        F.col("first_price").alias("open"),
        F.col("last_price").alias("close"),
        "low",
        "high",
        pct_return("low", "high").alias("range_pct"),
    )


def _registry_lookup(registry: DataFrame) -> DataFrame:
    """Map (name as stored in quotes, feed) to the registered asset name.

    History rows carry the ticker, intraday rows the name; one equi-join on
    (asset_name, source_type) resolves both.
    """
    by_ticker = registry.select(
        F.col("ticker").alias("stored_name"), F.lit(HISTORY).alias("feed"), F.col("asset_name").alias("registered")
    )
    by_name = registry.select(
        F.col("asset_name").alias("stored_name"), F.lit(INTRADAY).alias("feed"), F.col("asset_name").alias("registered")
    )
    return by_ticker.unionByName(by_name)


def canonical_quotes(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    """History rows renamed from ticker to asset name: one series per asset."""
    tickers = registry.select(
        F.col("ticker").alias("stored_name"), F.lit(HISTORY).alias("feed"), F.col("asset_name").alias("registered")
    )
    joined = quotes.join(
        tickers,
        (quotes["asset_name"] == tickers["stored_name"]) & (quotes["source_type"] == tickers["feed"]),
        "left",
    )
    columns = [c for c in quotes.columns]
    return joined.select(
        *[
            F.coalesce(F.col("registered"), quotes["asset_name"]).alias("asset_name") if c == "asset_name" else quotes[c]
            for c in columns
        ]
    )


def feed_close_agreement(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    """History close versus last intraday price, per registered asset and day."""
    lookup = _registry_lookup(registry)
    rows = (
        quotes.where(F.col("ts").isNotNull())
        .join(
            lookup,
            (quotes["asset_name"] == lookup["stored_name"]) & (quotes["source_type"] == lookup["feed"]),
        )
        .select(
            F.col("registered").alias("asset_name"),
            F.col("feed"),
            utc_date("ts").alias("day"),
            "ts",
            "source_file",
            "seq",
            nan_to_null("price_usd").alias("price_usd"),
        )
    )
    last = positional_ends(rows, ["asset_name", "day", "feed"], first=False)
    is_history = F.col("feed") == HISTORY
    per_day = last.groupBy("asset_name", "day").agg(
        F.max(F.when(is_history, F.col("last_price"))).alias("history_close"),
        F.max(F.when(~is_history, F.col("last_price"))).alias("intraday_last"),
        F.count_if(is_history).alias("n_history"),
        F.count_if(~is_history).alias("n_intraday"),
    )
    return per_day.where((F.col("n_history") > 0) & (F.col("n_intraday") > 0)).select(
        "asset_name",
        "day",
        "history_close",
        "intraday_last",
        pct_return("history_close", "intraday_last").alias("diff_pct"),
    )
