"""How assets move together, and which past price patterns resemble the current ones.

Both work on a table of daily closes (asset_name, day, close). An asset has one close
a day, so its series is bounded by the calendar. Series travel in blocks of assets, and
every block meets every other in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Assets whose series lie in one block.
BLOCK_ASSETS = 100
# Changes of the logarithm that differ by no more than this are equal.
EQUAL = 1e-12
PAIRS = "asset_a string, asset_b string, days bigint, corr double"
MATCHES = "asset_name string, day int, match_asset string, match_day int, distance double, next_return_pct double"


def _blocks(closes: DataFrame) -> int:
    return max(1, -(-closes.select("asset_name").distinct().count() // BLOCK_ASSETS))


def _block(blocks: int):
    return F.pmod(F.xxhash64("asset_name"), F.lit(blocks)).cast("int")


def co_moving_assets(closes: DataFrame, min_days: int = 30) -> DataFrame:
    """Correlation of the daily changes of every two assets that share at least `min_days` days.

    A change is the logarithm of a close over that of the day before, where both days have one.
    Returns asset_a, asset_b (in the order of code points), days and corr, which is null
    where either asset's changes are all equal on the shared days.
    """
    before = Window.partitionBy("asset_name").orderBy("day")
    change = F.when(F.lag("day").over(before) == F.date_sub("day", 1), F.log("close") - F.log(F.lag("close").over(before)))
    changes = closes.select("asset_name", F.unix_date("day").alias("day"), change.alias("change")).where("change IS NOT NULL")
    blocks = _blocks(closes)
    # Each series goes to the pairs of blocks that hold its own.
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    sent = changes.withColumn("own", _block(blocks)).select("*", other)
    sent = sent.select("asset_name", "day", "change", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="asset_name", columns="day", values="change")
        names, values = table.index.to_numpy(), table.to_numpy()
        own = rows.drop_duplicates("asset_name").set_index("asset_name")["own"].loc[names].to_numpy()
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        found = []
        for k, name in enumerate(names):
            # Two different blocks meet here only to pair their assets with each other.
            partners = np.flatnonzero((names > name) & ((low == high) | (own != own[k])))
            there = ~np.isnan(values[k])
            theirs = values[partners][:, there]
            shared = ~np.isnan(theirs)
            days = shared.sum(axis=1)
            enough = days >= max(min_days, 1)
            partners, theirs, shared, days = partners[enough], theirs[enough], shared[enough], days[enough]
            mine = np.where(shared, values[k][there], np.nan)
            if len(partners):
                flat = np.minimum(*(np.nanmax(v, axis=1) - np.nanmin(v, axis=1) for v in (mine, theirs))) <= EQUAL
                x, y = (np.where(shared, v - np.nanmean(v, axis=1, keepdims=True), 0.0) for v in (mine, theirs))
                spread = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
                corr = np.clip((x * y).sum(axis=1) / np.where(flat, 1.0, spread), -1.0, 1.0)
                found += [(name, names[p], int(n), None if f else float(c)) for p, n, c, f in zip(partners, days, corr, flat)]
        return pd.DataFrame(found, columns=["asset_a", "asset_b", "days", "corr"])

    return sent.groupBy("low", "high").applyInPandas(correlate, PAIRS)


def similar_patterns(closes: DataFrame, w: int = 30, h: int = 7, k: int = 5) -> DataFrame:
    """The `k` assets with a past window of `w` closes most like each asset's latest one.

    Windows are compared by shape: the logarithms of their closes less the window's mean. A past window
    ends before the latest one begins, and its `h`-th next close is known by the latest one's last day.
    Of each asset the nearest window counts, of equally near ones the latest.

    Returns asset_name, day (the latest window's last), position from 1, match_asset, match_day,
    distance and next_return_pct, the change from match_day to the `h`-th close after it.
    Assets with fewer than `w` closes have no latest window.
    """
    closes = closes.select("asset_name", F.unix_date("day").alias("day"), "close")
    blocks = _blocks(closes)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    newest = closes.withColumn("n", F.row_number().over(Window.partitionBy("asset_name").orderBy(F.desc("day")))).where(F.col("n") <= w)
    latest = newest.groupBy("asset_name").agg(F.array_sort(F.collect_list(F.struct("day", "close"))).alias("window")).where(F.size("window") == w)
    ask = latest.select("asset_name", "window.day", F.col("window.close").alias("prices"), _block(blocks).alias("asked"), every.alias("held"))
    past = closes.select(F.col("asset_name").alias("match_asset"), "day", "close", _block(blocks).alias("held"), every.alias("asked"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        questions = [(row.asset_name, row.day[0], row.day[-1], _shape(row.prices)) for row in asked.itertuples()]
        found = []
        for name, series in held.sort_values("day").groupby("match_asset"):
            days, prices = series["day"].to_numpy(), series["close"].to_numpy()
            if len(days) < w + h:
                continue
            shapes = _shape(np.lib.stride_tricks.sliding_window_view(prices, w)[: len(days) - w - h + 1])
            ends, known = days[w - 1 : len(days) - h], days[w - 1 + h :]
            change = (prices[w - 1 + h :] / prices[w - 1 : len(days) - h] - 1) * 100
            for asset, first, last, shape in questions:
                fit = np.flatnonzero((ends < first) & (known <= last))
                if len(fit):
                    away = np.round(np.sqrt(np.square(shapes[fit] - shape).sum(axis=1)), 9)
                    n = fit[np.flatnonzero(away == away.min())[-1]]
                    found.append((asset, last, name, ends[n], away.min(), change[n]))
        return pd.DataFrame(found, columns=["asset_name", "day", "match_asset", "match_day", "distance", "next_return_pct"])

    matches = ask.groupBy("asked", "held").cogroup(past.groupBy("asked", "held")).applyInPandas(compare, MATCHES)
    place = F.row_number().over(Window.partitionBy("asset_name").orderBy("distance", "match_asset"))
    ranked = matches.withColumn("position", place).where(F.col("position") <= k)
    days = {name: F.date_from_unix_date(name) for name in ("day", "match_day")}
    return ranked.withColumns(days).select("asset_name", "day", "position", "match_asset", "match_day", "distance", "next_return_pct")


def _shape(prices: np.ndarray) -> np.ndarray:
    """Logarithms of the closes of each window, less their mean."""
    logs = np.log(prices)
    return logs - logs.mean(axis=-1, keepdims=True)
