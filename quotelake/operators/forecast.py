"""Forecasts of daily closes and groups of assets that behave alike.

Both start from one close per asset and UTC day. An asset has at most one row a
day, so its series is bounded by the calendar; quotes are reduced to it by a hash aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import lit_utc, utc_date
from quotelake.operators.series import mean_daily_volume
from quotelake.sources.tables import HISTORY

# Past daily changes that a forecast looks at.
LAGS = 8
# Larger changes (of the logarithm) count as this much, so one wrong price does not bend the model.
LARGEST_CHANGE = 0.3
# Days of all assets' common behaviour that an asset's own days are weighed against.
COMMON_DAYS = 10.0


def daily_closes(quotes: DataFrame, as_of) -> DataFrame:
    """(asset_name, day, close): the mean usable history price of each asset and UTC day up to `as_of`."""
    price = F.col("price_usd")
    usable = (F.col("source_type") == HISTORY) & F.col("asset_name").isNotNull() & (F.col("ts") <= lit_utc(as_of)) & (price > 0) & (price < float("inf"))
    return quotes.where(usable).groupBy("asset_name", utc_date("ts").alias("day")).agg(F.avg("price_usd").alias("close"))


def forecast_daily_close(quotes: DataFrame, as_of, lags: int = LAGS) -> DataFrame:
    """Forecast each asset's close for the day after its last one, and for held-out days.

    The latest fifth of an asset's closes is held out. The logarithm's next change is
    a weighted sum of its last `lags` changes. Weights are fitted by least squares on
    the closes before the held-out ones, each asset's own ones drawn towards all assets'
    the more, the shorter its history. A forecast uses the closes before its day only.

    Returns asset_name, day, close (null for the coming day), previous_close and predicted_close.
    Assets with fewer than five closes are left out.
    """
    asset = Window.partitionBy("asset_name")
    by_day = asset.orderBy("day")
    closes = daily_closes(quotes, as_of).select(
        "asset_name",
        "day",
        "close",
        F.lead("day").over(by_day).alias("next_day"),
        F.lead("close").over(by_day).alias("next_close"),
        F.log(F.col("close") / F.lag("close").over(by_day)).alias("_change"),
        F.row_number().over(by_day).alias("_at"),
        F.count("*").over(asset).alias("_n"),
    )
    change = F.coalesce(F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), "_change")), F.lit(0.0))
    steps = closes.where("_n >= 5").withColumn("_change", change)
    names = ["_one", *(f"_lag{k}" for k in range(lags))]
    steps = steps.withColumns({"_one": F.lit(1.0)} | {f"_lag{k}": F.coalesce(F.lag("_change", k).over(by_day), F.lit(0.0)) for k in range(lags)})
    held_out = F.floor(F.col("_n") / 5)
    known = steps.withColumn("_next", F.lead("_change").over(by_day)).where(F.col("_at") + 1 <= F.col("_n") - held_out)

    # Sums of products, combined before the shuffle: all that least squares needs.
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for k, a in enumerate(names) for b in [*names[k:], "_next"]]
    sums = known.groupBy("asset_name").agg(*products)
    columns = sums.columns[1:]
    total = sums.agg(*(F.sum(f"`{c}`") for c in columns)).first()
    common = np.array([x or 0.0 for x in total]) / max(total[0] or 0, 1)

    @F.pandas_udf("array<double>")
    def fitted(rows: pd.Series) -> pd.Series:
        return pd.Series([_weights(np.array(row, float) + COMMON_DAYS * common, len(names)) for row in rows])

    weights = sums.select("asset_name", fitted(F.array(*(f"`{c}`" for c in columns))).alias("_weights"))
    ahead = steps.where(F.col("_at") + 1 > F.col("_n") - held_out).join(weights, "asset_name")
    expected = sum((F.col(name) * F.col("_weights")[k] for k, name in enumerate(names)), F.lit(0.0))
    bounded = F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), expected))
    return ahead.select(
        "asset_name",
        F.coalesce("next_day", F.date_add("day", 1)).alias("day"),
        F.col("next_close").alias("close"),
        F.col("close").alias("previous_close"),
        (F.col("close") * F.exp(bounded)).alias("predicted_close"),
    )


def _weights(sums: np.ndarray, size: int) -> np.ndarray:
    """Least-squares weights from the upper half of the products and each row's product with the target."""
    squares, targets, at = np.zeros((size, size)), np.zeros(size), 0
    for k in range(size):
        squares[k, k:] = squares[k:, k] = sums[at : at + size - k]
        targets[k] = sums[at + size - k]
        at += size - k + 1
    return np.linalg.solve(squares + 1e-9 * np.eye(size), targets)


FEATURES = ("mean_change", "volatility", "log_volume")


def asset_features(quotes: DataFrame, as_of) -> DataFrame:
    """Per asset the mean and deviation of its daily changes and the logarithm of its mean daily volume.

    Changes are taken between consecutive days only. Assets with fewer than two, or
    without volume, are left out.
    """
    closes = daily_closes(quotes, as_of)
    before = Window.partitionBy("asset_name").orderBy("day")
    follows = F.lag("day").over(before) == F.date_sub("day", 1)
    changes = closes.select("asset_name", F.when(follows, F.log(F.col("close") / F.lag("close").over(before))).alias("change"))
    moves = changes.groupBy("asset_name").agg(F.avg("change").alias("mean_change"), F.stddev_samp("change").alias("volatility"), F.count("change").alias("n"))
    traded = mean_daily_volume(quotes).where("mean_daily_volume > 0").select("asset_name", F.log("mean_daily_volume").alias("log_volume"))
    return moves.where("n >= 2").join(traded, "asset_name").select("asset_name", *FEATURES)


def _nearest(point: Column, centres: list[list[float]]) -> Column:
    """The number, from 0, of the centre nearest to an array of coordinates."""
    distances = [sum(((point[k] - F.lit(float(x))) * (point[k] - F.lit(float(x))) for k, x in enumerate(c)), F.lit(0.0)) for c in centres]
    return F.array_min(F.array(*(F.struct(d.alias("distance"), F.lit(n).alias("n")) for n, d in enumerate(distances))))["n"]


def asset_clusters(quotes: DataFrame, as_of, k: int = 4, starts: int = 8) -> DataFrame:
    """Group assets by trend, volatility and traded volume, each scaled to deviation 1.

    k-means runs from several starts and the closest fit is kept. Clusters are numbered from 1
    by their mean volatility, lowest first. With fewer than k distinct assets each has its own.
    """
    features = asset_features(quotes, as_of).persist()
    try:
        scale = features.agg(*(f(c) for c in FEATURES for f in (F.avg, F.stddev_pop))).first()
        scaled = [(F.col(c) - F.lit(scale[2 * n])) / F.lit(scale[2 * n + 1]) if scale[2 * n + 1] else F.lit(0.0) for n, c in enumerate(FEATURES)]
        points = features.withColumn("_point", F.array(*scaled))
        distinct = [r["_point"] for r in points.select("_point").distinct().limit(k + 1).collect()]
        if len(distinct) > k:
            vectors = points.select(array_to_vector("_point").alias("features")).persist()
            fits = [KMeans(k=k, seed=seed, tol=0.0, maxIter=100).fit(vectors) for seed in range(starts)]
            distinct = [c.tolist() for c in min(fits, key=lambda fit: fit.summary.trainingCost).clusterCenters()]
            vectors.unpersist()
        if not distinct:
            return features.withColumn("cluster", F.lit(1))
        placed = points.withColumn("_centre", _nearest(F.col("_point"), distinct))
        order = placed.groupBy("_centre").agg(F.avg("volatility").alias("v")).orderBy("v", "_centre").collect()
    finally:
        features.unpersist()
    number = F.create_map(*(F.lit(x) for n, row in enumerate(order, 1) for x in (row["_centre"], n)))
    return placed.select("asset_name", *FEATURES, number[F.col("_centre")].alias("cluster"))
