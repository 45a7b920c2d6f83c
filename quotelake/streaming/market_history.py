"""The trusted daily price history of registered assets, kept current load by load.

Two tables lie side by side, cut into months: the winning quote of every name and
instant, and the daily closes made from them. A refresh merges the rows it is given
into the months they fall in and writes those months anew; the others stay as they
are. As the winner does not depend on the order of arrival, loads and corrections
may come late, in any order, and more than once.

A small version file names each month's folders, so readers switch from one state to
the next in a single step. One writer at a time may refresh a history.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.time import lit_utc, utc_date
from quotelake.operators.maintenance import ranked_candidates
from quotelake.session import children, qualify, read_text, write_text
from quotelake.sources.sinks import write_parquet
from quotelake.sources.tables import HISTORY, INTRADAY

DAILY_SCHEMA = "asset_name string, day date, close double, volume double, feed string"


def daily_history(points: DataFrame, registry: DataFrame, as_of) -> DataFrame:
    """One close and volume per registered asset and UTC day (asset_name, day, close, volume, feed).

    History quotes are named by an asset's ticker, intraday ones by its name. Where a day has
    history quotes, only these count. The close is the price of the latest counted quote, of
    equally late ones the highest; quotes without a finite price above 0 don't count.
    """
    names = [registry.select(F.col(column).alias("name"), F.col("asset_name").alias("asset"), F.lit(feed).alias("feed")) for column, feed in (("ticker", HISTORY), ("asset_name", INTRADAY))]
    known = names[0].union(names[1]).where("name IS NOT NULL AND asset IS NOT NULL").distinct()
    infinity = F.lit(float("inf"))
    counted = points.where((F.col("ts") <= lit_utc(as_of)) & (F.col("price_usd") > 0) & (F.col("price_usd") < infinity))
    volume = F.when(F.abs("volume") < infinity, F.col("volume"))
    # Reduced before the join, so that a busy name's quotes are not shuffled.
    days = counted.groupBy("asset_name", utc_date("ts").alias("day")).agg(F.max(F.struct("ts", "price_usd")).alias("last"), F.sum(volume).alias("volume"))
    by_feed = days.withColumnRenamed("asset_name", "name").join(known, "name").groupBy("asset", "day", "feed").agg(F.max("last").alias("last"), F.sum("volume").alias("volume"))
    # 'historico' sorts before 'intradiario'.
    chosen = by_feed.groupBy("asset", "day").agg(F.min(F.struct("feed", "last", "volume")).alias("d"))
    return chosen.select(F.col("asset").alias("asset_name"), "day", F.col("d.last.price_usd").alias("close"), "d.volume", "d.feed")


class MarketHistory:
    """A history under `path`, which is made by the first refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, qualify(spark, path).rstrip("/")

    def _state(self) -> tuple[int, dict]:
        versions = [int(name[:-5]) for name in children(f"{self.path}/versions") if name.endswith(".json") and name[:-5].isdigit()]
        if not versions:
            return 0, {"points": {}, "daily": {}, "registry": None, "as_of": None}
        return max(versions), json.loads(read_text(f"{self.path}/versions/{max(versions)}.json"))

    def _write(self, rows: DataFrame, kind: str) -> dict[str, str]:
        """The folder of each month."""
        folder = f"{kind}/{uuid.uuid4().hex}"
        write_parquet(rows.hint("rebalance", "month"), f"{self.path}/{folder}", partition_by=("month",))
        return {name[6:]: f"{folder}/{name}" for name in children(f"{self.path}/{folder}") if name.startswith("month=")}

    def _read(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def read(self) -> DataFrame:
        """The daily history as it is now; later refreshes don't touch the result."""
        return self._read(list(self._state()[1]["daily"].values()), DAILY_SCHEMA)

    def refresh(self, quotes: DataFrame, corrections: DataFrame, registry: DataFrame, as_of: str) -> None:
        """Take in new quotes and corrections; nothing else needs to be passed again.

        `as_of` is text, `yyyy-MM-dd HH:mm:ss` in UTC. Later quotes are kept for a later
        refresh. A changed registry or an earlier `as_of` renews the daily closes of all months.
        """
        version, state = self._state()
        month = F.date_format(utc_date("ts"), "yyyy-MM")
        fresh = ranked_candidates(quotes, corrections).select("asset_name", "ts", F.struct("price_usd", "volume").alias("values"), "_rank")
        touched = {row.month for row in fresh.select(month.alias("month")).distinct().collect()}
        held = self._read([state["points"][m] for m in sorted(touched) if m in state["points"]], fresh.schema)
        merged = held.union(fresh).groupBy("asset_name", "ts").agg(F.max_by("values", "_rank").alias("values"), F.max("_rank").alias("_rank"))
        points = state["points"] | self._write(merged.withColumn("month", month), "points")

        names = registry.select("asset_name", "ticker").distinct()
        known = str(names.agg(F.sum(F.xxhash64("asset_name", "ticker").cast("decimal(38,0)"))).first()[0])
        if known != state["registry"] or as_of < (state["as_of"] or as_of):
            stale = set(points)
        else:
            stale = touched | {m for m in points if state["as_of"][:7] <= m <= as_of[:7]}
        winners = self._read([points[m] for m in sorted(stale)], fresh.schema).select("asset_name", "ts", "values.*")
        renewed = self._write(daily_history(winners, registry, as_of).withColumn("month", F.date_format("day", "yyyy-MM")), "daily")
        daily = {m: folder for m, folder in state["daily"].items() if m not in stale} | renewed
        write_text(f"{self.path}/versions/{version + 1}.json", json.dumps({"points": points, "daily": daily, "registry": known, "as_of": as_of}))
