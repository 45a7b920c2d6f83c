"""Current prices by hour, followed response by response.

Provider responses arrive as Parquet files in the order they were fetched. Each covers the
48 hours before it, so responses overlap, and a later run fills hours that a failed one lost.
New and changed hours are published to a live table after every batch. An hour is final, and
leaves the stream's state, once points more than 49 hours younger have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.collection import valid_price_points
from quotelake.session import checkpoint_root
from quotelake.streaming.live_table import LiveTable

COVERED = "48 hours"
FINAL_AFTER = "49 hours"
PUBLISHED = "asset_name string, hour timestamp, best struct<ts: timestamp, fetched_at: timestamp, request_id: bigint, seq: bigint, price_usd: double>"


def covered_points(responses: DataFrame) -> DataFrame:
    """Valid points with a price of at least 0 within the 48 hours that their response covers."""
    # The points carry one time of their response along: here that of the request.
    points = valid_price_points(responses.withColumn("as_of", F.col("fetched_at"))).withColumnRenamed("as_of", "fetched_at")
    price = F.col("price_usd")
    covered = F.col("ts").between(F.col("fetched_at") - F.expr(f"INTERVAL {COVERED}"), F.col("fetched_at"))
    return points.where(covered & (price >= 0) & (price < float("inf")))


def best_by_hour(points: DataFrame) -> DataFrame:
    """The latest point of each asset and UTC hour; ties go to the latest request, then the highest position."""
    best = F.max(F.struct("ts", "fetched_at", "request_id", "seq", "price_usd")).alias("best")
    return points.groupBy("asset_name", F.window("ts", "1 hour").alias("hour")).agg(best).select("asset_name", F.col("hour.start").alias("hour"), "best")


class LivePrices:
    """Hourly prices under `path`, from response files below `folder`; `schema` is that of the files."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, path: str):
        self.spark, self.folder, self.schema, self.path = spark, folder, schema, path
        checkpoint_root(spark)
        self.table = LiveTable(spark, f"{path}/hours", T.StructType.fromDDL(PUBLISHED), keys=("asset_name", "hour"))

    def _publish(self, changed: DataFrame, number: int) -> None:
        # Writing reads its rows twice; the stream's state should be updated once.
        self.table.append(changed.checkpoint(), number)
        self.table.merge()

    def run(self) -> None:
        """Take in the responses that arrived since the last run, also after a stop halfway."""
        responses = self.spark.readStream.schema(self.schema).option("recursiveFileLookup", True).option("maxFileAge", "36500d").parquet(self.folder)
        hours = best_by_hour(covered_points(responses).withWatermark("ts", FINAL_AFTER))
        writer = hours.writeStream.outputMode("update").foreachBatch(self._publish).option("checkpointLocation", f"{self.path}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def read(self) -> DataFrame:
        """asset_name, hour, ts, price_usd and request_id, one row per asset and hour with a price."""
        latest = self.table.read().groupBy("asset_name", "hour").agg(F.max("best").alias("best"))
        return latest.select("asset_name", "hour", "best.ts", "best.price_usd", "best.request_id")
