"""Watching silver for assets the registry does not know yet.

Silver is read as a stream. Intraday rows whose asset name matches no
registered name exactly (a stream-static anti-join) are counted per asset by
a streaming aggregation, whose state (first batch, row count) lives in the
checkpoint, so a restart neither loses nor repeats an asset. Every
micro-batch records the updated assets in its own partition of a small
table; an asset recorded for the first time is a new asset, and the
optional callback receives those (for example to load their history).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.collection import clean_daily_closes
from quotelake.session import exists, make_dirs
from quotelake.sources.sinks import write_parquet
from quotelake.sources.tables import INTRADAY

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("first_batch_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def unknown_intraday(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    """Intraday rows of asset names missing from the registry."""
    return quotes.where((F.col("source_type") == INTRADAY) & F.col("asset_name").isNotNull()).join(
        registry.select("asset_name"), "asset_name", "left_anti"
    )


def history_requests(bars: DataFrame, as_of, dest: str) -> Callable[[DataFrame, int], None]:
    """A callback that requests the history load of newly seen assets.

    For each micro-batch it writes the clean daily closes of the new assets
    into `dest`, partition `epoch=<batch>`, with dynamic overwrite, so a
    replayed batch replaces its own request instead of repeating it.
    """
    def request(fresh: DataFrame, epoch: int) -> None:
        closes = clean_daily_closes(bars, as_of).join(fresh, "asset_name", "left_semi")
        write_parquet(closes.withColumn("epoch", F.lit(epoch).cast("long")), dest, ("epoch",), replace_partitions=True)

    return request


class NewAssetWatch:
    """Detect unknown intraday assets in a stream of silver files."""

    def __init__(
        self,
        spark: SparkSession,
        silver_folder: str,
        silver_schema: T.StructType,
        registry: DataFrame,
        root: str,
        on_new: Callable[[DataFrame, int], None] | None = None,
    ):
        self.spark = spark
        self.silver_folder = silver_folder
        self.silver_schema = silver_schema
        self.registry = registry
        self.seen = os.path.join(root, "seen")
        self.checkpoint = os.path.join(root, "checkpoint")
        self.on_new = on_new
        make_dirs(root)

    def _record(self, updates: DataFrame, epoch: int) -> None:
        rows = updates.withColumn("epoch", F.lit(epoch).cast("long"))
        write_parquet(rows, self.seen, partition_by=("epoch",), replace_partitions=True)
        if self.on_new is not None:
            # From the table: the batch itself would read and count its quotes again.
            seen = self.spark.read.schema(SEEN_SCHEMA).parquet(self.seen)
            earlier = seen.where(F.col("epoch") < epoch).select("asset_name")
            fresh = seen.where(F.col("epoch") == epoch).select("asset_name").join(earlier, "asset_name", "left_anti")
            self.on_new(fresh, epoch)

    def run(self) -> None:
        stream = (
            self.spark.readStream.schema(self.silver_schema)
            .option("recursiveFileLookup", True)
            .option("maxFileAge", "36500d")
            .parquet(self.silver_folder)
        )
        per_asset = unknown_intraday(stream, self.registry).groupBy("asset_name").agg(
            F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("rows")
        )
        query = (
            per_asset.writeStream.outputMode("update")
            .foreachBatch(self._record)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def assets(self) -> DataFrame:
        """Every new asset with its first batch and its rows so far."""
        if not exists(self.seen):
            return self.spark.createDataFrame([], "asset_name string, first_batch_id long, rows long")
        seen = self.spark.read.schema(SEEN_SCHEMA).parquet(self.seen)
        latest = Window.partitionBy("asset_name").orderBy(F.desc("epoch"))
        return (
            seen.withColumn("_r", F.row_number().over(latest))
            .where(F.col("_r") == 1)
            .select("asset_name", "first_batch_id", "rows")
        )
