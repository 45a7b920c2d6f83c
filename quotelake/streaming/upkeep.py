"""Appending a stream of small loads to a live table that stays clustered and in few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.streaming.live_table import TARGET_BYTES, LiveTable


def follow_loads(spark: SparkSession, folder: str, table: LiveTable, checkpoint: str, target_bytes: int = TARGET_BYTES) -> None:
    """Append the loads that arrived under `folder` since the last call, with upkeep after each batch.

    Loads are Parquet files with the table's columns. A batch that is delivered again after a
    failure adds nothing, also when its files have been merged since.
    """

    def write(batch: DataFrame, number: int) -> None:
        table.append(batch, number)
        table.merge(target_bytes)

    loads = spark.readStream.schema(table.schema).option("recursiveFileLookup", True).option("maxFileAge", "36500d").parquet(folder)
    query = loads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    table.merge(target_bytes, every=True)
