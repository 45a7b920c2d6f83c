"""Loads that write landing documents and take them through bronze into silver."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import collection
from quotelake.plans import defaults
from quotelake.plans.collection import all_intraday_envelopes, land
from quotelake.session import exists, fresh_dir, qualify
from quotelake.sources import tables
from quotelake.sources.sinks import write_parquet
from quotelake.streaming.ingest import SILVER_SCHEMA, LandingToSilver
from quotelake.streaming.live_table import LiveTable


def _loader(spark: SparkSession, lake: str) -> LandingToSilver:
    """The regular load over the landing folder of a lake; files are named below that folder."""
    landing = f"{lake}/landing"
    return LandingToSilver(spark, f"{landing}/historico", f"{landing}/cripto", f"{lake}/tables", below=landing)


def _backfilled(spark: SparkSession, lake: str) -> DataFrame:
    """Assets whose history this lake has loaded, over all runs."""
    path = f"{lake}/backfilled"
    schema = "asset_name string, path string, run string"
    return spark.read.schema(schema).parquet(path) if exists(path) else spark.createDataFrame([], schema)


def history_backfill_load(spark: SparkSession, root: str, as_of: str = defaults.AS_OF, out: str | None = None) -> DataFrame:
    """Land the daily history of every newly detected asset and load it into silver once.

    An asset is new if the intraday feed has it, the registry doesn't, and silver holds no
    history under its name. `out` is the lake that the run works on: landing documents,
    silver and a record of the assets loaded so far. Later runs on the same lake load only
    assets that the record lacks. A run that dies before it has written the record is made
    good by the next one: the load knows each document's path and reads none twice.

    New assets have no ticker yet and are listed under their name. Assets without a
    usable close get no document; one that could not be written is tried again next time.
    Returns silver's history rows of all assets loaded this way.
    """
    lake = qualify(spark, out or fresh_dir(spark, "history-backfill"))
    unknown = collection.assets_without_history(tables.quotes(spark, root), tables.registry(spark, root))
    wanted = unknown.join(_backfilled(spark, lake), "asset_name", "left_anti").withColumn("ticker", F.col("asset_name"))
    work = fresh_dir(spark, "manifest")
    write_parquet(collection.pack_history_envelopes(tables.daily_bars(spark, root), wanted, as_of), f"{work}/envelopes")
    envelopes = spark.read.parquet(f"{work}/envelopes")
    landed = land(spark, collection.history_document(envelopes), f"{lake}/landing", work, "history")
    loader = _loader(spark, lake)
    loader.run()
    record = envelopes.select("asset_name", "path").join(landed.where("error is null"), "path", "left_semi")
    write_parquet(record.select("asset_name", "path", F.lit(uuid.uuid4().hex).alias("run")), f"{lake}/backfilled", ("run",), replace_partitions=True)
    return loader.silver_table().where(F.col("source_type") == tables.HISTORY)


def rebuild_silver(spark: SparkSession, root: str, as_of: str = defaults.AS_OF, out: str | None = None) -> DataFrame:
    """Rebuild silver from the providers' own data and put it in the place of the old table.

    All history and intraday documents are landed anew and loaded through bronze into a
    lake of their own. Only when that is complete does the live table under `out` switch to
    it, in one step; its readers see the old rows until then, also if the run dies halfway.
    If two runs collected the same asset and day, the later one's document stays.
    """
    aside = fresh_dir(spark, "rebuild")
    work = fresh_dir(spark, "manifest")
    history = collection.pack_history_envelopes(tables.daily_bars(spark, root), tables.registry(spark, root), as_of)
    intraday = collection.latest_per_path(all_intraday_envelopes(spark, root, work))
    land(spark, collection.history_document(history), f"{aside}/landing", work, "history")
    land(spark, collection.intraday_document(intraday), f"{aside}/landing", work, "intraday")
    loader = _loader(spark, aside)
    loader.run()
    silver = LiveTable(spark, f"{out or fresh_dir(spark, 'silver')}/silver", SILVER_SCHEMA)
    silver.replace(loader.silver_table())
    return silver.read()
