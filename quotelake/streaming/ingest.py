"""Incremental loads: landing files -> bronze -> silver with Structured Streaming.

* Bronze: a file stream over a landing folder reads each new document once
  (the source remembers every path it has read, so an overwritten path is
  not read again) and appends one row per price item to a Parquet file sink.
  The sink's commit log makes the append exactly-once.
* Silver: both bronze tables are read as streams, aligned, tagged by origin
  and unioned; `foreachBatch` appends each micro-batch to a live table, which
  ignores a batch that it already holds, so one replayed after a failure adds
  nothing. After the load, small files are merged while readers go on.
* Every query uses `trigger(availableNow=True)`: it processes what has
  arrived and stops. A later run resumes from the checkpoint.

Late data gets no special handling: a new asset brings years of old quotes,
and all of them must be appended, so there is no watermark.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.landing import (
    HISTORY_BRONZE_COLUMNS,
    INTRADAY_BRONZE_COLUMNS,
    align_history,
    align_intraday,
    history_bronze,
    intraday_bronze,
)
from quotelake.session import children, exists, local_path, make_dirs, qualify, read_text, write_text
from quotelake.sources.landing import allow_repeated_keys, relative_path
from quotelake.sources.new_fields import FIELD, field_columns
from quotelake.sources.sinks import write_parquet
from quotelake.streaming.live_table import LiveTable
from quotelake.streaming.validation import ACCEPTED, QUARANTINE, with_outcome

# A landing file older than this is still new to the stream: histories of
# newly added assets and files landed weeks late must all be read.
MAX_FILE_AGE = "36500d"
# Upper bound on files per micro-batch, so a large backlog is processed in
# several bounded batches rather than one.
MAX_FILES_PER_BATCH = 10_000

HISTORY_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("extraction_date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("total_records", T.LongType()),
    ]
)
INTRADAY_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("asset_name", T.StringType()),
        T.StructField("extraction_date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("time_interval", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("total_records", T.LongType()),
    ]
)
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("extraction_date", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("time_interval", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

NEW_FIELDS = f"new_fields array<{FIELD}>"

HISTORY, INTRADAY = "history", "intraday"

LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Look up the files of a micro-batch in a few tasks per core, then restore the setting.

    By default Spark starts one task for each file, which takes longer than reading them.
    """
    previous = spark.conf.get(LISTING_TASKS_CONF)
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS_CONF, str(min(int(previous), tasks)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_CONF, previous)


def ensure_namespaces(spark: SparkSession, names=("bronze", "silver")) -> None:
    """Create the catalog namespaces of the layers if they do not exist yet."""
    for name in names:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")


def ensure_layers(root: str) -> dict[str, str]:
    """Create the bronze, silver, schema and checkpoint folders under root."""
    layout = {
        "bronze": os.path.join(root, "bronze"),
        "silver": os.path.join(root, "silver"),
        "checkpoints": os.path.join(root, "checkpoints"),
        "schemas": os.path.join(root, "schemas"),
    }
    for path in layout.values():
        make_dirs(path)
    return layout


# ---------------------------------------------------------------- sources


def landing_stream(spark: SparkSession, folder: str, path_prefix: str = "", below: str | None = None) -> DataFrame:
    """New landing documents under `folder` as a stream of (source_file, content).

    Each file is one whole document. `source_file` is the file's path below
    `below` (by default `folder`), prefixed with `path_prefix` (the store's name for
    that folder), so lineage shows the landing path rather than the mount point.
    """
    allow_repeated_keys(spark)
    base = below or folder
    remote = "://" in base and not base.startswith("file:")
    base = base.rstrip("/") if remote else os.path.abspath(local_path(base)).rstrip("/")
    raw = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("latestFirst", False)
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .load(folder)
    )
    relative = relative_path(F.col("_metadata.file_path"), base)
    return raw.select(F.concat(F.lit(path_prefix), relative).alias("source_file"), F.col("value").alias("content"))


def ensure_document_schema(spark: SparkSession, folder: str, schema_file: str) -> str | None:
    """The landing documents' schema, inferred once over the folder and stored.

    Later runs read the stored schema instead of inferring again. Inference
    is one distributed aggregation (`schema_of_variant_agg`); only the
    resulting schema text reaches Spark's driver.
    """
    if exists(schema_file):
        return json.loads(read_text(schema_file))["schema"]
    docs = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(folder)
    inferred = docs.agg(F.schema_of_variant_agg(F.try_parse_json("value")).alias("schema")).first()
    schema = inferred["schema"] if inferred else None
    if not schema:
        # Nothing landed yet: infer on a later run.
        return None
    write_text(schema_file, json.dumps({"schema": schema}))
    return schema


# ---------------------------------------------------------------- bronze


def bronze_rows(files: DataFrame, feed: str, new_fields: bool = False) -> DataFrame:
    shape = history_bronze if feed == HISTORY else intraday_bronze
    return shape(files, path="source_file", content="content", new_fields=new_fields)


def start_bronze(
    spark: SparkSession,
    folder: str,
    feed: str,
    bronze: str,
    checkpoint: str,
    path_prefix: str = "",
    below: str | None = None,
    validate: bool = False,
    new_fields: bool = False,
) -> StreamingQuery:
    """Append the items of new landing documents of one feed to a bronze table.

    With `validate`, rows go to the partition `outcome=accepted` or
    `outcome=quarantine`, the latter with the rules they break. Both come from one
    read of a file and one commit, so together they always hold each row once.
    `new_fields` keeps fields beyond the known shape; rows written before
    have none.
    """
    rows = bronze_rows(landing_stream(spark, folder, path_prefix, below), feed, new_fields)
    writer = with_outcome(rows, feed).writeStream.partitionBy("outcome") if validate else rows.writeStream
    return (
        writer.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    return query


def read_bronze(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Batch read of a bronze table written by the stream (committed files only)."""
    schema = HISTORY_BRONZE_SCHEMA if feed == HISTORY else INTRADAY_BRONZE_SCHEMA
    cols = HISTORY_BRONZE_COLUMNS if feed == HISTORY else INTRADAY_BRONZE_COLUMNS
    return spark.read.schema(schema).parquet(path).select(*cols)


# ---------------------------------------------------------------- silver


def silver_rows(history: DataFrame, intraday: DataFrame, canonical: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of both feeds in silver shape, duplicates kept."""
    return align_history(history, canonical, carry).unionByName(align_intraday(intraday, carry))


def _has_checkpoint(path: str) -> bool:
    return bool(children(f"{path.rstrip('/')}/offsets"))


def start_silver(
    spark: SparkSession,
    history_bronze: str,
    intraday_bronze: str,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    canonical: bool = False,
    validated: bool = False,
    new_fields: bool = False,
) -> StreamingQuery:
    """Unify both bronze tables and pass each micro-batch, with its number, to `write`."""

    def bronze(path: str, schema: T.StructType) -> DataFrame:
        if new_fields:
            schema = T.StructType([*schema, *T.StructType.fromDDL(NEW_FIELDS)])
        if validated:
            schema = schema.add("outcome", T.StringType()) if "outcome" not in schema.names else schema
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).parquet(path)
        return rows.where(F.col("outcome") == ACCEPTED) if validated else rows

    unified = silver_rows(
        bronze(history_bronze, HISTORY_BRONZE_SCHEMA),
        bronze(intraday_bronze, INTRADAY_BRONZE_SCHEMA),
        canonical,
        ("new_fields",) if new_fields else (),
    )
    return (
        unified.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- pipeline


class LandingToSilver:
    """The landing-to-silver pipeline over one lakehouse folder.

    `run()` drains both bronze streams and then the silver stream; calling
    it again later picks up only files that arrived since.

    `validate` keeps rows that break the load rules out of silver. `new_fields` carries fields
    beyond the known shape along; it can be turned on at any time, rows loaded before
    have none. `below` is the folder that `source_file` is relative to, if not
    the feeds' own folders. `table` names a catalog view of silver.
    """

    def __init__(
        self,
        spark: SparkSession,
        history_folder: str,
        intraday_folder: str,
        root: str,
        path_prefix: str = "",
        validate: bool = False,
        canonical: bool = False,
        table: str | None = None,
        new_fields: bool = False,
        below: str | None = None,
    ):
        self.spark = spark
        self.canonical = canonical
        self.history_folder = qualify(spark, history_folder)
        self.intraday_folder = qualify(spark, intraday_folder)
        self.below = below and qualify(spark, below)
        self.layout = ensure_layers(qualify(spark, root))
        self.path_prefix = path_prefix
        self.validate = validate
        self.new_fields = new_fields
        b, c = self.layout["bronze"], self.layout["checkpoints"]
        self.history_bronze = os.path.join(b, "history")
        self.intraday_bronze = os.path.join(b, "intraday")
        schema = T.StructType([*SILVER_SCHEMA, *(T.StructType.fromDDL(NEW_FIELDS) if new_fields else [])])
        self.silver = LiveTable(spark, self.layout["silver"], schema, view=table)
        self.cp = {
            "history": os.path.join(c, "bronze_history"),
            "intraday": os.path.join(c, "bronze_intraday"),
            "silver": os.path.join(c, "silver"),
        }
        self.schema_file = os.path.join(self.layout["schemas"], "intraday.json")
        self.fields_table = os.path.join(self.layout["schemas"], "new_fields")

    def _bronze(self, feed: str, folder: str) -> StreamingQuery:
        target = self.history_bronze if feed == HISTORY else self.intraday_bronze
        return start_bronze(
            self.spark, folder, feed, target, self.cp[feed], self.path_prefix, self.below, self.validate, self.new_fields
        )

    def run_bronze(self) -> None:
        """Drain both bronze streams; they are independent and run together."""
        for folder in (self.history_folder, self.intraday_folder):
            make_dirs(folder)
        ensure_document_schema(self.spark, self.intraday_folder, self.schema_file)
        with grouped_listing(self.spark):
            queries = [self._bronze(HISTORY, self.history_folder), self._bronze(INTRADAY, self.intraday_folder)]
            try:
                for query in queries:
                    drain(query)
            finally:
                # If one stream failed, stop the others rather than leave them running.
                for query in queries:
                    if query.isActive:
                        query.stop()

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        if self.new_fields:
            self._extend_schema(batch, batch_id)
        self.silver.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def run_silver(self) -> None:
        """Load new bronze rows, then merge small files.

        Refuses to start on a silver table that has rows but no checkpoint: a fresh
        checkpoint would count batches from 0 again and the table would ignore them.
        """
        if self.silver.state()["parts"] and not _has_checkpoint(self.cp["silver"]):
            raise RuntimeError(f"silver table {self.silver.path} has rows but no checkpoint at {self.cp['silver']}")
        drain(
            start_silver(
                self.spark,
                self.history_bronze,
                self.intraday_bronze,
                self._load,
                self.cp["silver"],
                self.canonical,
                self.validate,
                self.new_fields,
            )
        )
        self.silver.merge()

    def run(self) -> None:
        self.run_bronze()
        self.run_silver()

    def silver_table(self) -> DataFrame:
        rows = self.silver.read()
        return rows.withColumn("new_fields", F.coalesce("new_fields", F.array().cast(f"array<{FIELD}>"))) if self.new_fields else rows

    def quarantine(self, feed: str) -> DataFrame:
        """Rows of one feed that broke load rules, with the rules' names (`failed_rules`)."""
        path = self.history_bronze if feed == HISTORY else self.intraday_bronze
        return self.spark.read.parquet(path).where(F.col("outcome") == QUARANTINE).drop("outcome")

    # ------------------------------------------------------------ new fields

    def stored_fields(self) -> DataFrame:
        """The stored schema beyond the known shape: (source_type, level, field) and the batch that brought it."""
        schema = "source_type string, level string, field string, batch_id long"
        if not exists(self.fields_table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.fields_table)

    def _extend_schema(self, batch: DataFrame, batch_id: int) -> None:
        """Add fields that the stored schema lacks; a replayed batch finds its own there."""
        found = batch.select("source_type", F.explode("new_fields").alias("x")).select("source_type", "x.level", "x.field").distinct()
        fresh = found.join(self.stored_fields(), ["source_type", "level", "field"], "left_anti")
        write_parquet(fresh.withColumn("batch_id", F.lit(batch_id).cast("long")), self.fields_table, ("batch_id",), replace_partitions=True)

    def wide_table(self) -> DataFrame:
        """Silver with one text column for every field of the stored schema."""
        names = self.stored_fields().select("level", "field").distinct().orderBy("level", "field").collect()
        return self.silver_table().select("*", *field_columns([(r.level, r.field) for r in names])).drop("new_fields")
