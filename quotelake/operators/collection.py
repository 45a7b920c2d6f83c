"""Collection: provider responses and daily bars to landing envelopes.

The daily run fetches yesterday's intraday prices for every registered
asset and backfills the daily history of assets that have none yet. Here
the provider responses are rows of a table, so the whole run is a set of
Spark jobs:

* responses -> entries -> valid points -> yesterday's points -> intraday
  envelopes, one per asset and collected day;
* daily bars -> complete closes in range -> history envelopes, one per
  registered asset that lacks a history document;
* a per-request report of what arrived, was rejected and was kept.

Per-response counting and packing use higher-order array functions on the
parsed entries, so they need no explode, no shuffle and no collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.time import (
    HISTORY_START,
    MAX_EPOCH_MS,
    format_utc,
    lit_utc,
    utc_date,
    utc_midnight,
)
from quotelake.sources.payloads import parse_body

DAILY_SOURCE = "daily-feed"
HOURLY_SOURCE = "hourly-feed"

# Epoch text: digits with optional sign and fraction.
EPOCH_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Price text that reads as a number.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

OK, EMPTY, MALFORMED, MISSING = "ok", "empty", "malformed", "missing"

BAR_COLUMNS = ["asset_name", "ts", "open", "high", "low", "close", "volume"]


# ---------------------------------------------------------------- entries


def entry_epoch_ms(entry: Column) -> Column:
    """Integer part of the entry's epoch text, when it is a usable epoch."""
    text = entry["epoch_text"]
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("decimal(38,0)")
    usable = (
        (entry["n_values"] >= 2)
        & text.rlike(EPOCH_TEXT)
        & (whole >= F.lit(0))
        & (whole <= F.lit(MAX_EPOCH_MS))
    )
    return F.when(usable, whole.cast("long"))


def entry_ts(entry: Column) -> Column:
    return F.timestamp_millis(entry_epoch_ms(entry))


def entry_price(entry: Column) -> Column:
    text = entry["price_text"]
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def collected_day(as_of: Column) -> Column:
    """The UTC day a run collects: the day before its run time."""
    return F.date_sub(utc_date(as_of), 1)


def _in_day(ts: Column, day: Column) -> Column:
    start = utc_midnight(day)
    return (ts >= start) & (ts < utc_midnight(F.date_add(day, 1)))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before Python-side work.

    When the scan yields fewer partitions than the cluster has cores (large
    unsplittable files), a round-robin repartition lets every core parse;
    otherwise the scan's own partitions are kept and nothing is shuffled.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # A Spark Connect session exposes neither; keep the scan's partitions.
        return df
    return df.repartition(cores) if partitions < cores else df


def with_parsed(payloads: DataFrame) -> DataFrame:
    """Add `_parsed` (validity and entries) and `_usable` (a 200 JSON body)."""
    parsed = spread(payloads).withColumn("_parsed", parse_body("body"))
    usable = (F.col("http_status") == 200) & F.col("body").isNotNull() & F.col("_parsed.valid")
    return parsed.withColumn("_usable", F.coalesce(usable, F.lit(False)))


# ---------------------------------------------------------------- per entry


def parse_price_payloads(payloads: DataFrame) -> DataFrame:
    """One row per entry of each successful response's prices list."""
    return (
        with_parsed(payloads)
        .where("_usable")
        .select("request_id", "asset_name", "as_of", F.posexplode("_parsed.entries").alias("seq", "e"))
        .select(
            "request_id",
            "asset_name",
            "as_of",
            F.col("seq").cast("long").alias("seq"),
            F.col("e.n_values").alias("n_values"),
            F.col("e.epoch_text").alias("epoch_text"),
            F.col("e.price_text").alias("price_text"),
        )
    )


def valid_price_points(payloads: DataFrame) -> DataFrame:
    """Typed points: usable epoch required, extra entries ignored, NULL prices kept."""
    entries = parse_price_payloads(payloads)
    e = F.struct("n_values", "epoch_text", "price_text")
    return (
        entries.select("request_id", "asset_name", "as_of", "seq", entry_ts(e).alias("ts"), entry_price(e).alias("price_usd"))
        .where(F.col("ts").isNotNull())
    )


def yesterday_points(payloads: DataFrame) -> DataFrame:
    """Valid points on the UTC day before each response's run time."""
    return (
        valid_price_points(payloads)
        .withColumn("day", collected_day(F.col("as_of")))
        .where(_in_day(F.col("ts"), F.col("day")))
        .drop("as_of")
    )


# ---------------------------------------------------------------- per response


def with_outcome(payloads: DataFrame) -> DataFrame:
    """Per response: received, rejected and kept entries, and the status.

    Counted with `filter` over the parsed entry array, row by row.
    """
    parsed = with_parsed(payloads)
    entries = F.when(F.col("_usable"), F.coalesce(F.col("_parsed.entries"), F.array()))
    day = collected_day(F.col("as_of"))
    typed = F.transform(entries, lambda e: F.struct(entry_ts(e).alias("ts"), entry_price(e).alias("price_usd")))
    valid = F.filter(F.col("_typed"), lambda p: p["ts"].isNotNull())
    kept = F.filter(valid, lambda p: _in_day(p["ts"], day))
    received = F.coalesce(F.array_size("_typed"), F.lit(0)).cast("long")
    n_valid = F.coalesce(F.array_size(valid), F.lit(0)).cast("long")
    n_kept = F.coalesce(F.array_size(kept), F.lit(0)).cast("long")
    status = F.when(~F.col("_usable"), F.lit(MALFORMED)).when(n_kept == 0, F.lit(EMPTY)).otherwise(F.lit(OK))
    points = F.transform(
        kept,
        lambda p: F.struct(format_utc(p["ts"]).alias("timestamp"), p["price_usd"].alias("price_usd")),
    )
    return parsed.withColumn("_typed", typed).select(
        *payloads.columns,
        received.alias("received"),
        (received - n_valid).alias("rejected"),
        n_kept.alias("kept"),
        status.alias("status"),
        day.alias("day"),
        points.alias("points"),
    )


def extraction_report(payloads: DataFrame) -> DataFrame:
    """Per request: entries received, rejected and kept, and ok/empty/malformed."""
    return with_outcome(payloads).select("request_id", "asset_name", "as_of", "received", "rejected", "kept", "status")


def _latest_per_run(df: DataFrame) -> DataFrame:
    """The latest ok response per (asset, run), or the latest of all if none is ok;
    ties: highest id.

    The choice is made on the key columns alone (two hash aggregations and
    a semi-join), so a run retried many times is combined map-side; the
    wide rows then pass through one semi-join on the winning ids.
    """
    run = ["asset_name", "as_of"]
    ok = F.col("status") == OK
    keys = df.select(*run, "fetched_at", "request_id", ok.alias("_ok"))
    latest = (
        keys.groupBy(*run)
        .agg(F.max(F.when(F.col("_ok"), F.col("fetched_at"))).alias("_ok_at"), F.max("fetched_at").alias("_any_at"))
        .select(*run, F.col("_ok_at").isNotNull().alias("_ok"), F.coalesce("_ok_at", "_any_at").alias("fetched_at"))
    )
    winners = (
        keys.join(latest, [*run, "_ok", "fetched_at"], "left_semi")
        .groupBy(*run)
        .agg(F.max("request_id").alias("request_id"))
        .select("request_id")
    )
    return df.join(winners, "request_id", "left_semi")


def intraday_path(asset: Column, day: Column) -> Column:
    return F.concat(F.lit("cripto/"), asset, F.lit("_daily_"), F.date_format(day, "yyyy-MM-dd"), F.lit(".json"))


def intraday_envelopes(outcomes: DataFrame) -> DataFrame:
    """Envelope columns for responses whose status is ok."""
    day_text = F.date_format("day", "yyyy-MM-dd")
    return outcomes.where(F.col("status") == OK).select(
        intraday_path(F.col("asset_name"), F.col("day")).alias("path"),
        "asset_name",
        "day",
        format_utc("as_of").alias("extraction_date"),
        F.lit(HOURLY_SOURCE).alias("source"),
        F.concat(day_text, F.lit(" 00:00:00 to "), day_text, F.lit(" 23:59:59")).alias("time_interval"),
        F.array_size("points").cast("long").alias("total_records"),
        F.col("points").alias("data"),
    )


def ok_outcomes(payloads: DataFrame) -> DataFrame:
    """The ok responses with their points, without the text they came in."""
    return with_outcome(payloads).where(F.col("status") == OK).drop("body")


def landing_of_runs(outcomes: DataFrame) -> DataFrame:
    """One intraday envelope per asset and run, from its latest ok response.

    The rows are read three times: `outcomes` should be a stored table of `ok_outcomes`.
    """
    return intraday_envelopes(_latest_per_run(outcomes))


def rebuild_intraday_landing(payloads: DataFrame) -> DataFrame:
    """One intraday envelope per asset and collected day, from the run's latest ok response."""
    return landing_of_runs(ok_outcomes(payloads))


def latest_per_path(envelopes: DataFrame) -> DataFrame:
    """One envelope per path, the latest extraction's."""
    latest = envelopes.groupBy("path").agg(F.max_by(F.struct(*envelopes.columns), "extraction_date").alias("_latest"))
    return latest.select("_latest.*")


def intraday_document(envelopes: DataFrame) -> DataFrame:
    """(path, document) with the landing document's field order."""
    meta = F.struct("extraction_date", "source", "asset_name", "time_interval", "total_records")
    return envelopes.select("path", F.struct(meta.alias("metadata"), F.col("data")).alias("document"))


# ---------------------------------------------------------------- history


def clean_daily_closes(bars: DataFrame, as_of) -> DataFrame:
    """Complete bars from 2010-01-01 up to (not including) the run date."""
    end = utc_midnight(utc_date(lit_utc(as_of)))
    complete = F.lit(True)
    for c in BAR_COLUMNS:
        col = F.col(c)
        ok = col.isNotNull()
        if c not in ("asset_name", "ts"):
            ok = ok & ~F.isnan(col)
        complete = complete & ok
    return bars.where((F.col("ts") >= lit_utc(HISTORY_START)) & (F.col("ts") < end) & complete).select(
        "asset_name", "ts", F.col("close").alias("price_usd")
    )


def attach_ticker(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Bars of registered assets (exact name) with their ticker."""
    return bars.join(registry.select("asset_name", "ticker"), "asset_name", "inner").select(*BAR_COLUMNS, "ticker")


def history_landed_name(path: Column) -> Column:
    """Asset name of a history document path `.../historico/<name>_historico.json`."""
    return F.regexp_extract(path, r"/historico/([^/]*)_historico\.json$", 1)


def landed_history(landing: DataFrame, as_of) -> DataFrame:
    """Asset names with a history document listed at or before the run time."""
    return (
        landing.where((F.col("feed") == "history") & (F.col("modified_at") <= lit_utc(as_of)))
        .where(F.col("path").rlike(r"/historico/[^/]*_historico\.json$"))
        .select(history_landed_name(F.col("path")).alias("asset_name"))
        .distinct()
    )


def missing_history_assets(registry: DataFrame, landing: DataFrame, as_of) -> DataFrame:
    """Registered assets with no history document yet: the ones to backfill."""
    return registry.join(landed_history(landing, as_of), "asset_name", "left_anti").select("asset_name", "ticker")


def history_path(asset: Column) -> Column:
    return F.concat(F.lit("historico/"), asset, F.lit("_historico.json"))


def pack_history_envelopes(bars: DataFrame, registry: DataFrame, as_of) -> DataFrame:
    """One history envelope per registered asset with clean closes.

    An envelope is one document per asset by design, so its items are
    gathered per asset. Repeated closes are first counted map-side, so the
    gathered list holds one entry per distinct (day, price), bounded by the
    days since the history start; the repeats are restored inside the array.
    """
    closes = clean_daily_closes(bars, as_of).join(registry.select("asset_name", "ticker"), "asset_name")
    counted = closes.groupBy("asset_name", "ticker", "ts", "price_usd").agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy("asset_name", "ticker").agg(
        F.sort_array(F.collect_list(F.struct("ts", "price_usd", "_n"))).alias("_items"),
        F.sum("_n").alias("total_records"),
    )
    items = F.flatten(
        F.transform(
            "_items",
            lambda i: F.array_repeat(
                F.struct(format_utc(i["ts"]).alias("timestamp"), i["price_usd"].alias("price_usd")), i["_n"].cast("int")
            ),
        )
    )
    return grouped.select(
        history_path(F.col("asset_name")).alias("path"),
        "asset_name",
        "ticker",
        format_utc(lit_utc(as_of)).alias("extraction_date"),
        F.lit(DAILY_SOURCE).alias("source"),
        F.col("total_records").cast("long").alias("total_records"),
        items.alias("data"),
    )


def history_document(envelopes: DataFrame) -> DataFrame:
    meta = F.struct("extraction_date", "source", "asset_name", "ticker", "total_records")
    return envelopes.where(F.array_size("data") > 0).select(
        "path", F.struct(meta.alias("metadata"), F.col("data")).alias("document")
    )


# ---------------------------------------------------------------- daily run


def run_outcomes(payloads: DataFrame, as_of) -> DataFrame:
    """The response that counts of each asset for one run, with its outcome and points."""
    run = payloads.where(F.col("as_of") == lit_utc(as_of))
    outcomes = with_outcome(run).drop("body")
    return _latest_per_run(outcomes)


def daily_collection_plan(registry: DataFrame, landing: DataFrame, bars: DataFrame, outcomes: DataFrame, as_of):
    """The run's report and the documents it writes.

    `outcomes` is `run_outcomes` for the same run time. Returns (report,
    history envelopes, intraday envelopes). The report's history counts are
    a hash count of the qualifying bars, independent of the packing.
    """
    present = landed_history(landing, as_of).withColumn("_present", F.lit(True))
    lacking = registry.join(present, "asset_name", "left_anti")
    history = pack_history_envelopes(bars, lacking, as_of)
    written = (
        clean_daily_closes(bars, as_of)
        .join(lacking.select("asset_name"), "asset_name", "left_semi")
        .groupBy("asset_name")
        .agg(F.count(F.lit(1)).alias("_written"))
    )
    report = (
        registry.select("asset_name", "ticker")
        .join(present, "asset_name", "left")
        .join(written, "asset_name", "left")
        .join(outcomes.select("asset_name", "status", "kept"), "asset_name", "left")
        .select(
            "asset_name",
            "ticker",
            F.when(F.col("_present"), F.lit("present"))
            .when(F.col("_written").isNotNull(), F.lit("written"))
            .otherwise(F.lit("no_data"))
            .alias("history_status"),
            F.when(F.col("_present").isNull(), F.col("_written")).alias("history_records"),
            F.coalesce(F.col("status"), F.lit(MISSING)).alias("intraday_status"),
            F.col("kept").alias("intraday_records"),
        )
    )
    registered = registry.select("asset_name")
    intraday = intraday_envelopes(outcomes.join(registered, "asset_name", "left_semi"))
    return report, history, intraday


# ---------------------------------------------------------------- new assets


def new_assets(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    """Intraday asset names not in the registry (exact match)."""
    return (
        quotes.where((F.col("source_type") == "intradiario") & F.col("asset_name").isNotNull())
        .join(registry.select("asset_name"), "asset_name", "left_anti")
        .groupBy("asset_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ts").alias("first_ts"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )


def assets_without_history(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    """Names of new assets for which silver has no history rows under exactly that name."""
    seen = quotes.where(F.col("asset_name").isNotNull()).groupBy("asset_name").agg(
        F.max(F.col("source_type") == "intradiario").alias("_intraday"), F.max(F.col("source_type") == "historico").alias("_history")
    )
    return seen.where("_intraday and not _history").join(registry, "asset_name", "left_anti").select("asset_name")


def new_asset_history(quotes: DataFrame, registry: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Clean daily closes of every newly detected asset."""
    fresh = new_assets(quotes, registry).select("asset_name")
    return clean_daily_closes(bars, as_of).join(fresh, "asset_name", "left_semi")
