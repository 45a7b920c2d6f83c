"""Loads that land documents and take them into silver, on tables made up by the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quotelake.plans.loads import history_backfill_load, rebuild_silver
from quotelake.session import file_sizes
from quotelake.sources.documents import write_documents
from quotelake.streaming.ingest import SILVER_SCHEMA
from quotelake.streaming.live_table import LiveTable
from quotelake.streaming.upkeep import follow_loads

UTC = dt.timezone.utc
QUOTES = "asset_name string, source_type string"
BARS = "asset_name string, ts timestamp, open double, high double, low double, close double, volume double"
REGISTRY = "asset_name string, ticker string"
PAYLOADS = "request_id long, asset_name string, as_of timestamp, fetched_at timestamp, http_status int, body string"


def bar(asset: str, day: int, close: float | None):
    return (asset, dt.datetime(2024, 1, day, tzinfo=UTC), 1.0, 1.0, 1.0, close, 1.0)


def tables(spark, root, **rows):
    schemas = {"quotes": QUOTES, "daily_bars": BARS, "asset_registry": REGISTRY, "price_payloads": PAYLOADS}
    for name, values in rows.items():
        spark.createDataFrame(values, schemas[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_new_assets_are_backfilled_once_over_successive_days(spark, scratch):
    quotes = [("old", "intradiario"), ("fresh ", "intradiario"), ("fresh ", "intradiario"), ("held", "intradiario"), ("held", "historico"), ("empty", "intradiario"), (None, "intradiario")]
    bars = [bar("fresh ", 2, 5.0), bar("fresh ", 1, 7.5), bar("fresh ", 1, 7.25), bar("fresh ", 1, 7.25), bar("held", 1, 1.0), bar("old", 1, 1.0), bar("empty", 1, None), bar("later", 1, 3.0)]
    tables(spark, scratch, quotes=quotes, daily_bars=bars, asset_registry=[("old", "OLD-USD")])
    lake = f"{scratch}/lake"

    def run(day: int):
        rows = history_backfill_load(spark, scratch, f"2024-02-0{day} 06:00:00", lake).orderBy("source_file", "seq").collect()
        return [(r.asset_name, r.seq, r.ts.day, r.price_usd, r.extraction_date.day, r.total_records, r.source_file) for r in rows]

    file = "historico/fresh _historico.json"
    fresh = [("fresh ", k, day, price, 1, 4, file) for k, (day, price) in enumerate([(1, 7.25), (1, 7.25), (1, 7.5), (2, 5.0)])]
    assert run(1) == fresh and run(1) == fresh and run(2) == fresh
    tables(spark, scratch, quotes=[*quotes, ("later", "intradiario")])
    assert run(3) == [*fresh, ("later", 0, 1, 3.0, 3, 1, "historico/later_historico.json")]
    tables(spark, scratch, quotes=[("old", "intradiario")])
    assert history_backfill_load(spark, scratch, out=f"{scratch}/other").count() == 0


def test_rebuilt_silver_replaces_the_old_one_in_one_step(spark, scratch, monkeypatch):
    # Two runs collect the same asset and day; one response is broken.
    def payload(number: int, hour: int, price: float | None, body: str | None = None):
        as_of = dt.datetime(2024, 1, 3, hour, tzinfo=UTC)
        point = [int(dt.datetime(2024, 1, 2, 5, tzinfo=UTC).timestamp() * 1000), price]
        return (number, "alpha", as_of, as_of, 200, body or json.dumps({"prices": [point]}))

    tables(
        spark,
        scratch,
        daily_bars=[bar("alpha", 2, 5.0), bar("alpha", 1, 4.0), bar("unknown", 1, 4.0)],
        asset_registry=[("alpha", "ALP-USD")],
        price_payloads=[payload(1, 6, 10.0), payload(2, 9, None), payload(3, 12, None, '{"prices": [[')],
    )
    out = f"{scratch}/out"
    old = LiveTable(spark, f"{out}/silver", SILVER_SCHEMA)
    old.append(spark.createDataFrame([("old",)], "asset_name string").selectExpr("asset_name", *(f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SILVER_SCHEMA.fields[1:])), 7)
    reader = old.read()

    with monkeypatch.context() as broken:
        broken.setattr(LiveTable, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rebuild_silver(spark, scratch, "2024-02-01 06:00:00", out)
    assert [r.asset_name for r in old.read().collect()] == ["old"]

    rows = {tuple(r)[:10] for r in rebuild_silver(spark, scratch, "2024-02-01 06:00:00", out).collect()}
    assert {(r[0], r[2], r[4], r[7], r[8], r[9]) for r in rows} == {
        ("ALP-USD", 4.0, "daily-feed", "historico", "historico/alpha_historico.json", 0),
        ("ALP-USD", 5.0, "daily-feed", "historico", "historico/alpha_historico.json", 1),
        ("alpha", None, "hourly-feed", "intradiario", "cripto/alpha_daily_2024-01-02.json", 0),
    }
    assert old.state()["last"] == 7 and [r.asset_name for r in reader.collect()] == ["old"]


def test_live_table_takes_each_load_once_and_merges_small_files(spark, scratch):
    schema = spark.createDataFrame([], "asset_name string, ts long, batch_id long").schema
    table = LiveTable(spark, f"{scratch}/table", schema)
    assert table.read().count() == 0
    for load in range(12):
        rows = spark.createDataFrame([("a", load, load), (None, None, load)], schema)
        table.append(rows, load)
        table.append(rows, load)
        table.merge()
        table.append(rows, max(load - 1, 0))
    assert table.read().count() == 24 and sum(p["files"] for p in table.state()["parts"]) <= 5
    table.merge(every=True)
    assert sum(p["files"] for p in table.state()["parts"]) == 1 and table.loads(2, 4).count() == 4
    assert len(table.unused_folders()) > len(table.unused_folders(2)) > 0
    # Large files are left alone.
    large = table.state()
    table.merge(target_bytes=10)
    assert table.state() == large


def test_loads_are_followed_with_upkeep(spark, scratch):
    schema = spark.createDataFrame([], "asset_name string, ts long").schema
    table = LiveTable(spark, f"{scratch}/table", schema)
    for load in range(4):
        spark.createDataFrame([("b", load), ("a", None)], schema).write.parquet(f"{scratch}/loads/{load}")
        follow_loads(spark, f"{scratch}/loads", table, f"{scratch}/checkpoint")
    follow_loads(spark, f"{scratch}/loads", table, f"{scratch}/checkpoint")
    assert table.read().count() == 8 and sum(p["files"] for p in table.state()["parts"]) == 1


def test_one_unwritable_document_stops_no_other(spark, scratch):
    rows = [("historico/a.json", 1), (f"historico/{'x' * 300}.json", 2), ("historico/b.json", 3)]
    documents = spark.createDataFrame(rows, "path string, n int").selectExpr("path", "struct(n) as document")
    report = {r.path: r for r in write_documents(documents, scratch).collect()}
    assert [report[path].error is None for path, _ in rows] == [True, False, True]
    assert report[rows[1][0]].bytes is None and report[rows[0][0]].bytes > 0


def test_documents_are_written_without_copies_of_their_batch(spark, scratch):
    rows = spark.range(0, 40, 1, 1).selectExpr("concat('a/', id, '.json') as path", "struct(repeat('x', 500000) as n) as document")
    # Long documents arrive together; a task may hold Spark's batch and one document, no more.
    step = write_documents(rows, scratch)
    assert "MapInArrow" in step._jdf.queryExecution().executedPlan().toString()
    assert step.where("bytes > 500000 and error is null").count() == 40


def test_merged_files_stay_below_the_target(spark, scratch):
    table = LiveTable(spark, f"{scratch}/table", spark.range(0).selectExpr("id", "uuid() as name").schema, keys=("id",))
    for load in range(4):
        table.append(spark.range(20_000).selectExpr("id", "uuid() as name"), load)
    size = sum(p["bytes"] for p in table.state()["parts"])
    target = size * 5 // 9
    table.merge(target, every=True)
    sizes = [n for p in table.state()["parts"] for n in file_sizes(f"{table.path}/{p['folder']}", ".parquet")]
    assert max(sizes) < 1.15 * target and len(sizes) <= 2 + 2 * sum(sizes) / target
    assert table.read().count() == 80_000
