"""Landing-to-silver streams over small landing folders written by the tests.

Documents and prices are made up for the tests. Each scenario starts from a
fresh folder with one history and one intraday document.
"""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from quotelake.session import local_path
from quotelake.streaming.ingest import LISTING_TASKS_CONF, LandingToSilver, grouped_listing, read_bronze

HISTORY_DOC = {
    "metadata": {
        "extraction_date": "2024-01-02 06:00:00",
        "source": "daily-feed",
        "asset_name": "alpha",
        "ticker": "ALP-USD",
        "total_records": 2,
    },
    "data": [
        {"timestamp": "2023-12-31 00:00:00", "price_usd": 9.0},
        {"timestamp": "2024-01-01 00:00:00", "price_usd": 12.0},
    ],
}
INTRADAY_DOC = {
    "metadata": {
        "extraction_date": "2024-01-02 06:00:00",
        "source": "hourly-feed",
        "asset_name": "alpha",
        "time_interval": "2024-01-01 00:00:00 to 2024-01-01 23:59:59",
        "total_records": 2,
    },
    "data": [
        {"timestamp": "2024-01-01 00:04:10", "price_usd": 10.0},
        {"timestamp": "2024-01-01 01:03:52", "price_usd": 10.5},
    ],
}


def put(folder: str, rel: str, doc, mtime: float | None = None) -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(doc if isinstance(doc, str) else json.dumps(doc, indent=4))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


@pytest.fixture()
def lake(spark, tmp_path):
    root = str(tmp_path)
    hist, intr = os.path.join(root, "landing", "history"), os.path.join(root, "landing", "intraday")
    put(hist, "historico/alpha_historico.json", HISTORY_DOC)
    put(intr, "cripto/alpha_daily_2024-01-01.json", INTRADAY_DOC)

    def make(**options) -> LandingToSilver:
        return LandingToSilver(spark, hist, intr, os.path.join(root, "tables"), path_prefix="store://", **options)

    return {"hist": hist, "intr": intr, "make": make, "root": root}


def silver_keys(p: LandingToSilver):
    return sorted((r.asset_name, r.source_file, r.seq, r.price_usd) for r in p.silver_table().collect())


def test_first_run_gives_two_series(lake):
    p = lake["make"]()
    p.run()
    rows = p.silver_table().collect()
    assert sorted(r.asset_name for r in rows) == ["ALP-USD", "ALP-USD", "alpha", "alpha"]
    hist = [r for r in rows if r.source_type == "historico"]
    assert {r.time_interval for r in hist} == {"2023-12-31 00:00:00", "2024-01-01 00:00:00"}
    assert {r.source_file for r in rows} == {
        "store://historico/alpha_historico.json",
        "store://cripto/alpha_daily_2024-01-01.json",
    }
    assert all(r.ts is not None and r.batch_id is not None for r in rows)


def test_idle_rerun_and_restart_add_nothing(lake):
    p = lake["make"]()
    p.run()
    before = silver_keys(p)
    p.run()
    lake["make"]().run()
    assert silver_keys(p) == before


def test_new_file_with_old_mtime_is_read(lake):
    p = lake["make"]()
    p.run()
    late = dict(INTRADAY_DOC, data=[{"timestamp": "2023-06-01 10:00:00", "price_usd": 7.0}])
    put(lake["intr"], "cripto/alpha_daily_2023-06-01.json", late, mtime=time.time() - 400 * 86400)
    lake["make"]().run()
    assert len(silver_keys(p)) == 5


def test_overwritten_path_is_not_read_again(lake):
    p = lake["make"]()
    p.run()
    changed = dict(INTRADAY_DOC, data=[{"timestamp": "2024-01-01 05:00:00", "price_usd": 99.0}])
    put(lake["intr"], "cripto/alpha_daily_2024-01-01.json", changed)
    lake["make"]().run()
    assert 99.0 not in [k[3] for k in silver_keys(p)]
    assert len(silver_keys(p)) == 4


def test_same_quotes_under_new_path_are_added(lake):
    p = lake["make"]()
    p.run()
    put(lake["intr"], "cripto/alpha_daily_2024-01-01-redelivered.json", INTRADAY_DOC)
    lake["make"]().run()
    assert len(silver_keys(p)) == 6


def test_corrupt_and_empty_files_do_not_stop_the_load(lake):
    put(lake["intr"], "cripto/beta_daily_2024-01-01.json", '{"metadata": {"asset_name": "beta"}, "data": [')
    put(lake["intr"], "cripto/gamma_daily_2024-01-01.json", dict(INTRADAY_DOC, data=[]))
    p = lake["make"]()
    p.run()
    assert len(silver_keys(p)) == 4


def test_extra_fields_are_ignored_by_the_fixed_load(lake, spark):
    doc = json.loads(json.dumps(INTRADAY_DOC))
    doc["metadata"]["provider_region"] = "eu"
    doc["data"][0]["volume"] = 3.0
    put(lake["intr"], "cripto/delta_daily_2024-01-01.json", doc)
    p = lake["make"]()
    p.run()
    bronze = read_bronze(spark, p.intraday_bronze, "intraday")
    assert "volume" not in bronze.columns and bronze.count() == 4


def test_replayed_batch_leaves_silver_unchanged(lake):
    p = lake["make"]()
    p.run()
    before = silver_keys(p)
    commits = os.path.join(local_path(p.cp["silver"]), "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    lake["make"]().run()
    assert silver_keys(p) == before


def test_silver_without_checkpoint_is_refused(lake, spark):
    p = lake["make"]()
    p.run()
    other = LandingToSilver(spark, lake["hist"], lake["intr"], os.path.join(lake["root"], "tables"), path_prefix="store://")
    other.cp["silver"] = os.path.join(lake["root"], "elsewhere")
    with pytest.raises(RuntimeError):
        other.run_silver()


def test_validated_load_quarantines_bad_rows(lake, spark):
    bad = dict(
        INTRADAY_DOC,
        data=[
            {"timestamp": "2024-13-01 25:00:00", "price_usd": 1.0},
            {"timestamp": "2024-01-01 03:00:00", "price_usd": -2.0},
            {"timestamp": "2024-01-01 04:00:00", "price_usd": "n/a"},
        ],
    )
    put(lake["intr"], "cripto/beta_daily_2024-01-01.json", bad)
    p = lake["make"](validate=True)
    p.run()
    assert len(silver_keys(p)) == 4
    quarantine = p.quarantine("intraday")
    rules = sorted(tuple(r.failed_rules) for r in quarantine.collect())
    assert rules == [("price_invalid",), ("price_invalid",), ("timestamp_invalid",)]
    assert quarantine.where(F.col("source_file").endswith("beta_daily_2024-01-01.json")).count() == 3


def test_new_fields_are_carried_with_any_name_and_value(lake):
    p = lake["make"]()
    p.run()
    before = silver_keys(p)
    text = json.dumps(INTRADAY_DOC)
    text = text.replace('"data"', '"Region": "EU", "region": null, "o\'clock": 1.50, "data"', 1)
    text = text.replace('"source"', '"a.b c": {"x": [1.0, true], "y": "q\\"ü"}, "source"', 1)
    text = text.replace('"price_usd": 10.0', '"price_usd": 10.0, "vol": 1704107403290.0, "vol": 2e5', 1)
    put(lake["intr"], "cripto/delta_daily_2024-01-01.json", text)
    p = lake["make"](new_fields=True)
    p.run()
    rows = {(r.source_file[15:20], r.seq): [tuple(x) for x in r.new_fields] for r in p.silver_table().collect() if r.source_type == "intradiario"}
    shared = [("metadata", "a.b c", '{"x":[1.0,true],"y":"q\\"ü"}'), ("top", "Region", "EU"), ("top", "o'clock", "1.50"), ("top", "region", None)]
    assert rows == {("alpha", 0): [], ("alpha", 1): [], ("delta", 0): [("item", "vol", "2e5"), *shared], ("delta", 1): shared}
    # Rows loaded before stay, and a document with new fields is loaded like any other.
    assert len(silver_keys(p)) == len(before) + 2 and set(before) < set(silver_keys(p))
    wide = p.wide_table()
    assert wide.columns[-5:] == ["item_vol", "metadata_a.b c", "top_Region", "top_o'clock", "top_region_2"]
    assert wide.where("top_Region = 'EU'").count() == 2
    assert {r.field: r.batch_id for r in p.stored_fields().collect()} == {f: 1 for f in ("vol", "a.b c", "Region", "region", "o'clock")}


def test_text_behind_a_document_makes_it_malformed_and_a_repeated_key_does_not(lake):
    put(lake["intr"], "cripto/beta_daily_2024-01-01.json", json.dumps(INTRADAY_DOC) + " stray")
    put(lake["intr"], "cripto/gamma_daily_2024-01-01.json", json.dumps(INTRADAY_DOC).replace("{", '{"note": 1, "note": 2, ', 1))
    p = lake["make"]()
    p.run()
    assert {r.source_file[15:20] for r in p.silver_table().collect() if r.source_type == "intradiario"} == {"alpha", "gamma"}


def test_many_small_loads_end_in_few_files(lake):
    for k in range(6):
        put(lake["intr"], f"cripto/a{k}_daily_2024-01-01.json", INTRADAY_DOC)
        p = lake["make"]()
        p.run()
    state = p.silver.state()
    assert sum(part["files"] for part in state["parts"]) <= 3 and len(silver_keys(p)) == 16
    assert len({r.batch_id for r in p.silver_table().collect()}) == 6
    assert p.silver.loads(3, 5).count() == 4


def test_canonical_silver_joins_the_series(lake):
    p = lake["make"]()
    p.canonical = True
    p.run()
    assert {r.asset_name for r in p.silver_table().collect()} == {"alpha"}


def test_layer_namespaces_are_created_once(spark):
    from quotelake.streaming.ingest import ensure_namespaces

    ensure_namespaces(spark, ("bronze_test", "silver_test"))
    ensure_namespaces(spark, ("bronze_test", "silver_test"))
    assert spark.catalog.databaseExists("bronze_test") and spark.catalog.databaseExists("silver_test")


def test_replayed_bronze_batch_is_not_written_twice(lake, spark):
    p = lake["make"]()
    p.run_bronze()
    before = read_bronze(spark, p.intraday_bronze, "intraday").count()
    commits = os.path.join(local_path(p.cp["intraday"]), "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    lake["make"]().run_bronze()
    assert read_bronze(spark, p.intraday_bronze, "intraday").count() == before


def test_silver_catalog_table_sees_every_batch(lake, spark):
    p = lake["make"](table="silver_quotes_test")
    p.run()
    put(lake["intr"], "cripto/alpha_daily_2024-01-01-redelivered.json", INTRADAY_DOC)
    p.run()
    assert spark.table("silver_quotes_test").count() == len(silver_keys(p)) == 6


def test_command_line_load(lake, capsys):
    from quotelake.__main__ import main

    args = ["load", "--history", lake["hist"], "--intraday", lake["intr"], "--lake", os.path.join(lake["root"], "cli")]
    assert main(args) == 0
    assert "silver rows: 4" in capsys.readouterr().out


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark):
    before = spark.conf.get(LISTING_TASKS_CONF)
    with grouped_listing(spark):
        assert int(spark.conf.get(LISTING_TASKS_CONF)) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS_CONF) == before
