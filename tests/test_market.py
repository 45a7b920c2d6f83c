"""The lasting market history and the reports built on it, on quotes made up by the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quotelake.operators import market
from quotelake.streaming.market_history import MarketHistory

UTC = dt.timezone.utc
QUOTES = "asset_name string, ts timestamp, price_usd double, volume double, extraction_date timestamp, source string, source_file string, seq long, batch_id long"
CORRECTIONS = "correction_id long, asset_name string, ts timestamp, price_usd double, volume double, extraction_date timestamp, source string, source_file string"
CLOSES = "asset_name string, day date, close double"
START = dt.date(2024, 1, 1)


def quote(name: str | None, month: int, day: int, hour: int, price: float | None, batch: int = 1, volume: float | None = 1.0):
    return (name, dt.datetime(2024, month, day, hour, tzinfo=UTC), price, volume, dt.datetime(2024, 6, batch, tzinfo=UTC), "feed", "file", 0, batch)


def correction(number: int, name: str, month: int, day: int, price: float | None):
    return (number, name, dt.datetime(2024, month, day, tzinfo=UTC), price, 5.0, dt.datetime(2024, 7, 1, tzinfo=UTC), "fix", "file")


def test_loads_and_corrections_in_any_order_give_the_same_history(spark, scratch):
    registry = spark.createDataFrame([("alpha", "ALP"), ("beta", "BET"), ("beta", "BET"), (None, "X"), ("none", None)], "asset_name string, ticker string")
    nan = float("nan")
    loads = [
        [quote("ALP", 1, 1, 0, 10.0), quote("alpha", 1, 1, 9, 11.0), quote("alpha", 1, 2, 3, 12.0, volume=nan), quote("alpha", 1, 2, 4, 13.0, volume=None)],
        [quote("ALP", 1, 1, 0, 9.0, 2), quote("BET", 2, 1, 0, 3.0, 2), quote("Alpha", 2, 1, 0, 3.0, 2), quote(None, 2, 1, 0, 3.0, 2), quote("alpha", 2, 9, 1, nan, 2)],
        [quote("ALP", 3, 1, 0, 8.0, 3), quote("beta", 3, 1, 1, 7.0, 3), quote("beta", 3, 1, 2, -7.0, 3), quote("beta", 9, 1, 2, 7.0, 3)],
    ]
    fixes = [[correction(1, "BET", 2, 1, None)], [correction(2, "ALP", 3, 1, 8.5)], []]
    want = {("alpha", "2024-01-01", 9.0, 1.0, "historico"), ("alpha", "2024-01-02", 13.0, None, "intradiario"), ("alpha", "2024-03-01", 8.5, 5.0, "historico"), ("beta", "2024-03-01", 7.0, 1.0, "intradiario")}

    def rows(history: MarketHistory):
        return {(r.asset_name, str(r.day), r.close, r.volume, r.feed) for r in history.read().collect()}

    for number, order in enumerate([(0, 1, 2), (2, 0, 1, 0)]):
        history = MarketHistory(spark, f"{scratch}/{number}")
        for load, fix in zip(order, (2, 1, 0, 0)):
            history.refresh(spark.createDataFrame(loads[load], QUOTES), spark.createDataFrame(fixes[fix], CORRECTIONS), registry, "2024-08-01 00:00:00")
        assert rows(history) == want

    # A refresh writes only the months it touches; a later run time lets later quotes in.
    before = history._state()[1]
    nothing = spark.createDataFrame([], CORRECTIONS)
    history.refresh(spark.createDataFrame([quote("beta", 3, 2, 1, 6.0, 4)], QUOTES), nothing, registry, "2024-08-01 00:00:00")
    after = history._state()[1]
    assert {m for m in after["points"] if after["points"][m] != before["points"].get(m)} == {"2024-03"}
    assert after["daily"]["2024-01"] == before["daily"]["2024-01"]
    history.refresh(spark.createDataFrame([], QUOTES), nothing, registry, "2024-10-01 00:00:00")
    assert rows(history) == want | {("beta", "2024-03-02", 6.0, 1.0, "intradiario"), ("beta", "2024-09-01", 7.0, 1.0, "intradiario")}
    # An asset registered later has its past days, too.
    history.refresh(spark.createDataFrame([], QUOTES), nothing, registry.union(spark.createDataFrame([("Alpha", None)], registry.schema)), "2024-10-01 00:00:00")
    assert ("Alpha", "2024-02-01", 3.0, 1.0, "intradiario") in rows(history)


@pytest.mark.parametrize("block", [1, 100])
def test_assets_that_move_together_and_apart(spark, monkeypatch, block):
    monkeypatch.setattr(market, "BLOCK_ASSETS", block)
    waves = {"up": 1.0, "twice": 2.0, "down": -1.0, "still": 0.0}
    rows = [(name, START + dt.timedelta(k), math.exp(size * math.sin(k))) for name, size in waves.items() for k in range(12)]
    rows += [("short", START + dt.timedelta(k), 2.0 + k) for k in range(5)]
    found = {(r.asset_a, r.asset_b): (r.days, r["corr"]) for r in market.co_moving_assets(spark.createDataFrame(rows, CLOSES), 10).collect()}
    assert found == {
        ("down", "twice"): (11, pytest.approx(-1)),
        ("down", "up"): (11, pytest.approx(-1)),
        ("twice", "up"): (11, pytest.approx(1)),
        ("down", "still"): (11, None),
        ("still", "twice"): (11, None),
        ("still", "up"): (11, None),
    }
    assert market.co_moving_assets(spark.createDataFrame([], CLOSES)).count() == 0


@pytest.mark.parametrize("block", [1, 100])
def test_patterns_that_repeat_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(market, "BLOCK_ASSETS", block)
    # "now" ends in the shape that "once" had on its days 2 to 4, at ten times the price.
    prices = {"now": [5, 5, 5, 5, 5, 5, 5, 10, 30, 20], "once": [9, 4, 1, 3, 2, 6, 6, 6, 6, 6], "few": [1, 2]}
    rows = [(name, START + dt.timedelta(k), float(p)) for name, values in prices.items() for k, p in enumerate(values)]
    found = market.similar_patterns(spark.createDataFrame(rows, CLOSES), w=3, h=1, k=2).where("asset_name = 'now'").orderBy("position").collect()
    assert [(r.position, r.match_asset, r.match_day.day, r.next_return_pct) for r in found] == [(1, "once", 5, pytest.approx(200)), (2, "now", 7, pytest.approx(100))]
    assert found[0].distance == 0 and found[0].day == START + dt.timedelta(9)
    assert market.similar_patterns(spark.createDataFrame([], CLOSES)).count() == 0
