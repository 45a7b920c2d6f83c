"""Forecasts and asset clusters on series that the tests make up."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import product
from statistics import median

from quotelake.operators.forecast import asset_clusters, asset_features, forecast_daily_close

SCHEMA = "asset_name string, ts timestamp, price_usd double, volume double, source_type string"
AS_OF = "2024-12-31 06:00:00"
START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def quote(asset, day, price, volume=1.0, source_type="historico"):
    return (asset, START + dt.timedelta(days=day), price, volume, source_type)


def waves(rng: random.Random, days: int, asset: str):
    phase = rng.random() * 6
    return [quote(asset, d, 100 * math.exp(math.sin(phase + d / 9) + rng.gauss(0, 0.01))) for d in range(days)]


def test_forecasts_beat_the_last_close_and_never_look_ahead(spark):
    rng = random.Random(1)
    rows = [r for n, days in enumerate((200, 120, 40, 5, 4)) for r in waves(rng, days, f"a{n}")]
    rows += [quote("a0", 3, None), quote("a0", 4, float("nan")), quote("a0", 5, -1.0), quote("a0", 900, 1.0), quote(None, 1, 1.0), quote("a0", 7, 5.0, source_type="intradiario")]
    found = {(r.asset_name, r.day): r for r in forecast_daily_close(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()}
    assert {a: sum(k[0] == a for k in found) for a in ("a0", "a1", "a2", "a3", "a4")} == {"a0": 41, "a1": 25, "a2": 9, "a3": 2, "a4": 0}
    assert {k[1] for k, r in found.items() if r.close is None and k[0] == "a0"} == {dt.date(2023, 1, 1) + dt.timedelta(days=200)}
    held = [r for r in found.values() if r.close is not None]
    assert median(abs(math.log(r.predicted_close / r.close)) for r in held) < 0.7 * median(abs(math.log(r.previous_close / r.close)) for r in held)

    # A changed held-out close moves later forecasts of its asset only.
    changed = [quote(a, 180, p * 3) if a == "a0" and ts == START + dt.timedelta(days=180) else (a, ts, p, v, s) for a, ts, p, v, s in rows]
    again = {(r.asset_name, r.day): r.predicted_close for r in forecast_daily_close(spark.createDataFrame(changed, SCHEMA), AS_OF).collect()}
    day = dt.date(2023, 1, 1) + dt.timedelta(days=180)
    assert all(math.isclose(again[k], r.predicted_close, rel_tol=1e-9) for k, r in found.items() if k[0] != "a0" or k[1] <= day)
    assert again["a0", day + dt.timedelta(days=1)] != found["a0", day + dt.timedelta(days=1)].predicted_close


def test_clusters_are_close_to_the_best_grouping(spark):
    rng = random.Random(2)
    rows = []
    for n in range(9):
        spread, volume = ((0.01, 1e3), (0.05, 1e6), (0.2, 1e3))[n % 3]
        price = 10.0
        for d in range(20):
            price *= math.exp(rng.gauss(0, spread))
            rows.append(quote(f"a{n}", d, price, volume * (1 + n / 50)))
    rows += [quote("short", 0, 1.0), quote("short", 1, 2.0), *(quote("gaps", 2 * d, 1.0 + d) for d in range(9)), *(quote("still", d, 1.0 + d, 0.0) for d in range(9))]
    quotes = spark.createDataFrame(rows, SCHEMA)
    found = asset_clusters(quotes, AS_OF, k=3).collect()
    assert {r.asset_name for r in found} == {f"a{n}" for n in range(9)}

    points = {r.asset_name: r[1:4] for r in asset_features(quotes, AS_OF).collect()}
    scale = [(sum(c) / 9, math.sqrt(sum((x - sum(c) / 9) ** 2 for x in c) / 9)) for c in zip(*points.values())]
    points = {a: [(x - m) / s for x, (m, s) in zip(p, scale)] for a, p in points.items()}

    def cost(groups: dict) -> float:
        total = 0.0
        for g in set(groups.values()):
            members = [points[a] for a in points if groups[a] == g]
            total += sum((x - sum(c) / len(c)) ** 2 for c in zip(*members) for x in c)
        return total

    best = min(cost(dict(zip(points, choice))) for choice in product(range(3), repeat=9))
    assert cost({r.asset_name: r.cluster for r in found}) <= 1.1 * best
    means = [sum(v) / len(v) for k in (1, 2, 3) for v in [[r.volatility for r in found if r.cluster == k]]]
    assert means == sorted(means)
    every = asset_clusters(quotes, AS_OF, k=12).collect()
    assert sorted(r.cluster for r in every) == list(range(1, 10))
    assert asset_clusters(quotes.limit(0), AS_OF).count() == 0
