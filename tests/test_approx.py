"""Approximate jobs stay within their stated error, checked by brute force.

Quartiles must be prices of the group whose rank is within 1% of n (at
least 1) of (n - 1) * p; whiskers follow from those quartiles; the distinct
count is within 5%.
"""

from __future__ import annotations

import bisect
import os

import pytest

from quotelake.plans import gold, quality
from tests.compare import duck
from tests.conftest import data_dir

PRICED = (
    "asset_name IS NOT NULL AND price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))"
)


def _groups_asset(con):
    rows = con.sql(f"SELECT asset_name, list(price_usd ORDER BY price_usd) FROM quotes WHERE {PRICED} GROUP BY ALL")
    return rows.fetchall()


def _check(group_prices, r):
    values = group_prices
    n = len(values)
    assert r.n == n
    quartiles = []
    for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
        target = (n - 1) * p
        lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q) - 1
        assert lo <= hi, "quartile is not a price of the group"
        distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert distance <= max(1.0, 0.01 * n)
        quartiles.append(q)
    q1, _, q3 = quartiles
    iqr = q3 - q1
    inside_low = [v for v in values if v >= q1 - 1.5 * iqr]
    inside_high = [v for v in values if v <= q3 + 1.5 * iqr]
    assert r.whisker_low == min(q1, min(inside_low))
    assert r.whisker_high == max(q3, max(inside_high))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distributions_within_rank_error(spark, scale):
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    con = duck(root)
    asset = dict(_groups_asset(con))
    for r in gold.approx_asset_distribution(spark, root).collect():
        _check(asset[r.asset_name], r)
    hourly = dict(_groups_hourly(con))
    for r in gold.approx_hourly_distribution(spark, root).collect():
        _check(hourly[(r.asset_name, r.hour)], r)


def _groups_hourly(con):
    where = PRICED + " AND ts IS NOT NULL"
    rows = con.sql(
        "SELECT asset_name, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS h, list(price_usd ORDER BY price_usd) "
        f"FROM quotes WHERE {where} GROUP BY ALL"
    ).fetchall()
    return [((a, h), v) for a, h, v in rows]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_assets_within_five_percent(spark, scale):
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    exact = duck(root).sql("SELECT count(DISTINCT asset_name) FROM quotes").fetchall()[0][0]
    got = quality.approx_distinct_assets(spark, root).first().distinct_assets
    assert abs(got - exact) <= 0.05 * exact
