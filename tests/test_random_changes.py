"""Row-to-row change against a brute-force implementation on generated quotes.

The quotes are generated by the test: a few assets over a few days, with
missing and NaN prices, zero prices, repeated keys and exact copies.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators import series
from tests.test_golden import QUOTE_DDL

PRICES = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.sampled_from([1.0, 2.0, 5.0, 10.0, 40.0]))
ROW = st.tuples(
    st.sampled_from(["a", "b"]),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=0, max_value=3),
    st.sampled_from(["f1", "f2"]),
    st.integers(min_value=0, max_value=2),
    PRICES,
    st.integers(min_value=1, max_value=3),
)


def brute(rows):
    out = Counter()
    by_asset = {}
    for asset, ts, f, seq, price in rows:
        p = None if price is not None and math.isnan(price) else price
        by_asset.setdefault(asset, []).append((ts, f, seq, p))
    for asset, items in by_asset.items():
        items.sort(key=lambda r: (r[0], r[1], r[2], (r[3] is not None, r[3] if r[3] is not None else 0)))
        filled, previous = None, None
        for i, (ts, f, seq, p) in enumerate(items):
            filled = p if p is not None else filled
            change = None
            if i > 0 and filled is not None and previous is not None and previous != 0:
                change = round((filled / previous - 1) * 100, 9) + 0.0
            out[(asset, ts, f, seq, p, change)] += 1
            previous = filled
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_changes_match_brute_force(spark, spec):
    rows = []
    for asset, day, hour, f, seq, price, copies in spec:
        ts = dt.datetime(2024, 1, day, hour)
        rows += [(asset, ts, f, seq, price)] * copies
    df = spark.createDataFrame(
        [(a, ts, p, 1.0, ts, "s", None, 1, "intradiario", f, seq, 0) for a, ts, f, seq, p in rows], QUOTE_DDL
    )
    got = Counter(
        (r.asset_name, r.ts, r.source_file, r.seq, r.price_usd, None if r.pct_change is None else round(r.pct_change, 9) + 0.0)
        for r in series.pct_changes(df).collect()
    )
    assert got == brute(rows)
