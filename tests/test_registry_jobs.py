"""Jobs that resolve tickers through the registry, on rows built by the tests (made up)."""

from __future__ import annotations

import datetime as dt

from quotelake.operators import series
from tests.test_golden import QUOTE_DDL


def row(asset, ts, price, source_type, file, seq):
    return (asset, ts, price, 1.0, ts, "feed", None, 1, source_type, file, seq, 0)


def test_canonical_names_and_feed_agreement(spark):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    quotes = spark.createDataFrame(
        [
            row("ALP-USD", d1, 100.0, "historico", "h.json", 0),
            row("ALP-USD", d1, 104.0, "historico", "h.json", 1),
            row("ALP-USD", d2, 110.0, "historico", "h.json", 2),
            row("alpha", d1 + dt.timedelta(hours=3), 99.0, "intradiario", "i.json", 0),
            row("alpha", d1 + dt.timedelta(hours=20), 102.96, "intradiario", "i.json", 1),
            row("XYZ-USD", d1, 5.0, "historico", "x.json", 0),
            row("ALP-USD", d1, 7.0, "intradiario", "odd.json", 0),
        ],
        QUOTE_DDL,
    )
    registry = spark.createDataFrame([("alpha", "ALP-USD")], "asset_name string, ticker string")
    names = sorted((r.source_file, r.seq, r.asset_name) for r in series.canonical_quotes(quotes, registry).collect())
    assert names == [
        ("h.json", 0, "alpha"),
        ("h.json", 1, "alpha"),
        ("h.json", 2, "alpha"),
        ("i.json", 0, "alpha"),
        ("i.json", 1, "alpha"),
        ("odd.json", 0, "ALP-USD"),
        ("x.json", 0, "XYZ-USD"),
    ]
    agreement = series.feed_close_agreement(quotes, registry).collect()
    assert len(agreement) == 1
    a = agreement[0]
    assert (a.asset_name, a.day, a.history_close, a.intraday_last) == ("alpha", d1.date(), 104.0, 102.96)
    assert round(a.diff_pct, 9) == -1.0
