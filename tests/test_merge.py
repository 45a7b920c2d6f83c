"""Merging revised quotes: latest extraction wins, then the stated tie-breaks.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from quotelake.operators.maintenance import merge_latest
from tests.test_golden import QUOTE_DDL

CORR_DDL = (
    "correction_id long, asset_name string, ts timestamp, price_usd double, volume double, "
    "extraction_date timestamp, source string, source_file string"
)
D = dt.datetime(2024, 1, 1)
E1, E2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def quote(asset, ts, price, extracted, file, seq, batch):
    return (asset, ts, price, 1.0, extracted, "daily-feed", None, 1, "historico", file, seq, batch)


def test_latest_extraction_and_tie_breaks(spark):
    quotes = spark.createDataFrame(
        [
            quote("A", D, 10.0, E1, "f1", 0, 1),
            quote("B", D, 20.0, E1, "f1", 1, 1),
            quote("C", D, 30.0, E1, "f1", 2, 1),
            quote("C", D, 31.0, E1, "f2", 0, 1),
            quote("D", D, 40.0, None, "f1", 3, 1),
            quote("E", D, 50.0, E2, "f1", 4, 1),
            quote(None, D, 1.0, E2, "f1", 5, 1),
        ],
        QUOTE_DDL,
    )
    corrections = spark.createDataFrame(
        [
            (1, "A", D, 11.0, None, E1, "fix", "c1"),
            (2, "A", D, 12.0, None, E1, "fix", "c2"),
            (3, "D", D, None, None, E1, "fix", "c3"),
            (4, "E", D, 55.0, None, E1, "fix", "c4"),
            (5, "F", D, 60.0, None, E1, "fix", "c5"),
        ],
        CORR_DDL,
    )
    got = {r.asset_name: (r.price_usd, r.origin) for r in merge_latest(quotes, corrections).collect()}
    assert got == {
        "A": (12.0, "correction"),
        "B": (20.0, "quote"),
        "C": (31.0, "quote"),
        "D": (None, "correction"),
        "E": (50.0, "quote"),
        "F": (60.0, "correction"),
    }


def test_equal_ranks_do_not_depend_on_row_order(spark):
    quotes = spark.createDataFrame([], QUOTE_DDL)
    rows = [(1, "A", D, price, 1.0, E1, "fix", file) for price, file in [(11.0, "c1"), (12.0, "c2")]]
    for given in (rows, rows[::-1]):
        corrections = spark.createDataFrame(given, CORR_DDL).coalesce(1)
        assert [(r.price_usd, r.source_file) for r in merge_latest(quotes, corrections).collect()] == [(12.0, "c2")]
