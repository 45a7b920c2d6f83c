"""Quality checks at their edges, on rows built by the tests (made up)."""

from __future__ import annotations

import datetime as dt

from quotelake.operators import quality
from tests.test_golden import QUOTE_DDL


def row(asset, ts, source_type="intradiario", seq=0):
    return (asset, ts, 1.0, 1.0, ts, "feed", None, 1, source_type, "f.json", seq, 0)


def test_coverage_gaps_ignore_rows_after_until_and_late_assets(spark):
    rows = [
        row("a", dt.datetime(2024, 1, 1)),
        row("a", dt.datetime(2024, 1, 4)),
        row("a", dt.datetime(2024, 1, 9)),
        row("late", dt.datetime(2024, 1, 8)),
        row(None, dt.datetime(2024, 1, 2)),
    ]
    gaps = sorted((r.asset_name, r.day.day) for r in quality.coverage_gaps(spark.createDataFrame(rows, QUOTE_DDL), "2024-01-05").collect())
    assert gaps == [("a", 2), ("a", 3), ("a", 5)]


def test_a_full_hourly_day_is_complete(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [row("a", day + dt.timedelta(hours=h, minutes=7), seq=h) for h in range(24)]
    rows += [row("b", day + dt.timedelta(hours=h % 23), seq=h) for h in range(24)]
    rows += [row("c", day + dt.timedelta(hours=h), source_type="historico", seq=h) for h in range(24)]
    got = {r.asset_name: (r.n_rows, r.n_hours, r.complete) for r in quality.hourly_completeness(spark.createDataFrame(rows, QUOTE_DDL)).collect()}
    assert got == {"a": (24, 24, True), "b": (24, 23, False)}
