"""Hand-computed answers on small quote tables built by the tests.

The nine quotes below (values made up for the tests) cover a tie on time,
a gap of a day, a zero base price, a missing price, constant volume, a
negative price and a one-row series.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.operators import quality, series

QUOTE_DDL = (
    "asset_name string, ts timestamp, price_usd double, volume double, extraction_date timestamp, "
    "source string, time_interval string, total_records bigint, source_type string, source_file string, "
    "seq bigint, batch_id bigint"
)


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0)


GOLDEN = [
    ("alpha", t(1), 100.0, 10.0, 1),
    ("alpha", t(1, 1), 110.0, 20.0, 2),
    ("alpha", t(1, 1), 120.0, 30.0, 3),
    ("alpha", t(3), 150.0, 60.0, 4),
    ("beta", t(1), 0.0, 5.0, 5),
    ("beta", t(2), 4.0, 5.0, 6),
    ("beta", t(2, 1), None, 5.0, 7),
    ("beta", t(3), 2.0, 5.0, 8),
    ("gamma", t(2), -1.0, 7.0, 9),
]


def quotes_of(spark, rows):
    full = [
        (a, ts, p, v, ts, "feed", None, 1, "intradiario", "f.json", seq, 0)
        for a, ts, p, v, seq in rows
    ]
    return spark.createDataFrame(full, QUOTE_DDL)


@pytest.fixture(scope="module")
def golden(spark):
    return quotes_of(spark, GOLDEN)


def by_asset(df, col):
    return {r["asset_name"]: r[col] for r in df.collect()}


def test_pct_change_carries_prices_and_guards_zero(golden):
    rows = series.pct_changes(golden).orderBy("seq").collect()
    got = [None if r.pct_change is None else round(r.pct_change, 6) for r in rows]
    assert got == [None, 10.0, 9.090909, 25.0, None, None, 0.0, -50.0, None]


def test_defined_changes_drop_first_rows_and_missing_prices(golden):
    seqs = sorted(r.seq for r in series.defined_changes(golden).collect())
    assert seqs == [2, 3, 4, 8]


def test_first_last_and_return(golden):
    r = {x.asset_name: x for x in series.period_return(golden).collect()}
    assert (r["alpha"].first_price, r["alpha"].last_price, r["alpha"].return_pct) == (100.0, 150.0, 50.0)
    assert (r["beta"].first_price, r["beta"].last_price, r["beta"].return_pct) == (0.0, 2.0, None)
    assert r["gamma"].return_pct == 0.0
    assert str(r["gamma"].return_pct) == "0.0"


def test_rank_returns_order(golden):
    ranked = series.rank_returns(golden).collect()
    assert [(x.asset_name, x.position) for x in ranked] == [("alpha", 1), ("gamma", 2), ("beta", 3)]


def test_per_asset_statistics(golden):
    assert by_asset(series.top_mean_price(golden, 3), "mean_price") == {"alpha": 120.0, "beta": 2.0, "gamma": -1.0}
    sd = by_asset(series.top_price_stddev(golden, 3), "stddev_price")
    assert round(sd["alpha"], 6) == 21.602469 and sd["beta"] == 2.0 and sd["gamma"] is None
    mdv = by_asset(series.mean_daily_volume(golden), "mean_daily_volume")
    assert (mdv["alpha"], round(mdv["beta"], 6), mdv["gamma"]) == (60.0, 6.666667, 7.0)
    corr = by_asset(series.volume_price_corr(golden), "corr")
    assert round(corr["alpha"], 9) == 1.0 and corr["beta"] is None and corr["gamma"] is None


def test_coverage_gaps(golden):
    gaps = sorted((r.asset_name, r.day.isoformat()) for r in quality.coverage_gaps(golden, "2024-01-03").collect())
    assert gaps == [("alpha", "2024-01-02"), ("gamma", "2024-01-03")]


def test_quality_figures(golden):
    assert quality.null_profile(golden).first()["price_usd"] == 1
    assert quality.duplicate_rows(golden).count() == 0
    keys = quality.duplicate_keys(golden).collect()
    assert [(k.asset_name, k.ts, k["count"]) for k in keys] == [("alpha", t(1, 1), 2)]
    per_day = {r.day.isoformat(): r.rows for r in quality.rows_per_day(golden).collect()}
    assert per_day == {"2024-01-01": 4, "2024-01-02": 3, "2024-01-03": 2}
    s = quality.summary_stats(golden).first()
    assert (s.total_rows, s.distinct_assets, s.min_price, s.max_price) == (9, 3, -1.0, 150.0)
    assert [r.seq for r in quality.negative_prices(golden).collect()] == [9]
    averaged = series.price_series(golden).where((F.col("asset_name") == "alpha") & (F.col("ts") == t(1, 1)))
    assert averaged.first().price_usd == 115.0


def test_odd_rows_are_handled(spark):
    # Null asset, null time, NaN price and a name with a trailing space (made up for the test).
    rows = [
        (None, t(1), 1.0, 1.0, 1),
        ("delta", None, 2.0, 1.0, 2),
        ("delta", t(1), float("nan"), 1.0, 3),
        ("delta", t(2), 4.0, 1.0, 4),
        ("delta ", t(2), 8.0, 1.0, 5),
    ]
    q = quotes_of(spark, rows)
    fl = {r.asset_name: (r.first_price, r.last_price) for r in series.first_last_price(q).collect()}
    assert fl == {"delta": (None, 4.0), "delta ": (8.0, 8.0)}
    profile = quality.null_profile(q).first()
    assert (profile.asset_name, profile.ts, profile.price_usd) == (1, 1, 1)
    stats = {r.asset_name: (r.n, r.n_prices) for r in series.asset_stats(q).collect()}
    assert stats == {"delta": (3, 2), "delta ": (1, 1)}
    rules = {r.seq: r.failed_rules for r in quality.validate_quotes(q).collect()}
    assert rules[1] == ["asset_missing"] and rules[2] == ["timestamp_invalid"] and rules[3] == ["price_invalid"]
    assert rules[4] == []


def test_carry_crosses_a_day_without_prices(spark):
    rows = [("eps", t(1), 10.0, 1.0, 1), ("eps", t(2), None, 1.0, 2), ("eps", t(3), 20.0, 1.0, 3), ("eps", t(3, 5), None, 1.0, 4)]
    got = [r.pct_change for r in series.pct_changes(quotes_of(spark, rows)).orderBy("seq").collect()]
    assert got == [None, 0.0, 100.0, 0.0]


def test_many_copies_keep_their_changes(spark):
    from quotelake.operators import series as ops

    # 25 identical copies of one quote, expanded through the chunked path.
    rows = [("zeta", t(1), 10.0, 1.0, 1)] + [("zeta", t(1, 1), 20.0, 1.0, 2)] * 25 + [("zeta", t(1, 2), None, 1.0, 3)]
    q = quotes_of(spark, rows)
    keys = q.groupBy("asset_name", "seq").agg(F.count(F.lit(1)).alias("n"))
    expanded = ops.expand_copies(keys, "n", chunk=4)
    assert sorted((r.seq, r._copy) for r in expanded.collect()) == sorted(
        [(1, 1)] + [(2, i) for i in range(1, 26)] + [(3, 1)]
    )
    got = Counter((r.seq, r.pct_change) for r in ops.pct_changes(q).collect())
    assert got == Counter({(1, None): 1, (2, 100.0): 1, (2, 0.0): 24, (3, 0.0): 1})


def test_only_days_with_a_large_group_of_copies_are_shuffled_again(spark):
    def run(copies):
        # Two assets made up for the test; one quote of the first comes many times.
        q = quotes_of(
            spark,
            [("eta", t(1), 10.0, 1.0, 1), ("eta", t(1, 1), 20.0, 1.0, 2), ("eta", t(2), None, 1.0, 3), ("iota", t(1), 5.0, 1.0, 4)],
        )
        q = q.withColumn("_i", F.explode(F.sequence(F.lit(1), F.when(F.col("seq") == 2, copies).otherwise(1)))).drop("_i")
        changes = series.pct_changes(q).groupBy("seq", "pct_change").count()
        got = {(r.seq, r.pct_change): r["count"] for r in changes.collect()}
        assert got == {(1, None): 1, (2, 100.0): 1, (2, 0.0): copies - 1, (3, 0.0): 1, (4, None): 1}
        return changes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]

    assert "REPARTITION_BY_NUM" not in run(series.COPY_CHUNK)
    assert "REPARTITION_BY_NUM" in run(2 * series.COPY_CHUNK + 1)


def test_pct_change_without_filling(golden):
    rows = series.pct_changes(golden, fill_nulls=False).orderBy("seq").collect()
    got = [None if r.pct_change is None else round(r.pct_change, 6) for r in rows]
    assert got == [None, 10.0, 9.090909, 25.0, None, None, None, None, None]


def test_preview_and_chronological(golden):
    assert [r.seq for r in series.preview(golden, 2).collect()] == [1, 2]
    order = [r.seq for r in series.chronological(golden).collect()]
    assert order[0] in (1, 5) and order[-1] in (4, 8)
