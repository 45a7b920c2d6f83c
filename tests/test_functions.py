"""UTC helpers give the same answers whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.functions.time import format_utc, parse_utc, utc_date, utc_hour

TEXTS = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2023-12-31 23:59:59",
    "2024-13-01 25:00:00",
    "2024-01-01 00:00:60",
    "2024/01/01 00:00:00",
    "n/a",
    "",
    None,
]


@pytest.fixture()
def new_york(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")
    yield spark
    spark.conf.set(key, before)


def test_parse_and_format_round_trip_in_utc(new_york):
    df = new_york.createDataFrame([(t,) for t in TEXTS], "s string")
    rows = df.select(
        "s",
        F.unix_seconds(parse_utc("s")).alias("epoch"),
        format_utc(parse_utc("s")).alias("back"),
        utc_date(parse_utc("s")).alias("day"),
        utc_hour(parse_utc("s")).alias("hour"),
    ).collect()
    got = {r.s: (r.epoch, r.back, r.day, r.hour) for r in rows}
    for text in TEXTS[:3]:
        expected = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        assert got[text] == (int(expected.timestamp()), text, expected.date(), expected.hour)
    for text in TEXTS[3:]:
        assert got[text] == (None, None, None, None)
