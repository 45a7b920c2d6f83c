"""Hourly prices followed over several deliveries of responses made up by the test."""

from __future__ import annotations

import datetime as dt
import json

from quotelake.streaming.live_prices import LivePrices

UTC = dt.timezone.utc
RESPONSES = "request_id long, asset_name string, as_of timestamp, fetched_at timestamp, http_status int, body string"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def response(number: int, fetched: dt.datetime | None, *points, body: str | None = None, asset: str | None = "alpha"):
    prices = [[p[0] if isinstance(p[0], int) else int(p[0].timestamp() * 1000), p[1]] for p in points]
    return (number, asset, at(1, 6), fetched, 200, body or json.dumps({"prices": prices}))


def test_hours_are_published_kept_and_corrected_over_restarts(spark, scratch):
    schema = spark.createDataFrame([], RESPONSES).schema
    seconds = int(at(3, 1).timestamp())
    deliveries = [
        [
            response(1, at(3, 6), (at(3, 1, 5), 1.0), (at(3, 1, 50), 2.0), (at(3, 2), None), (at(3, 7), 9.0), (at(1, 5), 9.0), (seconds, 9.0), (at(3, 4), -1.0)),
            response(2, at(3, 6), body='{"prices": [[17'),
            response(3, None, (at(3, 3), 5.0)),
        ],
        # A later response repeats an instant, changes an hour and fills one that was lost.
        [response(4, at(4, 6), (at(3, 1, 50), 3.0), (at(3, 2, 10), 4.0), (at(4, 0), 5.0)), response(5, at(4, 6), (at(4, 0), 6.0), (at(4, 0), 7.0))],
        [response(4, at(4, 6), (at(3, 1, 50), 3.0), (at(3, 2, 10), 4.0), (at(4, 0), 5.0))],
        [response(6, at(9, 6), (at(9, 5), 8.0), asset="Alpha")],
    ]
    seen = []
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/responses/{number}")
        live = LivePrices(spark, f"{scratch}/responses", schema, f"{scratch}/prices")
        live.run()
        live.run()
        seen.append({(r.asset_name, r.hour.astimezone(UTC), r.price_usd, r.request_id) for r in live.read().collect()})
    later = {("alpha", at(3, 1), 3.0, 4), ("alpha", at(3, 2), 4.0, 4), ("alpha", at(4, 0), 7.0, 5)}
    assert seen == [{("alpha", at(3, 1), 2.0, 1)}, later, later, later | {("Alpha", at(9, 5), 8.0, 6)}]
