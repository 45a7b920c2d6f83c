"""Provider responses and daily bars on rows built by the tests (values made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa

from quotelake.operators import collection
from quotelake.sources.documents import write_documents
from quotelake.sources.payloads import BLOCK_CHARS, split_blocks, split_body

PAYLOAD_DDL = "request_id bigint, asset_name string, as_of timestamp, fetched_at timestamp, http_status int, body string"
AS_OF = dt.datetime(2024, 1, 2, 6, 0, 0)

# One response exercising every kind of price entry.
BODY = (
    '{"prices": [[1704067199999, 9.0], [1704067200000, 10.0], [1704070800000, null], '
    '[1704074400000, 11.0, 7], [1704153599999, 12.0], [1704153600000, 13.0], [1704078000000], '
    '["x", 1.0], null]}'
)


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_DDL)


def test_entries_are_handed_back_in_blocks_of_bounded_text():
    body = '{"prices": [[1704107403290.0, 9.0], [1, null]]}'
    bodies = [body, None, "{"] * 10_000
    found = list(split_blocks(iter([pa.array(bodies)])))
    assert max(map(len, found)) <= 3 * BLOCK_CHARS // len(body)
    rows = [row for block in found for row in block.to_pylist()]
    assert rows == [split_body(body), split_body(None), split_body("{")] * 10_000


def _steps(df, name):
    return df._jdf.queryExecution().executedPlan().toString().count(name)


def test_every_response_is_parsed_once(spark):
    p = payloads(spark, [(1, "alpha", AS_OF, AS_OF, 200, BODY)])
    for points in (collection.parse_price_payloads(p), collection.valid_price_points(p), collection.ok_outcomes(p)):
        assert _steps(points, "ArrowEvalPython") == 1


def test_split_body_keeps_number_text():
    parsed = split_body('{"prices": [[1704107403290.0, 9.0], ["17", null], 5, null, []], "x": 1}')
    assert parsed["valid"]
    assert parsed["entries"] == [
        {"n_values": 2, "epoch_text": "1704107403290.0", "price_text": "9.0"},
        {"n_values": 2, "epoch_text": "17", "price_text": None},
        {"n_values": None, "epoch_text": None, "price_text": None},
        {"n_values": None, "epoch_text": None, "price_text": None},
        {"n_values": 0, "epoch_text": None, "price_text": None},
    ]
    assert split_body('{"prices": [1, 2') == {"valid": False, "entries": None}
    assert split_body("{}") == {"valid": True, "entries": None}


def test_payload_points_and_yesterday(spark):
    p = payloads(spark, [(1, "alpha", AS_OF, AS_OF, 200, BODY)])
    assert collection.parse_price_payloads(p).count() == 9
    valid = collection.valid_price_points(p).orderBy("seq").collect()
    assert [r.seq for r in valid] == [0, 1, 2, 3, 4, 5]
    kept = collection.yesterday_points(p).orderBy("seq").collect()
    assert [(r.ts.strftime("%H:%M:%S"), r.price_usd) for r in kept] == [
        ("00:00:00", 10.0),
        ("01:00:00", None),
        ("02:00:00", 11.0),
        ("23:59:59", 12.0),
    ]


def test_extraction_report_statuses(spark):
    rows = [
        (1, "alpha", AS_OF, AS_OF, 200, BODY),
        (2, "beta", AS_OF, AS_OF, 200, "{}"),
        (3, "gamma", AS_OF, AS_OF, 200, '{"prices": []}'),
        (4, "delta", AS_OF, AS_OF, 200, '{"prices": [[1, 2'),
        (5, "eps", AS_OF, AS_OF, 502, None),
        (6, "zeta", AS_OF, AS_OF, 429, '{"prices": [[1704067200000, 1.0]]}'),
    ]
    report = {r.request_id: (r.received, r.rejected, r.kept, r.status) for r in collection.extraction_report(payloads(spark, rows)).collect()}
    assert report == {
        1: (9, 3, 4, "ok"),
        2: (0, 0, 0, "empty"),
        3: (0, 0, 0, "empty"),
        4: (0, 0, 0, "malformed"),
        5: (0, 0, 0, "malformed"),
        6: (0, 0, 0, "malformed"),
    }


def test_rebuild_picks_latest_ok_retry_and_writes_documents(spark, scratch):
    later = AS_OF + dt.timedelta(minutes=5)
    rows = [
        (1, "alpha", AS_OF, AS_OF, 200, BODY),
        (2, "alpha", AS_OF, later, 200, '{"prices": [[1704067200000, 50.0]]}'),
        (3, "alpha", AS_OF, later + dt.timedelta(minutes=1), 200, "{}"),
    ]
    env = collection.rebuild_intraday_landing(payloads(spark, rows)).collect()
    assert len(env) == 1
    e = env[0]
    assert e.path == "cripto/alpha_daily_2024-01-01.json"
    assert e.time_interval == "2024-01-01 00:00:00 to 2024-01-01 23:59:59"
    assert e.extraction_date == "2024-01-02 06:00:00" and e.total_records == 1
    assert [(d.timestamp, d.price_usd) for d in e.data] == [("2024-01-01 00:00:00", 50.0)]

    docs = collection.intraday_document(collection.rebuild_intraday_landing(payloads(spark, rows)))
    write_documents(docs, scratch).count()
    write_documents(docs, scratch).count()
    folder = os.path.join(scratch, "cripto")
    assert os.listdir(folder) == ["alpha_daily_2024-01-01.json"]
    with open(os.path.join(folder, "alpha_daily_2024-01-01.json")) as fh:
        text = fh.read()
    assert "\n" in text
    doc = json.loads(text)
    assert list(doc) == ["metadata", "data"]
    assert list(doc["metadata"]) == ["extraction_date", "source", "asset_name", "time_interval", "total_records"]


BARS_DDL = "asset_name string, ts timestamp, open double, high double, low double, close double, volume double"


def test_clean_closes_and_history_envelopes(spark):
    nan = float("nan")
    bars = spark.createDataFrame(
        [
            ("alpha", dt.datetime(2023, 12, 31), 1.0, 2.0, 0.5, 1.5, 10.0),
            ("alpha", dt.datetime(2023, 12, 30), None, 2.0, 0.5, 1.4, 10.0),
            ("alpha", dt.datetime(2023, 12, 29), 1.0, 2.0, 0.5, nan, 10.0),
            ("alpha", dt.datetime(2009, 12, 31), 1.0, 2.0, 0.5, 1.0, 10.0),
            ("alpha", dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.0, 10.0),
            ("alpha", dt.datetime(2023, 12, 28), 1.0, 2.0, 0.5, 1.2, 10.0),
            ("Alpha", dt.datetime(2023, 12, 28), 1.0, 2.0, 0.5, 1.2, 10.0),
        ],
        BARS_DDL,
    )
    registry = spark.createDataFrame([("alpha", "ALP-USD"), ("beta", "BET-USD")], "asset_name string, ticker string")
    closes = collection.clean_daily_closes(bars, "2024-01-02 06:00:00").collect()
    assert sorted((r.asset_name, r.price_usd) for r in closes) == [("Alpha", 1.2), ("alpha", 1.2), ("alpha", 1.5)]
    env = collection.pack_history_envelopes(bars, registry, "2024-01-02 06:00:00").collect()
    assert len(env) == 1
    assert env[0].path == "historico/alpha_historico.json" and env[0].ticker == "ALP-USD"
    assert [d.timestamp for d in env[0].data] == ["2023-12-28 00:00:00", "2023-12-31 00:00:00"]
    assert env[0].total_records == 2
    assert collection.attach_ticker(bars, registry).count() == 6


def _tables(spark, root, **frames):
    for name, (rows, ddl) in frames.items():
        spark.createDataFrame(rows, ddl).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_epoch_edge_cases(spark):
    # Epoch spellings made up for the test.
    body = (
        '{"prices": [[1704067200000.9, 1], [1704067200, 2], [-5, 3], [1e12, 4], '
        '[253402300799999, 5], [253402300800000, 6], ["+1704067200001", "7.5"], ["12x", 8], [1704067200002, "n/a"]]}'
    )
    p = payloads(spark, [(1, "alpha", AS_OF, AS_OF, 200, body)])
    got = {r.seq: (r.ts, r.price_usd) for r in collection.valid_price_points(p).collect()}
    assert sorted(got) == [0, 1, 4, 6, 8]
    assert got[0] == (dt.datetime(2024, 1, 1, 0, 0, 0), 1.0)
    assert got[1][0] == dt.datetime(1970, 1, 20, 17, 21, 7, 200000)
    assert got[6] == (dt.datetime(2024, 1, 1, 0, 0, 0, 1000), 7.5)
    assert got[8][1] is None
    kept = sorted(r.seq for r in collection.yesterday_points(p).collect())
    assert kept == [0, 6, 8]


def test_a_failed_retry_does_not_hide_an_earlier_ok_response(spark):
    at = dt.datetime(2024, 1, 3, 6, tzinfo=dt.timezone.utc)
    good = '{"prices": [[1704171600000, 5.0]]}'  # 2024-01-02 05:00 UTC
    rows = [
        (1, "alpha", at, at, 200, good),
        (2, "alpha", at, at + dt.timedelta(minutes=5), 502, None),
        (3, "beta", at, at, 502, None),
        (4, "beta", at, at + dt.timedelta(minutes=5), 200, "{}"),
    ]
    payloads = spark.createDataFrame(rows, "request_id long, asset_name string, as_of timestamp, fetched_at timestamp, http_status int, body string")
    found = {r.asset_name: (r.request_id, r.status, r.kept) for r in collection.run_outcomes(payloads, "2024-01-03 06:00:00").collect()}
    assert found == {"alpha": (1, "ok", 1), "beta": (4, "empty", 0)}
