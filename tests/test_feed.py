"""Feed decoding, rejects, first-arrival dedup and revisions against a plain-Python reading
of the same responses, plus small hand-written payloads."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.operators import feed as ops
from candlekit.operators.quality import failed_checks, is_sound
from candlekit.plans import feed as plans

KNOWN = {"1m": 60, "5m": 300, "15m": 900, "1h": 3600}
Q = Decimal("0.00000001")


def _dec(x):
    if x is None:
        return None
    return Decimal(str(x)).quantize(Q, rounding=ROUND_HALF_UP)


def reference_decode(rows):
    """(decoded rows, {fetch_id: reason}) computed item by item in Python."""
    seen, decoded, rejects = set(), [], {}
    for r in rows:
        if r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        p = r["payload"]
        reason = None
        if p is None:
            reason = "null_payload"
        elif r["interval"] not in KNOWN:
            reason = "unknown_interval"
        else:
            try:
                data = json.loads(p, parse_float=Decimal)
            except ValueError:
                data, reason = None, "not_json"
            if reason is None and not isinstance(data, list):
                reason = "not_array"
            elif reason is None and any(not isinstance(e, list) or len(e) < 6 for e in data):
                reason = "short_row"
            elif reason is None and any(type(e[0]) is not int for e in data):
                reason = "bad_time"
        if reason:
            rejects[r["fetch_id"]] = reason
            continue
        for pos, e in enumerate(data):
            t = dt.datetime.fromtimestamp(e[0], tz=dt.timezone.utc)
            low, high, open_, close, vol = (_dec(x) for x in e[1:6])
            decoded.append((r["fetch_id"], pos, r["fetched_at"], r["symbol"], r["interval"], t,
                            open_, high, low, close, vol))
    return decoded, rejects


def _utc(v):
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def _feed_rows(tables):
    return pq.read_table(f"{tables}/feed_payloads.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_and_rejects_match_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exp_rows, exp_rejects = reference_decode(_feed_rows(tables))
    got = plans.feed_decode(spark, tables).collect()
    def norm(r):
        return (r[0], r[1], _utc(r[2]), r[3], r[4], _utc(r[5]), *r[6:])

    assert sorted(map(norm, got), key=lambda r: (r[0], r[1])) == sorted(map(norm, exp_rows), key=lambda r: (r[0], r[1]))
    rejects = {r["fetch_id"]: r["reason"] for r in plans.feed_rejects(spark, tables).collect()}
    assert rejects == exp_rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_arrival_dedup_matches_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exp_rows, _ = reference_decode(_feed_rows(tables))
    best, copies = {}, {}
    for r in exp_rows:
        key = (r[3], r[4], r[5])
        order = (_utc(r[2]), r[0], r[1])
        copies[key] = copies.get(key, 0) + 1
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    got = {(r["symbol"], r["interval"], _utc(r["timestamp"])): r for r in plans.feed_dedup(spark, tables).collect()}
    assert len(got) == len(best)
    for key, (_, r) in best.items():
        g = got[(key[0], key[1], _utc(key[2]))]
        assert (g["fetch_id"], g["copies"], g["close"], g["volume"]) == (r[0], copies[key], r[9], r[10])


def test_small_payloads(spark):
    # made-up responses for the test, including broken ones
    rows = [
        (1, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc),
         "[[1677628800, 7.25, 9.5, 8.125, 9, 40.5]]"),
        (2, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc), "[]"),
        (3, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc),
         "[[1677629100, 1, 2, 1.5, null, 3, 99]]"),
        (4, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc), "[[1677628800, 1, 2, 3, 4]]"),
        (5, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc), '{"message": "x"}'),
        (6, "BTC-USD", "2m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc), "[]"),
        (7, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc), "[[null, 1, 2, 3, 4, 5]]"),
        (8, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc), "nonsense"),
        (9, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc), None),
        (1, "BTC-USD", "1m", dt.datetime(2023, 3, 1, 0, 5, tzinfo=dt.timezone.utc),
         "[[1677628800, 7.25, 9.5, 8.125, 9, 40.5]]"),
    ]
    feed = spark.createDataFrame(rows, schemas.FEED_PAYLOADS)
    decoded = sorted(ops.decode_feed(feed).collect(), key=lambda r: r["fetch_id"])
    assert len(decoded) == 2
    first = decoded[0]
    assert (first["open"], first["high"], first["low"], first["close"], first["volume"]) == (
        Decimal("8.125"), Decimal("9.5"), Decimal("7.25"), Decimal("9"), Decimal("40.5"))
    assert _utc(first["timestamp"]) == dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    assert decoded[1]["close"] is None and decoded[1]["open"] == Decimal("1.5")
    reasons = {r["fetch_id"]: r["reason"] for r in ops.feed_rejects(feed).collect()}
    assert reasons == {4: "short_row", 5: "not_array", 6: "unknown_interval", 7: "bad_time", 8: "not_json",
                       9: "null_payload"}
    unfinished = ops.unfinished_bars(ops.decode_feed(feed)).collect()
    assert [(r["fetch_id"], r["elapsed"]) for r in unfinished] == [(3, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frozen_partial_bars_match_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows, _ = reference_decode(_feed_rows(tables))
    latest = {}
    for r in rows:
        key, order = (r[3], r[4], _utc(r[5])), (_utc(r[2]), r[0], r[1])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r[6:11])
    expected = set()
    for s in pq.read_table(f"{tables}/market_candles.parquet").to_pylist():
        key = (s["symbol"], s["interval"], _utc(s["timestamp"]))
        if key in latest and tuple(s[c] for c in schemas.VALUE_COLUMNS) != latest[key][1]:
            expected.add(s["id"])
    got = {r["id"] for r in plans.frozen_partial_bars(spark, tables).collect()}
    assert got == expected


def _first_arrivals(rows):
    best = {}
    for r in rows:
        key, order = (r[3], r[4], _utc(r[5])), (_utc(r[2]), r[0], r[1])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_new_keys_counts_and_lag_match_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows, _ = reference_decode(_feed_rows(tables))
    versions, first, last = {}, {}, {}
    for r in rows:
        key, order = (r[3], r[4], _utc(r[5])), (_utc(r[2]), r[0], r[1])
        versions.setdefault(key, set()).add(tuple(r[6:11]))
        if key not in first or order < first[key][0]:
            first[key] = (order, r)
        if key not in last or order > last[key][0]:
            last[key] = (order, r)
    expected = {k: (len(v), first[k][1][9], last[k][1][9], first[k][1][10], last[k][1][10])
                for k, v in versions.items() if len(v) >= 2}
    got = {(r["symbol"], r["interval"], _utc(r["timestamp"])):
           (r["versions"], r["first_close"], r["last_close"], r["first_volume"], r["last_volume"])
           for r in plans.candle_revisions(spark, tables).collect()}
    assert got == expected

    stored = pq.read_table(f"{tables}/market_candles.parquet").to_pylist()
    stored_keys = {(s["symbol"], s["interval"], _utc(s["timestamp"])) for s in stored}
    new = {k for k in _first_arrivals(rows) if k not in stored_keys}
    got_new = {(r["symbol"], r["interval"], _utc(r["timestamp"])) for r in plans.new_candle_keys(spark, tables).collect()}
    assert got_new == new
    counts = {}
    for k in new:
        counts[(k[0], k[1])] = counts.get((k[0], k[1]), 0) + 1
    assert {(r["symbol"], r["interval"]): r["stored"] for r in plans.ingest_counts(spark, tables).collect()} == counts

    fed, kept = {}, {}
    for r in rows:
        fed[(r[3], r[4])] = max(fed.get((r[3], r[4]), _utc(r[5])), _utc(r[5]))
    for s in stored:
        kept[(s["symbol"], s["interval"])] = max(kept.get((s["symbol"], s["interval"]), _utc(s["timestamp"])),
                                                 _utc(s["timestamp"]))
    lag = {}
    for series in set(fed) | set(kept):
        f, k = fed.get(series), kept.get(series)
        lag[series] = None if f is None or k is None else int((f - k).total_seconds())
    got_lag = {(r["symbol"], r["interval"]): r["lag_seconds"] for r in plans.ingest_lag(spark, tables).collect()}
    assert got_lag == lag


def test_bodies_that_are_nearly_json(spark):
    bar = "[1700000040, 1, 4, 2, 3, 5]"
    bodies = {f'[{bar}],"x":1': "not_json", f"[{bar}]],[2": "not_json", f"[{bar}] 5": "not_json", '{"a":1,"a":2}': "not_array", "{'a':1}": "not_json",
              ' {"a":1,"a":2} ': "not_array", '[{"a":1,"a":2}]': "short_row", '{"a":1,"a":2}}': "not_json", "": "not_json", "null": "not_array", f" [{bar}]\n": None}
    rows = [(i, "A", "1m", dt.datetime(2024, 1, 1), body) for i, body in enumerate(bodies)]
    found = ops.classify_payloads(spark.createDataFrame(rows, schemas.FEED_PAYLOADS)).collect()
    assert {r.payload: r.reason for r in found} == bodies


def test_filters_on_candles_do_not_decode_bars_again(spark):
    feed = spark.createDataFrame([], schemas.FEED_PAYLOADS)
    plan = ops.final_versions(ops.decode_feed(feed))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[4]") == 1, plan


def test_bars_of_unusual_values(spark):
    # made up for this test: values that are no plain numbers, or that candles can't hold
    body = """[[1700000040, "1.5", 4e0, 2.123456785, [3, 9], 1e30], [1700000100, 1.50, 4, -2, 123456789012.5, 1234567890123],
               [1700000160, "1,2", null, {"a": 7}, 0.000000005, 7, 8]]"""
    decoded = ops.decode_feed(spark.createDataFrame([(1, "A", "1m", dt.datetime(2024, 1, 1), body)], schemas.FEED_PAYLOADS))
    found = [tuple(r) for r in decoded.orderBy("position").select("low", "high", "open", "close", "volume").collect()]
    assert found == [tuple(map(_dec, row)) for row in (("1.5", 4, "2.12345679", None, None), ("1.5", 4, -2, "123456789012.5", None),
                                                       (None, None, None, "0.00000001", 7))]


def test_final_versions_do_not_list_failed_checks(spark):
    feed = spark.createDataFrame([], schemas.FEED_PAYLOADS)
    plan = ops.final_versions(ops.decode_feed(feed))._jdf.queryExecution().optimizedPlan().toString()
    assert "open_outside_range" not in plan, plan


def test_sound_candles_fail_no_check(spark, sf0001):
    store = spark.read.schema(schemas.CANDLES).parquet(f"{sf0001}/market_candles.parquet")
    odd = store.limit(50).selectExpr("id", "symbol", "if(id % 3 = 0, '2m', interval) AS interval", "timestamp", "open", "if(id % 5 = 0, NULL, high) AS high", "low", "close", "-volume AS volume")
    candles = store.unionByName(odd.to(schemas.CANDLES))
    assert candles.where(is_sound() != (F.size(failed_checks()) == 0)).isEmpty()
    assert not candles.where(~is_sound()).isEmpty() and candles.where(is_sound().isNull()).isEmpty()
