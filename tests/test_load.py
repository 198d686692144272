"""Ingest and incremental load on small built tables."""

import datetime as dt
import json
import os
from datetime import timedelta

from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.plans import ingest
from candlekit.sources.tables import read_path
from helpers import START, candle, candles_df


def _ts(minute):
    return START + timedelta(minutes=minute)


def _store(spark, path, rows):
    candles_df(spark, rows).write.mode("overwrite").parquet(path)


def _offsets(spark, path, rows):
    spark.createDataFrame(rows, schemas.JOB_OFFSETS).write.mode("overwrite").parquet(path)


def _bar(minute, close):
    t = int(_ts(minute).timestamp())
    return [t, close - 1, close + 1, close, close, 10]


def _feed(spark, path, responses):
    rows = [(fid, sym, iv, _ts(100 + fid), json.dumps(bars)) for fid, sym, iv, bars in responses]
    spark.createDataFrame(rows, schemas.FEED_PAYLOADS).write.mode("overwrite").parquet(path)


def test_ingest_skips_stored_keys_and_keeps_first_arrival(spark, workdir):
    _store(spark, f"{workdir}/store", [candle(i + 1, minute=i, close=10 + i) for i in range(3)])
    _feed(spark, f"{workdir}/feed", [
        (1, "BTC-USD", "1m", [_bar(4, 14), _bar(3, 13), _bar(2, 99)]),
        (2, "BTC-USD", "1m", [_bar(5, 15), _bar(5, 55)]),
        (3, "BTC-USD", "1m", [_bar(5, 77)]),
    ])
    out = ingest.ingest_candles(spark, f"{workdir}/feed", f"{workdir}/store", f"{workdir}/run1",
                                f"{workdir}/quarantine", f"{workdir}/counts")
    got = {r["timestamp"].replace(tzinfo=dt.timezone.utc): float(r["close"]) for r in out.collect()}
    assert got == {_ts(3): 13.0, _ts(4): 14.0, _ts(5): 15.0}
    store = read_path(spark, f"{workdir}/store", schemas.CANDLES)
    assert store.count() == 6 and store.select("id").distinct().count() == 6
    assert float(store.where(F.col("timestamp") == _ts(2)).first()["close"]) == 12.0
    counts = spark.read.parquet(f"{workdir}/counts").collect()
    assert [(r["symbol"], r["interval"], r["stored"]) for r in counts] == [("BTC-USD", "1m", 3)]
    again = ingest.ingest_candles(spark, f"{workdir}/feed", f"{workdir}/store", f"{workdir}/run2",
                                  f"{workdir}/quarantine", f"{workdir}/counts")
    assert again.count() == 0


def test_split_candles_writes_each_row_once(spark, data_root, workdir):
    from candlekit.plans import store

    tables = f"{data_root}/odd"
    store.split_candles(spark, f"{tables}/market_candles.parquet", f"{workdir}/rejected", f"{workdir}/clean")
    rejected = {r["id"] for r in spark.read.parquet(f"{workdir}/rejected").collect()}
    clean = {r["id"] for r in spark.read.parquet(f"{workdir}/clean").collect()}
    everything = {r["id"] for r in read_path(spark, f"{tables}/market_candles.parquet", schemas.CANDLES).collect()}
    assert not rejected & clean and rejected | clean == everything
    assert rejected == {r["id"] for r in store.validate_candles(spark, tables).collect()}


def test_quarantine_keeps_rejected_payloads_once(spark, data_root, workdir):
    tables = f"{data_root}/odd"
    first = ingest.quarantine_feed(spark, f"{tables}/feed_payloads.parquet", f"{workdir}/q", f"{workdir}/r1")
    again = ingest.quarantine_feed(spark, f"{tables}/feed_payloads.parquet", f"{workdir}/q", f"{workdir}/r2")
    held = read_path(spark, f"{workdir}/q", schemas.QUARANTINE)
    assert first.count() == again.count() == held.count() == held.select("fetch_id").distinct().count() > 0
    raw = read_path(spark, f"{tables}/feed_payloads.parquet", schemas.FEED_PAYLOADS)
    joined = held.join(raw, ["fetch_id", "payload"], "left_semi")
    assert joined.count() == held.where(F.col("payload").isNotNull()).count()


def test_ingest_parses_responses_once(spark, workdir, monkeypatch):
    parsed, classify = [], ingest.ops.classify_payloads
    monkeypatch.setattr(ingest.ops, "classify_payloads", lambda feed: parsed.append(1) or classify(feed))
    at = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    # responses made up for this test: a good one, one without bars and one that is no JSON
    rows = [(1, "BTC-USD", "1m", at, "[[60,1,9,2,5,3],[120,1,9,2,6,3]]"), (2, "BTC-USD", "1m", at, "[]"), (3, "BTC-USD", "1m", at, "no")]
    spark.createDataFrame(rows, schemas.FEED_PAYLOADS).write.parquet(f"{workdir}/feed")
    out = ingest.ingest_candles(spark, f"{workdir}/feed", f"{workdir}/store", f"{workdir}/run", f"{workdir}/quarantine", f"{workdir}/counts")
    assert sorted(int(r.close) for r in out.collect()) == [5, 6] and len(parsed) == 1
    assert [(r.fetch_id, r.payload, r.reason) for r in spark.read.parquet(f"{workdir}/quarantine").collect()] == [(3, "no", "not_json")]


def test_ingest_of_an_empty_feed_stores_nothing(spark, workdir):
    spark.createDataFrame([], schemas.FEED_PAYLOADS).write.parquet(f"{workdir}/feed")
    out = ingest.ingest_candles(spark, f"{workdir}/feed", f"{workdir}/store", f"{workdir}/run", f"{workdir}/quarantine", f"{workdir}/counts")
    assert out.count() == 0 and not os.path.exists(f"{workdir}/quarantine")
