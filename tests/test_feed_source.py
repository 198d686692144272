"""The parallel feed source with an injected transport, decoded by the ingest operators."""

import json

from candlekit.operators.feed import decode_feed
from candlekit.sources.feed_source import fetch_payloads


def fake_exchange():
    """A transport built in a function, so Python workers receive it by value."""

    def fetch(symbol, interval, granularity):
        # made-up responses for the test: two bars per series, newest first, feed field order
        t = 1677628800
        return json.dumps([[t + granularity, 1.0, 3.0, 2.0, 2.5, 10], [t, 1.5, 2.5, 2.0, 2.0, 5]])

    return fetch


def test_one_request_per_series_in_parallel(spark):
    series = [("BTC-USD", "1m"), ("BTC-USD", "1h"), ("ETH-USD", "5m")]
    rows = fetch_payloads(spark, series, fake_exchange())
    assert rows.rdd.getNumPartitions() == 3
    got = rows.collect()
    assert sorted((r["symbol"], r["interval"]) for r in got) == sorted(series)
    assert len({r["fetch_id"] for r in got}) == 3
    decoded = decode_feed(rows).collect()
    assert len(decoded) == 6
    hourly = sorted((r for r in decoded if r["interval"] == "1h"), key=lambda r: r["position"])
    assert hourly[0]["timestamp"].timestamp() - hourly[1]["timestamp"].timestamp() == 3600
    assert float(hourly[0]["open"]) == 2.0 and float(hourly[0]["low"]) == 1.0


def test_streaming_ingest_keeps_first_landed_values_within_a_batch(spark, workdir):
    import datetime as dt
    import time

    from candlekit import schemas
    from candlekit.sources.tables import read_path
    from candlekit.streaming.landing import streaming_feed_ingest

    t = dt.datetime(2025, 3, 3, 0, 5, tzinfo=dt.timezone.utc)
    # made-up responses: the same candle reported by two fetches landed in two files
    first = [(2, "BTC-USD", "1m", t, "[[1740960000, 1, 3, 2, 2.5, 10]]"),
             (9, "BTC-USD", "1m", t, '{"message": "rate limited"}')]
    second = [(1, "BTC-USD", "1m", t, "[[1740960000, 1, 3, 2, 2.75, 11], [1740960060, 1, 3, 2, 2.9, 12]]")]
    spark.createDataFrame(first, schemas.FEED_PAYLOADS).coalesce(1).write.parquet(f"{workdir}/src")
    time.sleep(1.1)
    spark.createDataFrame(second, schemas.FEED_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{workdir}/src")
    streaming_feed_ingest(spark, f"{workdir}/src", f"{workdir}/store", f"{workdir}/quarantine", f"{workdir}/ckpt",
                          files_per_batch=None)
    stored = {int(r["timestamp"].timestamp()): float(r["close"])
              for r in read_path(spark, f"{workdir}/store", schemas.CANDLES).collect()}
    assert stored == {1740960000: 2.5, 1740960060: 2.9}
    assert [r["fetch_id"] for r in read_path(spark, f"{workdir}/quarantine", schemas.QUARANTINE).collect()] == [9]


def test_streaming_ingest_follows_the_number_of_landing(spark, workdir):
    import datetime as dt

    from pyspark.sql import types as T

    from candlekit import schemas
    from candlekit.streaming.landing import streaming_feed_ingest

    at = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([], schemas.CANDLES).write.parquet(f"{workdir}/store")
    # the response that landed first is in the file written last; both are made up for this test
    for number, close in ((2, 7), (1, 5)):
        row = (number, "BTC-USD", "1m", at, f"[[60,1,9,2,{close},3]]", number)
        schema = T.StructType([*schemas.FEED_PAYLOADS.fields, T.StructField("number", T.LongType())])
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{workdir}/src")
    streaming_feed_ingest(spark, f"{workdir}/src", f"{workdir}/store", f"{workdir}/quarantine", f"{workdir}/ckpt", number="number")
    assert [int(r.close) for r in spark.read.parquet(f"{workdir}/store").collect()] == [5]
