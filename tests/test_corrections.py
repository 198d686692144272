"""Gap backfill, frozen bar correction and landing repair against plain Python, on copies of the generated tables."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.plans import corrections
from candlekit.sources.tables import append_partitioned, read_path, read_table
from test_feed import KNOWN, reference_decode

UTC = dt.timezone.utc
VALUES = schemas.VALUE_COLUMNS


def instant(row, name="timestamp"):
    return dt.datetime.fromtimestamp(row[f"{name}_us"] / 1e6, UTC)


def plain_rows(df):
    """Rows as dicts with instants in UTC, whatever the machine's time zone."""
    times = [f.name for f in df.schema if f.dataType.typeName() == "timestamp"]
    rows = df.select("*", *(F.unix_micros(c).alias(f"{c}_us") for c in times)).collect()
    return [{c: instant(r, c) if c in times else r[c] for c in df.columns} for r in rows]


def final_values(feed):
    """Values by key of the latest response after each bar closed, if the bar breaks no rule."""
    decoded, _ = reference_decode(plain_rows(feed))
    found = {}
    for fetch_id, position, fetched_at, symbol, interval, time, open_, high, low, close, volume in decoded:
        length = KNOWN[interval]
        sound = (None not in (open_, high, low, close, volume) and time.timestamp() % length == 0 and min(open_, high, low, close) > 0
                 and volume >= 0 and low <= open_ <= high and low <= close <= high)
        if sound and fetched_at >= time + dt.timedelta(seconds=length):
            found.setdefault((symbol, interval, time), []).append(((fetched_at, fetch_id, position), (open_, high, low, close, volume)))
    return {key: max(versions)[1] for key, versions in found.items()}


@pytest.fixture()
def tables(spark, sf001, workdir):
    for name in ("market_candles", "bronze_candles"):
        append_partitioned(read_table(spark, sf001, name), f"{workdir}/{name}")
    read_table(spark, sf001, "job_offsets").write.parquet(f"{workdir}/offsets")
    return sf001, f"{workdir}/market_candles", f"{workdir}/bronze_candles", f"{workdir}/metrics", workdir


def candles(spark, path):
    return plain_rows(read_path(spark, path, schemas.CANDLES))


def test_backfill_adds_what_the_exchange_holds_inside_gaps(spark, tables):
    given, store, _, _, w = tables
    held = final_values(read_table(spark, given, "feed_payloads"))
    sizes = []

    def ask(requests):
        answers = []
        for r in plain_rows(requests):
            length = KNOWN[r["interval"]]
            sizes.append((r["end"] - r["start"]).total_seconds() / length + 1)
            bars = [f"[{int(t.timestamp())},{v[2]},{v[1]},{v[0]},{v[3]},{v[4]}]" for (s, i, t), v in held.items()
                    if (s, i) == (r["symbol"], r["interval"]) and r["start"] - dt.timedelta(hours=2) <= t <= r["end"]]
            answers.append((r["symbol"], r["interval"], r["start"], r["end"], f"[{','.join(bars)}]"))
        return spark.createDataFrame(answers, "symbol string, interval string, start timestamp, fetched_at timestamp, payload string")

    before, times = candles(spark, store), defaultdict(list)
    for r in before:
        times[r["symbol"], r["interval"]].append(r["timestamp"])
    expected = {(s, i, t): v for (s, i, t), v in held.items() if (s, i) in times and min(times[s, i]) < t < max(times[s, i]) and t not in times[s, i]}
    found = plain_rows(corrections.backfill_gaps(spark, store, f"{w}/run", ask))
    assert expected and {(r["symbol"], r["interval"], r["timestamp"]): tuple(r[c] for c in VALUES) for r in found} == expected
    after = candles(spark, store)
    assert len(after) == len({r["id"] for r in after}) == len(before) + len(found) and all(r in after for r in before[:200])
    assert max(sizes) <= 300 and corrections.backfill_gaps(spark, store, f"{w}/again", ask).count() == 0


def test_long_gaps_are_asked_for_in_parts_and_failures_change_nothing(spark, workdir):
    start = dt.datetime(2024, 1, 1, 0, 0, 7, tzinfo=UTC)
    rows = [(1, "A", "1m", start, *[None] * 5), (2, "A", "1m", start + dt.timedelta(minutes=700), *[None] * 5)]
    spark.createDataFrame(rows, schemas.CANDLES).write.parquet(f"{workdir}/store")
    asked = []

    def incomplete(requests):
        asked.extend(plain_rows(requests))
        return requests.orderBy("start").limit(2).select("symbol", "interval", "start", F.col("end").alias("fetched_at"), F.lit("[]").alias("payload"))

    with pytest.raises(RuntimeError, match="no usable answer for A 1m"):
        corrections.backfill_gaps(spark, f"{workdir}/store", f"{workdir}/run", incomplete)
    spans = sorted((r["start"], r["end"]) for r in asked)
    minutes = [s + dt.timedelta(minutes=k) for s, e in spans for k in range(int((e - s).total_seconds()) // 60 + 1)]
    assert [len(range(int((e - s).total_seconds()) // 60 + 1)) for s, e in spans] == [300, 300, 98]
    assert minutes == [dt.datetime(2024, 1, 1, 0, 2, tzinfo=UTC) + dt.timedelta(minutes=k) for k in range(698)]
    assert len(candles(spark, f"{workdir}/store")) == 2
