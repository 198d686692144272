"""Exponential averages, market outages and daily activity against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from candlekit import schemas
from candlekit.operators.averages import exponential_averages
from candlekit.operators.known import summary_as_known
from candlekit.operators.outages import market_outages
from candlekit.plans import activity, indicators, market, store
from candlekit.sources.tables import append_rows, read_table, table_path
from helpers import START, candle, candles_df
from test_corrections import plain_rows
from test_feed import KNOWN


def plain_averages(rows):
    """Averages by key of rows with one candle per key."""
    found, last = {}, {}
    for r in sorted(rows, key=lambda r: r["timestamp"]):
        series = r["symbol"], r["interval"]
        if r["close"] is not None:
            close = float(r["close"])
            last[series] = [close if e is None else 2 / (n + 1) * close + (1 - 2 / (n + 1)) * e for n, e in zip((5, 15, 60), last.get(series, [None] * 3))]
        found[*series, r["timestamp"]] = last.get(series, [None] * 3)
    return found


def same_averages(df, expected):
    rows = plain_rows(df)
    assert len(rows) == len(expected)
    for r in rows:
        for name, value in zip(("ema_5", "ema_15", "ema_60"), expected[r["symbol"], r["interval"], r["timestamp"]]):
            assert (r[name] is None) == (value is None) and (value is None or math.isclose(r[name], value, rel_tol=1e-9)), (r, value)


@pytest.mark.parametrize("slice_bars", [1, 7, 20_000])
def test_averages_do_not_depend_on_slices(spark, slice_bars):
    closes = [None, None, 5, 0, None, *range(1, 40), None, None, None, None, None, None, None, None, None, 3.5]
    rows = [candle(i, "A", "1m", i + 30 * (i > 20), close=c) for i, c in enumerate(closes)]
    rows += [candle(900 + i, "B", "5m", 5 * i, close=7) for i in range(30)] + [candle(990, "C", "2m", 0)]
    df = candles_df(spark, rows).repartition(5)
    same_averages(exponential_averages(df, slice_bars), plain_averages(plain_rows(df)))


def test_averages_of_landed_candles(spark, sf001):
    same_averages(indicators.exponential_averages(spark, sf001), plain_averages(plain_rows(indicators.landed_candles(spark, sf001))))


def plain_outages(rows, share):
    """Outages by looking at every time at which a series starts or stops missing or running."""
    times = defaultdict(set)
    for r in rows:
        if r["interval"] in KNOWN:
            times[r["symbol"], r["interval"]].add(r["timestamp"])
    gaps = []
    for series, held in times.items():
        length, held = dt.timedelta(seconds=KNOWN[series[1]]), sorted(held)
        gaps += [(a + length, b, series) for a, b in zip(held, held[1:]) if b - a > length]
    edges = sorted({t for a, b, _ in gaps for t in (a, b)} | {t for held in times.values() for t in (min(held), max(held))})
    found = []
    for t, after in zip(edges, [*edges[1:], None]):
        missing = {s for a, b, s in gaps if a <= t < b}
        running = sum(min(held) <= t < max(held) for held in times.values())
        if missing and len(missing) >= share * running:
            if found and found[-1][1] == t:
                found[-1] = (found[-1][0], after, max(found[-1][2], len(missing)), found[-1][3] | {s for s, _ in missing})
            else:
                found.append((t, after, len(missing), {s for s, _ in missing}))
    return [(a, b, peak, len(symbols)) for a, b, peak, symbols in found]


@pytest.mark.parametrize("share", [0.05, 0.1, 0.5])
def test_outages_equal_a_plain_sweep(spark, sf001, share):
    found = plain_rows(store.market_outages(spark, sf001, share))
    rows = plain_rows(read_table(spark, sf001, "market_candles").select(*schemas.NATURAL_KEY))
    assert sorted(tuple(r.values()) for r in found) == plain_outages(rows, share)


def test_an_outage_over_several_days(spark):
    rows = [candle(i, s, "1h", 60 * h) for i, (s, h) in enumerate((s, h) for s in "ABC" for h in (0, 1, 75 + ord(s) % 3, 90) if (s, h) != ("C", 90))]
    found = sorted(tuple(r.values()) for r in plain_rows(market_outages(candles_df(spark, rows), 0.9)))
    assert found == plain_outages(plain_rows(candles_df(spark, rows)), 0.9) and found[0][0] == START + dt.timedelta(hours=2)
    assert market_outages(candles_df(spark, [])).count() == 0


def test_activity_of_spans_comes_from_stored_days(spark, sf001, workdir):
    rows = [candle(i, f"S{i % 3000}", "1m", 1440 * (i % 11 % 7 * 2) + i % 100) for i in range(9000)]
    candles_df(spark, rows).write.parquet(f"{workdir}/store")
    seen = defaultdict(set)
    for r in plain_rows(candles_df(spark, rows)):
        seen[r["timestamp"].date()].add(r["symbol"])
    activity.summarise_days(spark, f"{workdir}/store", f"{workdir}/days")
    for days in (1, 3, 7):
        found = activity.active_symbols(spark, f"{workdir}/days", days).collect()
        assert {r.date for r in found} == set(seen)
        for r in found:
            span = set().union(*(seen.get(r.date - dt.timedelta(days=k), set()) for k in range(days)))
            assert abs(r.active_day - len(seen[r.date])) <= 0.05 * len(seen[r.date]) and abs(r.active_span - len(span)) <= 0.05 * len(span)
    # a later run reads only the days from a date on and leaves the others as they are
    last = max(seen)
    append_rows(candles_df(spark, [candle(99_999, "NEW", "1m", ts=dt.datetime(last.year, last.month, last.day, 5, tzinfo=dt.timezone.utc))]), f"{workdir}/store")
    activity.summarise_days(spark, f"{workdir}/store", f"{workdir}/days", since=last)
    assert activity.active_symbols(spark, f"{workdir}/days", 1).count() == len(seen)
