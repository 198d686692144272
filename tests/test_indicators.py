import math
import random

import pytest
from pyspark.sql import functions as F

from candlekit.operators.dedup import dedupe_landed
from candlekit.operators.indicators import with_indicators
from helpers import candle, candles_df, ramp

RAMP_EXPECTED = {
    1: (1, 1, 1, None, None, None, 0),
    2: (1.5, 1.5, 1.5, 0.707107, 0.707107, 1, 0),
    6: (3.5, 3.5, 3.5, 1.870829, 1.870829, 0.2, 0),
    7: (4.5, 4, 4, 1.870829, 2.160247, 0.166667, 1),
    16: (13.5, 8.5, 8.5, 1.870829, 4.760952, 0.066667, 1),
    17: (14.5, 9.5, 9, 1.870829, 4.760952, 0.0625, 1),
    61: (58.5, 53.5, 31, 1.870829, 4.760952, 0.016667, 1),
    62: (59.5, 54.5, 32, 1.870829, 4.760952, 0.016393, 1),
    70: (67.5, 62.5, 40, 1.870829, 4.760952, 0.014493, 1),
}


def _by_close(df):
    return {int(r["close"]): r for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=5e-7)


def _check_ramp(rows):
    for n, (ma5, ma15, ma60, v5, v15, r1, sig) in RAMP_EXPECTED.items():
        r = rows[n]
        assert _close(r["ma_5"], ma5) and _close(r["ma_15"], ma15) and _close(r["ma_60"], ma60), n
        assert _close(r["vol_5"], v5) and _close(r["vol_15"], v15), n
        assert _close(r["returns_1"], r1), n
        assert r["trend_signal"] == sig, n
        assert _close(r["vol_ma_5"], 10 * ma5) and _close(r["vol_ma_15"], 10 * ma15), n


def test_ramp_frames_hold_current_plus_preceding_rows(spark):
    _check_ramp(_by_close(with_indicators(candles_df(spark, ramp()))))


def test_gaps_are_ignored(spark):
    _check_ramp(_by_close(with_indicators(candles_df(spark, ramp(gap_after=3)))))


def test_series_are_isolated_and_order_free(spark):
    rows = ramp() + ramp(symbol="ETH-USD", start_id=1000) + ramp(interval="5m", start_id=2000)
    random.Random(7).shuffle(rows)
    df = with_indicators(candles_df(spark, rows).repartition(5))
    _check_ramp(_by_close(df.where((F.col("symbol") == "BTC-USD") & (F.col("interval") == "1m"))))
    _check_ramp(_by_close(df.where((F.col("symbol") == "ETH-USD"))))


def test_falling_ramp(spark):
    rows = [candle(k, minute=k, close=71 - k, volume=1) for k in range(1, 71)]
    out = sorted(with_indicators(candles_df(spark, rows)).collect(), key=lambda r: r["timestamp"])
    assert [r["trend_signal"] for r in out[:6]] == [0] * 6
    assert all(r["trend_signal"] == -1 for r in out[6:])


def test_flat_series_never_trends(spark):
    rows = [candle(k, minute=k, close=0.1, volume=1) for k in range(1, 71)]
    out = sorted(with_indicators(candles_df(spark, rows)).collect(), key=lambda r: r["timestamp"])
    assert all(r["trend_signal"] == 0 for r in out)
    assert all(r["vol_5"] == 0.0 and r["returns_1"] == 0.0 for r in out[1:])


def test_zero_and_null_prices(spark):
    zero = [candle(k, minute=k, close=c, volume=1) for k, c in enumerate([10, 0, 5], start=1)]
    out = sorted(with_indicators(candles_df(spark, zero)).collect(), key=lambda r: r["timestamp"])
    assert [r["returns_1"] for r in out] == [None, -1.0, None]
    nulls = [candle(k, minute=k, close=c, volume=1) for k, c in enumerate([10, None, 20], start=1)]
    out = sorted(with_indicators(candles_df(spark, nulls)).collect(), key=lambda r: r["timestamp"])
    assert [r["ma_5"] for r in out] == [10.0, 10.0, 15.0]
    assert out[0]["vol_5"] is None and out[1]["vol_5"] is None
    assert out[2]["vol_5"] == pytest.approx(7.0710678, abs=1e-6)
    assert [r["returns_1"] for r in out] == [None, None, None]
    both = [candle(k, minute=k, close=None, volume=None) for k in (1, 2)]
    out = with_indicators(candles_df(spark, both)).collect()
    assert all(r["ma_5"] is None and r["vol_5"] is None and r["trend_signal"] == 0 for r in out)


def test_landed_copies_collapse_to_smallest_id(spark):
    rows = [candle(5, minute=0, close=1), candle(5, minute=0, close=1), candle(3, minute=0, close=2),
            candle(4, minute=1, close=3)]
    out = {r["id"]: r for r in dedupe_landed(candles_df(spark, rows), count_as="copies").collect()}
    assert sorted(out) == [3, 4]
    assert out[3]["copies"] == 3 and float(out[3]["close"]) == 2.0


def test_indicator_plan_reuses_the_series_clustering(spark):
    df = with_indicators(dedupe_landed(candles_df(spark, ramp())))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # copies collapse map-side, then one exchange by series serves both windows
    assert plan.count("Exchange ") == 2
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("folder,buckets", [("sf0.01", 7), ("odd", 3), ("sf0.01", 100000)])
def test_sliced_series_equal_whole_series(spark, data_root, folder, buckets):
    from candlekit.operators.indicators import with_indicators_sliced
    from candlekit.sources.tables import read_table

    landed = dedupe_landed(read_table(spark, f"{data_root}/{folder}", "bronze_candles"))
    cols = ["symbol", "interval", "timestamp", "ma_5", "ma_15", "ma_60", "vol_5", "vol_15", "returns_1",
            "vol_ma_5", "vol_ma_15", "trend_signal"]
    whole = {tuple(r[:3]): tuple(r[3:]) for r in with_indicators(landed).select(*cols).collect()}
    sliced = {tuple(r[:3]): tuple(r[3:]) for r in with_indicators_sliced(landed, buckets).select(*cols).collect()}
    assert whole.keys() == sliced.keys()
    for k, v in whole.items():
        assert all(_close(a, b) if isinstance(a, float) or isinstance(b, float) else a == b
                   for a, b in zip(v, sliced[k])), (k, v, sliced[k])
