"""Builders for small candle tables used by the tests."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from candlekit import schemas

START = datetime(2023, 3, 1, tzinfo=timezone.utc)


def dec(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.00000001"))


def candle(i, symbol="BTC-USD", interval="1m", minute=0, close=None, volume=None, open_=None, high=None, low=None,
           ts=None):
    t = ts or START + timedelta(minutes=minute)
    return (i, symbol, interval, t, dec(open_), dec(high), dec(low), dec(close), dec(volume))


def candles_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CANDLES)


def ramp(n=70, symbol="BTC-USD", interval="1m", start_id=1, gap_after=None):
    rows = []
    for k in range(1, n + 1):
        minute = k - 1 + (1440 if gap_after and k > gap_after else 0)
        rows.append(candle(start_id + k - 1, symbol, interval, minute, close=k, volume=10 * k, open_=k, high=k,
                           low=k))
    return rows
