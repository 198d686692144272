"""Exponentially weighted averages, computed in time slices.

An average depends on every earlier close of its series, so no window frame holds enough. Over a slice
with m closes, however, any starting value e becomes ``q**m * e + b``, where b depends on the slice alone.
Each slice's b is summed up on its own, the starting values follow from one small row per slice, and then
all slices are computed side by side. One long series is thus spread over as many tasks as it has slices.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions.intervals import interval_seconds
from candlekit.session import portable_worker_code

SPANS = (5, 15, 60)
SLICE_BARS = 20_000
SLICE_KEY = [*schemas.SERIES_KEY, "slice"]


def _summed_up(sliced: DataFrame) -> DataFrame:
    """One row per slice: its number of closes, its first close and, for each span, b."""
    later = F.count("close").over(Window.partitionBy(*SLICE_KEY).orderBy(F.desc("time"))) - 1
    shares = [F.coalesce(F.sum(F.lit(2 / (n + 1)) * F.col("close") * F.pow(F.lit(1 - 2 / (n + 1)), "later")), F.lit(0.0)).alias(f"b_{n}") for n in SPANS]
    first = F.min_by("close", F.when(F.col("close").isNotNull(), F.col("time"))).alias("first")
    return sliced.withColumn("later", later).groupBy(*SLICE_KEY).agg(F.count("close").alias("closes"), first, *shares)


def _starting_values(slices: pd.DataFrame) -> pd.DataFrame:
    """The averages before each slice of one series; missing before the series' first close."""
    slices = slices.sort_values("slice")
    for n in SPANS:
        value, found = None, []
        for closes, first, b in zip(slices["closes"], slices["first"], slices[f"b_{n}"], strict=True):
            found.append(value)
            if closes:
                value = b + (1 - 2 / (n + 1)) ** closes * (first if value is None else value)
        slices[f"start_{n}"] = pd.Series(found, slices.index, dtype=float)
    return slices[[*SLICE_KEY, *(f"start_{n}" for n in SPANS)]]


def _averages(rows: pd.DataFrame) -> pd.DataFrame:
    """The averages of one slice's rows, going on from the slice's starting values."""
    rows = rows.sort_values("time")
    for n in SPANS:
        closes = pd.concat([rows[f"start_{n}"].iloc[:1], rows["close"]])
        rows[f"ema_{n}"] = closes.ewm(span=n, adjust=False, ignore_na=True).mean().iloc[1:]
    return rows[[*schemas.SERIES_KEY, "time", *(f"ema_{n}" for n in SPANS)]]


def exponential_averages(candles: DataFrame, slice_bars: int = SLICE_BARS) -> DataFrame:
    """``ema_5``, ``ema_15`` and ``ema_60`` of the close for candles with one row per natural key.

    With a = 2 / (n + 1), each average is a * close + (1 - a) * the average of the row before. It starts
    with the series' first close, is null before it, and rows without a close keep the value.
    ``slice_bars`` is the length of a slice in bars and doesn't change the result.
    """
    portable_worker_code()
    length = F.coalesce(interval_seconds(F.col("interval")), F.lit(60)).cast("long") * slice_bars
    # times stay numbers, since local times repeat when daylight saving time ends
    sliced = candles.select(*schemas.SERIES_KEY, F.unix_micros("timestamp").alias("time"), F.col("close").cast("double").alias("close"),
                            F.floor(F.unix_seconds("timestamp") / length).alias("slice"))
    starts = _summed_up(sliced).groupBy(*schemas.SERIES_KEY).applyInPandas(
        _starting_values, "symbol string, interval string, slice long, " + ", ".join(f"start_{n} double" for n in SPANS))
    averaged = sliced.join(starts, SLICE_KEY).groupBy(*SLICE_KEY).applyInPandas(
        _averages, "symbol string, interval string, time long, " + ", ".join(f"ema_{n} double" for n in SPANS))
    return averaged.select(*schemas.SERIES_KEY, F.timestamp_micros("time").alias("timestamp"), *(f"ema_{n}" for n in SPANS))
