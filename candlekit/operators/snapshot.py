"""Latest rows per symbol or series, the market summary and the volatility leaderboards."""

from pyspark.sql import DataFrame, Window, functions as F

from candlekit.functions.intervals import shortness

SNAPSHOT_COLUMNS = ["symbol", "interval", "timestamp", "close", "ma_5", "ma_15", "vol_5", "trend_signal"]
LATEST_SERIES_COLUMNS = ["symbol", "interval", "timestamp", "close", "ma_5", "ma_15", "ma_60", "vol_5", "trend_signal"]


def _latest(df: DataFrame, keys, columns, order) -> DataFrame:
    rest = [c for c in columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def latest_snapshot(metrics: DataFrame, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """Each symbol's newest metrics row over all its intervals; equal timestamps go to the
    shortest interval. A hash aggregate with map-side partial results, so one busy symbol is
    reduced to a row per map task before the shuffle."""
    return _latest(metrics, ["symbol"], columns, [F.col("timestamp"), shortness(F.col("interval")),
                                                   F.col("interval")])


def latest_per_series(metrics: DataFrame, columns=LATEST_SERIES_COLUMNS) -> DataFrame:
    """The newest metrics row of every symbol and interval."""
    return _latest(metrics, ["symbol", "interval"], columns, [F.col("timestamp")])


def market_summary(snapshot: DataFrame) -> DataFrame:
    """One row: symbols counted, mean of non-null vol_5, bullish and bearish counts."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("total_stocks"),
        F.avg("vol_5").alias("avg_volatility"),
        F.count_if(F.col("trend_signal") == 1).alias("bullish_count"),
        F.count_if(F.col("trend_signal") == -1).alias("bearish_count"),
    )


def volatility_order():
    return [F.desc_nulls_last("vol_5"), F.asc("symbol")]


def top_volatile(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The k snapshot rows with the highest vol_5 (nulls last, then symbol), ranked 1..k.

    The sort-and-limit runs as a distributed top-k; only k rows meet in the final ranking.
    """
    top = snapshot.orderBy(*volatility_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*volatility_order())).cast("int").alias("rank"),
        "symbol", "vol_5", "trend_signal", "ma_5", "ma_15",
    )


def top_volatile_per_interval(latest_series: DataFrame, k: int = 5) -> DataFrame:
    """Per interval, the k series with the highest vol_5 on their newest row."""
    w = Window.partitionBy("interval").orderBy(*volatility_order())
    return (
        latest_series.select("interval", "symbol", "vol_5", "trend_signal",
                             F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("interval", "rank", "symbol", "vol_5", "trend_signal")
    )
