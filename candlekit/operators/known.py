"""The market summary as it could be known at past times, from when each candle was stored.

A symbol's state changes only in hours in which candles of it were stored. Its candles are replayed in the order
of storing, keeping the newest few of every series; the indicators are computed on those. The changes of all
symbols are then summed up over the hours.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions.intervals import INTERVAL_SECONDS
from candlekit.operators.indicators import MEDIUM, with_indicators
from candlekit.session import portable_worker_code

HOUR = 3_600_000_000
# The snapshot's trend and volatility look back over at most this many candles.
KEPT = MEDIUM + 1
# Volatilities are added and taken away again over many hours, which would leave rounding errors in doubles.
EXACT = "decimal(38,24)"


def _replay(stored: pd.DataFrame) -> pd.DataFrame:
    """For each hour in which a symbol's candles were stored, the newest rows of the series that leads its snapshot by then."""
    held, found = {}, []
    for hour, new in stored.sort_values(["hour", "time"]).groupby("hour"):
        for interval, rows in new.groupby("interval"):
            held[interval] = pd.concat([held.get(interval), rows]).nlargest(KEPT, "time")
        leading = max(held, key=lambda i: (held[i]["time"].iloc[0], -INTERVAL_SECONDS.get(i, 1 << 30), i))
        found.append(held[leading].assign(hour=hour))
    return pd.concat(found)[["symbol", "interval", "hour", "time", "close"]]


def summary_as_known(store: DataFrame, writes: DataFrame) -> DataFrame:
    """Per full hour the market summary over the candles stored by then, and ``unseen``, how many earlier candles came later.

    ``writes`` has id and stored_at; repeated rows count once, and candles without one are left out.
    """
    portable_worker_code()
    known = writes.groupBy("id").agg(F.min(F.unix_micros("stored_at")).alias("stored_at"))
    candles = store.join(known, "id").select(*schemas.SERIES_KEY, F.unix_micros("timestamp").alias("time"), "close", "stored_at",
                                             F.ceil(F.col("stored_at") / HOUR).alias("hour"))
    newest = F.row_number().over(Window.partitionBy(*schemas.SERIES_KEY, "hour").orderBy(F.desc("time")))
    recent = candles.drop("stored_at").withColumn("place", newest).where(F.col("place") <= KEPT).drop("place")
    rows = recent.groupBy("symbol").applyInPandas(_replay, "symbol string, interval string, hour long, time long, close decimal(20,8)")
    measured = with_indicators(rows.withColumns({"timestamp": F.timestamp_micros("time"), "volume": F.lit(None).cast(schemas.PRICE)}),
                               ["vol_5", "trend_signal"], partition=["symbol", "hour"])
    states = measured.groupBy("symbol", "hour").agg(F.max_by(F.struct("vol_5", "trend_signal"), "time").alias("state")).select("symbol", "hour", "state.*")
    figures = {"total": F.lit(1), "volatility": F.coalesce(F.col("vol_5").cast(EXACT), F.lit(0).cast(EXACT)), "measured": F.col("vol_5").isNotNull().cast("int"),
               "bullish": (F.col("trend_signal") == 1).cast("int"), "bearish": (F.col("trend_signal") == -1).cast("int")}
    by_symbol = Window.partitionBy("symbol").orderBy("hour")
    changes = states.select("symbol", "hour", *(v.alias(n) for n, v in figures.items())).select(
        "hour", *((F.col(n) - F.coalesce(F.lag(n).over(by_symbol), F.lit(0))).alias(n) for n in figures))
    # a candle is unseen from the first hour after its time until it is stored
    after = F.floor(F.col("time") / HOUR) + 1
    unseen = candles.where(after < F.col("hour")).select(F.explode(F.array(
        F.struct(after.alias("hour"), F.lit(1).alias("unseen")), F.struct("hour", F.lit(-1).alias("unseen")))).alias("edge")).select("edge.*")
    summed = changes.unionByName(unseen, allowMissingColumns=True).groupBy("hour").agg(*(F.sum(n).alias(n) for n in [*figures, "unseen"]))
    bounds = candles.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    hours = bounds.select(F.explode(F.sequence("first", "last")).alias("hour"), F.lit(True).alias("wanted"))
    # one row per hour of history is left to sum up
    until = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    totals = hours.join(summed, "hour", "full_outer").select("hour", "wanted", *(
        F.coalesce(F.sum(n).over(until), F.lit(0)).alias(n) for n in [*figures, "unseen"])).where("wanted")
    return totals.select(
        F.timestamp_micros(F.col("hour") * HOUR).alias("as_of"), F.col("total").alias("total_stocks"),
        F.when(F.col("measured") > 0, F.col("volatility").cast("double") / F.col("measured")).alias("avg_volatility"),
        F.col("bullish").alias("bullish_count"), F.col("bearish").alias("bearish_count"), "unseen")
