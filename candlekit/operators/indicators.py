"""Trailing indicators per series (symbol, interval) in timestamp order.

Frames count rows, not time, and a frame of N holds the current row plus the N preceding
rows, so the 5/15/60 frames hold 6/16/61 rows. All indicators share one window
specification, so Catalyst plans a single shuffle and sort for them. Frame sums are
differences of running sums, so every frame costs constant work per row.

Numeric policy: means are exact decimal sums divided by the count of non-null values; the
trend compares the two means exactly by cross-multiplying decimal sums and counts, so a flat
series never shows a spurious trend; the return divides in double after an exact decimal
subtraction and is null for a zero previous close.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions.intervals import interval_seconds

SHORT, MEDIUM, LONG = 5, 15, 60
# Decimal type for frame counts: wide enough for the longest frame and narrow enough that a
# frame sum (decimal(31,8)) times a count keeps all eight decimals within 38 digits.
COUNT_DECIMAL = "decimal(6,0)"


def series_window(partition=None):
    """Rows of one series (or of the given partitioning) in timestamp order."""
    return Window.partitionBy(*(partition or schemas.SERIES_KEY)).orderBy("timestamp")


def trailing(preceding: int, partition=None):
    """Frame of the current row and ``preceding`` rows before it."""
    return series_window(partition).rowsBetween(-preceding, 0)


def trailing_stddev(col: str, preceding: int, partition=None) -> Column:
    return F.stddev_samp(F.col(col).cast("double")).over(trailing(preceding, partition))


def one_bar_return(col: str = "close", partition=None) -> Column:
    prev = F.lag(col, 1).over(series_window(partition))
    return F.try_divide((F.col(col) - prev).cast("double"), prev.cast("double"))


def trend_label(signal: Column) -> Column:
    return F.when(signal == 1, "bullish").when(signal == -1, "bearish").otherwise("neutral")


def _running(partition=None):
    return series_window(partition).rowsBetween(Window.unboundedPreceding, 0)


def _frame_sum(name: str, preceding: int, partition=None) -> Column:
    """Exact sum over the current row and ``preceding`` rows: a difference of running sums."""
    before = F.lag(name, preceding + 1).over(series_window(partition))
    return F.col(name) - F.coalesce(before, F.lit(0))


def with_indicators(candles: DataFrame, names=None, partition=None) -> DataFrame:
    """Add indicator columns to candles holding one row per natural key.

    Frame sums and counts are differences of exact running decimal sums (incremental frames
    and fixed-offset lags, constant work per row whatever the frame length), so every mean
    and the trend comparison stay exact. Standard deviations use their own short frames.
    ``names`` selects a subset; unused indicators are pruned by the optimizer. ``partition``
    replaces the series columns as the window partitioning (used for time slices).
    """
    wanted = names or INDICATORS
    base = candles.columns
    running = candles.select(
        "*",
        F.sum("close").over(_running(partition)).alias("_sc"),
        F.count("close").over(_running(partition)).alias("_nc"),
        F.sum("volume").over(_running(partition)).alias("_sv"),
        F.count("volume").over(_running(partition)).alias("_nv"),
        trailing_stddev("close", SHORT, partition).alias("_vol_5"),
        trailing_stddev("close", MEDIUM, partition).alias("_vol_15"),
        one_bar_return("close", partition).alias("_returns_1"),
    )
    frames = running.select(
        *base, "_vol_5", "_vol_15", "_returns_1",
        *[_frame_sum(f"_s{c}", n, partition).alias(f"_s{c}{n}") for c in "cv" for n in (SHORT, MEDIUM, LONG)],
        *[_frame_sum(f"_n{c}", n, partition).alias(f"_n{c}{n}") for c in "cv" for n in (SHORT, MEDIUM, LONG)],
    )

    def mean(c, n):
        # a frame without values has sum 0 and count 0: its mean is null
        return F.try_divide(F.col(f"_s{c}{n}").cast("double"), F.col(f"_n{c}{n}"))

    lhs = F.col(f"_sc{SHORT}") * F.col(f"_nc{MEDIUM}").cast(COUNT_DECIMAL)
    rhs = F.col(f"_sc{MEDIUM}") * F.col(f"_nc{SHORT}").cast(COUNT_DECIMAL)
    trend = (F.when(F.col(f"_nc{SHORT}") == 0, F.lit(0)).when(lhs > rhs, F.lit(1)).when(lhs < rhs, F.lit(-1))
             .otherwise(F.lit(0)).cast("int"))
    exprs = {
        "ma_5": mean("c", SHORT), "ma_15": mean("c", MEDIUM), "ma_60": mean("c", LONG),
        "vol_5": F.col("_vol_5"), "vol_15": F.col("_vol_15"), "returns_1": F.col("_returns_1"),
        "vol_ma_5": mean("v", SHORT), "vol_ma_15": mean("v", MEDIUM), "trend_signal": trend,
    }
    return frames.select(*base, *[exprs[n].alias(n) for n in wanted])


INDICATORS = ["ma_5", "ma_15", "ma_60", "vol_5", "vol_15", "returns_1", "vol_ma_5", "vol_ma_15", "trend_signal"]


# Rows before a slice that its frames can reach: the longest frame (60) plus the short
# volatility frame that an anomaly baseline over vol_5 needs (5).
SLICE_CONTEXT = LONG + SHORT


def with_indicators_sliced(candles: DataFrame, slice_buckets: int, names=None, context: int = SLICE_CONTEXT):
    """``with_indicators`` for very long series: each series is cut into time slices of
    ``slice_buckets`` bars, and every slice is computed in its own task together with the
    ``context`` rows that precede it, wherever they are (sparse slices pull rows from
    several earlier slices). Results equal the unsliced computation; the cost is one more
    shuffle, so this is meant for series too long for one task.
    """
    keys = schemas.SERIES_KEY
    length = F.coalesce(interval_seconds(F.col("interval")), F.lit(60)).cast("long") * slice_buckets
    sliced = candles.withColumn("_slice", F.floor(F.unix_seconds("timestamp") / length))
    clustered = sliced.repartition(*keys, "_slice")
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("timestamp")
    ranked = clustered.withColumn("_pos", F.row_number().over(in_slice) - 1)
    sizes = ranked.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    by_series = Window.partitionBy(*keys).orderBy("_slice")
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(
        by_series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # the next slices (at most context + 1 of them, each holds a row) with their start index
    nxt = F.collect_list(F.struct(F.col("_slice").alias("s"), F.col("_start").alias("at"))).over(
        by_series.rowsBetween(1, context + 1))
    targets = starts.select(*keys, "_slice", "_start", nxt.alias("_next"))
    placed = ranked.join(targets, [*keys, "_slice"])
    index = F.col("_start") + F.col("_pos")
    serves = F.filter("_next", lambda x: (x["at"] > index) & (x["at"] <= index + context))
    homes = F.concat(F.array(F.struct(F.col("_slice").alias("s"), F.lit(True).alias("own"))),
                     F.transform(serves, lambda x: F.struct(x["s"].alias("s"), F.lit(False).alias("own"))))
    spread = placed.select(*candles.columns, F.explode(homes).alias("_home"))
    spread = spread.select(*candles.columns, F.col("_home.s").alias("_part"), F.col("_home.own").alias("_own"))
    # one partition per (series, slice): the slice's own rows and its context rows
    computed = with_indicators(spread, names, partition=[*keys, "_part"])
    return computed.where(F.col("_own")).drop("_part", "_own")

