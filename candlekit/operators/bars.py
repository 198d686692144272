"""Coarser bars built from finer stored bars, and their comparison with delivered bars."""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.functions.intervals import INTERVAL_SECONDS
from candlekit.functions.timefmt import floor_to, utc_date

ROLLUP_TARGETS = ["5m", "15m", "1h"]


def _ohlcv(minutes_name):
    return [
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").cast(schemas.PRICE).alias("volume"),
        F.count(F.lit(1)).alias(minutes_name),
    ]


def rollup_bars(one_minute: DataFrame, targets=ROLLUP_TARGETS) -> DataFrame:
    """Bars of each target interval from one-minute bars: open of the earliest minute, close
    of the latest, extreme high and low, summed volume, and the count of minutes."""
    spec = F.array(*[F.struct(F.lit(t).alias("label"), F.lit(INTERVAL_SECONDS[t]).alias("secs"))
                     for t in targets])
    tagged = one_minute.select("*", F.explode(spec).alias("_t"))
    bucket = floor_to(F.col("timestamp"), F.col("_t.secs"))
    grouped = tagged.groupBy("symbol", F.col("_t.label").alias("interval"), bucket.alias("bucket"))
    out = grouped.agg(*_ohlcv("minutes"))
    return out.select("symbol", "interval", F.col("bucket").alias("timestamp"), *schemas.VALUE_COLUMNS, "minutes")


def daily_bars(hourly: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC date from hourly bars."""
    out = hourly.groupBy("symbol", utc_date(F.col("timestamp")).alias("date")).agg(*_ohlcv("hours"))
    return out.select("symbol", "date", *schemas.VALUE_COLUMNS, "hours")


def rollup_mismatches(store: DataFrame, targets=ROLLUP_TARGETS) -> DataFrame:
    """Buckets fully inside each symbol's one-minute coverage where the rolled-up bar and the
    stored bar of the same symbol, interval and time disagree or only one exists."""
    minute = store.where(F.col("interval") == "1m")
    coverage = minute.groupBy("symbol").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    built = rollup_bars(minute, targets)
    secs = F.when(F.col("interval") == "5m", 300).when(F.col("interval") == "15m", 900).when(
        F.col("interval") == "1h", 3600)

    def inside(df):
        end = F.unix_micros("timestamp") + (secs.cast("long") - 60) * 1_000_000
        return df.join(coverage, "symbol").where(
            (F.col("timestamp") >= F.col("first")) & (end <= F.unix_micros("last"))).drop("first", "last")

    stored = inside(store.where(F.col("interval").isin(*targets)).select("symbol", "interval", "timestamp",
                                                                        *schemas.VALUE_COLUMNS))
    rolled = inside(built.drop("minutes"))
    r = rolled.select(*schemas.NATURAL_KEY, F.struct(*schemas.VALUE_COLUMNS).alias("r"))
    s = stored.select(*schemas.NATURAL_KEY, F.struct(*schemas.VALUE_COLUMNS).alias("s"))
    both = r.join(s, schemas.NATURAL_KEY, "full_outer")
    status = (
        F.when(F.col("s").isNull(), "only_rollup")
        .when(F.col("r").isNull(), "only_stored")
        .when(~F.col("r").eqNullSafe(F.col("s")), "differs")
    )
    return both.select(*schemas.NATURAL_KEY, status.alias("status"), F.col("r.close").alias("rollup_close"),
                       F.col("s.close").alias("stored_close"), F.col("r.volume").alias("rollup_volume"),
                       F.col("s.volume").alias("stored_volume")).where(F.col("status").isNotNull())
