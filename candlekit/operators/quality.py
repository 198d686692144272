"""Market-rule checks on stored candles, gaps inside series, and daily coverage."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions.intervals import interval_seconds, is_known_interval
from candlekit.functions.timefmt import MICROS, seconds_between, utc_date

PRICES = ["open", "high", "low", "close"]


def _checks(c):
    """Code and condition of every check; a candle fails a check whose condition is true."""
    length = interval_seconds(c("interval"))
    return [
        ("unknown_interval", ~F.coalesce(is_known_interval(c("interval")), F.lit(False))),
        ("misaligned_time", F.unix_micros(c("timestamp")) % (length.cast("long") * MICROS) != 0),
        ("null_price", F.greatest(*[c(p).isNull().cast("int") for p in PRICES]) == 1),
        ("null_volume", c("volume").isNull()),
        ("non_positive_price", F.greatest(*[F.coalesce(c(p) <= 0, F.lit(False)).cast("int") for p in PRICES]) == 1),
        ("negative_volume", c("volume") < 0),
        ("low_above_high", c("low") > c("high")),
        ("open_outside_range", (c("open") < c("low")) | (c("open") > c("high"))),
        ("close_outside_range", (c("close") < c("low")) | (c("close") > c("high"))),
    ]


def failed_checks(c=F.col) -> F.Column:
    """Sorted array of the codes of every failed check; empty for a clean candle."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in _checks(c)])
    return F.array_sort(F.filter(flags, lambda x: x.isNotNull()))


def is_sound(c=F.col) -> F.Column:
    """Whether a candle passes every check, without listing those that fail."""
    return ~reduce(or_, [F.coalesce(cond, F.lit(False)) for _, cond in _checks(c)])


def with_reasons(store: DataFrame) -> DataFrame:
    return store.withColumn("reasons", failed_checks())


def series_gaps(store: DataFrame) -> DataFrame:
    """Runs of missing buckets between consecutive stored candles of each known series."""
    known = store.where(is_known_interval(F.col("interval")))
    prev = F.lag("timestamp").over(Window.partitionBy(*schemas.SERIES_KEY).orderBy("timestamp"))
    length = interval_seconds(F.col("interval")).cast("long") * MICROS
    pairs = known.select(*schemas.SERIES_KEY, prev.alias("earlier"), F.col("timestamp").alias("later"), length.alias("len"))
    diff = F.unix_micros("later") - F.unix_micros("earlier")
    return pairs.where(diff > F.col("len")).select(
        *schemas.SERIES_KEY,
        F.timestamp_micros(F.unix_micros("earlier") + F.col("len")).alias("gap_start"),
        F.timestamp_micros(F.unix_micros("later") - F.col("len")).alias("gap_end"),
        (F.floor(diff / F.col("len")) - 1).cast("long").alias("missing"))


def gap_requests(gaps: DataFrame, most: int = 300) -> DataFrame:
    """Time ranges (symbol, interval, start, end; both included) of at most ``most`` buckets that cover all gaps.

    Ranges start and end on whole buckets, so gaps that hold none need no request.
    """
    length = interval_seconds(F.col("interval")).cast("long") * MICROS
    first, last = F.ceil(F.unix_micros("gap_start") / length), F.floor(F.unix_micros("gap_end") / length)
    ranges = gaps.select(*schemas.SERIES_KEY, length.alias("length"), first.alias("first"), last.alias("last")).where("first <= last")
    cut = ranges.withColumn("from", F.explode(F.sequence("first", "last", F.lit(most).cast("long"))))
    return cut.select(*schemas.SERIES_KEY, F.timestamp_micros(F.col("from") * F.col("length")).alias("start"),
                      F.timestamp_micros(F.least(F.col("from") + (most - 1), "last") * F.col("length")).alias("end"))


def daily_coverage(store: DataFrame) -> DataFrame:
    """Per known series and UTC date: stored candles, expected candles and their ratio."""
    known = store.where(is_known_interval(F.col("interval")))
    counts = known.groupBy(*schemas.SERIES_KEY, utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("candles"))
    expected = (F.lit(86_400) / interval_seconds(F.col("interval"))).cast("long")
    return counts.select(*schemas.SERIES_KEY, "date", "candles", expected.alias("expected")).withColumn(
        "coverage", F.col("candles") / F.col("expected"))


def series_health(store: DataFrame, gaps: DataFrame, failures: DataFrame, seeded: DataFrame,
                  fed: DataFrame) -> DataFrame:
    """One row per stored series for operations: size and span, gap runs and missing
    buckets, candles failing a check, and how far the load offset and the store trail.

    Every input is first reduced to one row per series, so the joins are one-to-one.
    """
    base = store.groupBy(*schemas.SERIES_KEY).agg(
        F.count(F.lit(1)).alias("candles"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    gap_stats = gaps.groupBy(*schemas.SERIES_KEY).agg(
        F.count(F.lit(1)).alias("gap_runs"), F.sum("missing").alias("missing_buckets"))
    failed = failures.groupBy(*schemas.SERIES_KEY).agg(F.count(F.lit(1)).alias("failed_checks"))
    newest_fed = fed.groupBy(*schemas.SERIES_KEY).agg(F.max("timestamp").alias("newest_fed"))
    offs = seeded.select(*schemas.SERIES_KEY, F.col("last_processed_ts").alias("load_offset"))
    out = (base.join(gap_stats, schemas.SERIES_KEY, "left").join(failed, schemas.SERIES_KEY, "left")
           .join(offs, schemas.SERIES_KEY, "left").join(newest_fed, schemas.SERIES_KEY, "left"))
    return out.select(
        *schemas.SERIES_KEY, "candles", "first_ts", "last_ts",
        F.coalesce("gap_runs", F.lit(0)).alias("gap_runs"),
        F.coalesce("missing_buckets", F.lit(0)).cast("long").alias("missing_buckets"),
        F.coalesce("failed_checks", F.lit(0)).alias("failed_checks"),
        seconds_between(F.col("last_ts"), F.col("load_offset")).alias("load_lag_seconds"),
        seconds_between(F.col("newest_fed"), F.col("last_ts")).alias("ingest_lag_seconds"))
