"""Periods in which many series miss candles at once.

A series is missing during its gaps and running between its first and last candle. Both change only at
single times, so a period's edges are found from running counts over those times. The counts are taken per
day and carried over from a small table of daily sums, so no task sees the changes of all days.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions.intervals import interval_seconds, is_known_interval
from candlekit.functions.timefmt import utc_date
from candlekit.operators.quality import series_gaps


def _running(changes: DataFrame, names) -> DataFrame:
    """Add running totals over time, ``total_<name>``, of columns that hold changes; rows need different times."""
    day = utc_date(F.col("time"))
    by_day = changes.groupBy(day.alias("day")).agg(*(F.sum(n).alias(n) for n in names))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = by_day.select("day", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in names))
    within = Window.partitionBy("day").orderBy("time")
    return changes.withColumn("day", day).join(before, "day").select(
        *changes.columns, *((F.col(f"before_{n}") + F.sum(n).over(within)).alias(f"total_{n}") for n in names))


def _edges(spans: DataFrame, name: str) -> DataFrame:
    """+1 where a span starts and -1 where it ends."""
    edge = F.explode(F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("by")), F.struct(F.col("end").alias("time"), F.lit(-1).alias("by"))))
    return spans.select(edge.alias("edge")).select("edge.time", F.lit(name).alias("of"), "edge.by")


def market_outages(store: DataFrame, share: float = 0.1) -> DataFrame:
    """Longest periods in which some series are missing and they are at least ``share`` of the running ones.

    Returns outage_start, outage_end (the first moment after it), peak_series, the most series missing at one moment,
    and symbols, how many symbols missed candles during the period.
    """
    length = interval_seconds(F.col("interval"))
    gaps = series_gaps(store).select("symbol", F.col("gap_start").alias("start"), (F.timestamp_micros(
        F.unix_micros("gap_end") + length.cast("long") * 1_000_000)).alias("end"))
    running = store.where(is_known_interval(F.col("interval"))).groupBy(*schemas.SERIES_KEY).agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"))
    changes = _edges(gaps, "missing").unionByName(_edges(running, "running")).groupBy("time").agg(
        *(F.sum(F.when(F.col("of") == n, F.col("by")).otherwise(0)).alias(n) for n in ("missing", "running")))

    def out(missing: Column, running: Column) -> Column:
        return (missing > 0) & (missing >= share * running)

    counts = _running(changes, ["missing", "running"])
    now = out(F.col("total_missing"), F.col("total_running"))
    before = out(F.col("total_missing") - F.col("missing"), F.col("total_running") - F.col("running"))
    marked = counts.select("time", "total_missing", now.alias("out"), (now & ~before).cast("int").alias("starts"), (before & ~now).alias("ends"))
    # the number of outages that have started by each time names the outage
    numbered = _running(marked, ["starts"]).withColumnRenamed("total_starts", "outage")
    periods = numbered.where("out OR ends").groupBy("outage").agg(
        F.min("time").alias("outage_start"), F.max(F.when(F.col("ends"), F.col("time"))).alias("outage_end"),
        F.max(F.when(F.col("out"), F.col("total_missing"))).alias("peak_series"))
    # a gap touches all outages from the one that is on, or comes next, when it starts to the last one that starts before it ends
    first = numbered.select(F.col("time").alias("start"), F.when(F.col("out"), F.col("outage")).otherwise(F.col("outage") + 1).alias("first"))
    last = numbered.select(F.col("time").alias("end"), (F.col("outage") - F.col("starts")).alias("last"))
    touched = gaps.join(first, "start").join(last, "end").where("first <= last").select("symbol", F.explode(F.sequence("first", "last")).alias("outage"))
    symbols = touched.distinct().groupBy("outage").agg(F.count(F.lit(1)).alias("symbols"))
    return periods.join(symbols, "outage").select("outage_start", "outage_end", F.col("peak_series").cast("long").alias("peak_series"), "symbols")
