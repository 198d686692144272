"""Distinct active symbols per day and per span of days, from one small stored summary per day."""

from pyspark.sql import DataFrame, functions as F, types as T

from candlekit import schemas
from candlekit.functions.timefmt import utc_date
from candlekit.sources.tables import read_or_empty, read_path, replace_partitions

SUMMARIES = T.StructType([T.StructField("symbols", T.BinaryType()), T.StructField("date", T.DateType())])
# 2 ** 14 registers: a standard error below 1 % and at most 16 kB a day, whatever the number of symbols.
SKETCH_SIZE = 14


def summarise_days(spark, store_path, summary_path, since=None) -> None:
    """Store a sketch of each UTC day's symbols; days that are summarised again are replaced.

    ``since`` (a date) leaves earlier days as they are, so that a daily run reads only new candles.
    """
    store = read_path(spark, store_path, schemas.CANDLES)
    if since is not None:
        store = store.where(F.col("timestamp") >= F.timestamp_seconds(F.unix_date(F.lit(since)).cast("long") * 86_400))
    days = store.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(F.hll_sketch_agg("symbol", SKETCH_SIZE).alias("symbols"))
    replace_partitions(days.select(*SUMMARIES.names), summary_path, ["date"])


def active_symbols(spark, summary_path, days: int = 7) -> DataFrame:
    """For every summarised date, its number of symbols and that of the ``days`` days up to it."""
    held = read_or_empty(spark, summary_path, SUMMARIES)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spans = held.select("symbols", "date", ahead.alias("ahead")).select("symbols", (F.col("ahead") == 0).alias("own"), F.expr("date_add(date, ahead)").alias("date"))
    sketch = F.hll_union_agg("symbols")
    return spans.groupBy("date").agg(
        F.hll_sketch_estimate(F.max(F.when(F.col("own"), F.col("symbols")))).alias("active_day"),
        F.hll_sketch_estimate(sketch).alias("active_span")).where("active_day IS NOT NULL")
