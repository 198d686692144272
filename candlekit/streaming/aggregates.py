"""Streaming aggregations keyed by series or by bar: newest prices and hourly bars."""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.functions.timefmt import floor_to
from candlekit.sources.tables import append_rows
from candlekit.streaming.common import file_stream, latest_by_batch, read_if_exists, run_until_caught_up


def _log_updates(path):
    def write(df, batch_id):
        append_rows(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path)
    return write


def streaming_latest_prices(spark, store_stream_path: str, updates_log: str, checkpoint: str,
                            files_per_batch: int | None = None):
    """Keep the newest close of every series: a streaming aggregation with one state row per
    series; an older row arriving later never replaces a newer one."""
    stream = file_stream(spark, store_stream_path, schemas.CANDLES, files_per_batch)
    latest = stream.groupBy(*schemas.SERIES_KEY).agg(
        F.max_by(F.struct("timestamp", "close"), F.col("timestamp")).alias("_l"))
    out = latest.select(*schemas.SERIES_KEY, F.col("_l.timestamp").alias("timestamp"), F.col("_l.close").alias("close"))
    writer = out.writeStream.outputMode("update").foreachBatch(_log_updates(updates_log))
    return run_until_caught_up(writer, checkpoint)


def streaming_rollup_bars(spark, store_stream_path: str, updates_log: str, checkpoint: str,
                          files_per_batch: int | None = None, seconds: int = 3600, label: str = "1h"):
    """Hourly bars from one-minute candles as they stream in. No watermark: a late minute
    still updates its bar, so the state holds one row per bar."""
    stream = file_stream(spark, store_stream_path, schemas.CANDLES, files_per_batch)
    minute = stream.where(F.col("interval") == "1m")
    bars = minute.groupBy("symbol", floor_to(F.col("timestamp"), seconds).alias("timestamp")).agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum("volume").cast(schemas.PRICE).alias("volume"),
        F.count(F.lit(1)).alias("minutes"))
    out = bars.select("symbol", F.lit(label).alias("interval"), "timestamp", *schemas.VALUE_COLUMNS, "minutes")
    writer = out.writeStream.outputMode("update").foreachBatch(_log_updates(updates_log))
    return run_until_caught_up(writer, checkpoint)


def current_updates(spark, updates_log: str, schema, keys) -> DataFrame:
    """The aggregation's current rows: the latest update per key."""
    return latest_by_batch(read_if_exists(spark, updates_log, schema), keys).drop("batch_id")
