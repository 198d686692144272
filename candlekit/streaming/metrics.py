"""Indicators and volatility alerts maintained continuously as landed candles arrive.

Per-series history lives in a state table (the landed candles seen so far, partitioned by
series) inside the job's checkpoint folder, so state grows with the data instead of being
held per key in memory. For each micro-batch only the series it touches are read: the
rows from the batch's earliest new timestamp on, plus enough earlier rows for every frame.
Rows whose values may change (new rows and the rows after them inside the widest frame) are
recomputed and emitted to keyed sinks; out-of-order rows therefore re-emit what they affect.
"""

from pyspark.sql import DataFrame, Window, functions as F, types as T

from candlekit import schemas
from candlekit.operators.dedup import dedupe_landed
from candlekit.operators.indicators import LONG, SHORT, series_window, with_indicators
from candlekit.plans.metrics_jobs import with_context
from candlekit.sources.tables import append_partitioned, append_rows
from candlekit.streaming.common import file_stream, latest_by_batch, read_if_exists, run_until_caught_up

# Rows after a changed row whose values can change: the widest frame (60) for indicators,
# plus the short volatility frame (5) for the alert baseline built on it.
REACH = LONG + SHORT
ALERT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("vol_5", T.DoubleType()),
    T.StructField("baseline", T.DoubleType()), T.StructField("ratio", T.DoubleType()),
    T.StructField("flagged", T.BooleanType()), T.StructField("batch_id", T.LongType()),
])
METRICS_LOG_SCHEMA = T.StructType([*schemas.METRICS.fields, T.StructField("batch_id", T.LongType())])


def metrics_batch(spark, batch: DataFrame, batch_id: int, state_path: str, metrics_log: str, alerts_log: str,
                  k: float = 3.0) -> None:
    arrived = batch.select(*schemas.CANDLE_COLUMNS)
    # one row per touched series, worked out first: knowing how few there are, Spark reads only their part of the
    # state and filters it where it lies, instead of shuffling all of it
    since = arrived.groupBy(*schemas.SERIES_KEY).agg(F.min("timestamp").alias("timestamp")).persist()
    since.count()
    state = read_if_exists(spark, state_path, schemas.CANDLES)
    # seen rows of the touched series from the batch's earliest time on, plus the rows before
    # it that any recomputed frame can reach
    seen = with_context(state, since, REACH + 1)
    inputs = seen.withColumn("_new", F.lit(0)).unionByName(dedupe_landed(arrived).withColumn("_new", F.lit(1)))
    # when a key arrives again, the smaller id stays: the seen row if they are equal, the new one if neither has an id
    first = [F.asc_nulls_last("id"), F.when(F.col("id").isNull(), -F.col("_new")).otherwise(F.col("_new"))]
    current = inputs.repartition(*schemas.SERIES_KEY).withColumn("_rk", F.row_number().over(
        Window.partitionBy(*schemas.NATURAL_KEY).orderBy(*first))).where(F.col("_rk") == 1).drop("_rk")
    touched = F.max("_new").over(series_window().rowsBetween(-REACH, 0))
    computed = with_indicators(current).withColumn("_touched", touched)
    computed = computed.withColumn(
        "_baseline", F.avg("vol_5").over(series_window().rowsBetween(-LONG, -1)))
    emitted = computed.where(F.col("_touched") == 1)
    emitted.persist()
    try:
        if emitted.isEmpty():
            return
        append_rows(emitted.select(*schemas.METRICS_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id")),
                    metrics_log)
        flagged = (F.col("vol_5").isNotNull() & (F.col("_baseline") > 0) & (F.col("vol_5") > F.lit(k) * F.col("_baseline")))
        append_rows(emitted.select(*schemas.NATURAL_KEY, "vol_5", F.col("_baseline").alias("baseline"),
                                   F.try_divide(F.col("vol_5"), F.col("_baseline")).alias("ratio"),
                                   F.coalesce(flagged, F.lit(False)).alias("flagged"),
                                   F.lit(batch_id).cast("long").alias("batch_id")), alerts_log)
        # every new row is among the emitted ones
        append_partitioned(emitted.where(F.col("_new") == 1).select(*schemas.CANDLE_COLUMNS), state_path)
    finally:
        emitted.unpersist()
        since.unpersist()


def streaming_metrics(spark, landed_stream_path: str, state_path, metrics_log: str, alerts_log: str,
                      checkpoint: str, files_per_batch: int | None = None, k: float = 3.0):
    """Run the indicator and alert maintenance over everything landed so far.

    ``state_path=None`` keeps the per-series state table inside the checkpoint folder, so
    progress and state move together when the job is restarted elsewhere.
    """
    state_path = state_path or f"{checkpoint}/candle_state"
    stream = file_stream(spark, landed_stream_path, schemas.CANDLES, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: metrics_batch(spark, df, batch_id, state_path, metrics_log, alerts_log, k))
    return run_until_caught_up(writer, checkpoint)


def current_metrics(spark, metrics_log: str) -> DataFrame:
    """The metrics sink as it stands: the latest emitted row per natural key."""
    log = read_if_exists(spark, metrics_log, METRICS_LOG_SCHEMA)
    return latest_by_batch(log, schemas.NATURAL_KEY).drop("batch_id")


def standing_alerts(spark, alerts_log: str) -> DataFrame:
    """Alerts standing now: per candle the latest alert state, kept when it is flagged."""
    log = read_if_exists(spark, alerts_log, ALERT_SCHEMA)
    latest = latest_by_batch(log, schemas.NATURAL_KEY)
    return latest.where(F.col("flagged")).select(*schemas.NATURAL_KEY, "vol_5", "baseline", "ratio")


