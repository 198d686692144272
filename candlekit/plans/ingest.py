"""Landing exchange responses, and the ingest job: landed responses -> new candles in the candle store.

Stages: decode every distinct response (rejected ones go to a quarantine table with their
reason), keep the first arrival per natural key, drop keys the store already holds, give
the new rows fresh ids above the store's greatest id, append them, and record how many rows
each series received. The new rows are written to the run's folder before the store append,
so the append and the returned rows are the same data even if tasks are retried, and a second
run over the grown store appends nothing.
"""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.operators import feed as ops
from candlekit.sources.feed_source import request_series
from candlekit.sources.tables import append_candles, append_rows, read_or_empty, read_path, stage_numbered

INGEST_COLUMNS = ["symbol", "interval", "timestamp", *schemas.VALUE_COLUMNS]


def new_candles(decoded: DataFrame, store: DataFrame) -> DataFrame:
    """The first arrivals among decoded bars whose natural key the store does not hold yet."""
    bars = ops.decoded_candles(decoded)
    return ops.unstored(ops.dedupe_feed(bars), store, bars.agg(F.min(F.unix_micros("timestamp"))).first()[0]).select(*INGEST_COLUMNS)


def append_unheld(spark, rejects: DataFrame, quarantine_path) -> None:
    """Append rejected responses that the quarantine table does not hold yet (by fetch_id)."""
    held = read_or_empty(spark, quarantine_path, schemas.QUARANTINE).select("fetch_id")
    fresh = rejects.join(held, "fetch_id", "left_anti").select(*schemas.QUARANTINE.fieldNames())
    if not fresh.isEmpty():
        append_rows(fresh, quarantine_path)


def ingest_candles(spark, feed_path, store_path, run_dir, quarantine_path, counts_path) -> DataFrame:
    """Append new candles to the store; returns the appended rows (without ids)."""
    feed = read_path(spark, feed_path, schemas.FEED_PAYLOADS)
    store = read_or_empty(spark, store_path, schemas.CANDLES)
    greatest = store.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    # the long responses are parsed once: their bars and the rejected ones are written and read again
    responses = ops.decode_responses(ops.classify_payloads(feed))
    responses.write.mode("errorifexists").parquet(f"{run_dir}/decoded")
    decoded = read_path(spark, f"{run_dir}/decoded", responses.schema)
    appended = stage_numbered(new_candles(decoded, store), f"{run_dir}/new_rows", "id", greatest)
    # the few rejected responses are picked from all bars once
    ops.rejected_payloads(decoded).write.mode("errorifexists").parquet(f"{run_dir}/rejects")
    append_unheld(spark, read_path(spark, f"{run_dir}/rejects", schemas.QUARANTINE), quarantine_path)
    append_candles(appended.select(*schemas.CANDLE_COLUMNS), store_path)
    append_rows(appended.groupBy(*schemas.SERIES_KEY).agg(F.count(F.lit(1)).alias("stored"))
                .withColumn("run", F.lit(run_dir)), counts_path)
    return appended.select(*INGEST_COLUMNS)


def land_responses(spark, feed_path, run_dir, transport, series=None) -> DataFrame:
    """Request the newest candles of every series once and append the responses to the landed feed.

    ``series`` has columns symbol and interval; by default they are the series the feed already
    holds. Intervals without a known bar length are not requested. ``transport`` (symbol, interval,
    seconds per bar) returns a response body; if it raises, the stage fails and nothing is landed.
    Returns the appended rows.
    """
    feed = read_or_empty(spark, feed_path, schemas.FEED_PAYLOADS)
    wanted = (feed if series is None else series).select(*schemas.SERIES_KEY).dropna().distinct()
    greatest = feed.agg(F.coalesce(F.max("fetch_id"), F.lit(0))).first()[0]
    landed = stage_numbered(request_series(wanted, transport), f"{run_dir}/responses", "fetch_id", greatest)
    append_rows(landed, feed_path)
    return landed


def quarantine_feed(spark, feed_path, quarantine_path, run_dir) -> DataFrame:
    """Append rejected responses, unchanged and with their reason, to the quarantine table;
    responses already quarantined (same fetch_id) are not added again. Returns one row per
    rejected fetch_id of the feed."""
    feed = read_path(spark, feed_path, schemas.FEED_PAYLOADS)
    rejects = ops.rejected_payloads(ops.classify_payloads(feed))
    staged = f"{run_dir}/rejects"
    rejects.write.mode("errorifexists").parquet(staged)
    kept = read_path(spark, staged, schemas.QUARANTINE)
    append_unheld(spark, kept, quarantine_path)
    return kept.select("fetch_id", "symbol", "interval", "fetched_at", "reason")
