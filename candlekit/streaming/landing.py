"""Streaming landing of stored candles and streaming ingest of feed responses."""

from pyspark.sql import DataFrame, functions as F, types as T

from candlekit import schemas
from candlekit.operators import feed as feed_ops
from candlekit.operators.dedup import dedupe_landed, first_per_key
from candlekit.sources.tables import append_partitioned, append_rows
from candlekit.streaming.common import file_stream, read_if_exists, run_until_caught_up


def land_batch(spark, batch: DataFrame, landing_path: str) -> None:
    """Append the batch's candles whose natural key is not landed yet (smallest id per key).
    Only the landing partitions of the batch's series are consulted."""
    rows = dedupe_landed(batch.select(*schemas.CANDLE_COLUMNS)).persist()
    since = rows.agg(F.min(F.unix_micros("timestamp"))).first()[0]
    landed = read_if_exists(spark, landing_path, schemas.CANDLES)
    if since is not None:
        # a batch key can only match a landed row with the same time: skip older row groups
        landed = landed.where(F.col("timestamp") >= F.timestamp_micros(F.lit(since)))
    series = rows.select(*schemas.SERIES_KEY).distinct()
    keys = landed.join(series, schemas.SERIES_KEY, "left_semi").select(*schemas.NATURAL_KEY)
    fresh = rows.join(keys, schemas.NATURAL_KEY, "left_anti")
    fresh.persist()
    try:
        if not fresh.isEmpty():
            append_partitioned(fresh, landing_path)
    finally:
        fresh.unpersist()
        rows.unpersist()


def stream_load_candles(spark, store_stream_path: str, landing_path: str, checkpoint: str,
                        files_per_batch: int | None = None):
    """Continuously land the store's appended rows into the landing table. Late rows are
    landed too; a key is landed once even when a batch is replayed after a restart."""
    stream = file_stream(spark, store_stream_path, schemas.CANDLES, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, _: land_batch(spark, df, landing_path))
    return run_until_caught_up(writer, checkpoint)


def ingest_batch(spark, batch: DataFrame, batch_id: int, store_path: str, quarantine_path: str) -> None:
    """Decode one batch of feed responses, quarantine rejected ones and append to the store
    every candle key it does not hold, first arrival in stream order winning."""
    feed_cols = schemas.FEED_PAYLOADS.fieldNames()
    arrival = batch.groupBy("fetch_id").agg(F.min("_landed").alias("_arrival"))
    classified = feed_ops.classify_payloads(batch.select(*feed_cols)).join(arrival, "fetch_id")
    quarantine = read_if_exists(spark, quarantine_path, schemas.QUARANTINE)
    responses = feed_ops.decode_responses(classified).persist()
    rejects = feed_ops.rejected_payloads(responses).join(quarantine.select("fetch_id"), "fetch_id", "left_anti")
    first = first_per_key(feed_ops.decoded_candles(responses), schemas.NATURAL_KEY, ["_arrival", "position"]).persist()
    store = read_if_exists(spark, store_path, schemas.CANDLES)
    fresh = feed_ops.unstored(first, store, first.agg(F.min(F.unix_micros("timestamp"))).first()[0])
    base = store.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    rows = fresh.select((base + 1 + F.monotonically_increasing_id()).alias("id"), "symbol", "interval",
                        "timestamp", *schemas.VALUE_COLUMNS)
    rows.persist()
    rejects.persist()
    try:
        if not rejects.isEmpty():
            append_rows(rejects, quarantine_path)
        if not rows.isEmpty():
            append_rows(rows, store_path)
    finally:
        rows.unpersist()
        rejects.unpersist()
        first.unpersist()
        responses.unpersist()


def streaming_feed_ingest(spark, feed_stream_path: str, store_path: str, quarantine_path: str, checkpoint: str,
                          files_per_batch: int | None = None, number: str | None = None):
    """Ingest feed responses continuously as they land. Batches run in arrival order, and
    inside a batch rows are ordered by the landing of their file and their row index in it,
    so a key's values come from its first arrival in the stream whatever the batch size.
    ``number`` names a column of the files that numbers the responses as they landed; it replaces
    that order where many tasks write files at once."""
    schema = T.StructType([*schemas.FEED_PAYLOADS.fields, *([T.StructField(number, T.LongType())] if number else [])])
    place = [number] if number else ["_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"]
    stream = file_stream(spark, feed_stream_path, schema, files_per_batch).select(
        *schemas.FEED_PAYLOADS.fieldNames(), F.struct(*place).alias("_landed"))
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(spark, df, batch_id, store_path, quarantine_path))
    return run_until_caught_up(writer, checkpoint)
