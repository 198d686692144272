"""Read-only queries over landed feed responses and the candle store."""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.operators import feed as ops
from candlekit.sources.tables import read_table


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_payloads")


def _store(spark, tables_dir):
    return read_table(spark, tables_dir, "market_candles")


def feed_decode(spark, tables_dir) -> DataFrame:
    """Typed candles from every accepted landed response, in the feed's field order."""
    return ops.decode_feed(_feed(spark, tables_dir)).select(*ops.DECODED_COLUMNS)


def feed_rejects(spark, tables_dir) -> DataFrame:
    """Landed responses that cannot be decoded, one reason each."""
    return ops.feed_rejects(_feed(spark, tables_dir))


def feed_dedup(spark, tables_dir) -> DataFrame:
    """One candle per natural key over all responses, first arrival winning."""
    return ops.dedupe_feed(ops.decode_feed(_feed(spark, tables_dir)))


def new_candle_keys(spark, tables_dir) -> DataFrame:
    """Deduplicated feed candles whose natural key the store does not hold yet."""
    kept = ops.dedupe_feed(ops.decode_feed(_feed(spark, tables_dir))).drop("copies")
    return ops.unstored(kept, _store(spark, tables_dir))


def candle_revisions(spark, tables_dir) -> DataFrame:
    """Candles the feed reported with different values in different responses."""
    return ops.candle_revisions(ops.decode_feed(_feed(spark, tables_dir)))


def unfinished_bars(spark, tables_dir) -> DataFrame:
    """Feed candles fetched before their time bucket had closed."""
    return ops.unfinished_bars(ops.decode_feed(_feed(spark, tables_dir)))


def ingest_lag(spark, tables_dir) -> DataFrame:
    """Per series, how far the store lags behind the newest candle the feed delivered."""
    return ops.ingest_lag(ops.decode_feed(_feed(spark, tables_dir)), _store(spark, tables_dir))


def ingest_counts(spark, tables_dir) -> DataFrame:
    """Per series, how many candles an ingest run over these tables stores."""
    return new_candle_keys(spark, tables_dir).groupBy(*schemas.SERIES_KEY).agg(
        F.count(F.lit(1)).alias("stored"))


def frozen_partial_bars(spark, tables_dir) -> DataFrame:
    """Stored candles that still hold values the feed later revised (stored unfinished)."""
    return ops.frozen_partial_bars(ops.decode_feed(_feed(spark, tables_dir)), _store(spark, tables_dir))
