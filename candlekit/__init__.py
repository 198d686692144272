"""Spark-native analytics for market candles (open, high, low, close, volume per time bucket).

The package decodes raw exchange responses into typed candles, keeps a deduplicated candle
store, lands new candles incrementally into partitioned Parquet, computes trailing
indicators per series, and builds market summaries, leaderboards, price documents and
Markdown reports. Every operator is a ``DataFrame -> DataFrame`` function; jobs that read or
write tables live in :mod:`candlekit.plans` and :mod:`candlekit.streaming`.
"""

__all__ = ["schemas", "session"]
