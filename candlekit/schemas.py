"""Declared schemas of every table the jobs read or write.

Reading with a declared schema keeps partition columns as strings (a partition value such as
``007`` would otherwise come back as an integer) and fails fast on drifted files.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]
SERIES_KEY = ["symbol", "interval"]
NATURAL_KEY = ["symbol", "interval", "timestamp"]
CANDLE_COLUMNS = ["id", "symbol", "interval", "timestamp", *VALUE_COLUMNS]
INDICATOR_COLUMNS = [
    "ma_5", "ma_15", "ma_60", "vol_5", "vol_15", "returns_1", "vol_ma_5", "vol_ma_15", "trend_signal",
]
METRICS_COLUMNS = [*CANDLE_COLUMNS, *INDICATOR_COLUMNS]


def _values():
    return [T.StructField(c, PRICE, True) for c in VALUE_COLUMNS]


FEED_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("interval", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True),
])

CANDLES = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("interval", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    *_values(),
])

JOB_OFFSETS = T.StructType([
    T.StructField("job_name", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("interval", T.StringType(), True),
    T.StructField("last_processed_ts", T.TimestampType(), True),
])

SYMBOLS = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("active", T.BooleanType(), True),
])

REPORTS = T.StructType([
    T.StructField("date", T.StringType(), True),
    T.StructField("report", T.StringType(), True),
    T.StructField("total_stocks", T.LongType(), True),
    T.StructField("avg_volatility", T.DoubleType(), True),
])

METRICS = T.StructType([
    *CANDLES.fields,
    *[T.StructField(c, T.DoubleType(), True) for c in INDICATOR_COLUMNS[:-1]],
    T.StructField("trend_signal", T.IntegerType(), True),
])

CANDLE_WRITES = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("stored_at", T.TimestampType(), True),
])

QUARANTINE = T.StructType([
    *FEED_PAYLOADS.fields,
    T.StructField("reason", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "feed_payloads": FEED_PAYLOADS,
    "market_candles": CANDLES,
    "bronze_candles": CANDLES,
    "job_offsets": JOB_OFFSETS,
    "candle_writes": CANDLE_WRITES,
    "symbols": SYMBOLS,
    "report_history": REPORTS,
}
