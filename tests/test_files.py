"""Round trips through the alternative file formats and the schema-evolving metrics read."""

from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.sources import text_files
from candlekit.sources.tables import read_merged, read_table
from helpers import candle, candles_df


def _rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.CANDLE_COLUMNS).collect())


def test_csv_and_json_round_trip_exactly(spark, data_root, workdir):
    store = read_table(spark, f"{data_root}/odd", "market_candles")
    odd = candles_df(spark, [candle(10**9, " spaced ", "1m", close=None, volume=0),
                             candle(10**9 + 1, "", "5m", close=123456789012.12345678, volume=None)])
    table = store.unionByName(odd)
    text_files.write_candle_csv(table, f"{workdir}/csv")
    text_files.write_candle_json(table, f"{workdir}/json")
    expected = _rows(table)
    assert _rows(text_files.read_candle_csv(spark, f"{workdir}/csv")) == expected
    assert _rows(text_files.read_candle_json(spark, f"{workdir}/json")) == expected


def test_added_column_is_visible_with_nulls_in_older_partitions(spark, workdir):
    old = candles_df(spark, [candle(1, "AAA", close=1), candle(2, "BBB", close=2)])
    old.write.partitionBy("symbol", "interval").parquet(f"{workdir}/m")
    newer = candles_df(spark, [candle(3, "007", close=3)]).withColumn("extra", F.col("close").cast("double"))
    newer.write.mode("append").partitionBy("symbol", "interval").parquet(f"{workdir}/m")
    got = {r["symbol"]: r["extra"] for r in read_merged(spark, f"{workdir}/m", schemas.CANDLES).collect()}
    assert got == {"AAA": None, "BBB": None, "007": 3.0}
