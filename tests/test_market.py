from datetime import datetime, timezone

from pyspark.sql import types as T

from candlekit.operators import snapshot as snap
from candlekit.operators.report import report_figures

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("close", T.DecimalType(20, 8)),
    T.StructField("ma_5", T.DoubleType()), T.StructField("ma_15", T.DoubleType()),
    T.StructField("vol_5", T.DoubleType()), T.StructField("trend_signal", T.IntegerType()),
])


def _t(minute):
    return datetime(2023, 3, 1, 0, minute, tzinfo=timezone.utc)


ROWS = [
    ("AAA", "1m", _t(0), None, 90.0, 95.0, 99.0, -1),
    ("AAA", "1m", _t(5), None, 101.0, 100.0, 4.0, 1),
    ("BBB", "1m", _t(5), None, 49.0, 50.0, 4.0, -1),
    ("BBB", "5m", _t(5), None, 52.0, 50.0, 8.0, 1),
    ("CCC", "1m", _t(5), None, 12.0, 10.0, 6.0, 1),
    ("DDD", "1m", _t(5), None, 5.0, 5.0, 0.0, 0),
    ("EEE", "1m", _t(5), None, 19.5, 20.0, 2.5, -1),
    ("FFF", "1m", _t(1), None, 8.0, 7.0, 1.5, 1),
    ("GGG", "1m", _t(5), None, 3.0, 3.0, None, 0),
]


def test_snapshot_summary_and_leaderboard(spark):
    metrics = spark.createDataFrame(ROWS, SNAPSHOT_SCHEMA)
    s = snap.latest_snapshot(metrics)
    by_symbol = {r["symbol"]: r for r in s.collect()}
    assert by_symbol["BBB"]["interval"] == "1m" and by_symbol["AAA"]["vol_5"] == 4.0
    summary = snap.market_summary(s).collect()[0]
    assert (summary["total_stocks"], summary["avg_volatility"], summary["bullish_count"],
            summary["bearish_count"]) == (7, 3.0, 3, 2)
    top = [r["symbol"] for r in snap.top_volatile(s, 5).orderBy("rank").collect()]
    assert top == ["CCC", "AAA", "BBB", "EEE", "FFF"]
    stats = report_figures(s, 5).collect()[0]["statistics"].split("\n")
    assert stats[:6] == ["Total Stocks Analyzed: 7", "Average Volatility: 3.0000", "Bullish Stocks: 3",
                         "Bearish Stocks: 2", "", "Top 5 Most Volatile Stocks:"]
    assert stats[6] == "- CCC: vol=6.0000, trend=bullish, MA5=12.00, MA15=10.00"
    seven = report_figures(s, 7).collect()[0]["statistics"].split("\n")
    assert seven[-1].startswith("- GGG: vol=n/a, trend=neutral")


def test_empty_snapshot(spark):
    s = snap.latest_snapshot(spark.createDataFrame([], SNAPSHOT_SCHEMA))
    row = report_figures(s, 5).collect()[0]
    assert (row["total_stocks"], row["avg_volatility"], row["bullish_count"], row["bearish_count"]) == (0, None, 0, 0)
    assert row["statistics"].split("\n")[1] == "Average Volatility: n/a"
    assert row["statistics"].endswith("Top 5 Most Volatile Stocks:")


def test_price_documents_equal_the_lookup_rows(spark, data_root):
    import json

    from candlekit.plans import store

    tables = f"{data_root}/odd"
    rows = [r.asDict() for r in store.price_lookup(spark, tables).orderBy("rank").collect()]
    doc = store.price_lookup_json(spark, tables).first()
    assert (doc["symbol"], doc["interval"]) == ("BTC-USD", "1m")
    assert json.loads(doc["body"]) == [{k: v for k, v in r.items() if k != "rank"} for r in rows]
    assert json.loads(store.price_lookup_json(spark, tables, symbol="NOPE-USD").first()["body"]) == []
    per_series = {(r["symbol"], r["interval"]): json.loads(r["body"])
                  for r in store.prices_json_all_series(spark, tables).collect()}
    assert per_series[("BTC-USD", "1m")] == json.loads(doc["body"])
    assert all(len(v) <= 500 for v in per_series.values())


def test_markdown_page_layout(spark, data_root):
    from candlekit.plans import market

    tables = f"{data_root}/sf0.001"
    row = market.markdown_report(spark, tables, as_of="2025-03-10T01:00:00Z", narrative="Calm day.").first()
    stats = market.report_statistics(spark, tables).first()["statistics"]
    assert row["date"] == "2025-03-10"
    assert row["report"].split("\n") == ["# Daily Stock Market Summary", "**Date:** 2025-03-10", "",
                                         "## AI Analysis", "Calm day.", "", "## Raw Statistics",
                                         *stats.split("\n")]
