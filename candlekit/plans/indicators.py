"""Indicator queries over the landing table (bronze candles)."""

from pyspark.sql import DataFrame, Window, functions as F

from candlekit.functions import report_text
from candlekit.functions.timefmt import utc_day_text
from candlekit.operators import averages
from candlekit.operators.dedup import dedupe_landed
from candlekit.operators.indicators import series_window, trend_label, with_indicators
from candlekit.operators.report import narrate
from candlekit.sources.tables import read_table


def landed_candles(spark, tables_dir) -> DataFrame:
    """Landing table with replayed copies removed: one row per natural key, smallest id."""
    return dedupe_landed(read_table(spark, tables_dir, "bronze_candles"))


def landed_metrics(spark, tables_dir, names=None) -> DataFrame:
    return with_indicators(landed_candles(spark, tables_dir), names)


def moving_averages(spark, tables_dir) -> DataFrame:
    """Trailing means of the close over 6, 16 and 61 rows per series."""
    return landed_metrics(spark, tables_dir, ["ma_5", "ma_15", "ma_60"]).select(
        "symbol", "interval", "timestamp", "ma_5", "ma_15", "ma_60")


def exponential_averages(spark, tables_dir) -> DataFrame:
    """Exponentially weighted averages of the close, which follow new prices faster than trailing means."""
    return averages.exponential_averages(landed_candles(spark, tables_dir))


def rolling_volatility(spark, tables_dir) -> DataFrame:
    """Trailing sample standard deviation of the close over 6 and 16 rows per series."""
    return landed_metrics(spark, tables_dir, ["vol_5", "vol_15"]).select(
        "symbol", "interval", "timestamp", "vol_5", "vol_15")


def simple_returns(spark, tables_dir) -> DataFrame:
    """One-bar simple return of the close per series."""
    return landed_metrics(spark, tables_dir, ["returns_1"]).select("symbol", "interval", "timestamp", "returns_1")


def volume_averages(spark, tables_dir) -> DataFrame:
    """Trailing means of traded volume over 6 and 16 rows per series."""
    return landed_metrics(spark, tables_dir, ["vol_ma_5", "vol_ma_15"]).select(
        "symbol", "interval", "timestamp", "vol_ma_5", "vol_ma_15")


def trend_signal(spark, tables_dir) -> DataFrame:
    """Per-candle trend state from the short and medium means, with its label."""
    return landed_metrics(spark, tables_dir, ["trend_signal"]).select(
        "symbol", "interval", "timestamp", "trend_signal", trend_label(F.col("trend_signal")).alias("trend"))


def trend_changes(spark, tables_dir) -> DataFrame:
    """Candles whose trend state differs from the previous candle of the same series."""
    m = landed_metrics(spark, tables_dir, ["trend_signal"])
    prev = F.lag("trend_signal").over(series_window())
    return (
        m.select("symbol", "interval", "timestamp", prev.alias("previous_signal"), "trend_signal", "close")
        .where(F.col("previous_signal").isNotNull() & (F.col("previous_signal") != F.col("trend_signal")))
        .select("symbol", "interval", "timestamp", F.col("previous_signal").cast("int"), "trend_signal", "close")
    )


def flag_volatility_anomalies(metrics: DataFrame, k: float = 3.0, baseline_rows: int = 60) -> DataFrame:
    """Rows whose vol_5 exceeds k times the mean vol_5 of the preceding ``baseline_rows`` rows.

    Evaluated on the same window specification as the indicators, so it adds no shuffle.
    """
    baseline = F.avg("vol_5").over(series_window().rowsBetween(-baseline_rows, -1))
    return (
        metrics.select("symbol", "interval", "timestamp", "vol_5", baseline.alias("baseline"))
        .where(F.col("vol_5").isNotNull() & (F.col("baseline") > 0) & (F.col("vol_5") > F.lit(k) * F.col("baseline")))
        .withColumn("ratio", F.try_divide(F.col("vol_5"), F.col("baseline")))
    )


def volatility_anomalies(spark, tables_dir, k: float = 3.0) -> DataFrame:
    """Candles whose short volatility jumps above k times its own recent average."""
    return flag_volatility_anomalies(landed_metrics(spark, tables_dir, ["vol_5"]), k)


def anomaly_briefing(spark, tables_dir, generator=None, k: float = 3.0) -> DataFrame:
    """Each day's volatility anomalies in figures, with the text generator's reading of them.

    ``generator`` (prompt -> text) is called once per day with anomalies; without one, or where it returns
    nothing, the briefing is the plain sentence of figures that it is asked about.
    """
    flagged = volatility_anomalies(spark, tables_dir, k)
    per_symbol = flagged.groupBy(utc_day_text(F.col("timestamp")).alias("date"), "symbol").agg(F.count(F.lit(1)).alias("candles"), F.max("ratio").alias("ratio"))
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("ratio"), "symbol"))
    days = per_symbol.withColumn("rank", rank).groupBy("date").agg(
        F.sum("candles").alias("candles"), F.count(F.lit(1)).alias("symbols"), F.max("ratio").alias("max_ratio"),
        F.sort_array(F.collect_list(F.when(F.col("rank") <= 5, F.struct("rank", "symbol")))).getField("symbol").alias("top_symbols"))
    briefed = narrate(days.withColumn("prompt", report_text.briefing_prompt(*(F.col(c) for c in days.columns))), generator or report_text.first_line, out_col="briefing")
    text = F.when(F.length(F.trim("briefing")) > 0, F.col("briefing")).otherwise(F.substring_index("prompt", "\n", 1))
    return briefed.select(*days.columns, text.alias("briefing"))


def signal_backtest(spark, tables_dir) -> DataFrame:
    """Per series, how often and how well the trend signal foretold the next candle's return."""
    m = landed_metrics(spark, tables_dir, ["returns_1", "trend_signal"])
    result = F.when(F.col("trend_signal") != 0, F.col("trend_signal") * F.lead("returns_1").over(series_window()))
    calls, hits = F.count("result"), F.count_if(F.col("result") > 0)
    return m.select("symbol", "interval", "returns_1", result.alias("result")).groupBy("symbol", "interval").agg(
        calls.alias("calls"), hits.alias("hits"), F.try_divide(hits, calls).alias("hit_rate"),
        F.avg("result").alias("mean_result"), F.avg("returns_1").alias("mean_return"))


def approx_return_quantiles(spark, tables_dir, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of one-bar returns per series.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    1/accuracy of the group size), merged map-side, so large series never sort whole.
    """
    r = landed_metrics(spark, tables_dir, ["returns_1"]).where(F.col("returns_1").isNotNull())
    q = F.percentile_approx("returns_1", [0.05, 0.5, 0.95], accuracy)
    return (
        r.groupBy("symbol", "interval")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("symbol", "interval", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p95"))
    )



# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# the indicator queries return; the tests compare the Spark plans with it.
LANDED_METRICS_SQL = """
WITH landed AS (
  SELECT * FROM bronze_candles
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", "timestamp" ORDER BY id) = 1
), metrics AS (
  SELECT *,
    avg(close) OVER w5 AS ma_5, avg(close) OVER w15 AS ma_15, avg(close) OVER w60 AS ma_60,
    stddev_samp(close) OVER w5 AS vol_5, stddev_samp(close) OVER w15 AS vol_15,
    CASE WHEN lag(close) OVER w <> 0
         THEN (close - lag(close) OVER w)::DOUBLE / (lag(close) OVER w)::DOUBLE END AS returns_1,
    avg(volume) OVER w5 AS vol_ma_5, avg(volume) OVER w15 AS vol_ma_15,
    CASE WHEN sum(close) OVER w5 * count(close) OVER w15 > sum(close) OVER w15 * count(close) OVER w5 THEN 1
         WHEN sum(close) OVER w5 * count(close) OVER w15 < sum(close) OVER w15 * count(close) OVER w5 THEN -1
         ELSE 0 END AS trend_signal
  FROM landed
  WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY "timestamp"),
         w5 AS (PARTITION BY symbol, "interval" ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         w15 AS (PARTITION BY symbol, "interval" ORDER BY "timestamp" ROWS BETWEEN 15 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY symbol, "interval" ORDER BY "timestamp" ROWS BETWEEN 60 PRECEDING AND CURRENT ROW)
)
"""

SIGNAL_BACKTEST_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", count(result) AS calls, count(*) FILTER (result > 0) AS hits,
       count(*) FILTER (result > 0) / nullif(count(result), 0) AS hit_rate, avg(result) AS mean_result, avg(returns_1) AS mean_return
FROM (SELECT *, CASE WHEN trend_signal <> 0 THEN trend_signal * lead(returns_1) OVER (
        PARTITION BY symbol, "interval" ORDER BY "timestamp") END AS result FROM metrics)
GROUP BY ALL"""

MOVING_AVERAGES_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", ma_5, ma_15, ma_60 FROM metrics"""

ROLLING_VOLATILITY_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", vol_5, vol_15 FROM metrics"""

SIMPLE_RETURNS_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", returns_1 FROM metrics"""

VOLUME_AVERAGES_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", vol_ma_5, vol_ma_15 FROM metrics"""

TREND_SIGNAL_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", trend_signal,
       CASE trend_signal WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' ELSE 'neutral' END AS trend
FROM metrics"""

TREND_CHANGES_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", previous_signal, trend_signal, close FROM (
  SELECT *, lag(trend_signal) OVER (PARTITION BY symbol, "interval" ORDER BY "timestamp") AS previous_signal
  FROM metrics)
WHERE previous_signal IS NOT NULL AND previous_signal <> trend_signal"""

VOLATILITY_ANOMALIES_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", vol_5, baseline, vol_5 / baseline AS ratio FROM (
  SELECT *, avg(vol_5) OVER (PARTITION BY symbol, "interval" ORDER BY "timestamp"
                             ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS baseline
  FROM metrics)
WHERE vol_5 IS NOT NULL AND baseline > 0 AND vol_5 > 3 * baseline"""
