"""Market-level queries over the latest metrics of each symbol: snapshot, summary,
leaderboards, freshness, point-in-time summaries and the report's text parts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions import report_text
from candlekit.functions.intervals import shortness
from candlekit.functions.timefmt import floor_to, instant_literal, seconds_between, utc_date, utc_day_text
from candlekit.operators import known
from candlekit.operators import snapshot as snap
from candlekit.operators.report import narrate, report_figures, with_prompt
from candlekit.plans.indicators import LANDED_METRICS_SQL, landed_metrics
from candlekit.sources.tables import read_table
from candlekit.operators.dedup import dedupe_landed, newest_timestamps
from candlekit.operators.indicators import LONG, with_indicators


def recent_metrics(landed: DataFrame) -> DataFrame:
    """Indicators of every series from its newest timestamps alone.

    They are right for the newest row of each series, as no frame reaches further back; rows
    before it serve only as context.
    """
    return with_indicators(dedupe_landed(newest_timestamps(landed, LONG + 1)),
                           ["ma_5", "ma_15", "ma_60", "vol_5", "trend_signal"])


def _metrics(spark, tables_dir):
    return recent_metrics(read_table(spark, tables_dir, "bronze_candles"))


def _as_of(spark, tables_dir, as_of):
    """A timestamp parameter as a column; by default the newest landed candle time."""
    if as_of is not None:
        return instant_literal(as_of)
    return read_table(spark, tables_dir, "bronze_candles").agg(F.max("timestamp")).scalar()


def latest_snapshot(spark, tables_dir) -> DataFrame:
    """Each symbol's most recent metrics row over all its intervals."""
    return snap.latest_snapshot(_metrics(spark, tables_dir))


def market_summary(spark, tables_dir) -> DataFrame:
    """One-row summary: symbols, mean short volatility, bullish and bearish counts."""
    return snap.market_summary(latest_snapshot(spark, tables_dir))


def top_volatile(spark, tables_dir, k: int = 5) -> DataFrame:
    """The k most volatile symbols of the latest snapshot with their trend and averages."""
    return snap.top_volatile(latest_snapshot(spark, tables_dir), k)


def latest_per_series(spark, tables_dir) -> DataFrame:
    """The newest metrics row of every symbol and interval."""
    return snap.latest_per_series(_metrics(spark, tables_dir))


def top_volatile_per_interval(spark, tables_dir, k: int = 5) -> DataFrame:
    """Per interval, the k series with the highest short volatility on their newest row."""
    return snap.top_volatile_per_interval(latest_per_series(spark, tables_dir), k)


def stale_symbols(spark, tables_dir, as_of=None, max_age=timedelta(hours=2)) -> DataFrame:
    """Symbols of the snapshot whose newest candle is older than ``as_of - max_age``.

    ``as_of`` defaults to the newest landed candle time.
    """
    now = _as_of(spark, tables_dir, as_of)
    limit_micros = int(max_age.total_seconds() * 1_000_000)
    newest = snap.latest_snapshot(read_table(spark, tables_dir, "bronze_candles"), schemas.NATURAL_KEY)
    return (
        newest.where(F.unix_micros("timestamp") < F.unix_micros(now) - F.lit(limit_micros))
        .select("symbol", "interval", "timestamp", seconds_between(now, F.col("timestamp")).alias("age_seconds"))
    )


def summary_as_of(spark, tables_dir, as_of=None) -> DataFrame:
    """The market summary using only candles up to ``as_of`` (default: the newest one).

    Indicators are trailing, so restricting the input before computing them is exact; the
    bound reaches the Parquet scan as a pushed filter when ``as_of`` is given.
    """
    now = _as_of(spark, tables_dir, as_of)
    m = recent_metrics(read_table(spark, tables_dir, "bronze_candles").where(F.col("timestamp") <= now))
    return snap.market_summary(snap.latest_snapshot(m)).select(now.alias("as_of"), "*")


def summary_as_known(spark, tables_dir) -> DataFrame:
    """Hour by hour, the market summary from only the candles that were stored by then."""
    return known.summary_as_known(read_table(spark, tables_dir, "market_candles"), read_table(spark, tables_dir, "candle_writes"))


def hourly_breadth(spark, tables_dir) -> DataFrame:
    """Per whole hour end, how many symbols were bullish, bearish or neutral on their latest
    candle before that hour end.

    Each symbol contributes only when its state changes: its latest state per hour is diffed
    against the previous one and the changes are summed cumulatively over the hours. Only the
    final running sum is a single ordered pass, over one row per hour of history.
    """
    m = landed_metrics(spark, tables_dir, ["trend_signal"])
    hour = floor_to(F.col("timestamp"), 3600)
    per_hour = m.groupBy("symbol", hour.alias("hour")).agg(
        F.max_by("trend_signal", F.struct(F.col("timestamp"), shortness(F.col("interval")), F.col("interval")))
        .alias("sig"))
    prev = F.lag("sig").over(Window.partitionBy("symbol").orderBy("hour"))
    sig = F.col("sig")
    deltas = per_hour.select(
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
        F.when(prev.isNull(), 1).otherwise(0).alias("d_total"),
        ((sig == 1).cast("int") - F.coalesce((prev == 1).cast("int"), F.lit(0))).alias("d_bull"),
        ((sig == -1).cast("int") - F.coalesce((prev == -1).cast("int"), F.lit(0))).alias("d_bear"),
    ).groupBy("hour_end").agg(*[F.sum(c).alias(c) for c in ("d_total", "d_bull", "d_bear")])
    bounds = read_table(spark, tables_dir, "bronze_candles").agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
    hours = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo") + F.expr("INTERVAL 1 HOUR"), F.col("hi") + F.expr("INTERVAL 1 HOUR"),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour_end"))
    running = Window.orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    out = hours.join(deltas, "hour_end", "left").select(
        "hour_end", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).cast("long").alias(c)
                      for c in ("d_total", "d_bull", "d_bear")])
    return out.select(
        "hour_end", F.col("d_total").alias("total_stocks"), F.col("d_bull").alias("bullish_count"),
        F.col("d_bear").alias("bearish_count"),
        (F.col("d_total") - F.col("d_bull") - F.col("d_bear")).alias("neutral"))


def report_statistics(spark, tables_dir, k: int = 5) -> DataFrame:
    """The report's statistics block: four totals and one line per most volatile symbol."""
    return report_figures(latest_snapshot(spark, tables_dir), k).select("statistics")


def analyst_prompt(spark, tables_dir, k: int = 5) -> DataFrame:
    """The request sent to the text generator: the statistics block wrapped in instructions."""
    return with_prompt(report_figures(latest_snapshot(spark, tables_dir), k)).select("statistics", "prompt")


def report_narrative(spark, tables_dir, generator=None, k: int = 5) -> DataFrame:
    """The report's prose from the statistics block, one generator call per report.

    Without a ``generator`` the deterministic template narrative is used.
    """
    prompts = with_prompt(report_figures(latest_snapshot(spark, tables_dir), k)).select("prompt")
    return narrate(prompts, generator)


def markdown_report(spark, tables_dir, as_of=None, narrative=None, k: int = 5) -> DataFrame:
    """The Markdown report for ``as_of``'s UTC day from a given narrative and the statistics.

    Without a narrative the template narrative is generated from the statistics block.
    """
    now = _as_of(spark, tables_dir, as_of)
    figures = with_prompt(report_figures(latest_snapshot(spark, tables_dir), k))
    if narrative is None:
        figures = narrate(figures, None)
    else:
        figures = figures.withColumn("narrative", F.lit(narrative))
    page = figures.withColumn("date", utc_day_text(now))
    return page.select("date", report_text.markdown_report(F.col("date"), F.col("narrative"),
                                                           F.col("statistics")).alias("report"))


def report_backfill(spark, tables_dir, k: int = 5) -> DataFrame:
    """One report's figures and statistics block per past UTC day, as of that day's end.

    Each symbol's latest state per day is carried forward over the following days until its
    next state, so every day sees every symbol that had landed by then.
    """
    m = landed_metrics(spark, tables_dir, ["ma_5", "ma_15", "vol_5", "trend_signal"])
    day = utc_date(F.col("timestamp"))
    cols = ["vol_5", "trend_signal", "ma_5", "ma_15"]
    per_day = m.groupBy("symbol", day.alias("day")).agg(
        F.max_by(F.struct(*cols), F.struct(F.col("timestamp"), shortness(F.col("interval")), F.col("interval")))
        .alias("s"))
    last_day = read_table(spark, tables_dir, "bronze_candles").agg(F.max(day)).scalar()
    nxt = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    states = per_day.withColumn("until", F.coalesce(F.date_sub(nxt, 1), last_day)).select(
        "symbol", F.explode(F.sequence(F.col("day"), F.col("until"))).alias("date"),
        *[F.col(f"s.{c}").alias(c) for c in cols])
    summary = states.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_stocks"), F.avg("vol_5").alias("avg_volatility"),
        F.count_if(F.col("trend_signal") == 1).alias("bullish_count"),
        F.count_if(F.col("trend_signal") == -1).alias("bearish_count"))
    rank = F.row_number().over(Window.partitionBy("date").orderBy(*snap.volatility_order()))
    line = report_text.leaderboard_line(F.col("symbol"), F.col("vol_5"), F.col("trend_signal"), F.col("ma_5"),
                                        F.col("ma_15"))
    lines = (
        states.select("date", rank.alias("rank"), line.alias("line")).where(F.col("rank") <= k)
        .groupBy("date").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))),
                                         lambda x: x["line"]).alias("lines"))
    )
    joined = summary.join(lines, "date", "left")
    return joined.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "total_stocks", "avg_volatility", "bullish_count",
        "bearish_count",
        report_text.statistics_block(F.col("total_stocks"), F.col("avg_volatility"), F.col("bullish_count"),
                                     F.col("bearish_count"), F.col("lines"), k).alias("statistics"))




# Reference SQL (DuckDB dialect) for the snapshot-based queries.


def _fixed_sql(expr, places):
    """Fixed decimals, rounded half away from zero on the decimal value, or n/a."""
    return f"coalesce(printf('%.{places}f', round(({expr})::DECIMAL(38, 12), {places})), 'n/a')"


SNAPSHOT_SQL = LANDED_METRICS_SQL + """
, snapshot AS (
  SELECT symbol, "interval", "timestamp", close, ma_5, ma_15, vol_5, trend_signal FROM metrics
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC,
    CASE "interval" WHEN '1m' THEN 1 WHEN '5m' THEN 2 WHEN '15m' THEN 3 WHEN '1h' THEN 4 ELSE 5 END,
    "interval") = 1
)
"""

LATEST_SNAPSHOT_SQL = SNAPSHOT_SQL + "SELECT * FROM snapshot"

MARKET_SUMMARY_SQL = SNAPSHOT_SQL + """
SELECT count(*)::BIGINT AS total_stocks, avg(vol_5) AS avg_volatility,
       count(*) FILTER (WHERE trend_signal = 1)::BIGINT AS bullish_count,
       count(*) FILTER (WHERE trend_signal = -1)::BIGINT AS bearish_count
FROM snapshot"""

TOP_VOLATILE_SQL = SNAPSHOT_SQL + """
SELECT rank, symbol, vol_5, trend_signal, ma_5, ma_15 FROM (
  SELECT *, row_number() OVER (ORDER BY vol_5 DESC NULLS LAST, symbol)::INT AS rank FROM snapshot)
WHERE rank <= 5"""

LATEST_PER_SERIES_SQL = LANDED_METRICS_SQL + """
SELECT symbol, "interval", "timestamp", close, ma_5, ma_15, ma_60, vol_5, trend_signal FROM metrics
QUALIFY row_number() OVER (PARTITION BY symbol, "interval" ORDER BY "timestamp" DESC) = 1"""

TOP_VOLATILE_PER_INTERVAL_SQL = LANDED_METRICS_SQL + """
, latest AS (
  SELECT * FROM metrics
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval" ORDER BY "timestamp" DESC) = 1)
SELECT "interval", rank, symbol, vol_5, trend_signal FROM (
  SELECT *, row_number() OVER (PARTITION BY "interval" ORDER BY vol_5 DESC NULLS LAST, symbol)::INT AS rank
  FROM latest)
WHERE rank <= 5"""

_NEWEST = '(SELECT max("timestamp") FROM bronze_candles)'

SUMMARY_AS_OF_SQL = SNAPSHOT_SQL + f"""
SELECT {_NEWEST} AS as_of, count(*)::BIGINT AS total_stocks, avg(vol_5) AS avg_volatility,
       count(*) FILTER (WHERE trend_signal = 1)::BIGINT AS bullish_count,
       count(*) FILTER (WHERE trend_signal = -1)::BIGINT AS bearish_count
FROM snapshot"""

STALE_SYMBOLS_SQL = SNAPSHOT_SQL + f"""
SELECT symbol, "interval", "timestamp", (epoch_us({_NEWEST}) - epoch_us("timestamp")) // 1000000 AS age_seconds
FROM snapshot WHERE epoch_us("timestamp") < epoch_us({_NEWEST}) - 7200000000"""

HOURLY_BREADTH_SQL = LANDED_METRICS_SQL + """
, per_hour AS (
  SELECT symbol, epoch_us("timestamp") // 3600000000 AS hr, trend_signal FROM metrics
  QUALIFY row_number() OVER (PARTITION BY symbol, epoch_us("timestamp") // 3600000000 ORDER BY "timestamp" DESC,
    CASE "interval" WHEN '1m' THEN 1 WHEN '5m' THEN 2 WHEN '15m' THEN 3 WHEN '1h' THEN 4 ELSE 5 END, "interval") = 1),
hours AS (SELECT unnest(range((SELECT min(hr) FROM per_hour) + 1, (SELECT max(hr) FROM per_hour) + 2)) AS h),
state AS (SELECT h, symbol, arg_max(trend_signal, hr) AS sig FROM hours JOIN per_hour ON hr < h GROUP BY h, symbol)
SELECT make_timestamptz(h * 3600000000) AS hour_end, count(*)::BIGINT AS total_stocks,
       count(*) FILTER (WHERE sig = 1)::BIGINT AS bullish_count,
       count(*) FILTER (WHERE sig = -1)::BIGINT AS bearish_count,
       count(*) FILTER (WHERE sig = 0)::BIGINT AS neutral
FROM state GROUP BY h"""

_LINE_SQL = ("'- ' || symbol || ': vol=' || " + _fixed_sql("vol_5", 4) + " || ', trend=' || "
             "CASE trend_signal WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' ELSE 'neutral' END || "
             "', MA5=' || " + _fixed_sql("ma_5", 2) + " || ', MA15=' || " + _fixed_sql("ma_15", 2))

REPORT_STATISTICS_SQL = SNAPSHOT_SQL + f"""
, top AS (
  SELECT *, row_number() OVER (ORDER BY vol_5 DESC NULLS LAST, symbol) AS rank FROM snapshot QUALIFY rank <= 5),
lines AS (
  SELECT list({_LINE_SQL} ORDER BY rank) AS l FROM top),
totals AS (
  SELECT count(*) AS n, avg(vol_5) AS v, count(*) FILTER (WHERE trend_signal = 1) AS bull,
         count(*) FILTER (WHERE trend_signal = -1) AS bear FROM snapshot)
SELECT array_to_string(list_concat(
  ['Total Stocks Analyzed: ' || n, 'Average Volatility: ' || {_fixed_sql("v", 4)},
   'Bullish Stocks: ' || bull, 'Bearish Stocks: ' || bear, '', 'Top 5 Most Volatile Stocks:'],
  coalesce((SELECT l FROM lines), [])), chr(10)) AS statistics
FROM totals"""

REPORT_BACKFILL_SQL = LANDED_METRICS_SQL + f"""
, per_day AS (
  SELECT symbol, timezone('UTC', "timestamp")::DATE AS day, vol_5, trend_signal, ma_5, ma_15 FROM metrics
  QUALIFY row_number() OVER (PARTITION BY symbol, timezone('UTC', "timestamp")::DATE ORDER BY "timestamp" DESC,
    CASE "interval" WHEN '1m' THEN 1 WHEN '5m' THEN 2 WHEN '15m' THEN 3 WHEN '1h' THEN 4 ELSE 5 END, "interval") = 1),
days AS (SELECT unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM per_day),
state AS (
  SELECT d, symbol, arg_max({{'vol_5': vol_5, 'trend_signal': trend_signal, 'ma_5': ma_5, 'ma_15': ma_15}}, day) AS s
  FROM days JOIN per_day ON day <= d GROUP BY d, symbol),
flat AS (SELECT d, symbol, s.vol_5 AS vol_5, s.trend_signal AS trend_signal, s.ma_5 AS ma_5, s.ma_15 AS ma_15
         FROM state),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY vol_5 DESC NULLS LAST, symbol) AS rank FROM flat),
lines AS (SELECT d, list({_LINE_SQL} ORDER BY rank) AS l FROM ranked WHERE rank <= 5 GROUP BY d),
totals AS (
  SELECT d, count(*) AS n, avg(vol_5) AS v, count(*) FILTER (WHERE trend_signal = 1) AS bull,
         count(*) FILTER (WHERE trend_signal = -1) AS bear FROM flat GROUP BY d)
SELECT strftime(d, '%Y-%m-%d') AS date, n::BIGINT AS total_stocks, v AS avg_volatility,
       bull::BIGINT AS bullish_count, bear::BIGINT AS bearish_count,
       array_to_string(list_concat(
         ['Total Stocks Analyzed: ' || n, 'Average Volatility: ' || {_fixed_sql("v", 4)},
          'Bullish Stocks: ' || bull, 'Bearish Stocks: ' || bear, '', 'Top 5 Most Volatile Stocks:'],
         coalesce(l, [])), chr(10)) AS statistics
FROM totals LEFT JOIN lines USING (d)"""
