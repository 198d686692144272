"""Read-only queries over the candle store: prices, bars, checks, gaps, coverage, symbols."""

from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions.intervals import interval_seconds
from candlekit.functions.timefmt import floor_to
from candlekit.operators import bars, outages, prices, quality
from candlekit.operators import feed as feed_ops
from candlekit.operators import offsets as offset_ops
from candlekit.operators import symbols as sym
from candlekit.operators.dedup import first_per_key
from candlekit.sources.tables import read_path, read_table


def _store(spark, tables_dir):
    return read_table(spark, tables_dir, "market_candles")


def price_lookup(spark, tables_dir, symbol: str = "BTC-USD", interval: str = "1m", n: int = 500) -> DataFrame:
    """The newest n candles of one series, newest first, as the price endpoint serves them."""
    return prices.price_lookup(_store(spark, tables_dir), symbol, interval, n)


def price_lookup_json(spark, tables_dir, symbol: str = "BTC-USD", interval: str = "1m", n: int = 500) -> DataFrame:
    """The price endpoint's JSON document for one series."""
    return prices.price_document(price_lookup(spark, tables_dir, symbol, interval, n), symbol, interval)


def recent_prices_all_series(spark, tables_dir, n: int = 500) -> DataFrame:
    """The newest n candles of every stored series at once."""
    return prices.recent_prices(_store(spark, tables_dir), n)


def prices_json_all_series(spark, tables_dir, n: int = 500) -> DataFrame:
    """One price document per stored series, ready to serve without the database."""
    return prices.price_documents(prices.recent_prices(_store(spark, tables_dir), n))


def closed_bars_only(spark, tables_dir) -> DataFrame:
    """Stored candles that are known to be final: stored at or after the end of their time bucket."""
    written = read_table(spark, tables_dir, "candle_writes").groupBy("id").agg(F.min("stored_at").alias("stored_at"))
    closed = F.unix_micros("timestamp") + interval_seconds(F.col("interval")).cast("long") * 1_000_000
    return _store(spark, tables_dir).join(written, "id").where(F.unix_micros("stored_at") >= closed).select(
        *schemas.CANDLE_COLUMNS, "stored_at")


def market_beta(spark, tables_dir, lead: str = "BTC-USD") -> DataFrame:
    """How closely each symbol's hourly returns follow those of the ``lead`` symbol.

    A return needs a close exactly one hour earlier. The lead's returns, one row per hour, are joined by time.
    """
    hourly = first_per_key(_store(spark, tables_dir).where("interval = '1h'").select("symbol", "timestamp", "id", "close"),
                           ["symbol", "timestamp"], ["id"])
    hour = 3_600_000_000
    earlier = F.max("close").over(Window.partitionBy("symbol").orderBy(F.unix_micros("timestamp")).rangeBetween(-hour, -hour))
    returns = hourly.select("symbol", "timestamp", F.try_divide((F.col("close") - earlier).cast("double"), earlier.cast("double")).alias("own"))
    market = returns.where((F.col("symbol") == lead) & F.col("own").isNotNull()).select("timestamp", F.col("own").alias("market"))
    both = returns.join(market, "timestamp", "left").select(
        "symbol", F.when(F.col("market").isNotNull(), F.col("own")).alias("own"), F.when(F.col("own").isNotNull(), F.col("market")).alias("market"))
    hours, market_moves, own_moves = F.count("own"), F.min("market") < F.max("market"), F.min("own") < F.max("own")
    return both.groupBy("symbol").agg(
        hours.alias("hours"),
        F.when(market_moves, F.try_divide(F.covar_pop("own", "market"), F.var_pop("market"))).alias("beta"),
        F.when(market_moves & own_moves, F.corr("own", "market")).alias("correlation"))


def market_index(spark, tables_dir) -> DataFrame:
    """The whole market as one hourly index in which every symbol weighs the same; it starts from 100.

    A return needs a positive close exactly one hour earlier. The running product covers one row per hour.
    """
    hourly = _store(spark, tables_dir).where("interval = '1h'").select("symbol", "timestamp", "id", "close").dropna(subset=["symbol", "timestamp"])
    closes = first_per_key(hourly, ["symbol", "timestamp"], ["id"]).where("close > 0")
    hour = 3_600_000_000
    earlier = F.max("close").over(Window.partitionBy("symbol").orderBy(F.unix_micros("timestamp")).rangeBetween(-hour, -hour))
    returns = closes.select("timestamp", ((F.col("close") - earlier).cast("double") / earlier.cast("double")).alias("own")).dropna()
    market = returns.groupBy("timestamp").agg(F.count("own").alias("symbols"), F.avg("own").alias("market_return"))
    growth = F.sum(F.log1p("market_return")).over(Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0))
    return market.withColumn("index_value", 100 * F.exp(growth))


def rollup_bars(spark, tables_dir) -> DataFrame:
    """5-minute, 15-minute and hourly bars built from the stored one-minute bars."""
    return bars.rollup_bars(_store(spark, tables_dir).where(F.col("interval") == "1m"))


def rollup_mismatches(spark, tables_dir) -> DataFrame:
    """Rolled-up bars that disagree with the coarser bars the feed delivered."""
    return bars.rollup_mismatches(_store(spark, tables_dir))


def daily_bars(spark, tables_dir) -> DataFrame:
    """Daily bars per symbol from its stored hourly bars."""
    return bars.daily_bars(_store(spark, tables_dir).where(F.col("interval") == "1h"))


def daily_returns(spark, tables_dir) -> DataFrame:
    """Day-over-day close return per symbol and its rank among the day's symbols."""
    daily = daily_bars(spark, tables_dir)
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    ret = F.try_divide((F.col("close") - prev).cast("double"), prev.cast("double"))
    with_ret = daily.select("symbol", "date", "close", ret.alias("daily_return"))
    rank = F.rank().over(Window.partitionBy("date").orderBy(F.desc("daily_return")))
    ranked = with_ret.select("*", F.when(F.col("daily_return").isNotNull(), rank).cast("int").alias("rank"))
    return ranked


def validate_candles(spark, tables_dir) -> DataFrame:
    """Stored candles that fail at least one market-rule check, with all their reasons."""
    checked = quality.with_reasons(_store(spark, tables_dir))
    return checked.where(F.size("reasons") > 0).select("id", "symbol", "interval", "timestamp", "reasons")


def clean_candles(spark, tables_dir) -> DataFrame:
    """Stored candles that pass every check."""
    checked = quality.with_reasons(_store(spark, tables_dir))
    return checked.where(F.size("reasons") == 0).select(*schemas.CANDLE_COLUMNS)


def series_gaps(spark, tables_dir) -> DataFrame:
    """Runs of missing time buckets inside each stored series."""
    return quality.series_gaps(_store(spark, tables_dir))


def market_outages(spark, tables_dir, share: float = 0.1) -> DataFrame:
    """Periods in which at least ``share`` of all running series miss candles: an outage of the feed, not a quiet symbol."""
    return outages.market_outages(_store(spark, tables_dir), share)


def daily_coverage(spark, tables_dir) -> DataFrame:
    """Per series and UTC day, stored versus expected candles."""
    return quality.daily_coverage(_store(spark, tables_dir))


def symbol_coverage(spark, tables_dir) -> DataFrame:
    """Per traded symbol, what the store holds, with the symbol table's name and flag."""
    return sym.symbol_coverage(_store(spark, tables_dir), read_table(spark, tables_dir, "symbols"))


def symbol_mismatches(spark, tables_dir) -> DataFrame:
    """Traded symbols missing from the list, listed symbols without data, and near matches."""
    return sym.symbol_mismatches(_store(spark, tables_dir), read_table(spark, tables_dir, "symbols"))


def approx_active_symbols(spark, tables_dir, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols with a stored candle per UTC hour (HyperLogLog++)."""
    store = _store(spark, tables_dir)
    return store.groupBy(floor_to(F.col("timestamp"), 3600).alias("hour")).agg(
        F.approx_count_distinct("symbol", rsd).alias("active"))


# Reference SQL (DuckDB dialect) for the store queries.
_ISO = """strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S') || '+00:00'"""
_PRICES = f"""{_ISO} AS "timestamp", open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low,
       close::DOUBLE AS close, volume::DOUBLE AS volume"""

PRICE_LOOKUP_SQL = f"""
SELECT rank, {_PRICES} FROM (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC)::INT AS rank FROM market_candles
  WHERE symbol = 'BTC-USD' AND "interval" = '1m')
WHERE rank <= 500"""

RECENT_PRICES_ALL_SERIES_SQL = f"""
SELECT symbol, "interval", rank, {_PRICES} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY "timestamp" DESC)::INT AS rank
  FROM market_candles)
WHERE rank <= 500"""

_BARS = """arg_min_null(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, "timestamp") AS close, sum(volume)::DECIMAL(20,8) AS volume"""

ROLLUP_BARS_SQL = f"""
SELECT symbol, iv AS "interval", make_timestamptz(epoch_us("timestamp") // (secs * 1000000::BIGINT) * secs * 1000000::BIGINT)
         AS "timestamp", {_BARS}, count(*)::BIGINT AS minutes
FROM market_candles, (VALUES ('5m', 300), ('15m', 900), ('1h', 3600)) g(iv, secs)
WHERE "interval" = '1m'
GROUP BY symbol, iv, 3"""

DAILY_BARS_SQL = f"""
SELECT symbol, timezone('UTC', "timestamp")::DATE AS date, {_BARS}, count(*)::BIGINT AS hours
FROM market_candles WHERE "interval" = '1h' GROUP BY ALL"""

DAILY_RETURNS_SQL = f"""
WITH daily AS ({DAILY_BARS_SQL}),
r AS (
  SELECT symbol, date, close,
         CASE WHEN lag(close) OVER w <> 0
              THEN (close - lag(close) OVER w)::DOUBLE / (lag(close) OVER w)::DOUBLE END AS daily_return
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, close, daily_return,
       CASE WHEN daily_return IS NOT NULL
            THEN rank() OVER (PARTITION BY date ORDER BY daily_return DESC NULLS LAST)::INT END AS rank
FROM r"""

_REASONS = """list_sort(list_filter([
    CASE WHEN "interval" NOT IN ('1m', '5m', '15m', '1h') THEN 'unknown_interval' END,
    CASE WHEN "interval" IN ('1m', '5m', '15m', '1h') AND epoch_us("timestamp") %
         (CASE "interval" WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '15m' THEN 900 ELSE 3600 END * 1000000::BIGINT) <> 0
         THEN 'misaligned_time' END,
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
    CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END,
    CASE WHEN low > high THEN 'low_above_high' END,
    CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
    CASE WHEN close < low OR close > high THEN 'close_outside_range' END], lambda x: x IS NOT NULL))"""

VALIDATE_CANDLES_SQL = f"""
SELECT id, symbol, "interval", "timestamp", reasons FROM (SELECT *, {_REASONS} AS reasons FROM market_candles)
WHERE len(reasons) > 0"""

CLEAN_CANDLES_SQL = f"""
SELECT id, symbol, "interval", "timestamp", open, high, low, close, volume
FROM (SELECT *, {_REASONS} AS reasons FROM market_candles) WHERE len(reasons) = 0"""

_LENGTH = """CASE "interval" WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '15m' THEN 900 WHEN '1h' THEN 3600 END"""

SERIES_GAPS_SQL = f"""
SELECT symbol, "interval", make_timestamptz(epoch_us(earlier) + len) AS gap_start,
       make_timestamptz(epoch_us("timestamp") - len) AS gap_end,
       ((epoch_us("timestamp") - epoch_us(earlier)) // len - 1)::BIGINT AS missing
FROM (
  SELECT *, {_LENGTH}::BIGINT * 1000000 AS len,
         lag("timestamp") OVER (PARTITION BY symbol, "interval" ORDER BY "timestamp") AS earlier
  FROM market_candles WHERE "interval" IN ('1m', '5m', '15m', '1h'))
WHERE epoch_us("timestamp") - epoch_us(earlier) > len"""

DAILY_COVERAGE_SQL = f"""
SELECT symbol, "interval", timezone('UTC', "timestamp")::DATE AS date, count(*)::BIGINT AS candles,
       (86400 // {_LENGTH})::BIGINT AS expected, count(*) / (86400 // {_LENGTH}) AS coverage
FROM market_candles WHERE "interval" IN ('1m', '5m', '15m', '1h') GROUP BY 1, 2, 3"""

SYMBOL_COVERAGE_SQL = """
WITH stats AS (
  SELECT symbol, count(DISTINCT "interval")::BIGINT AS series, count(*)::BIGINT AS candles,
         min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM market_candles GROUP BY symbol),
listed AS (SELECT * FROM symbols QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY id) = 1)
SELECT s.*, l.id IS NOT NULL AS listed, l.name, l.active FROM stats s LEFT JOIN listed l USING (symbol)"""

SYMBOL_MISMATCHES_SQL = """
WITH traded AS (SELECT DISTINCT symbol FROM market_candles),
listed AS (SELECT DISTINCT symbol FROM symbols),
nf_traded AS (SELECT replace(upper(trim(symbol)), '/', '-') AS nf, min(symbol) AS near FROM traded GROUP BY 1),
nf_listed AS (SELECT replace(upper(trim(symbol)), '/', '-') AS nf, min(symbol) AS near FROM listed GROUP BY 1)
SELECT 'unlisted' AS side, t.symbol, n.near AS near_match FROM traded t
  LEFT JOIN nf_listed n ON n.nf = replace(upper(trim(t.symbol)), '/', '-')
  WHERE t.symbol NOT IN (SELECT symbol FROM listed)
UNION ALL
SELECT 'untraded', l.symbol, n.near FROM listed l
  LEFT JOIN nf_traded n ON n.nf = replace(upper(trim(l.symbol)), '/', '-')
  WHERE l.symbol NOT IN (SELECT symbol FROM traded)"""


def series_health(spark, tables_dir) -> DataFrame:
    """One operations row per stored series: size, span, gaps, failed checks and lags."""
    store = _store(spark, tables_dir)
    checked = quality.with_reasons(store).where(F.size("reasons") > 0)
    seeded = offset_ops.seeded_offsets(store, read_table(spark, tables_dir, "job_offsets"))
    fed = feed_ops.decode_feed(read_table(spark, tables_dir, "feed_payloads"))
    return quality.series_health(store, quality.series_gaps(store), checked, seeded, fed)


def split_candles(spark, store_path, rejected_path, clean_path) -> None:
    """Write stored candles failing a check, with all reasons, to the rejected table and the
    others unchanged to the clean table; each stored row lands in exactly one of them."""
    checked = quality.with_reasons(read_path(spark, store_path, schemas.CANDLES))
    checked.where(F.size("reasons") > 0).select("id", "symbol", "interval", "timestamp", "reasons").write.mode(
        "errorifexists").parquet(rejected_path)
    checked.where(F.size("reasons") == 0).select(*schemas.CANDLE_COLUMNS).write.mode("errorifexists").parquet(
        clean_path)

CLOSED_BARS_ONLY_SQL = """
SELECT c.*, w.stored_at FROM market_candles c JOIN (SELECT DISTINCT * FROM candle_writes) w USING (id)
WHERE w.stored_at >= c."timestamp" + CASE c."interval" WHEN '1m' THEN INTERVAL 1 MINUTE WHEN '5m' THEN INTERVAL 5 MINUTE
                                     WHEN '15m' THEN INTERVAL 15 MINUTE WHEN '1h' THEN INTERVAL 1 HOUR END"""

MARKET_INDEX_SQL = """
WITH hourly AS (
  SELECT symbol, "timestamp", close FROM market_candles WHERE "interval" = '1h'
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY id) = 1
), market AS (
  SELECT a."timestamp", count(*) AS symbols, avg((a.close - b.close)::DOUBLE / b.close::DOUBLE) AS market_return
  FROM hourly a JOIN hourly b ON a.symbol = b.symbol AND a."timestamp" = b."timestamp" + INTERVAL 1 HOUR
  WHERE a.close > 0 AND b.close > 0 GROUP BY a."timestamp"
)
SELECT *, 100 * product(1 + market_return) OVER (ORDER BY "timestamp") AS index_value FROM market"""

MARKET_BETA_SQL = """
WITH hourly AS (
  SELECT symbol, "timestamp", close FROM market_candles WHERE "interval" = '1h'
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY id) = 1
), moves AS (
  SELECT a.symbol, a."timestamp", (a.close - b.close)::DOUBLE / nullif(b.close, 0)::DOUBLE AS r
  FROM hourly a JOIN hourly b ON a.symbol = b.symbol AND a."timestamp" = b."timestamp" + INTERVAL 1 HOUR
), pairs AS (
  SELECT a.symbol, a.r AS own, b.r AS market FROM moves a JOIN moves b USING ("timestamp")
  WHERE b.symbol = 'BTC-USD' AND a.r IS NOT NULL AND b.r IS NOT NULL
)
SELECT s.symbol, count(own) AS hours,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM (SELECT DISTINCT symbol FROM hourly) s LEFT JOIN pairs p ON s.symbol = p.symbol GROUP BY s.symbol"""
