"""Recent prices as served to the price endpoint, for one series or all of them."""

from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas
from candlekit.functions.timefmt import iso_utc_text

PRICE_FIELDS = ["timestamp", *schemas.VALUE_COLUMNS]


def _price_columns():
    return [iso_utc_text(F.col("timestamp")).alias("timestamp"),
            *[F.col(c).cast("double").alias(c) for c in schemas.VALUE_COLUMNS]]


def price_lookup(store: DataFrame, symbol: str, interval: str, n: int = 500) -> DataFrame:
    """The n newest candles of one series, newest first, with ISO-8601 UTC text times and
    double prices. The series filter reaches the Parquet scan; the sort is a top-n."""
    rows = store.where((F.col("symbol") == symbol) & (F.col("interval") == interval))
    top = rows.orderBy(F.desc("timestamp")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("timestamp"))).cast("int")
    return top.select(rank.alias("rank"), *_price_columns())


def recent_prices(store: DataFrame, n: int = 500) -> DataFrame:
    """The n newest candles of every series. The per-series limit is applied on both sides
    of the shuffle, so at most n rows per series and map task are exchanged."""
    w = Window.partitionBy(*schemas.SERIES_KEY).orderBy(F.desc("timestamp"))
    ranked = store.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
    return ranked.select(*schemas.SERIES_KEY, F.col("rank").cast("int").alias("rank"), *_price_columns())


def _body(rows_col):
    objects = F.transform(F.array_sort(rows_col), lambda r: r["obj"])
    return F.to_json(objects, {"ignoreNullFields": "false"})


def _entry():
    return F.struct(F.col("rank"), F.struct(*[F.col(c) for c in PRICE_FIELDS]).alias("obj"))


def price_document(lookup: DataFrame, symbol: str, interval: str) -> DataFrame:
    """One row: the series and its JSON array of price objects, newest first; '[]' if empty."""
    agg = lookup.agg(_body(F.collect_list(_entry())).alias("body"))
    return agg.select(F.lit(symbol).alias("symbol"), F.lit(interval).alias("interval"), "body")


def price_documents(recent: DataFrame) -> DataFrame:
    """One JSON price document per series (at most n objects each, so groups are bounded)."""
    return recent.groupBy(*schemas.SERIES_KEY).agg(_body(F.collect_list(_entry())).alias("body"))
