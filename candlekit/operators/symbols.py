"""Reconciling the hand-maintained symbol list with the symbols that actually trade."""

from pyspark.sql import Column, DataFrame, functions as F


def normal_form(symbol: Column) -> Column:
    """Trimmed, upper case, '/' replaced by '-'."""
    return F.replace(F.upper(F.regexp_replace(symbol, r"(?U)^\s+|\s+$", "")), F.lit("/"), F.lit("-"))


def symbol_coverage(store: DataFrame, listing: DataFrame) -> DataFrame:
    """Per traded symbol: series, candles, first and last time, and the listing's name and
    active flag for exactly that text (smallest id when listed twice)."""
    stats = store.groupBy("symbol").agg(
        F.count_distinct("interval").alias("series"), F.count(F.lit(1)).alias("candles"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    listed = listing.groupBy("symbol").agg(F.min_by(F.struct("name", "active"), "id").alias("entry"))
    joined = stats.join(listed, "symbol", "left")
    return joined.select("symbol", "series", "candles", "first_ts", "last_ts",
                         F.col("entry").isNotNull().alias("listed"), F.col("entry.name").alias("name"),
                         F.col("entry.active").alias("active"))


def listed_once(listing: DataFrame) -> DataFrame:
    """The listing with one row per normal form: its least id, and the first known name and active flag in order of id."""
    def first(name):
        known = F.when(F.col(name).isNotNull(), F.struct("id", name))
        return F.min(known)[name].alias(name)

    return listing.withColumn("symbol", normal_form(F.col("symbol"))).where("symbol IS NOT NULL").groupBy("symbol").agg(
        F.min("id").alias("id"), first("name"), first("active"))


def traded_symbols(store: DataFrame) -> DataFrame:
    """The normal form of every symbol that has candles."""
    return store.select("symbol").distinct().select(normal_form(F.col("symbol")).alias("symbol")).dropna().distinct()


def symbol_mismatches(store: DataFrame, listing: DataFrame) -> DataFrame:
    """Texts of either side without an exact partner, with the least text of the other side
    that shares their normal form. Each side is reduced to one row per normal form before
    the join, so no pairs are enumerated."""
    traded = store.select("symbol").distinct()
    listed = listing.select("symbol").distinct()

    def side(own, other, label):
        lonely = own.join(other, "symbol", "left_anti")
        near = other.groupBy(normal_form(F.col("symbol")).alias("nf")).agg(F.min("symbol").alias("near_match"))
        return lonely.join(near, normal_form(lonely["symbol"]) == near["nf"], "left").select(
            F.lit(label).alias("side"), lonely["symbol"], "near_match")

    return side(traded, listed, "unlisted").unionByName(side(listed, traded, "untraded"))
