"""One clean symbol table from the hand-maintained list and the symbols that trade."""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.operators.symbols import listed_once, traded_symbols
from candlekit.sources.tables import read_path, stage_numbered

COLUMNS = ["id", "symbol", "name", "active", "traded"]


def build_symbol_table(spark, listing_path, store_path, table_path, run_dir) -> DataFrame:
    """Write a symbol table that holds each symbol once, under its normal form, and return it.

    Listed symbols keep their least id; traded ones that the list lacks get ids above all others and
    count as active. The result can take the list's place in the next run, which then changes nothing.
    """
    listing = read_path(spark, listing_path, schemas.SYMBOLS)
    traded = traded_symbols(read_path(spark, store_path, schemas.CANDLES)).withColumn("traded", F.lit(True))
    merged = listed_once(listing).join(traded, "symbol", "full_outer").withColumns(
        {"active": F.coalesce("active", F.lit(True)), "traded": F.coalesce("traded", F.lit(False))})
    greatest = listing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = stage_numbered(merged.where("id IS NULL").drop("id"), f"{run_dir}/new_symbols", "id", greatest)
    merged.where("id IS NOT NULL").select(COLUMNS).unionByName(added.select(COLUMNS)).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)
