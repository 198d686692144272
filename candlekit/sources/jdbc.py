"""Candle store and offset table in a relational database, read and written over JDBC.

Reads are split into parallel range scans on the surrogate key, so a large store is read by
many tasks instead of one connection; the new-rows bound is passed as a predicate so the
database filters before sending rows.
"""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.functions.timefmt import as_instant


def _reader(spark, url, properties):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_store(spark, url: str, table: str = "market_candles", properties=None, partitions: int = 64,
               bounds=None) -> DataFrame:
    """The candle store as a DataFrame, read in ``partitions`` parallel id ranges.

    ``bounds`` is (lowest id, highest id); by default it is asked from the database first.
    """
    if bounds is None:
        bounds = _reader(spark, url, properties).option(
            "query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}").load().first()
    lo, hi = bounds[0], bounds[1]
    reader = _reader(spark, url, properties).option("dbtable", table)
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", str(lo))
                  .option("upperBound", str(hi)).option("numPartitions", str(partitions)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CANDLES.fields])


def read_new_store_rows(spark, url: str, after, table: str = "market_candles", properties=None,
                        partitions: int = 64) -> DataFrame:
    """Stored rows strictly later than ``after``; the bound reaches the database as a filter."""
    return read_store(spark, url, table, properties, partitions).where(
        F.col("timestamp") > F.lit(as_instant(after)))


def read_offsets(spark, url: str, table: str = "spark_job_offsets", properties=None) -> DataFrame:
    """The offset table with the offset log's columns (series columns null when absent)."""
    df = _reader(spark, url, properties).option("dbtable", table).load()
    cols = []
    for f in schemas.JOB_OFFSETS.fields:
        cols.append((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_store(df: DataFrame, url: str, table: str = "market_candles", properties=None) -> None:
    """Append candles to the store table; the table's own unique key stays the final guard."""
    writer = df.select(*schemas.CANDLE_COLUMNS).write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
