"""Parquet tables read with declared schemas, and partitioned writers.

A table lives either in a single Parquet file or in a folder of partition directories
(``symbol=.../interval=...``). Both are read with the table's declared schema, so partition
values stay exact strings and added columns can be discovered on request.
"""

from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas

# Rows per written file; keeps files bounded when a single series is very large.
MAX_RECORDS_PER_FILE = 5_000_000
# Width of the time slice that spreads one series over several write tasks.
WRITE_SLICE_SECONDS = 7 * 86_400


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark, base_dir: str, name: str) -> DataFrame:
    """Read a named table from a folder of tables with its declared schema."""
    return read_path(spark, table_path(base_dir, name), schemas.TABLE_SCHEMAS[name])


def read_path(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_merged(spark, path: str, schema) -> DataFrame:
    """Read a partitioned table whose later partitions may carry added columns.

    The union of all file schemas is discovered first; the declared columns keep their
    declared types (partition keys stay strings) and added columns keep theirs. A table
    without rows, or not written yet, is empty.
    """
    stored = read_or_empty(spark, path, schema)
    if stored.isEmpty():
        return stored
    discovered = (
        spark.read.option("mergeSchema", "true")
        .option("basePath", path)
        .parquet(path)
        .schema
    )
    from pyspark.sql import types as T

    declared = {f.name for f in schema.fields}
    merged = T.StructType(list(schema.fields) + [f for f in discovered.fields if f.name not in declared])
    return spark.read.schema(merged).option("mergeSchema", "true").parquet(path)


def _write_slice(df: DataFrame) -> DataFrame:
    """Cluster rows by series and a coarse time slice so that each write task owns a few
    series-slices: few files per partition, and a hot series still spreads over tasks."""
    slice_col = F.floor(F.unix_seconds("timestamp") / WRITE_SLICE_SECONDS)
    return df.repartition("symbol", "interval", slice_col).sortWithinPartitions("symbol", "interval", "timestamp")


def append_partitioned(df: DataFrame, path: str, clustered=False) -> None:
    """Append rows to a table partitioned by symbol and interval."""
    (
        (df if clustered else _write_slice(df)).write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*schemas.SERIES_KEY)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_cols=tuple(schemas.SERIES_KEY), clustered=False) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay untouched.

    ``clustered`` says the rows are already hash-clustered by series and sorted by time (the
    output of a per-series window), so they are written as they are, without a shuffle.
    """
    if clustered:
        writer_df = df
    elif "timestamp" in df.columns and list(partition_cols) == schemas.SERIES_KEY:
        writer_df = _write_slice(df)
    else:
        writer_df = df.repartition(*partition_cols)
    (
        writer_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned table."""
    df.write.mode("append").parquet(path)


def append_candles(df: DataFrame, path: str) -> None:
    """Append candles to a store in the layout that it has: by symbol and interval, or plain."""
    append_partitioned(df, path) if has_partitions(df.sparkSession, path) else append_rows(df, path)


def stage_numbered(rows: DataFrame, path: str, name: str, above: int) -> DataFrame:
    """Write rows to a new folder and return them with a number column ``name``: consecutive, from ``above`` + 1.

    Each task numbers its own rows and the counts of the tasks before it are added on reading,
    so no task sees all rows, and reading again gives the same numbers.
    """
    part = F.spark_partition_id()
    placed = rows.select(part.alias("_part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_row"), "*")
    placed.write.mode("errorifexists").parquet(path)
    staged = read_path(rows.sparkSession, path, placed.schema)
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return staged.join(starts, "_part").select((F.col("_start") + F.col("_row") + (above + 1)).alias(name), *rows.columns)


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def has_partitions(spark, path: str) -> bool:
    """Whether a table lies in folders by symbol and interval."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/symbol=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def read_or_empty(spark, path: str, schema) -> DataFrame:
    """Read a table that may not have been written yet."""
    if path_exists(spark, path):
        return read_path(spark, path, schema)
    return spark.createDataFrame([], schema)
