"""The append-only offset log: current offsets per job and series, and offset-based selection.

The log is only ever appended to; the current offset of a job and scope is the greatest
value among its rows, so replays, repeats and out-of-order rows are harmless. A series
without a row has never been loaded and starts from the epoch.
"""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.functions.timefmt import epoch_timestamp

LOAD_JOB = "process_candles"


def current_offsets(log: DataFrame) -> DataFrame:
    """One row per job and scope (null series = job-wide) with its greatest offset."""
    return log.groupBy("job_name", "symbol", "interval").agg(
        F.max("last_processed_ts").alias("last_processed_ts"), F.count(F.lit(1)).alias("entries"))


def series_offsets(log: DataFrame, job: str = LOAD_JOB) -> DataFrame:
    """Per-series offsets of one job; job-wide rows (null symbol or interval) are ignored."""
    return (
        log.where((F.col("job_name") == job) & F.col("symbol").isNotNull() & F.col("interval").isNotNull())
        .groupBy(*schemas.SERIES_KEY).agg(F.max("last_processed_ts").alias("offset"))
    )


def global_offset(log: DataFrame, job: str = LOAD_JOB):
    """The greatest offset of a job over all its rows, any scope, as a scalar column."""
    return log.where(F.col("job_name") == job).agg(F.max("last_processed_ts")).scalar()


def with_offsets(candles: DataFrame, log: DataFrame, job: str = LOAD_JOB) -> DataFrame:
    """Attach each candle's series offset (epoch when the series has none) as ``offset``.

    The offsets side holds one row per series; Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    offs = series_offsets(log, job)
    return candles.join(offs, schemas.SERIES_KEY, "left").withColumn(
        "offset", F.coalesce(F.col("offset"), epoch_timestamp()))


def seeded_offsets(store: DataFrame, log: DataFrame, job: str = LOAD_JOB) -> DataFrame:
    """Every stored series with its offset for ``job``, seeding the epoch where none exists."""
    series = store.select(*schemas.SERIES_KEY).distinct()
    offs = series_offsets(log, job)
    return series.join(offs, schemas.SERIES_KEY, "left").select(
        F.lit(job).alias("job_name"), *schemas.SERIES_KEY,
        F.coalesce(F.col("offset"), epoch_timestamp()).alias("last_processed_ts"),
        F.col("offset").isNull().alias("seeded"))


def after_offsets(store: DataFrame, log: DataFrame, job: str = LOAD_JOB, lookback_micros: int = 0) -> DataFrame:
    """Stored candles strictly later than their series' offset minus ``lookback_micros``."""
    bound = F.unix_micros("offset") - F.lit(lookback_micros)
    return with_offsets(store, log, job).where(F.unix_micros("timestamp") > bound)


def not_landed(candles: DataFrame, landed: DataFrame) -> DataFrame:
    """Candles whose natural key is absent from the landing table."""
    keys = landed.select(*schemas.NATURAL_KEY)
    return candles.join(keys, schemas.NATURAL_KEY, "left_anti")


def high_water_marks(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*schemas.SERIES_KEY).agg(F.max("timestamp").alias("mark"),
                                                 F.count(F.lit(1)).alias("new_rows"))


def commit_rows(landed_after: DataFrame, loaded: DataFrame, job: str = LOAD_JOB) -> DataFrame:
    """Offset rows to append after a load: per loaded series, its greatest landed timestamp
    (over previously landed rows and the new ones together).

    Landed rows are reduced to one per series before the join, so they are not shuffled. Spark
    moves the join below that by itself where the loaded series are few enough to broadcast."""
    loaded_series = loaded.select(*schemas.SERIES_KEY).distinct()
    marks = landed_after.groupBy(*schemas.SERIES_KEY).agg(F.max("timestamp").alias("last_processed_ts")).join(
        loaded_series, schemas.SERIES_KEY, "left_semi")
    return marks.select(F.lit(job).alias("job_name"), *schemas.SERIES_KEY, "last_processed_ts")


def landing_reconcile(store: DataFrame, landed: DataFrame) -> DataFrame:
    """Keys whose landing state is not the stored row: missing, extra or differing.

    Landed copies are collapsed to distinct rows before the comparison, and a key counts as
    'same' when any landed row equals the stored row in id and all five values.
    """
    counts = landed.groupBy(*schemas.NATURAL_KEY).agg(F.count(F.lit(1)).alias("landed_rows"))
    distinct_landed = landed.dropDuplicates()
    cond = [distinct_landed[k] == store[k] for k in schemas.NATURAL_KEY] + [
        distinct_landed[c].eqNullSafe(store[c]) for c in ["id", *schemas.VALUE_COLUMNS]]
    matched = store.join(distinct_landed, cond, "left_semi").select(*schemas.NATURAL_KEY).withColumn(
        "_same", F.lit(True))
    stored = store.select(*schemas.NATURAL_KEY, F.col("id").alias("store_id"))
    both = stored.join(counts, schemas.NATURAL_KEY, "full_outer").join(matched, schemas.NATURAL_KEY, "left")
    status = (
        F.when(F.col("landed_rows").isNull(), "missing")
        .when(F.col("store_id").isNull(), "extra")
        .when(F.col("_same").isNull(), "differs")
    )
    return both.select(*schemas.NATURAL_KEY, status.alias("status"), "store_id", "landed_rows").where(
        F.col("status").isNotNull())
