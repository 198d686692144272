"""Jobs that mend stored history: fill gaps from the exchange, replace bars that were stored before
their bucket closed, and bring the landing table back in line with the store.

Corrections are found from the tables themselves, so a run that stopped halfway is finished by the next
one: the table that a correction is found in is always written last. Stored rows are changed by
replacing the partitions (symbol, interval) of the series concerned; other series are not touched.
"""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.operators import feed as feed_ops
from candlekit.operators import offsets as offset_ops
from candlekit.operators.dedup import first_per_key
from candlekit.operators.quality import gap_requests, series_gaps
from candlekit.plans.ingest import INGEST_COLUMNS
from candlekit.plans.metrics_jobs import metrics_of
from candlekit.sources.tables import append_candles, append_rows, has_partitions, read_or_empty, read_path, replace_partitions, stage_numbered


def backfill_gaps(spark, store_path, run_dir, ask) -> DataFrame:
    """Request the candles missing inside every stored series and append them; returns them without ids.

    ``ask`` takes the requests (symbol, interval, start, end; at most 300 buckets each) and returns one row for each:
    symbol, interval, start, fetched_at and payload, a response body like those of the feed. If it
    raises, or a request has no usable answer, the job fails before the store is changed. Candles outside
    the requested times are ignored, and stored rows never change.
    """
    store = read_path(spark, store_path, schemas.CANDLES)
    gap_requests(series_gaps(store)).write.mode("errorifexists").parquet(f"{run_dir}/requests")
    requests = spark.read.parquet(f"{run_dir}/requests")
    answers = ask(requests).select(*schemas.SERIES_KEY, "start", "fetched_at", "payload")
    landed = stage_numbered(answers, f"{run_dir}/responses", "fetch_id", 0)
    classified = feed_ops.classify_payloads(landed)
    unanswered = requests.join(classified.where("reason IS NULL"), [*schemas.SERIES_KEY, "start"], "left_anti")
    failed = unanswered.select(*schemas.SERIES_KEY, "start").first()
    if failed is not None:
        raise RuntimeError(f"no usable answer for {failed.symbol} {failed.interval} from {failed.start}")
    asked = landed.select("fetch_id", *schemas.SERIES_KEY, "start").join(requests, [*schemas.SERIES_KEY, "start"]).select("fetch_id", "start", "end")
    inside = feed_ops.decode_bars(classified).join(asked, "fetch_id").where("timestamp BETWEEN start AND end").drop("start", "end")
    greatest = store.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    found = stage_numbered(feed_ops.dedupe_feed(inside).select(*INGEST_COLUMNS), f"{run_dir}/new_rows", "id", greatest)
    append_candles(found.select(*schemas.CANDLE_COLUMNS), store_path)
    return found.select(*INGEST_COLUMNS)


def frozen_bars(feed: DataFrame, store: DataFrame) -> DataFrame:
    """Stored candles that differ from their final values in the feed: the new values, the old close and the old volume."""
    final = feed_ops.final_versions(feed_ops.decode_feed(feed))
    stored = store.select("id", *schemas.NATURAL_KEY, F.struct(*schemas.VALUE_COLUMNS).alias("old"))
    values = F.struct(*schemas.VALUE_COLUMNS)
    return stored.join(final, schemas.NATURAL_KEY).where(~values.eqNullSafe(F.col("old"))).select(
        *schemas.CANDLE_COLUMNS, F.col("old.close").alias("old_close"), F.col("old.volume").alias("old_volume"))


def _of_series(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows of the series that ``changed`` has rows of."""
    return rows.join(changed.select(*schemas.SERIES_KEY).distinct(), schemas.SERIES_KEY, "left_semi")


def _replace_series(rows: DataFrame, path, staged) -> None:
    """Replace whole series of a table; rows are staged first, since they may come from the same table."""
    rows.write.mode("errorifexists").parquet(staged)
    replace_partitions(read_path(rows.sparkSession, staged, rows.schema), path)


def _with_values(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Candles with the values of ``corrections``, matched by id."""
    new = corrections.select("id", F.struct(*schemas.VALUE_COLUMNS).alias("new"))
    return rows.join(new, "id", "left").select(
        "id", *schemas.NATURAL_KEY, *(F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).alias(c) for c in schemas.VALUE_COLUMNS))


def correct_frozen_bars(spark, feed_path, store_path, landing_path, metrics_path, run_dir) -> DataFrame:
    """Give stored candles the final values that the feed delivered later; returns the corrected rows.

    Landed copies and the metrics of their series follow. The store must be partitioned by symbol and interval,
    as the landing table is. It is written last: after a stop, the next run finds the same corrections.
    """
    if not has_partitions(spark, store_path):
        raise ValueError(f"{store_path} is not partitioned by symbol and interval")
    store = read_path(spark, store_path, schemas.CANDLES)
    frozen_bars(read_path(spark, feed_path, schemas.FEED_PAYLOADS), store).write.mode("errorifexists").parquet(f"{run_dir}/corrections")
    corrections = spark.read.parquet(f"{run_dir}/corrections")
    if not corrections.isEmpty():
        landed = read_or_empty(spark, landing_path, schemas.CANDLES)
        _replace_series(_with_values(_of_series(landed, corrections), corrections), landing_path, f"{run_dir}/landed")
        replace_partitions(metrics_of(_of_series(read_path(spark, landing_path, schemas.CANDLES), corrections)), metrics_path, clustered=True)
        _replace_series(_with_values(_of_series(store, corrections), corrections), store_path, f"{run_dir}/stored")
    return corrections


def _repaired(store: DataFrame, landed: DataFrame) -> DataFrame:
    """Every key of both tables with the row that should be landed, the number of landed rows and whether that changes anything."""
    row = F.struct("id", *schemas.VALUE_COLUMNS)
    stored = first_per_key(store, schemas.NATURAL_KEY, ["id"]).select(*schemas.NATURAL_KEY, row.alias("stored"))
    held = landed.groupBy(*schemas.NATURAL_KEY).agg(F.min_by(row, "id").alias("held"), F.count(F.lit(1)).alias("landed_rows"))
    both = stored.join(held, schemas.NATURAL_KEY, "full_outer").withColumn("right", F.coalesce("stored", "held"))
    same = (F.col("landed_rows") == 1) & F.col("held").eqNullSafe(F.col("right"))
    return both.select("right.id", *schemas.NATURAL_KEY, *(f"right.{c}" for c in schemas.VALUE_COLUMNS),
                       F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"), (~F.coalesce(same, F.lit(False))).alias("changed"))


def repair_landing(spark, store_path, offsets_path, landing_path, metrics_path, run_dir) -> DataFrame:
    """Make the landing table hold each key of the store or the landing table once, with the stored row where there is one.

    Returns the rows that were missing, repeated or different, with ``landed_rows``, how often their key was landed.
    Series without such rows are not written. Metrics follow, then offsets that cover the landed rows are appended.
    The landing table is written last but for the offsets, so a stopped run is repeated by the next.
    """
    store, landed = read_path(spark, store_path, schemas.CANDLES), read_or_empty(spark, landing_path, schemas.CANDLES)
    repaired = _repaired(store, landed)
    repaired.where("changed").drop("changed").write.mode("errorifexists").parquet(f"{run_dir}/changed")
    changed = spark.read.parquet(f"{run_dir}/changed")
    if not changed.isEmpty():
        _repaired(_of_series(store, changed), _of_series(landed, changed)).select(*schemas.CANDLE_COLUMNS).write.mode(
            "errorifexists").parquet(f"{run_dir}/landed")
        rows = read_path(spark, f"{run_dir}/landed", schemas.CANDLES)
        replace_partitions(metrics_of(rows), metrics_path, clustered=True)
        replace_partitions(rows, landing_path)
    # offsets may trail landed rows after a stop between the two writes too, so all series are looked at
    log = read_or_empty(spark, offsets_path, schemas.JOB_OFFSETS)
    marks = offset_ops.high_water_marks(read_or_empty(spark, landing_path, schemas.CANDLES))
    behind = offset_ops.with_offsets(marks, log).where("mark > offset").select(
        F.lit(offset_ops.LOAD_JOB).alias("job_name"), *schemas.SERIES_KEY, F.col("mark").alias("last_processed_ts"))
    behind.write.mode("errorifexists").parquet(f"{run_dir}/offsets")
    append_rows(read_path(spark, f"{run_dir}/offsets", schemas.JOB_OFFSETS), offsets_path)
    return changed
