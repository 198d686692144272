"""Stream sources, run helpers and keyed append-only sinks."""

from pyspark.sql import DataFrame, functions as F

from candlekit.sources.tables import path_exists


def file_stream(spark, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files appearing in ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str):
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_by_batch(log: DataFrame, keys) -> DataFrame:
    """Current value per key of an append-only emission log: the row of the latest batch.

    The log is the keyed sink: a later emission replaces an earlier one for the same key,
    and a replayed batch writes the same values again."""
    rest = [c for c in log.columns if c not in keys]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest]))


def read_if_exists(spark, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
