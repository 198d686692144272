"""Keep one row per key, chosen by an ordering, as an aggregate.

``min_by`` over a struct is evaluated with partial aggregation on the map side, so a key that
holds a large share of all rows (heavily replayed copies) is collapsed before the shuffle
instead of being sorted inside one task, which a ``row_number`` window would do.
"""

from pyspark.sql import DataFrame, Window, functions as F

from candlekit import schemas


def first_per_key(df: DataFrame, keys, order, count_as=None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are least; column order kept.

    ``count_as`` names an optional column holding how many rows shared the key.
    """
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*rest), F.struct(*order)).alias("_kept")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def newest_timestamps(landed: DataFrame, n: int) -> DataFrame:
    """Landed rows of each series' ``n`` newest distinct timestamps, copies included.

    Spark applies the rank limit in every map task, so older history is never shuffled.
    """
    rank = F.dense_rank().over(Window.partitionBy(*schemas.SERIES_KEY).orderBy(F.desc("timestamp")))
    return landed.select("*", rank.alias("_rk")).where(F.col("_rk") <= n).drop("_rk")


def dedupe_landed(landed: DataFrame, count_as=None) -> DataFrame:
    """One landed candle per natural key; when a key has several ids the smallest wins.

    Landed rows with equal ids are exact copies, so they are first collapsed by a
    buffer-free hash aggregate that combines copies on the map side. The survivors are then
    clustered by series; the tie-break between different ids of one key and any later
    per-series window (the indicators) reuse that clustering and its sort, so the whole
    chain costs two exchanges and one sort.
    """
    cols = landed.columns
    if count_as:
        distinct = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    else:
        distinct = landed.dropDuplicates()
    by_key = Window.partitionBy(*schemas.NATURAL_KEY)
    ranked = distinct.repartition(*schemas.SERIES_KEY).select(
        *cols,
        F.row_number().over(by_key.orderBy("id")).alias("_rn"),
        *([F.sum("_n").over(by_key).alias(count_as)] if count_as else []),
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")
