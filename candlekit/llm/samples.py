"""Bounded samples of labelled rows for training."""

from pyspark.sql import Window
from pyspark.sql import functions as F


def label_totals(rows, label, key):
    """For each label its number of different values of ``key`` and its number of rows; copies are merged before the shuffle."""
    merged = rows.groupBy(label, F.xxhash64(key).alias("_place")).agg(F.count(F.lit(1)).alias("_copies"))
    return {r[0]: (r[1], r[2]) for r in merged.groupBy(label).agg(F.count(F.lit(1)), F.sum("_copies")).collect()}


def sample_per_label(rows, label, key, size, totals=None, spare=4):
    """At most ``size`` rows of each label with different values of ``key``, chosen by a hash of the key.

    Rows are thinned to about ``spare * size`` different keys of each label where they are read, and copies are
    merged before the shuffle, so no task gets a label's rows as a whole. Labels must be few and not null;
    ``totals`` may give their numbers of different keys, which are counted otherwise.
    """
    totals = totals or {k: different for k, (different, _) in label_totals(rows, label, key).items()}
    if not totals:
        return rows
    place = F.xxhash64(key)
    total = F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col(label)]
    thinned = rows.where((place / F.lit(2.0**64) + 0.5) * total < spare * size)
    rank = F.row_number().over(Window.partitionBy(label).orderBy(place, key))
    return thinned.dropDuplicates([label, key]).withColumn("rank", rank).where(F.col("rank") <= size).drop("rank")
