"""Metrics, report and streaming jobs on copies of the generated tables."""

import os

import pytest

from pyspark.sql import Window, functions as F

from candlekit import schemas
from candlekit.plans import reporting
from candlekit.plans.store import rollup_bars
from candlekit.sources.tables import append_partitioned, read_path, read_table, table_path
from candlekit.streaming import aggregates, metrics as stream_metrics
from oracle import norm, same


def _landing(spark, tables, path):
    append_partitioned(read_table(spark, tables, "bronze_candles"), path)


def _rows(df, cols):
    return {tuple(norm(r[c]) for c in schemas.NATURAL_KEY): tuple(r[c] for c in cols) for r in df.collect()}


def _assert_same(got, exp):
    assert set(got) <= set(exp)
    for k, v in got.items():
        assert all(same(a, b) for a, b in zip(v, exp[k])), (k, v, exp[k])


def _files_in_order(spark, df, order, folder, files=4):
    ranked = df.withColumn("_slice", F.ntile(files).over(Window.orderBy(*order)))
    for i in range(1, files + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def _candles(spark, rows):
    """One candle per (id, symbol, minute, close)."""
    rows = spark.createDataFrame(rows, "id long, symbol string, minute long, close double")
    return rows.select("id", "symbol", F.lit("1m").alias("interval"), F.timestamp_seconds(F.col("minute") * 60).alias("timestamp"),
                       *[F.col("close").cast(schemas.PRICE).alias(c) for c in schemas.VALUE_COLUMNS])


def test_streaming_metrics_keep_the_smaller_id_of_a_key_that_arrives_again(spark, workdir):
    ids = {"smaller": (5, 3), "equal": (5, 5), "greater": (5, 7), "had none": (None, 4), "has none": (5, None), "no ids": (None, None)}
    for n in (0, 1):
        stream_metrics.metrics_batch(spark, _candles(spark, [(v[n], s, 1, n + 1.0) for s, v in ids.items()]), n, f"{workdir}/state",
                                     f"{workdir}/mlog", f"{workdir}/alog")
    got = {r.symbol: int(r.close) for r in stream_metrics.current_metrics(spark, f"{workdir}/mlog").collect()}
    assert got == {"smaller": 2, "equal": 1, "greater": 1, "had none": 2, "has none": 1, "no ids": 2}
    assert spark.read.parquet(f"{workdir}/state").count() == 9


def test_streaming_metrics_read_a_batch_twice_at_most(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    for n in (0, 1):
        rows = _candles(spark, [(100 * n + i, f"S{i % 5}", 20 * n + i // 5, 1.0 + i) for i in range(100)])
        stream_metrics.metrics_batch(spark, rows.mapInArrow(counted, rows.schema), n, f"{workdir}/state", f"{workdir}/mlog", f"{workdir}/alog")
    assert read.value <= 2 * 200


def test_streaming_rollup_equals_batch(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    store = read_table(spark, tables, "market_candles")
    _files_in_order(spark, store, [F.xxhash64("id")], f"{workdir}/src")
    aggregates.streaming_rollup_bars(spark, f"{workdir}/src", f"{workdir}/updates", f"{workdir}/ckpt")
    schema = ("symbol string, interval string, timestamp timestamp, open decimal(20,8), high decimal(20,8), "
              "low decimal(20,8), close decimal(20,8), volume decimal(20,8), minutes long, batch_id long")
    got = aggregates.current_updates(spark, f"{workdir}/updates", schema, schemas.NATURAL_KEY)
    cols = [*schemas.VALUE_COLUMNS, "minutes"]
    exp = rollup_bars(spark, tables).where(F.col("interval") == "1h")
    assert _rows(got, cols) == _rows(exp, cols)


def test_stream_landing_survives_restart(spark, data_root, workdir):
    from candlekit.streaming import landing

    tables = f"{data_root}/sf0.001"
    bronze = read_table(spark, tables, "bronze_candles")
    append_partitioned(bronze, f"{workdir}/landing")
    store = read_table(spark, tables, "market_candles")
    ranked = store.withColumn("_slice", F.ntile(4).over(Window.orderBy("id")))
    for i in (1, 2):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(f"{workdir}/src")
    landing.stream_load_candles(spark, f"{workdir}/src", f"{workdir}/landing", f"{workdir}/ckpt")
    for i in (3, 4):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(f"{workdir}/src")
    landing.stream_load_candles(spark, f"{workdir}/src", f"{workdir}/landing", f"{workdir}/ckpt")
    landed = read_path(spark, f"{workdir}/landing", schemas.CANDLES)
    added = landed.join(bronze.select(*schemas.NATURAL_KEY), schemas.NATURAL_KEY, "left_anti")
    expected = store.join(bronze.select(*schemas.NATURAL_KEY), schemas.NATURAL_KEY, "left_anti")
    assert sorted(r["id"] for r in added.collect()) == sorted(r["id"] for r in expected.collect())


def test_refresh_twice_adds_nothing(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    read_table(spark, tables, "market_candles").write.parquet(f"{workdir}/store")
    read_table(spark, tables, "job_offsets").write.parquet(f"{workdir}/offsets")
    _landing(spark, tables, f"{workdir}/landing")
    paths = {"feed": table_path(tables, "feed_payloads"), "store": f"{workdir}/store",
             "offsets": f"{workdir}/offsets", "landing": f"{workdir}/landing", "metrics": f"{workdir}/metrics",
             "reports": f"{workdir}/reports", "markdown": f"{workdir}/markdown",
             "quarantine": f"{workdir}/quarantine", "ingest_counts": f"{workdir}/counts"}

    def sizes():
        return [read_path(spark, paths[n], s).count() for n, s in
                (("store", schemas.CANDLES), ("landing", schemas.CANDLES), ("reports", schemas.REPORTS))]

    first = reporting.hourly_refresh(spark, paths, f"{workdir}/run1", as_of="2025-03-10T00:30:00Z").collect()
    after_first = sizes()
    second = reporting.hourly_refresh(spark, paths, f"{workdir}/run2", as_of="2025-03-10T00:30:00Z").collect()
    assert sizes() == after_first
    assert first == second and first[0]["date"] == "2025-03-10"
