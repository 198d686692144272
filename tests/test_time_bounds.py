"""Time bounds and odd response bodies: nothing is lost or stored twice."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.operators import feed as ops
from candlekit.plans import ingest

LOAD_IN_THE_REPEATED_HOUR = """
import sys, time
time.mktime((2025, 1, 15, 12, 0, 0, 0, 0, -1))  # a winter time, which the C library remembers
from pyspark.sql import functions as F
from candlekit import schemas
from candlekit.plans.load import process_candles
from candlekit.session import build_session
spark, folder = build_session("local[2]", shuffle_partitions=2), sys.argv[1]
start = 1762061400  # 2025-11-02 05:30 UTC
series = [F.lit("A-USD").alias("symbol"), F.lit("1m").alias("interval")]
values = [F.lit(1).cast("decimal(20,8)").alias(c) for c in schemas.VALUE_COLUMNS]
at = F.timestamp_seconds(F.lit(start) + 60 * F.col("id")).alias("timestamp")
spark.range(1, 90).select("id", *series, at, *values).write.parquet(f"{folder}/store")
spark.range(1).select(F.lit("process_candles").alias("job_name"), *series, F.timestamp_seconds(F.lit(start)).alias("last_processed_ts")).write.parquet(f"{folder}/offsets")
runs = [process_candles(spark, f"{folder}/store", f"{folder}/offsets", f"{folder}/landing", f"{folder}/run{i}").count() for i in (1, 2)]
marks = spark.read.parquet(f"{folder}/landing/_load_commits").count()
print("landed", *runs, marks)
"""


def test_load_across_the_end_of_daylight_saving_time(tmp_path):
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    done = subprocess.run([sys.executable, "-c", LOAD_IN_THE_REPEATED_HOUR, str(tmp_path)], env=env, capture_output=True, text=True)
    assert "landed 89 0 1" in done.stdout, done.stderr[-2000:]


def test_bodies_must_be_one_json_value_and_ingest_repeats_nothing(spark, tmp_path):
    # Response bodies are made up for this test, most of them broken.
    bar = "[1700000040, 1, 4, 2, 3, 5]"
    bodies = {1: f"[{bar}]", 2: f"[{bar}] oops", 3: f"[{bar}][{bar}]", 4: f"[{bar}]] x", 5: f" \n[{bar}]\n ", 6: "[[1700000040000, 1, 4, 2, 3, 5]]",
              7: "[[99999999999999999, 1, 4, 2, 3, 5]]", 8: '{"message": "busy"}'}
    at = dt.datetime(2023, 11, 15, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(i, "A-USD", "1m", at, b) for i, b in bodies.items()], schemas.FEED_PAYLOADS)
    reasons = {r.fetch_id: r.reason for r in ops.classify_payloads(feed).select("fetch_id", "reason").collect()}
    assert reasons == {1: None, 2: "not_json", 3: "not_json", 4: "not_json", 5: None, 6: None, 7: None, 8: "not_array"}
    seconds = {r.fetch_id: r.s for r in ops.decode_feed(feed).select("fetch_id", F.unix_seconds("timestamp").alias("s")).collect()}
    assert seconds == {1: 1700000040, 5: 1700000040, 6: 1700000040000, 7: None}
    feed.write.parquet(f"{tmp_path}/feed")
    stored = [ingest.ingest_candles(spark, f"{tmp_path}/feed", f"{tmp_path}/store", f"{tmp_path}/run{i}", f"{tmp_path}/quarantine", f"{tmp_path}/counts").count() for i in (1, 2)]
    assert stored == [2, 0] and spark.read.parquet(f"{tmp_path}/quarantine").count() == 4
