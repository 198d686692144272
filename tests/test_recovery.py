"""Tables stay whole after stopped runs, mixed jobs and repeated stages."""

import json

from candlekit import cli, schemas
from candlekit.plans import reporting
from candlekit.sources.tables import  read_path, stage_numbered
from helpers import  candles_df


def _stored(spark, workdir, rows, offsets=()):
    candles_df(spark, rows).write.mode("overwrite").parquet(f"{workdir}/store")
    spark.createDataFrame(list(offsets), schemas.JOB_OFFSETS).write.mode("overwrite").parquet(f"{workdir}/offsets")


def _paths(workdir):
    return f"{workdir}/store", f"{workdir}/offsets", f"{workdir}/landing"


def _same_rows(left, right):
    left, right = (df.select(*schemas.METRICS_COLUMNS) for df in (left, right))
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_report_without_metrics_counts_nothing(spark, workdir):
    row = reporting.generate_report(spark, f"{workdir}/none", f"{workdir}/reports", f"{workdir}/markdown", f"{workdir}/run", "2025-01-02").first()
    assert (row["date"], row["total_stocks"], row["avg_volatility"]) == ("2025-01-02", 0, None)


def test_numbers_are_consecutive_over_partitions(spark, workdir):
    rows = spark.range(1000).repartition(7).withColumnRenamed("id", "value")
    numbered = stage_numbered(rows, f"{workdir}/staged", "id", 41)
    assert sorted(r["id"] for r in numbered.collect()) == list(range(42, 1042))
    assert numbered.exceptAll(numbered).isEmpty()


def test_fetched_responses_go_through_the_refresh(spark, workdir):
    def exchange(symbol, interval, seconds):
        # made-up answer for the test
        return json.dumps([[1740960000 + i * seconds, 1, 3, 2, 2.5, 10] for i in range(3)])

    fetch = ["fetch", "--feed", f"{workdir}/feed", "--url", "none", "--work", f"{workdir}/work"]
    cli.main([*fetch, "--series", "BTC-USD", "1m", "--series", "ETH-USD", "1h"], exchange)
    cli.main(fetch, exchange)
    feed = read_path(spark, f"{workdir}/feed", schemas.FEED_PAYLOADS).collect()
    assert sorted(r["fetch_id"] for r in feed) == [1, 2, 3, 4]
    folders = [x for name in ("feed", "store", "offsets", "landing", "metrics", "reports", "markdown", "work") for x in (f"--{name}", f"{workdir}/{name}")]
    spark.createDataFrame([], schemas.CANDLES).write.parquet(f"{workdir}/store")
    cli.main(["refresh", *folders])
    assert read_path(spark, f"{workdir}/metrics", schemas.METRICS).count() == 6
