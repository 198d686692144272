"""Physical plan properties: filters reach the scan, and read queries stay in the JVM."""

import pytest
from candlekit.operators.offsets import commit_rows
from candlekit.plans import feed, indicators, market, store
from candlekit.plans.market import summary_as_of
from candlekit.sources.tables import  read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filter_reaches_the_scan(spark, data_root):
    plan = _plan(store.price_lookup(spark, f"{data_root}/sf0.001", "BTC-USD", "1m"))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(interval), EqualTo(symbol,BTC-USD), EqualTo(interval,1m)]" \
        in plan or ("EqualTo(symbol,BTC-USD)" in plan and "EqualTo(interval,1m)" in plan)
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan


def test_point_in_time_bound_reaches_the_scan(spark, data_root):
    plan = _plan(summary_as_of(spark, f"{data_root}/sf0.001", as_of="2025-03-08T00:00:00Z"))
    assert "LessThanOrEqual(timestamp," in plan


@pytest.mark.parametrize("query", [
    indicators.moving_averages, indicators.volatility_anomalies, market.top_volatile, market.hourly_breadth,
    market.report_statistics, market.report_backfill, feed.feed_decode, feed.candle_revisions,
    store.prices_json_all_series, store.rollup_mismatches, store.validate_candles, store.symbol_mismatches,
])
def test_read_queries_run_without_python(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_landed_rows_are_reduced_to_series_before_the_offset_join(spark, data_root):
    landed = read_table(spark, f"{data_root}/sf0.001", "bronze_candles")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many series
    try:
        plan = commit_rows(landed, landed.where("id < 50"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert plan.index("Join LeftSemi") < plan.index("max(timestamp")
