"""Approximate queries against exact answers within their stated error bounds."""

import math

from pyspark.sql import functions as F

from candlekit.functions.timefmt import floor_to
from candlekit.plans import indicators, store
from candlekit.sources.tables import read_table


def test_return_quantiles_within_rank_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = {}
    for r in indicators.simple_returns(spark, tables).where(F.col("returns_1").isNotNull()).collect():
        exact.setdefault((r["symbol"], r["interval"]), []).append(r["returns_1"])
    got = indicators.approx_return_quantiles(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r["symbol"], r["interval"])])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


def test_active_symbols_within_five_percent(spark, data_root):
    tables = f"{data_root}/odd"
    s = read_table(spark, tables, "market_candles")
    exact = {r["hour"]: r["n"] for r in s.groupBy(floor_to(F.col("timestamp"), 3600).alias("hour")).agg(
        F.count_distinct("symbol").alias("n")).collect()}
    got = {r["hour"]: r["active"] for r in store.approx_active_symbols(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
