"""What the text generator is asked, how often, and what happens when requests or stages fail."""

import time
from collections import defaultdict

import pytest
from candlekit.plans import indicators, market
from candlekit.sources.feed_source import request_ranges, request_series
from candlekit.sources.tables import  read_table
from test_corrections import plain_rows


def noting(folder):
    """A generator that leaves one file per call and repeats the first line of its prompt."""

    def generate(prompt):
        import pathlib
        import uuid

        (pathlib.Path(folder) / uuid.uuid4().hex).write_text(prompt)
        return f"about {prompt.splitlines()[0]}"

    return generate


def test_one_call_per_report_with_the_figures_in_it(spark, sf001, tmp_path):
    row = market.report_narrative(spark, sf001, noting(str(tmp_path))).collect()
    prompts = [p.read_text() for p in tmp_path.iterdir()]
    figures = market.market_summary(spark, sf001).first()
    leaders = [r.symbol for r in market.top_volatile(spark, sf001).orderBy("rank").collect()]
    assert len(prompts) == len(row) == 1 and row[0].narrative == f"about {prompts[0].splitlines()[0]}"
    lines = prompts[0].splitlines()
    assert lines[:4] == [f"Total Stocks Analyzed: {figures.total_stocks}", f"Average Volatility: {figures.avg_volatility:.4f}",
                         f"Bullish Stocks: {figures.bullish_count}", f"Bearish Stocks: {figures.bearish_count}"]
    assert [line.split(":")[0][2:] for line in lines if line.startswith("- ")] == leaders
    assert market.analyst_prompt(spark, sf001).first().prompt == prompts[0]


def test_one_briefing_per_day_with_anomalies(spark, sf001, tmp_path):
    days = defaultdict(list)
    for r in plain_rows(indicators.volatility_anomalies(spark, sf001)):
        days[r["timestamp"].strftime("%Y-%m-%d")].append((r["symbol"], r["ratio"]))
    found = indicators.anomaly_briefing(spark, sf001, noting(str(tmp_path))).collect()
    assert {r.date for r in found} == set(days) and len(found) == len(list(tmp_path.iterdir()))
    for r in found:
        greatest = defaultdict(float)
        for symbol, ratio in days[r.date]:
            greatest[symbol] = max(greatest[symbol], ratio)
        top = sorted(greatest, key=lambda s: (-greatest[s], s))[:5]
        assert (r.candles, r.symbols, r.max_ratio, r.top_symbols) == (len(days[r.date]), len(greatest), max(greatest.values()), top)
        assert r.briefing.startswith(f"about On {r.date}, {r.candles} candles")
    assert all(r.briefing for r in indicators.anomaly_briefing(spark, sf001, lambda prompt: "").collect())


def test_a_slow_answer_fails_in_time(spark):
    def slow(symbol, interval, granularity):
        time.sleep(60)

    started = time.time()
    with pytest.raises(Exception, match="no answer within 1 seconds"):
        request_series(spark.createDataFrame([("A", "1m")], "symbol string, interval string"), slow, timeout=1).collect()
    assert time.time() - started < 40


def test_range_requests_carry_their_times(spark):
    ranges = spark.sql("SELECT 'A' AS symbol, '5m' AS interval, timestamp_seconds(1700000100) AS start, timestamp_seconds(1700000700) AS end")
    row = plain_rows(request_ranges(ranges, lambda *request: repr(request)))[0]
    assert row["start"].timestamp() == 1700000100
    assert row["payload"] == "('A', '5m', 300, '2023-11-14T22:15:00+00:00', '2023-11-14T22:25:00+00:00')"
