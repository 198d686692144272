"""Fetch candle responses for many series in parallel as a Spark data source.

``spark.read.format("candle_feed")`` runs one input partition per (symbol, interval) and
yields one payload row per request, in the landed-response layout (fetch_id, symbol,
interval, fetched_at, payload), ready for the ingest job. The transport is pluggable: by
default an HTTP GET of a public candles endpoint with the bar length in seconds as the
granularity; tests and replays pass their own callable.
"""

import json
import queue
import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from candlekit import schemas
from candlekit.functions.intervals import INTERVAL_SECONDS
from candlekit.functions.timefmt import iso_utc_text

FORMAT_NAME = "candle_feed"
DEFAULT_TIMEOUT = 10.0


def http_transport(url_template: str, timeout: float = DEFAULT_TIMEOUT):
    """GET ``url_template`` formatted with symbol and granularity; HTTP errors raise.

    For requests by time range it also gets start and end, in ISO-8601 text.
    """

    def fetch(symbol: str, interval: str, granularity: int, start: str = "", end: str = "") -> str:
        import urllib.parse
        import urllib.request

        url = url_template.format(symbol=urllib.parse.quote(symbol), granularity=granularity, start=start, end=end)
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read().decode("utf-8")

    return fetch


def with_deadline(transport, seconds: float = DEFAULT_TIMEOUT):
    """The same transport, but a request that takes longer than ``seconds`` in all raises TimeoutError.

    A connection's own limit holds for each read only, so a slow answer could take any time.
    """

    def fetch(*request):
        answer = queue.SimpleQueue()

        def run():
            try:
                answer.put((transport(*request), None))
            except BaseException as error:
                answer.put((None, error))

        threading.Thread(target=run, daemon=True).start()
        try:
            body, error = answer.get(timeout=seconds)
        except queue.Empty:
            raise TimeoutError(f"no answer within {seconds} seconds: {request}") from None
        if error is not None:
            raise error
        return body

    return fetch


class SeriesPartition(InputPartition):
    def __init__(self, index, symbol, interval):
        super().__init__(index)
        self.index, self.symbol, self.interval = index, symbol, interval


class FeedReader(DataSourceReader):
    def __init__(self, series, transport):
        self.series, self.transport = series, transport

    def partitions(self):
        return [SeriesPartition(i, s, iv) for i, (s, iv) in enumerate(self.series)]

    def read(self, partition):
        fetched_at = datetime.now(timezone.utc)
        granularity = INTERVAL_SECONDS.get(partition.interval)
        if granularity is None:
            raise ValueError(f"unknown interval: {partition.interval}")
        body = self.transport(partition.symbol, partition.interval, granularity)
        yield (uuid.uuid4().int >> 65, partition.symbol, partition.interval, fetched_at, body)


def feed_source(transport=None):
    """A data source class bound to ``transport`` (symbol, interval, granularity) -> body.

    Options: ``series``, a JSON list of [symbol, interval] pairs; ``url`` (a template with
    {symbol} and {granularity}) and ``timeout`` when no transport is given.
    """

    class CandleFeed(DataSource):
        @classmethod
        def name(cls):
            return FORMAT_NAME

        def schema(self):
            return schemas.FEED_PAYLOADS

        def reader(self, schema):
            series = [tuple(x) for x in json.loads(self.options.get("series", "[]"))]
            fetch = transport or http_transport(self.options["url"], float(self.options.get("timeout",
                                                                                                DEFAULT_TIMEOUT)))
            return FeedReader(series, with_deadline(fetch, float(self.options.get("timeout", DEFAULT_TIMEOUT))))

    return CandleFeed


def fetch_payloads(spark, series, transport=None, url=None) -> DataFrame:
    """Fetch every series once, in parallel; returns landed-response rows."""
    from candlekit.session import portable_worker_code

    portable_worker_code()
    spark.dataSource.register(feed_source(transport))
    reader = spark.read.format(FORMAT_NAME).option("series", json.dumps([list(s) for s in series]))
    if url:
        reader = reader.option("url", url)
    return reader.load()


def request_series(series: DataFrame, transport, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Ask for every row of ``series`` (symbol, interval) once, spread over all partitions.

    Returns symbol, interval, fetched_at (the time of the request) and the unchanged payload. A request that
    takes longer than ``timeout`` seconds fails the job.
    """
    return _request(series.select(*schemas.SERIES_KEY), transport, timeout)


def request_ranges(ranges: DataFrame, transport, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Ask for the candles from ``start`` to ``end`` for every row of ``ranges`` (symbol, interval, start, end).

    ``transport`` also gets both times, in ISO-8601 text. Returns the columns of ``request_series`` and start.
    """
    texts = ranges.select(*schemas.SERIES_KEY, iso_utc_text(F.col("start")).alias("start"), iso_utc_text(F.col("end")).alias("end"))
    answers = _request(texts, transport, timeout)
    return answers.withColumn("start", F.to_timestamp("start")).drop("end")


def _request(rows: DataFrame, transport, timeout) -> DataFrame:
    """Call the transport with each row's columns, the bar length after the interval."""
    from candlekit.session import portable_worker_code

    portable_worker_code()
    fetch = with_deadline(transport, timeout)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = rows.where(F.col("interval").isin(*INTERVAL_SECONDS)).repartition(partitions, *rows.columns)

    def run(batches):
        for pdf in batches:
            times, bodies = [], []
            for symbol, interval, *rest in pdf.itertuples(index=False, name=None):
                times.append(datetime.now(timezone.utc))
                bodies.append(fetch(symbol, interval, INTERVAL_SECONDS[interval], *rest))
            yield pdf.assign(fetched_at=times, payload=bodies)

    columns = ", ".join(f"{c} string" for c in rows.columns)
    return known.mapInPandas(run, f"{columns}, fetched_at timestamp, payload string")
