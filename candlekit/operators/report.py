"""Report figures, the statistics block, narrative generation and the Markdown page."""

from pyspark.sql import DataFrame, functions as F, types as T

from candlekit.functions import report_text
from candlekit.session import portable_worker_code
from candlekit.operators.snapshot import market_summary, top_volatile


def leaderboard_lines(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """One row holding the leaderboard lines in rank order (at most k, so bounded)."""
    top = top_volatile(snapshot, k)
    line = report_text.leaderboard_line(F.col("symbol"), F.col("vol_5"), F.col("trend_signal"),
                                        F.col("ma_5"), F.col("ma_15"))
    return top.agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line")))),
                    lambda x: x["line"]).alias("lines")
    )


def report_figures(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """One row: the four market totals and the statistics block built from them.

    The leaderboard is a scalar subquery over the k-row top list, not a join.
    """
    lines = leaderboard_lines(snapshot, k).scalar()
    summary = market_summary(snapshot)
    return summary.select(
        "*",
        report_text.statistics_block(F.col("total_stocks"), F.col("avg_volatility"), F.col("bullish_count"),
                                     F.col("bearish_count"), lines, k).alias("statistics"),
    )


def with_prompt(figures: DataFrame) -> DataFrame:
    return figures.withColumn("prompt", report_text.analyst_prompt(F.col("statistics")))


def template_narrative(prompt: str) -> str:
    """Deterministic narrative written from the statistics block inside a prompt.

    Used when no hosted text model is configured, so reports stay reproducible offline.
    """
    stats = {}
    movers = []
    for raw in (prompt or "").splitlines():
        line = raw.strip()
        for label, key in ((report_text.TOTAL_LABEL, "total"), (report_text.AVERAGE_LABEL, "avg"),
                           (report_text.BULLISH_LABEL, "bull"), (report_text.BEARISH_LABEL, "bear")):
            if line.startswith(label):
                stats[key] = line[len(label):].strip()
        if line.startswith("- ") and ": vol=" in line:
            movers.append(line[2:].split(":", 1)[0])
    total = stats.get("total", "0")
    parts = [
        f"The market snapshot covers {total} symbols, with {stats.get('bull', '0')} in an upward "
        f"trend and {stats.get('bear', '0')} in a downward trend on their latest bars.",
        f"Average short-term volatility stands at {stats.get('avg', 'n/a')}.",
    ]
    if movers:
        parts.append("The most volatile symbols are " + ", ".join(movers) + ".")
    else:
        parts.append("No symbol reported enough data to rank volatility.")
    return " ".join(parts)


def narrate(prompts: DataFrame, generator=None, prompt_col: str = "prompt", out_col: str = "narrative") -> DataFrame:
    """Add a narrative column by calling ``generator`` (str -> str) once per prompt row.

    Runs in Arrow batches through ``mapInPandas``; one call per report row, so a hosted text
    model sees exactly one request per report.
    """
    portable_worker_code()
    gen = generator or template_narrative
    schema = T.StructType([*prompts.schema.fields, T.StructField(out_col, T.StringType(), True)])

    def run(batches):
        for pdf in batches:
            pdf[out_col] = [None if p is None else gen(p) for p in pdf[prompt_col]]
            yield pdf

    return prompts.mapInPandas(run, schema)


def hosted_text_generator(url: str, headers: dict, model: str, max_tokens: int = 1000, timeout: float = 60.0):
    """A generator that posts the prompt to a hosted messages-style text model endpoint.

    The callable is picklable so Python workers can run it; the first text block of the
    reply is returned. Credentials come in ``headers`` from the caller.
    """

    def generate(prompt: str) -> str:
        import json
        import urllib.request

        body = json.dumps({"model": model, "max_tokens": max_tokens,
                           "messages": [{"role": "user", "content": prompt}]}).encode()
        req = urllib.request.Request(url, data=body, headers={"content-type": "application/json", **headers})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            reply = json.loads(resp.read().decode())
        for block in reply.get("content", []):
            if block.get("type") == "text":
                return block.get("text", "")
        return ""

    return generate
