"""Bar interval labels and their lengths."""

from pyspark.sql import Column, functions as F

# Supported bar intervals and their lengths in seconds, shortest first.
INTERVAL_SECONDS = {"1m": 60, "5m": 300, "15m": 900, "1h": 3600}


def interval_seconds(interval: Column) -> Column:
    """Length in seconds of a bar interval label; null for any other text (exact match)."""
    expr = F.when(interval == "1m", F.lit(60))
    for label, secs in list(INTERVAL_SECONDS.items())[1:]:
        expr = expr.when(interval == label, F.lit(secs))
    return expr


def is_known_interval(interval: Column) -> Column:
    return interval.isin(*INTERVAL_SECONDS)


def shortness(interval: Column) -> Column:
    """Ordering key that is larger for shorter intervals; unknown labels rank below all."""
    return -F.coalesce(interval_seconds(interval), F.lit(1 << 30))

