"""Time arithmetic and text that do not depend on the session time zone.

Timestamps are instants; every bucket, date and text here is computed from UTC epoch
microseconds so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

MICROS = 1_000_000
DAY_SECONDS = 86_400


def epoch_timestamp() -> Column:
    """1970-01-01 00:00:00 UTC, the offset of a series that was never loaded."""
    return F.timestamp_seconds(F.lit(0))


def floor_to(ts: Column, seconds) -> Column:
    """Start of the UTC bucket of ``seconds`` length holding ``ts``."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    micros = secs.cast("long") * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("long") * micros)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (DAY_SECONDS * MICROS)).cast("int"))


def utc_day_text(ts: Column) -> Column:
    """UTC day of an instant as ``yyyy-MM-dd``."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with an explicit offset, e.g. ``2023-03-01T00:00:00+00:00``."""
    secs = F.floor(F.unix_micros(ts) / MICROS).cast("long")
    sod = F.pmod(secs, F.lit(DAY_SECONDS))
    return F.concat(
        utc_day_text(ts),
        F.format_string("T%02d:%02d:%02d+00:00", (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"),
                        (sod % 60).cast("int")),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (F.when(diff >= 0, F.floor(diff / MICROS)).otherwise(-F.floor(-diff / MICROS))).cast("long")


def as_instant(value) -> datetime:
    """Parse a timestamp parameter; naive values and text without offset are taken as UTC."""
    if isinstance(value, datetime):
        dt = value
    else:
        text = str(value).strip().replace(" ", "T")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def instant_literal(value) -> Column:
    """A timestamp literal for a parameter, exact to the microsecond and zone independent."""
    dt = as_instant(value)
    micros = (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(int(micros)))
