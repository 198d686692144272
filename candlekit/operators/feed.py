"""Raw exchange responses to typed candles.

A landed response is a JSON array of bars, each ``[time, low, high, open, close, volume]``
with time in epoch seconds; note that low and high come before open. Payloads are parsed
once into Spark's VARIANT type, which keeps JSON numbers as exact decimals and records each
value's JSON type, so shape checks and decoding stay JVM-side without Python.
"""

from pyspark.sql import Column, DataFrame, functions as F

from candlekit import schemas
from candlekit.functions.intervals import interval_seconds, is_known_interval
from candlekit.functions.timefmt import seconds_between
from candlekit.operators.dedup import first_per_key
from candlekit.operators.quality import is_sound

# Positions of the bar fields in a feed response element, in the feed's order.
FEED_FIELDS = ["time", "low", "high", "open", "close", "volume"]
# Reject reasons, checked in this order; the first that applies is reported.
REJECT_REASONS = ["null_payload", "unknown_interval", "not_json", "not_array", "short_row", "bad_time"]
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
ARRIVAL_ORDER = ["fetched_at", "fetch_id", "position"]
DECODED_COLUMNS = ["fetch_id", "position", "fetched_at", "symbol", "interval", "timestamp", *schemas.VALUE_COLUMNS]


def _items(element: Column) -> Column:
    return F.try_variant_get(element, "$", "array<variant>")


def _is_integer(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).isin(*INTEGER_TYPES), F.lit(False))


def classify_payloads(feed: DataFrame) -> DataFrame:
    """One row per distinct response with the parsed bars (``bars``) and a ``reason`` that
    is null for accepted responses. Re-delivered copies (same fetch_id) count once.

    Copies are collapsed by a buffer-free hash aggregate (map-side first). Each payload is
    parsed once: the parsed value and the bar array are separate projected columns that
    the checks and the decoder reference, so the optimizer does not re-inline the parse.
    """
    cols = feed.columns
    # the parser stops after the first value, so the body is followed by its own hash, which no body can hold:
    # an array of just these two shows that the body is one JSON value
    mark = F.sha2("payload", 256)
    whole = F.concat(F.lit("["), "payload", F.lit(',"'), mark, F.lit('"]'))
    parsed = feed.dropDuplicates().select(*cols, whole.alias("_whole"), mark.alias("_mark"), F.try_parse_json(whole).alias("_v"))
    is_whole = (F.size(_items(F.col("_v"))) == 2) & (F.try_variant_get(F.col("_v"), "$[1]", "string") == F.col("_mark"))
    # objects that name a key twice are valid JSON, but not to the variant parser
    texts = F.from_json("_whole", "array<string>", {"allowSingleQuotes": "false"})
    repeats_key = F.col("_v").isNull() & F.coalesce((F.size(texts) == 2) & (F.get(texts, F.lit(1)) == F.col("_mark")), F.lit(False))
    shaped = parsed.select(
        *cols, F.when(F.coalesce(is_whole, F.lit(False)), F.lit(None)).when(
            repeats_key, F.when(F.ltrim("payload").startswith("["), "short_row").otherwise("not_array")).otherwise("not_json").alias("_fault"),
        F.try_variant_get(F.col("_v"), "$[0]", "array<variant>").alias("bars"))
    short = F.exists("bars", lambda e: F.try_variant_get(e, "$[5]", "variant").isNull())
    bad_time = F.exists("bars", lambda e: ~_is_integer(F.try_variant_get(e, "$[0]", "variant")))
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(~F.coalesce(is_known_interval(F.col("interval")), F.lit(False)), "unknown_interval")
        .when(F.col("_fault").isNotNull(), F.col("_fault"))
        .when(F.col("bars").isNull(), "not_array")
        .when(short, "short_row")
        .when(bad_time, "bad_time")
    )
    return shaped.select(*cols, "bars", reason.alias("reason"))


def _candle(bar: Column, position: Column) -> Column:
    """A feed bar with the texts of its values (``_with_texts``) as a struct of its position, timestamp and values."""

    def value(field, kind):
        return F.coalesce(F.get(bar["texts"], F.lit(field)).try_cast(kind), F.try_variant_get(bar["bar"], f"$[{field}]", kind))

    # timestamps count microseconds in 64 bits; a time beyond that decodes as null instead of failing the job
    in_range = value(0, "bigint").between(F.lit(-(2**63) // 1_000_000 + 1), F.lit(2**63 // 1_000_000 - 1))
    return F.struct(position.cast("int").alias("position"), F.when(in_range, F.timestamp_seconds(value(0, "bigint"))).alias("timestamp"),
                    *[value(FEED_FIELDS.index(c), "decimal(20,8)").alias(c) for c in schemas.VALUE_COLUMNS])


def _with_texts(bar: Column) -> Column:
    """A bar and the texts of its values if all are plain numbers: casting a text takes far less time than casting a variant."""
    numbers = F.regexp_extract(bar.cast("string"), r"^\[([-0-9.,]+)\]$", 1)
    return F.struct(bar.alias("bar"), F.split(numbers, ",").alias("texts"))


def _candles(bars) -> Column:
    return F.transform(F.transform(bars, _with_texts), _candle)


def decode_responses(classified: DataFrame) -> DataFrame:
    """Accepted and rejected responses in one table, so that a job that needs both parses them once.

    An accepted response has one row per bar, a rejected one a single row with its ``payload`` and ``reason`` and no position.
    """
    candles = F.when(F.col("reason").isNull(), _candles("bars"))
    return classified.select(
        *[c for c in classified.columns if c not in ("payload", "bars", "reason")],
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"), "reason", F.explode_outer(candles).alias("bar")).select("*", "bar.*").drop("bar")


def decoded_candles(responses: DataFrame) -> DataFrame:
    """The candles among ``decode_responses``, without bars whose time no timestamp can hold."""
    return responses.where(F.col("position").isNotNull() & F.col("timestamp").isNotNull()).drop("payload", "reason")


def decode_bars(classified: DataFrame) -> DataFrame:
    """One candle per bar of every accepted response, with its 0-based position.

    Bars are decoded before they become rows, so filters on candles don't decode them again.
    Rejected responses explode an empty value instead of being filtered out, which keeps
    the parse from being pushed into a filter below the deduplication."""
    candles = F.when(F.col("reason").isNull(), _candles("bars"))
    return classified.select("fetch_id", "fetched_at", "symbol", "interval", F.explode(candles).alias("bar")).select(
        "fetch_id", "bar.position", "fetched_at", "symbol", "interval", "bar.timestamp", *[f"bar.{c}" for c in schemas.VALUE_COLUMNS])


def decode_feed(feed: DataFrame) -> DataFrame:
    """Typed candles from landed responses; rejected responses yield nothing."""
    return decode_bars(classify_payloads(feed))


def rejected_payloads(classified: DataFrame) -> DataFrame:
    """Rejected responses, unchanged, with their reason: the ingest quarantine."""
    return classified.where(F.col("reason").isNotNull()).select(*schemas.FEED_PAYLOADS.fieldNames(), "reason")


def feed_rejects(feed: DataFrame) -> DataFrame:
    return rejected_payloads(classify_payloads(feed)).select("fetch_id", "symbol", "interval", "fetched_at", "reason")


def dedupe_feed(decoded: DataFrame) -> DataFrame:
    """One candle per natural key: the first arrival (earliest fetched_at, then smallest
    fetch_id, then position) wins; ``copies`` counts the decoded rows of the key."""
    kept = first_per_key(decoded, schemas.NATURAL_KEY, ARRIVAL_ORDER, count_as="copies")
    return kept.select("fetch_id", "fetched_at", "copies", "symbol", "interval", "timestamp",
                       *schemas.VALUE_COLUMNS)


def final_versions(decoded: DataFrame) -> DataFrame:
    """The final values of every candle: those of the latest response fetched after its bucket closed, if
    they pass all checks. Candles without such a response are left out."""
    closed = F.unix_micros("timestamp") + interval_seconds(F.col("interval")).cast("long") * 1_000_000
    sound = decoded.where((F.unix_micros("fetched_at") >= closed) & is_sound())
    latest = F.max_by(F.struct(*schemas.VALUE_COLUMNS), F.struct(*ARRIVAL_ORDER)).alias("latest")
    return sound.groupBy(*schemas.NATURAL_KEY).agg(latest).select(*schemas.NATURAL_KEY, "latest.*")


def unstored(candidates: DataFrame, store: DataFrame, since=None) -> DataFrame:
    """Candidates whose natural key the store does not hold (exact strings).

    ``since`` (the candidates' earliest timestamp in microseconds since 1970, when known) bounds the store scan: a key
    can only match a stored row with the same timestamp, so older row groups are skipped.
    """
    keys = store.select(*schemas.NATURAL_KEY)
    if since is not None:
        keys = keys.where(F.col("timestamp") >= F.timestamp_micros(F.lit(since)))
    return candidates.join(keys, schemas.NATURAL_KEY, "left_anti").select(*candidates.columns)


def candle_revisions(decoded: DataFrame) -> DataFrame:
    """Natural keys reported with at least two distinct value tuples, with the close and
    volume of their first and last occurrence in arrival order."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    tup = F.struct(*[F.col(c) for c in schemas.VALUE_COLUMNS])
    pair = F.struct("close", "volume")
    g = decoded.groupBy(*schemas.NATURAL_KEY).agg(
        F.count_distinct(tup).alias("versions"),
        F.min_by(pair, order).alias("first"),
        F.max_by(pair, order).alias("last"),
    )
    return g.where(F.col("versions") >= 2).select(
        *schemas.NATURAL_KEY, "versions", F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"), F.col("first.volume").alias("first_volume"),
        F.col("last.volume").alias("last_volume"))


def unfinished_bars(decoded: DataFrame) -> DataFrame:
    """Decoded bars fetched before their bucket closed, with the elapsed share of the bucket."""
    length = interval_seconds(F.col("interval"))
    elapsed = (F.unix_micros("fetched_at") - F.unix_micros("timestamp")) / (length.cast("long") * 1_000_000)
    return decoded.select("fetch_id", "position", "symbol", "interval", "timestamp", "fetched_at",
                          elapsed.cast("double").alias("elapsed")).where(F.col("elapsed") < 1)


def ingest_lag(decoded: DataFrame, store: DataFrame) -> DataFrame:
    """Per series in the feed or the store: newest fed and stored candle and the lag between."""
    fed = decoded.groupBy(*schemas.SERIES_KEY).agg(F.max("timestamp").alias("newest_fed"))
    stored = store.groupBy(*schemas.SERIES_KEY).agg(F.max("timestamp").alias("newest_stored"))
    both = fed.join(stored, schemas.SERIES_KEY, "full_outer")
    return both.select(*schemas.SERIES_KEY, "newest_fed", "newest_stored",
                       seconds_between(F.col("newest_fed"), F.col("newest_stored")).alias("lag_seconds"))


def frozen_partial_bars(decoded: DataFrame, store: DataFrame) -> DataFrame:
    """Stored candles whose values differ from the latest version the feed delivered for the
    same key: bars stored before their bucket closed and never updated afterwards.

    The feed side is reduced to its last arrival per key before the join (one row per key),
    so the join is one-to-one whatever the number of overlapping responses."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    last = decoded.groupBy(*schemas.NATURAL_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in schemas.VALUE_COLUMNS]), order).alias("latest"),
        F.max("fetched_at").alias("last_fetched_at"))
    stored = store.select("id", *schemas.NATURAL_KEY, F.struct(*[F.col(c) for c in schemas.VALUE_COLUMNS]).alias("kept"))
    both = stored.join(last, schemas.NATURAL_KEY)
    return both.where(~F.col("kept").eqNullSafe(F.col("latest"))).select(
        "id", *schemas.NATURAL_KEY, F.col("kept.close").alias("stored_close"),
        F.col("latest.close").alias("latest_close"), F.col("kept.volume").alias("stored_volume"),
        F.col("latest.volume").alias("latest_volume"), "last_fetched_at")
