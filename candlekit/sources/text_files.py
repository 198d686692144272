"""Candle files in CSV (with a header row) and JSON lines, as an alternative landing format.

Timestamps are ISO-8601 UTC text and decimals plain text; nulls are empty CSV fields and
JSON null. Files are read with the declared candle schema, so nothing is inferred and every
value comes back with its stored type.
"""

from pyspark.sql import DataFrame, functions as F

from candlekit import schemas
from candlekit.functions.timefmt import iso_utc_text

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _as_text(candles: DataFrame) -> DataFrame:
    cols = []
    for c in schemas.CANDLE_COLUMNS:
        if c == "timestamp":
            cols.append(iso_utc_text(F.col(c)).alias(c))
        elif c in schemas.VALUE_COLUMNS:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return candles.select(*cols)


def write_candle_csv(candles: DataFrame, path: str) -> None:
    (_as_text(candles).write.mode("errorifexists").option("header", "true").option("nullValue", "")
     .option("emptyValue", "\"\"").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_candle_json(candles: DataFrame, path: str) -> None:
    _as_text(candles).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


# Marker for a quoted empty field while reading; bare empty fields are nulls.
_EMPTY_MARK = "\u0000"


def read_candle_csv(spark, path: str) -> DataFrame:
    df = (spark.read.schema(schemas.CANDLES).option("header", "true").option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", "").option("emptyValue", _EMPTY_MARK)
          .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))
    text = [f.name for f in schemas.CANDLES.fields if f.dataType.simpleString() == "string"]
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in text
                       else F.col(c) for c in df.columns])


def read_candle_json(spark, path: str) -> DataFrame:
    return (spark.read.schema(schemas.CANDLES).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
