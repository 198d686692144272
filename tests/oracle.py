"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["feed_payloads", "market_candles", "bronze_candles", "job_offsets", "symbols", "report_history",
          "candle_writes"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, Decimal):
        return ("dec", v.normalize())
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if isinstance(x, float) else (1, repr(x)) for x in row)


def same(a, b, rel=1e-9, abs_=1e-12):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, tables_dir, sql):
    """Returns a list of differences (empty when the results agree as multisets)."""
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        return [f"row count {len(got)} != {len(exp)}"]
    got.sort(key=_key)
    exp.sort(key=_key)
    diffs = []
    for g, e in zip(got, exp):
        if not all(same(x, y) for x, y in zip(g, e)):
            diffs.append((g, e))
            if len(diffs) > 5:
                break
    return diffs
