"""Symbol table and volatility forecast against plain Python, and loads that read only what is new."""

import re

import pytest

from candlekit import schemas
from candlekit.plans import  symbols
from candlekit.sources.tables import read_path, read_table, table_path


def normal(text):
    return re.sub(r"^\s+|\s+$", "", text).upper().replace("/", "-")


def plain_symbol_table(listing, traded):
    """Rows by symbol; new ids are None."""
    rows = {}
    for i, text, name, active in sorted((r for r in listing if r[1] is not None), key=lambda r: r[0]):
        row = rows.setdefault(normal(text), [i, None, None])
        row[1] = name if row[1] is None else row[1]
        row[2] = active if row[2] is None else row[2]
    traded = {normal(t) for t in traded if t is not None}
    return {s: (*(i, name, True if active is None else active), s in traded) for s in rows.keys() | traded for i, name, active in [rows.get(s, [None] * 3)]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_symbol_table_holds_each_symbol_once(spark, data_root, workdir, folder):
    tables = f"{data_root}/{folder}"
    listing, store = table_path(tables, "symbols"), table_path(tables, "market_candles")
    given = [tuple(r) for r in set(read_path(spark, listing, schemas.SYMBOLS).collect())]
    expected = plain_symbol_table(given, [r.symbol for r in read_table(spark, tables, "market_candles").select("symbol").distinct().collect()])
    found = symbols.build_symbol_table(spark, listing, store, f"{workdir}/once", f"{workdir}/run1").collect()
    assert {r.symbol for r in found} == expected.keys() and len(found) == len(expected)
    greatest = max(r[0] for r in given)
    new = [r.id for r in found if expected[r.symbol][0] is None]
    assert len(set(new)) == len(new) and all(i > greatest for i in new)
    assert all((r.id, r.name, r.active, r.traded) == (expected[r.symbol][0] or r.id, *expected[r.symbol][1:]) for r in found)
    again = symbols.build_symbol_table(spark, f"{workdir}/once", store, f"{workdir}/twice", f"{workdir}/run2").collect()
    assert sorted(again) == sorted(found)
