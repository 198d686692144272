"""Bottom-k fingerprints of documents: resemblance, containment and distinct shingles from a sketch.

A fingerprint holds the ``size`` smallest distinct hashes of a text's word shingles. Fingerprints
of parts merge into the fingerprint of their union, so a corpus, a source or a long text can be
sketched piece by piece. Equal texts have equal fingerprints on every machine.
"""

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from candlekit.llm.batches import add_columns
from candlekit.llm.shingles import shingle_chunks

SIZE = 128
RANGE_ROWS = 4096


def bottom_k(hashes, size=SIZE):
    """The ``size`` smallest distinct hashes, ascending."""
    if len(hashes) > 4 * size:
        # the smallest distinct values nearly always lie among the smallest 4 * size values
        few = np.unique(np.partition(hashes, 4 * size)[:4 * size])
        if len(few) >= size:
            return few[:size]
    return np.unique(hashes)[:size]


def merge(sketches, size=SIZE):
    """The fingerprint of the union of the sketched texts' shingles."""
    return bottom_k(np.concatenate([np.zeros(0, np.uint64), *sketches]), size)


def resemblance(a, b, size=SIZE):
    """Estimated Jaccard similarity of two sketched shingle sets; two empty sets are equal (1)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = merge([a, b], size)
    return len(np.intersect1d(union, np.intersect1d(a, b, True), True)) / len(union)


def distinct_shingles(a, size=SIZE):
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / float(a[size - 1])


def containment(a, b, size=SIZE):
    """Estimated share of the first text's shingles that the second has; an empty text is contained.

    Counted on the hashes up to which both sketches are complete.
    """
    common = a[a <= b[-1]] if len(b) == size else a
    if len(common):
        return len(np.intersect1d(common, b, True)) / len(common)
    return float(not len(a))


def encode(sketch):
    """Text form: base64 of the little-endian 64-bit hashes; empty for a text without words."""
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decode(text):
    return np.frombuffer(base64.b64decode(text or ""), "<u8")


def sketch_column(column, width=5, size=SIZE):
    """The fingerprint of every row of an Arrow text column."""
    found = []
    for _, hashes, starts in shingle_chunks(column, width):
        found.extend(bottom_k(hashes[a:b], size) for a, b in zip(starts[:-1], starts[1:], strict=True))
    return found


def fingerprint(docs, columns=None, width=5, size=SIZE):
    """Add fingerprints of text columns, given as {text column: output column}.

    By default ``text`` gets the column ``fingerprint``. A null text counts as empty, every row
    keeps its place, repeated rows repeat, and an existing column with an output's name is replaced.
    """
    columns = columns or {"text": "fingerprint"}

    def compute(batch):
        return [pa.array(map(encode, sketch_column(batch.column(c), width, size)), pa.string()) for c in columns]

    return add_columns(docs, ", ".join(f"`{c}` string" for c in columns.values()), compute)


def compare_in_order(batches, text, altered, width=5, size=SIZE):
    """Fingerprint ordered Arrow batches: each row's text, an altered version of it, and how alike they are.

    For use within a Python step that already reads rows in order. The text columns are replaced by fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the text of the next row. A row whose altered
    text is null only ends the row before it and is left out.
    """
    held = None
    for batch in batches:
        kept = [c for c in batch.schema.names if c not in (text, altered)]
        schema = pa.schema([*(batch.schema.field(c) for c in kept), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                            ("near_edited", pa.float64()), ("near_next", pa.float64())])
        given = batch.select(kept).to_pylist()
        rows = []
        both = sketch_column(batch.column(text), width, size), sketch_column(batch.column(altered), width, size)
        for row, own, other, is_end in zip(given, *both, batch.column(altered).is_null().to_pylist(), strict=True):
            if held:
                rows.append({**held[0], "near_next": resemblance(held[1], own, size)})
            held = None if is_end else ({**row, "fingerprint": encode(own), "edited_fingerprint": encode(other), "near_edited": resemblance(own, other, size)}, own)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def similarity(a, b, size=SIZE):
    """Column: estimated resemblance (0 to 1) of two fingerprint columns; null counts as an empty text."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([resemblance(decode(x), decode(y), size) for x, y in zip(left, right, strict=True)], dtype=float)

    return compare(a, b)
