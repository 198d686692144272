"""Word-shingle hashes of Arrow text columns, computed on whole batches with numpy.

Words are runs of bytes between ASCII white space, as written. A shingle is ``width`` consecutive
words; a text with fewer words (but at least one) has one shingle holding them all, and a text
without words has none. Hashes are the same on every machine and in every run.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_PAD = np.uint64(0x5851F42D4C957F2D)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def utf8_buffers(column):
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values):
    """Scatter 64-bit values so that their order is that of random numbers."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

@lru_cache(maxsize=2)
def _chunk_powers(base):
    return _all_powers(base, CHUNK_BYTES + 1)


def _all_powers(base, n):
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _powers(base, n):
    """base**0 .. base**(n-1) modulo 2**64."""
    return _chunk_powers(base)[:n] if n <= CHUNK_BYTES + 1 else _all_powers(base, n)


def _words(data, offsets):
    """Hash of every word, and the number of words before each row's start."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < n]
    opens[row_starts] = inside[row_starts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    row_ends = offsets[1:][offsets[1:] > 0] - 1
    closes[row_ends] = inside[row_ends]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_ODD, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, offsets)


def _long_text_words(data):
    """Word hashes of one long text, cut at white space so that working memory stays bounded."""
    found, start = [], 0
    while start < len(data):
        end = min(start + CHUNK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            gap = np.flatnonzero(_IS_SPACE[data[end:end + CHUNK_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(end + CHUNK_BYTES, len(data))
        part = data[start:end]
        found.append(_words(part, np.array([0, len(part)]))[0])
        start = end
    return np.concatenate(found)


def _combine(words, bounds, width):
    counts = np.diff(bounds)
    sizes = np.where(counts > 0, np.maximum(1, counts - width + 1), 0)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(bounds[:-1] - starts[:-1], sizes) + np.arange(starts[-1])
    ends = np.repeat(bounds[1:], sizes)
    value = np.zeros(starts[-1], np.uint64)
    for k in range(width):
        place = at + k
        word = np.where(place < ends, words[np.minimum(place, len(words) - 1)], _PAD) if len(words) else value
        value = value * np.uint64(_ODD) + word
    return mix(value), starts


def shingle_chunks(column, width=5):
    """Yield (first row, hashes, starts) for successive rows of a text column.

    ``hashes[starts[i]:starts[i + 1]]`` are the shingles of row ``first row + i`` in text order,
    repeats included.
    """
    data, offsets = utf8_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        if stop <= row:
            words = _long_text_words(data[offsets[row]:offsets[row + 1]])
            stop, bounds = row + 1, np.array([0, len(words)])
        else:
            stop = min(stop, rows)
            own = offsets[row:stop + 1] - offsets[row]
            words, bounds = _words(data[offsets[row]:offsets[stop]], own)
        hashes, starts = _combine(words, bounds, width)
        yield row, hashes, starts
        row = stop
