"""Words of Arrow text columns, told apart by the classes of their bytes and listed once each."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class CodedWords:
    """Word i is ``different[codes[i]]`` and starts at byte ``starts[i]`` of the data."""

    different: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def byte_class(pattern):
    """Marks of the 256 bytes; ``pattern`` lists them as characters."""
    marks = np.zeros(256, bool)
    marks[[ord(c) for c in pattern]] = True
    return marks


def coded_words(data, in_word):
    """Every maximal run of bytes that ``in_word`` marks; runs must not cut a character."""
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    coded = words.dictionary_encode()
    return CodedWords(coded.dictionary, coded.indices.to_numpy().astype(np.int64), starts)


def joined_rows(column, most=CHUNK_BYTES):
    """Yield (first row, bytes, row starts) for successive rows of up to ``most`` bytes in all, or a single longer row.

    A-Z are lower-cased, a line feed ends every row, and null counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(np.append(0, pc.binary_length(column).to_numpy(zero_copy_only=False) + 1))
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        text = "\n".join([*column[row:stop].to_pylist(), ""])
        yield row, _LOWER[np.frombuffer(text.encode(), np.uint8)], ends[row:stop] - ends[row]
        row = stop
