"""Cutting Arrow text columns at spaces, with each different word of a batch listed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LONGEST_TEXT = 1 << 20


@dataclass
class SplitTexts:
    """``words[index[offsets[i]:offsets[i + 1]]]`` are the words of row i; ``whole`` marks rows left uncut."""

    words: list
    index: np.ndarray
    offsets: np.ndarray
    whole: np.ndarray

    def rows_with(self, marked):
        """Which rows hold a word that is marked."""
        hits = np.concatenate([[0], np.cumsum(marked[self.index])])
        return hits[self.offsets[1:]] > hits[self.offsets[:-1]]


def split_texts(column, longest=LONGEST_TEXT):
    """Cut texts at every single space; texts over ``longest`` bytes are left for the caller to cut in steps."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    whole = pc.greater(pc.binary_length(column), longest)
    parts = pc.split_pattern(pc.if_else(whole, "", column), " ")
    coded = parts.values.dictionary_encode()
    return SplitTexts(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.asarray(parts.offsets), whole.to_numpy(zero_copy_only=False))
