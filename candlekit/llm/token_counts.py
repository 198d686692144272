"""Token counts of a byte-pair vocabulary without making tokens.

The vocabulary is a SentencePiece BPE model with byte fallback. A text's count is its number of
initial symbols minus the merges made on them. Merges are found with a heap of adjacent pairs
over a linked list of symbols: the pair of lowest rank, leftmost first, is merged again and
again. Words are counted once and remembered, as most words of a text repeat.
"""

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from candlekit.llm.batches import add_columns
from candlekit.llm.words import split_texts

LIMIT = 4096
SPACE = "▁"
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 40
SEGMENT = 1 << 20
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_INNER_SPACE = re.compile(f"[^{SPACE}]{SPACE}")
# Ligature, circled digit, full-width letter, spaces: a model that normalises texts changes one of these.
_PROBE = "ﬁ ① ａ   \tÁ "


class MergeCounter(dict):
    """Maps a word (with a space before it) to its number of tokens."""

    def __init__(self, path):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(_PROBE) != SPACE + _PROBE.replace(" ", SPACE):
            raise ValueError(f"{path} changes texts before it cuts them; only models that keep texts as they are can be counted")
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        order = {score: rank for rank, score in enumerate(sorted({-model.get_score(i) for i in normal}))}
        self.ranks = {model.id_to_piece(i): order[-model.get_score(i)] for i in normal}
        self.symbols = {piece for piece in self.ranks if len(piece) == 1}
        if any(map(_INNER_SPACE.search, self.ranks)):
            raise ValueError(f"{path} has pieces that reach over a space, so its words can't be counted on their own")

    def __missing__(self, word):
        # a word next to further spaces depends on them, so it has no count of its own
        count = self.merged(SPACE + word) if word and SPACE not in word else None
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def merged(self, text):
        """Tokens of a text whose spaces are marked: symbols minus merges; a symbol without a piece counts its bytes."""
        ranks, n = self.ranks, len(text)
        bits = n.bit_length()
        low = (1 << bits) - 1
        # the linked list: where the symbol that starts here ends, and where the one that ends here starts
        ends, starts = list(range(1, n + 1)), list(range(-1, n))
        heap = [((ranks[pair] << bits | i) << bits) | i + 2 for i in range(n - 1) if (pair := text[i:i + 2]) in ranks]
        heapify(heap)
        merges = 0
        while heap:
            pair = heappop(heap)
            end, left = pair & low, pair >> bits & low
            right = ends[left]
            if not right or right == n or ends[right] != end:
                continue  # one of the two has been merged since
            merges += 1
            ends[left], ends[right], starts[end] = end, 0, left
            if end < n and (rank := ranks.get(text[left:ends[end]])) is not None:
                heappush(heap, ((rank << bits | left) << bits) | ends[end])
            if left and (rank := ranks.get(text[(previous := starts[left]):end])) is not None:
                heappush(heap, ((rank << bits | previous) << bits) | end)
        if self.symbols.issuperset(text):
            return n - merges
        return n - merges + sum(len(c.encode()) - 1 for i, c in enumerate(text) if ends[i] == i + 1 and c not in ranks)

    def count(self, text):
        """Tokens of a whole text, a segment at a time."""
        if not text:
            return 0
        total = start = 0
        while start < len(text):
            end = text.find(" ", start + SEGMENT)
            while 0 < end and text[end - 1] in (" ", SPACE):  # never cut within a run of spaces
                end = text.find(" ", end + 1)
            end = len(text) if end < 0 else end
            part, start = text[start:end], end + 1
            if "  " in part or part[0] == " " or SPACE in part:
                part = SPACE + part.replace(" ", SPACE)
                total += sum(map(self.merged, _UNIT.findall(part)))
            else:
                total += sum(self[word] or self.merged(SPACE + word) for word in part.split(" "))
            if end == len(text) - 1:
                total += self.merged(SPACE)  # the text's last character is the space that was cut at
        return total

    def count_column(self, column):
        """Tokens of every row of an Arrow text column; each different word is looked up once."""
        texts = split_texts(column)
        counts = [self[word] for word in texts.words]
        apart = texts.whole | texts.rows_with(np.array([c is None for c in counts]))
        sums = np.concatenate([[0], np.cumsum(np.array([c or 0 for c in counts], "i8")[texts.index])])
        totals = sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]
        for row in np.flatnonzero(apart):
            totals[row] = self.count(column[row].as_py())
        return totals


@lru_cache(maxsize=2)
def counter(path):
    """One counter per worker process, so that later tasks know the words of earlier ones."""
    return MergeCounter(path)


def count_tokens(docs, model_path, text="text", limit=LIMIT):
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every whole text.

    ``model_path`` is the vocabulary file on every machine. A null text counts as empty, which has
    no tokens. Strings that look like special tokens are ordinary text.
    """

    def compute(batch):
        column = pc.fill_null(batch.column(text), "")
        tokens = pa.array(counter(model_path).count_column(column), pa.int64())
        return [pc.binary_length(column).cast(pa.int64()), tokens, pc.greater(tokens, limit)]

    return add_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", compute)
