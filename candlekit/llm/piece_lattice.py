"""SentencePiece encoding and decoding, a batch of documents at a time where the documents are.

Each different word of a batch has a lattice: its edges are the pieces that stand in it. All places of all words
look for their pieces together. The edges are then folded to the word's pieces: the best path by piece scores
(Viterbi) for unigram models, the model's merges in order of rank for byte-pair models. Documents take the ids of
their words in the same step, so neither texts nor words are shuffled. Decoding looks up the piece of each id.

The borders between a word's pieces are the bits of one number, so a fold's step is a few operations on whole
numbers. Words over ``LONGEST_FOLDED`` characters don't fit, and are cut up one by one, by the same rule.
"""

import re
from array import array
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from candlekit.llm.batches import add_columns, giving_back, ship_package

SPACE = "▁"
UNIGRAM, MERGES = "unigram", "merges"
LONGEST_FOLDED = 40
ROWS, WORDS = 5000, 50_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_INNER_SPACE = re.compile(f"[^{SPACE}]{SPACE}")


def piece_table(spark, model_path):
    """The model's pieces: piece, id and score; byte pieces have their byte (0 to 255) instead of a text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    rows = [(None if model.is_byte(i) else model.id_to_piece(i), int(model.id_to_piece(i)[1:-1], 16) if model.is_byte(i) else None, i, model.get_score(i)) for i in ids]
    if any(piece and _INNER_SPACE.search(piece) for piece, *_ in rows):
        raise ValueError(f"{model_path} has pieces that reach over a space, so words can't be encoded on their own")
    return spark.createDataFrame(rows, "piece string, byte int, id int, score double")


def encode_words(different, pieces, kind=MERGES):
    """Ids of each word: word and ids. Characters without a piece become the pieces of their bytes."""
    lattices = WordLattices(LongWords(pieces, kind))
    return add_columns(different.select("word"), "ids array<int>", lambda batch: [_lists(*lattices.encode(batch.column("word").to_pylist()))])


def encode(docs, pieces, text="text", kind=MERGES):
    """Encode every whole text: doc_id and ids. A null or empty text has no ids.

    Each row is encoded on its own, repeated rows and ids too.
    """
    ship_package(docs.sparkSession)
    lattices = WordLattices(LongWords(pieces, kind))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), lattices.encode_texts(part.column(1))], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(giving_back(run), "doc_id long, ids array<int>")


class WordLattices:
    """Encodes many words at once.

    The pieces are a tree: ``steps`` has a number for each pair of a node and the letter that follows, ``nodes`` the
    node it leads to. ``ids``, ``scores`` and ``ranks`` (best score first) are those of the piece that ends at a node.
    The root, 0, stands for a character without a piece.
    """

    def __init__(self, cutter):
        steps, ends = {}, {}
        for piece, (score, piece_id) in cutter.pieces.items():
            node = 0
            for letter in map(ord, piece):
                node = steps.setdefault(node << 21 | letter, len(steps) + 1)
            ends[node] = score, piece_id
        self.cutter, self.steps = cutter, np.array(sorted(steps), "i8")
        self.nodes = np.array([steps[k] for k in self.steps.tolist()], "i8")
        self.ids, self.scores, self.ranks = np.full(len(steps) + 1, -1, "i4"), np.zeros(len(steps) + 1), np.zeros(len(steps) + 1, "i8")
        self.scores[0], held = -1e6, np.array(list(ends), "i8")
        self.scores[held], self.ids[held] = np.array(list(ends.values())).T
        self.ranks[held] = np.unique(-self.scores[held], return_inverse=True)[1]

    def edges(self, words, sizes):
        """Every piece in every word, and every character without one: number of the word, start, size, node and first letter."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "u4").astype("i8")
        word = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(letters)) - (np.cumsum(sizes) - sizes)[word]
        left, place, node, found = sizes[word] - start, np.arange(len(letters)), np.zeros(len(letters), "i8"), []
        for size in range(1, self.cutter.longest + 1):
            inside = left[place] >= size
            place, node = place[inside], node[inside]
            step = node << 21 | letters[place + size - 1]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            place, node = place[known], self.nodes[at[known]]
            held = self.ids[node] >= 0
            found.append((place[held], np.full(held.sum(), size), node[held]))
        bare = np.ones(len(letters), bool)
        bare[found[0][0]] = False
        bare = np.flatnonzero(bare)
        found.append((bare, np.ones_like(bare), np.zeros_like(bare)))
        place, size, node = map(np.concatenate, zip(*found, strict=True))
        return word[place], start[place], size, node, letters[place]

    def merged(self, sizes, word, start, size, node):
        """Borders that a byte-pair model's merges leave.

        A piece ranks behind the pieces it is merged from, so merges come in the order of the edges, and one pass
        makes them all: an edge that spans two pieces joins them. Each turn takes the next edge of every word.
        """
        wide = size > 1
        ranked = np.sort((word[wide] * len(self.ids) + self.ranks[node[wide]]) << 12 | start[wide] << 6 | size[wide])
        first, end = ranked >> 6 & 63, (ranked >> 6 & 63) + (ranked & 63)
        ends, inner = 1 << first | 1 << end, (1 << end) - (2 << first)
        count = np.bincount(word[wide], minlength=len(sizes))
        begin, borders = np.cumsum(count) - count, (2 << sizes) - 1
        order = np.argsort(-count, kind="stable")
        fewest = -count[order]
        for turn in range(count.max(initial=0)):
            active = order[:np.searchsorted(fewest, -turn)]
            edge, held = begin[active] + turn, borders[active]
            between = held & inner[edge]
            joins = ((held & ends[edge]) == ends[edge]) & (between != 0) & (between & (between - 1) == 0)
            borders[active[joins]] &= ~inner[edge[joins]]
        return borders

    def best(self, sizes, word, start, size, node):
        """Borders of the path of greatest score sum (Viterbi): the best way to each place, from the first to the last."""
        score = np.full((len(sizes), LONGEST_FOLDED + 1), -np.inf)
        borders = np.ones(score.shape, "i8")
        score[:, 0], end = 0, start + size
        order = np.lexsort((size, end))
        # edges of one end and size belong to different words
        for group in np.split(order, np.flatnonzero(np.diff((end << 6 | size)[order])) + 1):
            w, a, b = word[group], start[group], end[group]
            reached = score[w, a] + self.scores[node[group]]
            better = reached > score[w, b]
            w, a, b = w[better], a[better], b[better]
            score[w, b], borders[w, b] = reached[better], borders[w, a] | 1 << b
        return borders[np.arange(len(sizes)), sizes]

    def fold(self, words):
        """Ids of words of up to ``LONGEST_FOLDED`` characters, one after another, and how many each word has."""
        sizes = np.fromiter(map(len, words), "i8", len(words))
        word, start, size, node, letter = self.edges(words, sizes)
        borders = (self.merged if self.cutter.kind == MERGES else self.best)(sizes, word, start, size, node)
        ends = 1 << start | 1 << start + size
        taken = np.flatnonzero((borders[word] & ((2 << start + size) - (1 << start))) == ends)
        taken = taken[np.argsort(word[taken] << 6 | start[taken])]
        ids, times = self.ids[node[taken]], np.ones(len(taken), "i8")
        bare = ids < 0
        raw = [chr(c).encode() for c in letter[taken[bare]].tolist()]
        times[bare] = list(map(len, raw))
        ids = np.repeat(ids, times)
        ids[ids < 0] = [self.cutter.bytes[b] for b in b"".join(raw)]
        return ids, np.bincount(word[taken], times, len(words)).astype("i8")

    def encode(self, words, index=None):
        """Ids of all words, or of those that ``index`` numbers, one after another, and how many each has."""
        values, counts = [np.zeros(0, "i4")], [np.zeros(0, "i8")]
        for first in range(0, len(words), WORDS):
            ids, count = self.fold([w if len(w) <= LONGEST_FOLDED else "" for w in words[first:first + WORDS]])
            values.append(ids)
            counts.append(count)
        count = np.concatenate(counts)
        begin, total = np.cumsum(count) - count, count.sum()
        for i, word in enumerate(words):
            if len(word) > LONGEST_FOLDED:
                values.append(np.fromiter(self.cutter.ids(word), "i4"))
                begin[i], count[i] = total, len(values[-1])
                total += count[i]
        index = np.arange(len(words)) if index is None else index
        sizes = count[index]
        places = np.repeat(begin[index] - np.cumsum(sizes) + sizes, sizes)
        return np.concatenate(values)[places + np.arange(len(places))], sizes

    def encode_texts(self, column):
        """Ids of every text of an Arrow column; each different word is encoded once."""
        numbers, index, ends = defaultdict(), array("q"), [0]
        numbers.default_factory = numbers.__len__
        for value in column:
            if content := value.as_py():
                index.extend(map(numbers.__getitem__, _WORD.findall(SPACE + content.replace(" ", SPACE))))
            ends.append(len(index))
        values, sizes = self.encode(list(numbers), np.array(index, "i8"))
        return _lists(values, np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends]))


def _lists(values, counts):
    """An Arrow list column of ``counts`` values a row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


class LongWords:
    """Encodes single words of any length in about n log n steps."""

    def __init__(self, pieces, kind):
        rows = pieces.collect()
        self.kind, self.pieces = kind, {r.piece: (r.score, r.id) for r in rows if r.piece is not None}
        self.bytes = {r.byte: r.id for r in rows if r.piece is None}
        self.longest = max(map(len, self.pieces), default=1)

    def ids(self, word):
        start = 0
        for end in (self._merged if self.kind == MERGES else self._best)(word):
            found = self.pieces.get(word[start:end])
            yield from [found[1]] if found else (self.bytes[b] for b in word[start:end].encode())
            start = end

    def _merged(self, word):
        """Ends of the pieces that are left after all merges: best score first, leftmost of equals."""
        n, pieces = len(word), self.pieces
        after, before = list(range(1, n + 1)), list(range(-1, n))
        pairs = [(-pieces[word[i:i + 2]][0], i, i + 2) for i in range(n - 1) if word[i:i + 2] in pieces]
        heapify(pairs)
        while pairs:
            _, left, end = heappop(pairs)
            right = after[left]
            if right is None or right == n or after[right] != end:
                continue  # one of the two has been merged since
            after[left], after[right], before[end] = end, None, left
            for start, stop in ((left, after[end] if end < n else None), (before[left], end)):
                if start >= 0 and stop is not None and (found := pieces.get(word[start:stop])):
                    heappush(pairs, (-found[0], start, stop))
        place = 0
        while place < n:
            place = after[place]
            yield place

    def _best(self, word):
        """Ends of the pieces on the path of greatest score sum; characters without a piece cost most."""
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            single = best[end - 1][0] - 1e6, end - 1
            best.append(max([single] + [(best[start][0] + found[0], start) for start in range(max(0, end - self.longest), end)
                                        if (found := self.pieces.get(word[start:end]))]))
        ends = [len(word)]
        while ends[-1]:
            ends.append(best[ends[-1]][1])
        return ends[-2::-1]


def decode(encoded, pieces):
    """Add ``text`` to encoded documents, the reverse of ``encode`` but for the sign ``▁``, which comes back as a space.

    A document without ids has an empty text.

    The pieces are few enough to go to every task, so each document is put together where it is.
    """
    raw = {r.id: bytes([r.byte]) if r.piece is None else r.piece.replace(SPACE, " ").encode() for r in pieces.select("id", "piece", "byte").collect()}

    def compute(batch):
        texts = (b"".join([raw[i] for i in ids.tolist()]) for ids in _rows(batch.column("ids")))
        return [pa.array([t[1:].decode(errors="replace") for t in texts], pa.string())]

    return add_columns(encoded, "text string", compute)


def _rows(lists):
    """The values of each row of a list column; those of a null row are empty."""
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return (values[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True))
