"""Packing of tokenized documents into training sequences of a fixed length.

Documents become byte-pair token ids followed by a separator. Documents longer than a sequence are
cut into full pieces, the first piece taking what is left over. Pieces are placed best-fit
decreasing: longest first, each into the open sequence with the least room that still holds it,
which a segment tree over the remaining capacities finds in logarithmic time.
"""

import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlekit.llm.batches import giving_back, ship_package
from candlekit.llm.words import split_texts

LENGTH = 2048
SEPARATOR = 0
SHARD_DOCUMENTS = 100_000
REMEMBERED = 300_000
LONGEST_REMEMBERED = 40
SEGMENT = 1 << 20

# How byte-level BPE vocabularies cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters():
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder(dict):
    """Maps a word with the space before it to its ids, as unsigned 32-bit numbers.

    A lone space always starts a token, so the ids of a text are those of its words in turn.
    """

    def __init__(self, path):
        super().__init__()
        vocabulary, letters = Tokenizer.from_file(path), _byte_letters()
        special = {t.content: i for i, t in vocabulary.get_added_tokens_decoder().items()}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.get_vocab().items() if token not in special}
        self.special = special
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text):
        for mark in self.special:
            if mark in text:
                return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word):
        # white space next to the cut belongs to one token with it, so such a word has no ids of its own
        found = self.ids(" " + word) if word and not (word[0].isspace() or word[-1].isspace()) else None
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def encode(self, text):
        """The ids of a whole text as bytes, made a segment at a time."""
        if any(" " in mark for mark in self.special):
            return self.ids(text)
        found, start = [], 0
        while start < len(text):
            cut = _LONE_SPACE.search(text, start + SEGMENT)
            end = cut.start() if cut else len(text)
            found.append(self.ids(text[start:end]))
            start = end
        return b"".join(found)

    def encode_column(self, column):
        """The ids of every row of an Arrow text column as bytes; each different word is looked up once."""
        texts = split_texts(column)
        found = [self[word] for word in texts.words]
        apart = texts.whole | texts.rows_with(np.array([f is None for f in found]))
        sizes = np.concatenate([[0], np.cumsum([len(f or b"") // 4 for f in found])])
        ids = np.frombuffer(b"".join(f or b"" for f in found), "u4")
        after_first = np.ones(len(texts.index), bool)
        after_first[texts.offsets[:-1]] = False  # no space stands before a text's first word
        ids = pa.LargeListArray.from_arrays(sizes, ids).take(pa.array(np.where(after_first, texts.index, 0)))
        ends, ids = np.asarray(ids.offsets), memoryview(np.asarray(ids.values)).cast("B")
        for row, (first, last) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
            if apart[row]:
                yield self.encode(column[row].as_py() or "")
            else:
                yield self.ids(texts.words[texts.index[first]]) + ids[4 * ends[first + 1]:4 * ends[last]]


@lru_cache(maxsize=2)
def encoder(path):
    """One encoder per worker process; its words are forgotten at the end of a task, so that they don't take memory from other steps."""
    return WordEncoder(path)


def cut(docs, tokenizer_path, text="text", length=LENGTH, separator=SEPARATOR, with_ids=False):
    """Tokenize documents and cut them into pieces of at most ``length`` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers) and, on request, the ids. A null text counts as empty:
    its one piece is the separator. Repeated rows give repeated pieces.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    end = int(separator).to_bytes(4, "little")

    def pieces(doc_id, ids):
        total, view, start, number = len(ids) // 4, memoryview(ids), 0, 0
        while start < total:
            stop = start + ((total - start) % length or length)
            part = view[4 * start:4 * stop]
            row = doc_id, number, start, stop - start, zlib.crc32(part)
            yield (*row, np.frombuffer(part, "<u4").astype("i4")) if with_ids else row
            start, number = stop, number + 1

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=False)], names)

    def run(batches):
        rows = []
        for given in batches:
            for start in range(0, given.num_rows, 1000):
                part = given.slice(start, 1000)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder(tokenizer_path).encode_column(part.column(1)), strict=True):
                    for row in pieces(doc_id, ids + end):
                        rows.append(row)
                        if len(rows) == 1000:
                            yield batch(rows)
                            rows = []
        if rows:
            yield batch(rows)
        encoder(tokenizer_path).clear()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(giving_back(run), schema)


class OpenSequences:
    """Sequences by remaining capacity, under a segment tree that counts the open ones in each range."""

    def __init__(self, length):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open = [[] for _ in range(length + 1)]

    def _change(self, room, by):
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room, sequence):
        self.open[room].append(sequence)
        self._change(room, 1)

    def tightest(self, length):
        """Take out the open sequence with the least room of at least ``length``: (room, sequence), or None."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.size
        self._change(room, -1)
        return room, self.open[room].pop()


def place(lengths, length=LENGTH):
    """Best-fit decreasing: (sequence, offset) of each piece, in the order given."""
    rooms, places, sequences = OpenSequences(length), [None] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.tightest(lengths[i])
        if found is None:
            found, sequences = (length, sequences), sequences + 1
        room, sequence = found
        places[i] = sequence, length - room
        if room > lengths[i]:
            rooms.add(room - lengths[i], sequence)
    return places


def pack(pieces, documents, length=LENGTH, shard_documents=SHARD_DOCUMENTS):
    """Add sequence_id and offset, so that pieces fill sequences of ``length`` without gaps or overlaps.

    ``documents`` is the number of documents behind the pieces. Pieces are dealt evenly into shards
    of about ``shard_documents`` documents, each packed on its own: a shard wastes at most a few
    sequences. Full pieces are sequences of their own and are passed on at once, so a shard holds
    one shorter piece per document. Packed rows keep all columns of ``pieces``.
    """
    ship_package(pieces.sparkSession)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*names).schema)

    def run(batches):
        first, full, short = TaskContext.get().partitionId() << 40, 0, []
        for batch in batches:
            whole = batch.column("length").to_numpy() == length
            short.append(batch.filter(pa.array(~whole)))
            rows = int(whole.sum())
            if rows:
                yield added(batch.filter(pa.array(whole)), first + full + np.arange(rows), np.zeros(rows, "i8"))
            full += rows
        if short and sum(b.num_rows for b in short):
            table = pa.Table.from_batches(short).sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32") if c in names])
            places = np.array(place(table.column("length").to_pylist(), length), "i8")
            start = 0
            for batch in table.to_batches(max_chunksize=10_000):
                own = places[start:start + batch.num_rows]
                yield added(batch, first + full + own[:, 0], own[:, 1])
                start += batch.num_rows

    def added(batch, sequence, offset):
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    shards = max(1, round(documents / shard_documents))
    return pieces.select(*names).repartition(shards).mapInArrow(giving_back(run), schema + ", sequence_id long, offset long")


def sequences(packed):
    """The token ids of every sequence, from packed pieces that carry their ids; at most one sequence's tokens meet."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))
