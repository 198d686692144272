"""Ranked search for texts by their words, over Bloom signatures cut into bit slices.

The index holds blocks of documents of similar length. Each document of a block has a Bloom signature
of its terms and of how often they stand in it at least; the block stores bit i of all its signatures as slice i.
Combining a term's slices marks every document that may hold the term, and some that don't. Summing the
marks by the terms' weights gives each document's greatest possible score, so only documents whose
bound reaches the scores found so far are read and scored exactly.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlekit.llm.batches import ship_package, working_folder
from candlekit.llm.byte_words import coded_words, joined_rows
from candlekit.llm.shingles import mix

#: A signature notes for every term whether it stands in the document at least so often.
LEVELS = (1, 2, 4, 8, 16)
BITS_PER_ENTRY = 12
HASHES = 4
ITEMS_AT_A_TIME = 1000

# Terms are runs of digits, letters and all characters beyond ASCII.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _term_counts(column):
    """Yield (first row, number of rows, different terms, row, code, times) of successive rows, ordered by row and code."""
    for first, data, starts in joined_rows(column):
        words = coded_words(data, _IN_TERM)
        row = np.searchsorted(starts, words.starts, side="right") - 1
        different = max(1, len(words.different))
        keys, times = np.unique(row * different + words.codes, return_counts=True)
        yield first, len(starts), words.different, keys // different, keys % different, times


def _level_hashes(terms):
    """One row of hashes for each level of LEVELS."""
    own = pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False) if len(terms) else np.zeros(0, np.uint64)
    return np.stack([mix(own + np.uint64(level)) for level in LEVELS])


def _bits(hashes, width):
    """Bits that entries set in signatures of ``width`` bits, a power of two: one row for each hash function."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([((hashes + np.uint64(k) * step) & np.uint64(width - 1)).astype(np.int64) for k in range(HASHES)])


def build_index(docs):
    """Blocks of signatures of all documents (columns doc_id and text).

    Columns: ``doc_ids`` and ``lengths`` (terms with repeats) of the block's documents, ``width`` of their signatures
    and ``slices``, one row of bits for each bit of a signature. Null texts have no terms.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False) if not batch.column(0).null_count else np.array(batch.column(0).to_pylist(), object)
            for first, rows, terms, row, code, times in _term_counts(batch.column(1)):
                hashes = _level_hashes(terms)
                lengths = np.bincount(row, times, rows).astype(np.int64)
                entries = np.bincount(row, np.searchsorted(LEVELS, times, side="right"), rows)
                widths = 1 << np.ceil(np.log2(np.maximum(64, BITS_PER_ENTRY * entries))).astype(np.int64)
                for width in np.unique(widths):
                    members = np.flatnonzero(widths == width)
                    at = np.full(rows, -1)
                    at[members] = np.arange(len(members))
                    own = at[row] >= 0
                    marks = np.zeros((width, -(-len(members) // 8) * 8), bool)
                    for level, least in enumerate(LEVELS):
                        held = own & (times >= least)
                        marks[_bits(hashes[level][code[held]], width), at[row[held]]] = True
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[first + members].tolist()], pa.list_(pa.int64())), pa.array([lengths[members]], pa.list_(pa.int64())),
                        pa.array([width], pa.int32()), pa.array([np.packbits(marks, axis=1).tobytes()], pa.binary())],
                        ["doc_ids", "lengths", "width", "slices"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(run, "doc_ids array<long>, lengths array<long>, width int, slices binary")


@dataclass(frozen=True)
class Items:
    """Search items as lists of their different terms: item i has ``term[starts[i]:starts[i + 1]]``, each ``times`` times."""

    ids: list
    terms: pa.Array
    starts: np.ndarray
    term: np.ndarray
    times: np.ndarray
    documents: int = 0
    all_terms: int = 1
    weights: np.ndarray = None

    def length_term(self, lengths):
        """A document's part of the score's denominator, from its number of terms."""
        return 75 + 25 * lengths * self.documents // self.all_terms


def _read_items(rows):
    column = pa.array([r.text for r in rows], pa.large_string())
    found = [[] for _ in rows]
    for first, _, terms, row, code, times in _term_counts(column):
        names = terms.to_pylist()
        for r, c, t in zip(row.tolist(), code.tolist(), times.tolist(), strict=True):
            found[first + r].append((names[c], t))
    kept = [i for i, terms in enumerate(found) if terms]
    names = {name: i for i, name in enumerate(dict.fromkeys(name for terms in found for name, _ in terms))}
    return Items([rows[i].item_id for i in kept], pa.array(list(names), pa.large_string()), np.cumsum([0, *(len(found[i]) for i in kept)]),
                 np.array([names[name] for terms in found for name, _ in terms], int), np.array([t for terms in found for _, t in terms], int))


def _weighted(docs, index, items):
    """Items with the weights of their terms: the rarer among all documents that hold any term, the greater."""

    def run(batches):
        held = np.zeros(len(items.terms), np.int64)
        for batch in batches:
            for *_, terms, _, code, _ in _term_counts(batch.column(0)):
                known = pc.fill_null(pc.index_in(terms, items.terms), -1).to_numpy(zero_copy_only=False)[code]
                held += np.bincount(known[known >= 0], minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "documents"])

    counted = docs.select("text").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    holding = np.zeros(len(items.terms), np.int64)
    for row in counted.collect():
        holding[row.term] = row.documents
    sizes = index.select(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    documents, all_terms = sizes[0] or 0, max(1, sizes[1] or 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * d + 1))) for d in holding.tolist()], np.int64)
    return replace(items, documents=documents, all_terms=all_terms, weights=weights)


def _gain(times, length_term):
    """What a term adds for each unit of its weight; it never falls as ``times`` grows."""
    return 1_000_000_000 * times // (1000 * times + 12 * length_term)


def _bounds(items, hashes, lengths, width, slices):
    """Greatest possible score of each document of a block for each item."""
    slices = np.frombuffer(slices, np.uint8).reshape(width, -1)
    base, below = items.length_term(lengths), np.zeros(len(lengths), np.int64)
    bounds = np.zeros((len(items.ids), len(lengths)), np.int64)
    weights = (items.weights[items.term] * items.times)[:, None].astype(np.int32)
    for level in range(len(LEVELS)):
        most = _gain(np.int64(LEVELS[level + 1] - 1), base) if level + 1 < len(LEVELS) else np.full(len(lengths), 1_000_000)
        marked = np.bitwise_and.reduce(slices[_bits(hashes[level], width)], axis=0)
        used = np.flatnonzero(marked.any(axis=1)[items.term])
        if len(used):
            marks = np.unpackbits(marked[items.term[used]], axis=1, count=len(lengths))
            owner = np.searchsorted(items.starts, used, side="right") - 1
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            bounds[owner[first]] += np.add.reduceat(marks * weights[used], first, axis=0, dtype=np.int64) * (most - below)
        below = most
    return bounds


def _blocks(batches):
    for batch in batches:
        for ids, lengths, width, slices in zip(*(batch.column(i) for i in range(4)), strict=True):
            named = ids.values.is_valid().to_numpy(zero_copy_only=False)
            yield pc.fill_null(ids.values, 0).to_numpy(), named, lengths.values.to_numpy(), width.as_py(), slices.as_py()


def _most_promising(index, items, most):
    """For each item, the ``most`` documents of greatest bound in each task."""
    hashes = _level_hashes(items.terms)

    def run(batches):
        ids, bounds = np.zeros((len(items.ids), 0), np.int64), np.zeros((len(items.ids), 0), np.int64)
        for own, named, lengths, width, slices in _blocks(batches):
            new = _bounds(items, hashes, lengths, width, slices) * named
            bounds, ids = np.hstack([bounds, new]), np.hstack([ids, np.broadcast_to(own, new.shape)])
            if bounds.shape[1] > most:
                best = np.argpartition(-bounds, most - 1, axis=1)[:, :most]
                bounds, ids = np.take_along_axis(bounds, best, 1), np.take_along_axis(ids, best, 1)
        item, at = np.nonzero(bounds)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[item, at]), pa.array(bounds[item, at])], ["item", "doc_id", "bound"])

    found = index.mapInArrow(run, "item long, doc_id long, bound long")
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("item", "doc_id")


def _not_excluded(index, items, least):
    """All pairs of an item and a document whose bound reaches the item's ``least`` score."""
    hashes = _level_hashes(items.terms)

    def run(batches):
        for own, named, lengths, width, slices in _blocks(batches):
            item, at = np.nonzero((_bounds(items, hashes, lengths, width, slices) >= least[:, None]) & named)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(own[at])], ["item", "doc_id"])

    return index.mapInArrow(run, "item long, doc_id long")


def _scored(docs, pairs, items):
    """Exact scores above 0 of pairs of an item and a document, from the documents' texts."""

    def run(batches):
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2)
            for first, rows, terms, row, code, times in _term_counts(batch.column(1)):
                known = pc.fill_null(pc.index_in(terms, items.terms), -1).to_numpy(zero_copy_only=False)[code]
                lengths = np.bincount(row, times, rows).astype(np.int64)
                size = len(items.terms)
                keys = np.append(row[known >= 0] * size + known[known >= 0], rows * size)
                order = np.argsort(keys)
                keys, times = keys[order], np.append(times[known >= 0], 0)[order]
                asked = wanted.slice(first, rows)
                item, at = pc.list_flatten(asked).to_numpy(), pc.list_parent_indices(asked).to_numpy()
                counts = np.diff(items.starts)[item]
                pair = np.repeat(np.arange(len(item)), counts)
                place = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts) + items.starts[item][pair]
                key = at[pair] * size + items.term[place]
                found = np.searchsorted(keys, key)
                often = np.where(keys[found] == key, times[found], 0)
                parts = items.weights[items.term[place]] * items.times[place] * _gain(often, items.length_term(lengths)[at[pair]])
                scores = np.add.reduceat(parts, np.cumsum(counts) - counts) if len(item) else parts
                held = scores > 0
                yield pa.RecordBatch.from_arrays([pa.array(item[held]), pa.array(ids[first + at[held]]), pa.array(scores[held])], ["item", "doc_id", "score"])

    asked = pairs.groupBy(F.col("doc_id").alias("asked_id")).agg(F.collect_set(F.col("item").cast("long")).alias("items"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(asked, F.col("doc_id") == F.col("asked_id"))
    return texts.select("doc_id", "text", "items").mapInArrow(run, "item long, doc_id long, score long")


def _best(scored, most):
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(docs, items, most=20, index=None, items_at_a_time=ITEMS_AT_A_TIME):
    """The ``most`` best documents (doc_id, text) for the text of every item (item_id, text).

    Returns item_id, rank from 1, doc_id and score; equal scores are ranked by doc_id, and documents that share no
    term with an item are left out. A repeated row is ranked like any other; documents without an id count
    for the terms' weights but aren't ranked. ``index`` is that of ``build_index`` and is built where it isn't given.
    Items are searched for in groups of about ``items_at_a_time``, so their number is not bounded.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = working_folder(spark, "search")
    if index is None:
        build_index(docs).write.parquet(f"{folder}/index")
        index = spark.read.parquet(f"{folder}/index")
    groups = max(1, -(-items.count() // items_at_a_time))
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).select("item_id", "text").collect()
        _search_group(docs, index, _read_items(rows), most, items.schema["item_id"].dataType, f"{folder}/{group}").write.parquet(f"{folder}/found/group={group}")
    return spark.read.parquet(f"{folder}/found").drop("group")


def _search_group(docs, index, items, most, id_type, folder):
    spark = docs.sparkSession
    items = _weighted(docs, index, items)
    least = np.ones(len(items.ids), np.int64)
    for row in _best(_scored(docs, _most_promising(index, items, most), items), most).where(F.col("rank") == most).collect():
        least[row.item] = row.score
    _not_excluded(index, items, least).write.parquet(f"{folder}/pairs")
    ranked = _best(_scored(docs, spark.read.parquet(f"{folder}/pairs"), items), most)
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {id_type.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
