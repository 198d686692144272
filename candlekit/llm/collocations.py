"""Phrases whose words stand together more often than their parts alone would suggest.

All phrases of up to four words are counted in suffix trees of that depth. The trees are cut
vertically: prefixes are dealt to groups by how often they occur, so that each group's suffixes
fit a memory budget, and a prefix too frequent for one group is lengthened by its next word. Every
group's part of the tree is built on its own; a phrase's count is the total of the leaves below it.
"""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlekit.llm.batches import ship_package, working_folder
from candlekit.llm.byte_words import byte_class, coded_words, joined_rows
from candlekit.llm.shingles import mix

LONGEST = 4
LEAST = 30
GROUP_SUFFIXES = 1 << 20
#: Places among which prefixes of one to four words are told apart when they are dealt to groups.
PLACES = (1 << 20, 1 << 16, 1 << 16, 1 << 16)
CHUNK_BYTES = 4 << 20

_BREAK = byte_class(".,;:!?\n\v\f\r")
_WORD = ~(_BREAK | byte_class(" \t"))
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_NONE = "und"


def _chunks(column):
    """Bytes of texts in parts of bounded size that end where a piece ends; longer pieces stay whole."""
    for _, data, _ in joined_rows(column, CHUNK_BYTES):
        start = 0
        while start < len(data):
            ends = np.flatnonzero(_BREAK[data[start:start + CHUNK_BYTES]])
            if len(ends):
                stop = start + int(ends[-1]) + 1
            else:
                stop = start + CHUNK_BYTES
                while not _BREAK[data[stop - 1]]:
                    stop += 1
            yield data[start:stop]
            start = stop


def _by_language(batch):
    """Each language of a batch with the chunks of its texts."""
    languages = pc.fill_null(batch.column(1).cast(pa.string()), _NONE)
    for language in languages.unique().to_pylist():
        for data in _chunks(batch.column(0).filter(pc.equal(languages, language))):
            yield language, data


class _Suffixes:
    """The words of a chunk and, from every word on, the places of its prefixes of one to four words."""

    def __init__(self, language, data):
        self.words = coded_words(data, _WORD)
        self.codes = self.words.codes
        self.piece = np.cumsum(_BREAK[data])[self.words.starts]
        names = self.words.different.to_numpy(zero_copy_only=False)
        seed = mix(np.array([zlib.crc32(language.encode()) + 1], np.uint64))
        self.hashes = mix(pd.util.hash_array(names, categorize=False) ^ seed) if len(names) else np.zeros(0, np.uint64)

    def places(self, columns):
        """Place of each suffix's prefixes; ``columns`` are the codes of its words, -1 after its end."""
        value = np.zeros(len(columns[0]), np.uint64)
        for codes, size in zip(columns, PLACES, strict=True):
            value = mix(value * _NEXT + np.where(codes < 0, np.uint64(0), self.hashes[codes]))
            yield (value % np.uint64(size)).astype(np.int64)

    def columns(self, frequent=None):
        """Codes of the words from each word on; a suffix ends with its piece or before a word that is not ``frequent``."""
        n, end = len(self.codes), np.full(LONGEST, -1)
        codes, piece = np.append(self.codes, end), np.append(self.piece, end)
        usable = codes >= 0 if frequent is None else np.append(frequent[self.codes], end > 0)
        inside, found = np.ones(n, bool), []
        for step in range(LONGEST):
            inside = inside & usable[step:n + step] & (piece[step:n + step] == self.piece)
            found.append(np.where(inside, codes[step:n + step], -1))
        return found


def _prefix_totals(docs):
    """How many suffixes start with the prefixes of each place, and each language's number of words."""

    def run(batches):
        totals, words = [np.zeros(size, np.int64) for size in PLACES], {}
        for batch in batches:
            for language, data in _by_language(batch):
                suffixes = _Suffixes(language, data)
                words[language] = words.get(language, 0) + len(suffixes.codes)
                if len(suffixes.codes):
                    for total, place in zip(totals, suffixes.places(suffixes.columns()), strict=True):
                        total += np.bincount(place, minlength=len(total))
        for length, total in enumerate(totals, 1):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([
                pa.nulls(len(used), pa.string()), pa.array(np.full(len(used), length, "i4")), pa.array(used.astype("i4")), pa.array(total[used])],
                ["lang", "length", "place", "total"])
        yield pa.RecordBatch.from_arrays([
            pa.array(list(words), pa.string()), pa.array([0] * len(words), pa.int32()), pa.array([0] * len(words), pa.int32()),
            pa.array(list(words.values()), pa.int64())], ["lang", "length", "place", "total"])

    counted = docs.mapInArrow(run, "lang string, length int, place int, total long")
    return counted.groupBy("lang", "length", "place").agg(F.sum("total").alias("total"))


def deal_prefixes(totals, budget):
    """Group number of every place, by length of prefix; -1 where the prefix must be lengthened.

    ``totals`` has the number of suffixes of each place. Neighbouring places share a group until its
    budget is used up. The longest prefixes can't be lengthened, but equal ones are counted together.
    """
    groups, first = [], 0
    for length, total in enumerate(totals, 1):
        fits = (total <= budget) | (length == len(totals))
        filled = np.cumsum(np.where(fits, np.minimum(total, budget), 0)) // budget
        groups.append(np.where(fits, filled + first, -1).astype("i4"))
        first += int(filled[-1]) + 1
    return groups


def _leaves(docs, groups, frequent_places):
    """Different suffixes of each chunk with their counts, as lists by group, language and length of the dealt prefix."""
    names = ["place", "lang", "dealt", "suffixes", "counts"]

    def run(batches):
        for batch in batches:
            for language, data in _by_language(batch):
                suffixes = _Suffixes(language, data)
                if not len(suffixes.codes):
                    continue
                codes = np.arange(len(suffixes.hashes))
                none = np.full(len(codes), -1)
                first = next(suffixes.places([codes, none, none, none]))
                columns, counts = _merged(suffixes.columns(frequent_places[first]))
                if not len(counts):
                    continue
                place, dealt = np.full(len(counts), -1), np.zeros(len(counts), int)
                for length, (group, at) in enumerate(zip(groups, suffixes.places(columns), strict=True), 1):
                    new = (place < 0) & (group[at] >= 0)
                    place[new], dealt[new] = group[at][new], length
                order = np.lexsort((dealt, place))
                words = [suffixes.words.different.take(pa.array(c[order], mask=c[order] < 0)) for c in columns]
                text = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()), null_handling="skip")
                place, dealt = place[order], dealt[order]
                starts = np.flatnonzero(np.diff(place * 8 + dealt, prepend=-1))
                offsets = pa.array(np.append(starts, len(place)).astype("i4"))
                yield pa.RecordBatch.from_arrays([
                    pa.array(place[starts].astype("i4")), pa.array([language] * len(starts), pa.string()), pa.array(dealt[starts].astype("i4")),
                    pa.ListArray.from_arrays(offsets, text.cast(pa.string())), pa.ListArray.from_arrays(offsets, pa.array(counts[order]))], names)

    return docs.mapInArrow(run, "place int, lang string, dealt int, suffixes array<string>, counts array<long>")


def _merged(columns):
    """Different suffixes in an order that keeps equal beginnings together, and how often each occurs."""
    held = columns[0] >= 0
    columns = [c[held] for c in columns]
    left, right = (pd.factorize((a + 1) << 32 | (b + 1))[0] for a, b in (columns[:2], columns[2:]))
    _, first, counts = np.unique(left << 32 | right, return_index=True, return_counts=True)
    return [c[first] for c in columns], counts


def _grow(table):
    """Counts of all phrases in one group's part of the tree, from its leaves up.

    A phrase shorter than its dealt prefix has leaves in other groups too, so its part of the count
    is returned however small; all others are whole and must reach the least count.
    """
    sizes = pc.list_value_length(table["suffixes"])
    rows = np.repeat(np.arange(len(table)), sizes.to_numpy())
    level = pa.table({"lang": table["lang"].take(pa.array(rows)), "dealt": table["dealt"].take(pa.array(rows)),
                      "phrase": pc.list_flatten(table["suffixes"]), "a": pc.list_flatten(table["counts"])})
    lengths = pc.add(pc.count_substring(level["phrase"], " "), 1)
    above, found = None, []
    for length in range(LONGEST, 0, -1):
        own = level.filter(pc.equal(lengths, length))
        own = pa.concat_tables([own, above]) if above is not None else own
        own = own.group_by(["lang", "dealt", "phrase"]).aggregate([("a", "sum")]).rename_columns(["lang", "dealt", "phrase", "a"])
        kept = own.filter(pc.or_(pc.greater_equal(own["a"], LEAST), pc.greater(own["dealt"], length)))
        found.append(kept.select(["lang", "phrase", "a"]).append_column("words", pa.array(np.full(len(kept), length, "i4"))))
        parent = pc.replace_substring_regex(own["phrase"], r" [^ ]*\z", "")
        above = own.set_column(own.schema.get_field_index("phrase"), "phrase", parent)
    return pa.concat_tables(found)


def phrase_counts(docs, group_suffixes=GROUP_SUFFIXES):
    """Two tables: all phrases of one to four words that occur 30 times or more in a language
    (lang, phrase, words, a), and each language's number of words (lang, n).

    ``docs`` has the columns text and lang. A-Z are lower-cased; phrases don't reach over any of ``.,;:!?``
    or a line's end. Null texts have no words; a null language is ``und``. Both tables are written
    to the session's shared folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder, docs = working_folder(spark, "phrases"), docs.select("text", "lang")
    _prefix_totals(docs).write.parquet(f"{folder}/totals")
    counted = spark.read.parquet(f"{folder}/totals")
    totals = [np.zeros(size, np.int64) for size in PLACES]
    seen = counted.where("length > 0").select("length", "place", "total").toArrow()
    length, place, total = (seen.column(i).to_numpy() for i in range(3))
    for i, held in enumerate(totals, 1):
        held[place[length == i]] = total[length == i]
    leaves = _leaves(docs, deal_prefixes(totals, group_suffixes), totals[0] >= LEAST)
    grown = leaves.groupBy("place").applyInArrow(_grow, "lang string, phrase string, a long, words int")
    whole = grown.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= LEAST)
    whole.write.parquet(f"{folder}/phrases")
    return spark.read.parquet(f"{folder}/phrases"), counted.where("length = 0").select("lang", F.col("total").alias("n"))


def _inside(phrases):
    """For phrases that longer ones contain, the greatest count of a longer one."""
    words = F.split("phrase", " ")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    longer = phrases.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a")
    return longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs, most=2000, group_suffixes=GROUP_SUFFIXES):
    """The ``most`` highest-scoring phrases of two to four words of each language.

    A phrase that occurs a times and is cut into parts that occur l and r times scores
    2000000 * a div (l + r); its lowest-scoring cut counts, the earliest of equals. A phrase is left out
    if a longer one of 30 occurrences or more contains it and has at least 80 % of its count.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    phrases, words = phrase_counts(docs, group_suffixes)
    whole = phrases.where("words > 1").join(_inside(phrases), ["lang", "phrase"], "left")
    whole = whole.where("longer IS NULL OR 5 * longer < 4 * a")
    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = phrases.select("lang", "phrase", "a")
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]))
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) div (l + r) AS LONG)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
