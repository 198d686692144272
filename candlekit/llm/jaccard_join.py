"""Near-duplicate documents: a similarity join on word shingles along chosen paths.

Texts are sets of word shingles. A run deals all sets into buckets by a token sampled from them,
and deals large buckets again by further sampled tokens; similar sets often share the whole path.
Small buckets are compared all against all, and runs are repeated until the target recall is
reached. Tokens are min-hash values, so two sets share one with a probability equal to their
Jaccard similarity, and a comparison in a bucket estimates it. Sets that part where a large bucket
is dealt again meet by short runs of tokens, of which similar sets always share one. What the buckets
connect is then compared exactly, on the whole sets, in blocks of bounded size.

Texts with the same shingles are joined as one set that stands for all its copies.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from candlekit.llm.batches import giving_back, ship_package, working_folder
from candlekit.llm.components import connected_components
from candlekit.llm.shingles import mix, shingle_chunks

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
TOKENS = 64
DEPTH = 3
BUCKET = 1000
BLOCK = 3000
#: Standard errors of an estimate from TOKENS tokens that a similar pair may fall short by.
MARGIN = 4

_rng = np.random.default_rng(17)
_FACTORS = _rng.integers(0, 1 << 31, TOKENS, dtype="u4") * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, TOKENS, dtype="u4")


def shingle_sets(docs, text="text", width=WIDTH):
    """One row per document: doc_id, set_id (equal for equal sets), tokens and shingles (sorted 32-bit hashes).

    A null text counts as empty, and all texts without words have the same, empty set.
    """
    ship_package(docs.sparkSession)

    def describe(column):
        for _, hashes, starts in shingle_chunks(column, width):
            small = (hashes >> np.uint64(32)).astype("u4")
            tokens = np.full((len(starts) - 1, TOKENS), 0xFFFFFFFF, "u4")
            full = np.flatnonzero(np.diff(starts))
            for i in range(TOKENS if len(full) else 0):
                tokens[full, i] = np.minimum.reduceat(small * _FACTORS[i] + _SHIFTS[i], starts[full])
            for row, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                own = np.unique(hashes[a:b])
                name = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                yield name, tokens[row].tobytes(), np.unique((own >> np.uint64(32)).astype("u4")).tobytes()

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns = zip(*describe(part.column(1)), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, columns, (pa.int64(), pa.binary(), pa.binary()))], ["doc_id", "set_id", "tokens", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        giving_back(run), "doc_id long, set_id long, tokens binary, shingles binary")


def runs_needed(similarity=SIMILARITY, recall=RECALL, depth=DEPTH):
    """Runs after which a pair of that similarity has shared a whole path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def chosen_paths(sets, runs, depth=DEPTH):
    """The buckets of every set: set_id, level (1 to ``depth``), bucket and the bucket it was dealt from.

    Each bucket samples the token by which its sets are dealt further, so sets that part at one
    level never meet again below it.
    """

    def run(batches):
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "u4").reshape(-1, TOKENS)
            for number in range(runs):
                above = np.full(len(tokens), mix(np.array([number + 1], "u8"))[0])
                for level in range(1, depth + 1):
                    sampled = (mix(above + np.uint64(level)) % np.uint64(TOKENS)).astype("i8")
                    below = mix(above * np.uint64(31) + mix(sampled.astype("u8") << np.uint64(32) | tokens[np.arange(len(tokens)), sampled]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("set_id"), pa.array(np.full(len(tokens), level, "i4")), pa.array(below.view("i8")), pa.array(above.view("i8"))],
                        ["set_id", "level", "bucket", "above"])
                    above = below

    return sets.select("set_id", "tokens").mapInArrow(giving_back(run), "set_id long, level int, bucket long, above long")


def small_buckets(paths, depth=DEPTH, most=BUCKET):
    """Buckets to compare: the first on each path with at most ``most`` sets, or else the last.

    Buckets with the same members are compared once. A last bucket can hold more than ``most`` sets; ``n`` is their number.
    """
    sizes = _sizes(paths, "level", "bucket", "above")
    dealt_on = sizes.where((F.col("n") > most) & (F.col("level") < depth)).select(F.col("bucket").alias("above"))
    ends = sizes.where((F.col("n") <= most) | (F.col("level") == depth))
    chosen = ends.where("level = 1").unionByName(ends.where("level > 1").join(dealt_on, "above", "left_semi").select(ends.columns))
    return _different(chosen)


def _sizes(members, *keys):
    """Buckets of two sets or more with their number of sets, and what tells apart buckets with other members."""
    return members.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("set_id") % (1 << 31)).alias("members"), F.min("set_id").alias("first")).where("n > 1")


def _different(sizes):
    return sizes.groupBy("n", "members", "first").agg(F.min("bucket").alias("bucket")).select("bucket", "n")


def parted_sets(sets, runs, most=BUCKET):
    """The sets that a run deals on from a first bucket of more than ``most`` sets, where similar ones may part."""
    first = chosen_paths(sets, runs, depth=1)
    large = first.groupBy("bucket").count().where(F.col("count") > most)
    return sets.join(first.join(large, "bucket", "left_semi").select("set_id").distinct(), "set_id", "left_semi")


def shared_parts(sets, least):
    """Buckets in which any two sets meet that have at least ``least`` equal tokens: set_id and bucket.

    Tokens are cut into one part more than tokens may differ, so that at least one part is equal.
    """
    parts = TOKENS - max(least, 1) + 1
    width = TOKENS // parts

    def run(batches):
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "u4").reshape(-1, TOKENS).astype("u8")
            for part in range(parts):
                bucket = mix(np.full(len(tokens), part + 1, "u8"))
                for token in tokens[:, part * width:(part + 1) * width].T:
                    bucket = mix(bucket * np.uint64(31) + mix(token + np.uint64(1)))
                yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(bucket.view("i8"))], ["set_id", "bucket"])

    return sets.select("set_id", "tokens").mapInArrow(giving_back(run), "set_id long, bucket long")


def _groups(batches, keys):
    """Rows of sorted Arrow batches as one table per distinct value of the leading ``keys`` columns."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        if held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _linked(n, near):
    """Component number of each of n items; ``near(i)`` marks the items close to i.

    Items that no earlier one is near are compared with all first. After that only items outside
    the largest component have to be, as within it nothing is left to connect.
    """
    parent, compared, covered = np.arange(n), np.zeros(n, bool), np.zeros(n, bool)

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def compare(i):
        close = np.flatnonzero(near(i))
        compared[i] = covered[i] = covered[close] = True
        roots = {root(j) for j in np.unique(parent[close])} | {root(i)}
        parent[list(roots)] = min(roots)

    for i in range(n):
        if not covered[i]:
            compare(i)
    roots = np.array([root(i) for i in range(n)], "i8")
    for i in np.flatnonzero((roots != np.bincount(roots).argmax()) & ~compared):
        compare(i)
    return np.array([root(i) for i in range(n)], "i8")


def candidate_links(sets, runs, similarity=SIMILARITY):
    """Edges (a, b) that connect all sets whose estimated similarity may reach ``similarity``.

    Buckets over ``BLOCK`` sets are cut into parts. Each two parts meet in a task of their own, so all members of a bucket are compared.
    """
    least = math.ceil(TOKENS * (similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / TOKENS)))
    paths, shared = chosen_paths(sets, runs), shared_parts(parted_sets(sets, runs), least)
    members = paths.select("bucket", "set_id").join(small_buckets(paths), "bucket").unionByName(
        shared.join(_different(_sizes(shared, "bucket")), "bucket"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    cut = members.select("bucket", "set_id", parts.alias("parts"), F.pmod(F.xxhash64("set_id", "bucket"), parts).cast("int").alias("own"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 OR own != other")
    dealt = met.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id").join(
        sets.select("set_id", "tokens"), "set_id")

    def compare(batches):
        found, held = [], 0
        for group in _groups(batches, 3):
            ids = group.column("set_id").to_numpy()
            if len(ids) > 1:
                tokens = np.frombuffer(b"".join(group.column("tokens").to_pylist()), "u4").reshape(-1, TOKENS)
                near = _linked(len(ids), lambda i, t=tokens: (t == t[i]).sum(1) >= least)
                other = near != np.arange(len(ids))
                found.append(np.column_stack([ids[near[other]], ids[other]]))
                held += len(found[-1])
            if held > 50_000:
                yield _edges(found)
                found, held = [], 0
        yield _edges(found)

    ordered = dealt.select("bucket", "i", "j", "set_id", "tokens").repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "set_id")
    return ordered.mapInArrow(giving_back(compare), "a long, b long").where("a != b").distinct()


def _edges(found):
    pairs = np.concatenate(found) if found else np.zeros((0, 2), "i8")
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def _similar(left, right, similarity, columns=2048):
    """Which pairs of two lists of shingle sets reach ``similarity``, counted exactly by shared shingles."""
    every, shared = np.concatenate([*left, *right]), np.zeros((len(left), len(right)), "f4")
    words, counts = np.unique(every, return_counts=True)
    words = words[counts > 1]
    places = [[np.searchsorted(words, s[np.isin(s, words, assume_unique=True)]) for s in side] for side in (left, right)] if len(words) else []
    for start in range(0, len(words), columns):
        marks = []
        for side in places:
            mark = np.zeros((len(side), min(columns, len(words) - start)), "f4")
            for row, at in zip(mark, side, strict=True):
                a, b = np.searchsorted(at, (start, start + columns))
                row[at[a:b] - start] = 1
            marks.append(mark)
        shared += marks[0] @ marks[1].T
    sizes = [np.array([len(s) for s in side], "f8") for side in (left, right)]
    return shared >= similarity * (sizes[0][:, None] + sizes[1][None] - shared) - 1e-6


def exact_links(members, similarity=SIMILARITY, block=BLOCK):
    """Compare all sets of each group exactly: set_id, root (the smallest set it was found linked to) and links.

    ``members`` has columns label (the group), n (its size), set_id, copies and shingles. Groups over ``block`` sets are
    cut into blocks, and each pair of blocks is compared in a task of its own.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id", "copies", "shingles")

    def compare(batches):
        for group in _groups(batches, 3):
            ids, own, copies = (group.column(c).to_numpy() for c in ("set_id", "own", "copies"))
            sets = [np.frombuffer(s, "u4") for s in group.column("shingles").to_pylist()]
            first = own == group.column("i")[0].as_py()
            if group.column("i")[0] == group.column("j")[0]:
                near = _similar(sets, sets, similarity)
                np.fill_diagonal(near, False)
            else:
                cross = _similar([s for s, f in zip(sets, first, strict=True) if f], [s for s, f in zip(sets, first, strict=True) if not f], similarity)
                near = np.zeros((len(ids), len(ids)), bool)
                near[np.ix_(first, ~first)] = cross
                near[np.ix_(~first, first)] = cross.T
            roots = _linked(len(ids), lambda i, m=near: m[i] | (np.arange(len(m)) == i))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots]), pa.array(near @ copies.astype("i8"))], ["set_id", "root", "links"])

    ordered = dealt.repartition("label", "i", "j").sortWithinPartitions("label", "i", "j", "set_id")
    return ordered.mapInArrow(giving_back(compare), "set_id long, root long, links long")


def near_duplicates(docs, text="text", similarity=SIMILARITY, recall=RECALL, width=WIDTH):
    """One row per document: doc_id, class_id and n_links.

    A class holds the documents that links of at least ``similarity`` connect; its id is its smallest doc_id. ``n_links`` counts
    the other documents that are similar to this one, copies included. Documents like no other are
    a class of their own with no links. Texts without words are copies of one another. Repeated
    rows are copies, too. Intermediate tables go to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    folder, number = working_folder(spark, "near-duplicates"), iter(range(1 << 30))

    def save(frame):
        path = f"{folder}/{next(number)}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    every = save(shingle_sets(docs, text, width))
    copies = every.groupBy("set_id").agg(F.count("*").alias("copies"))
    sets = save(every.select("set_id", "tokens").dropDuplicates(["set_id"]))
    groups = save(connected_components(save(candidate_links(sets, runs_needed(similarity, recall), similarity)), save))
    counted = groups.join(groups.groupBy("label").agg(F.count("*").alias("n")), "label").withColumnRenamed("a", "set_id")
    members = every.select("set_id", "shingles").join(counted.join(copies, "set_id"), "set_id").dropDuplicates(["set_id"])
    linked = save(exact_links(members, similarity))
    classes = connected_components(linked.where("root != set_id").select(F.col("root").alias("a"), F.col("set_id").alias("b")).distinct(), save)
    links = linked.groupBy("set_id").agg(F.sum("links").alias("links"))
    found = copies.join(links, "set_id", "left").join(classes.withColumnRenamed("a", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("label", "set_id").alias("label"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = save(every.select("doc_id", "set_id").join(found, "set_id").select("doc_id", "label", "n_links"))
    names = placed.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return placed.join(names, "label").select("doc_id", "class_id", "n_links")
