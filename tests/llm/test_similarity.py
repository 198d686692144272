"""Near duplicates, fingerprints and vector search against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from candlekit.llm import fingerprints, jaccard_join, vector_search
from candlekit.llm.shingles import mix, shingle_chunks


def shingles(text, width=5):
    words = (text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def copies(seed=8):
    """Texts with exact and near copies, a chain of ever later edits, short, empty and null ones, and repeated rows."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", "  ", "one", "one", "one two three four five", "é " * 3000]
    for base in (words(rng.randint(6, 400)) for _ in range(60)):
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            edited = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                edited[rng.randrange(len(base))] = "edited"
            texts.append(" ".join(edited))
            base = rng.choice([base, edited])
    return list(enumerate(texts)) + [(10, texts[10])]


def brute_force(rows, least=0.8):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if not sets[i] | sets[j] or shared / len(sets[i] | sets[j]) >= least:
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return Counter((rows[i][0], first[group[i]], links[i]) for i in range(len(rows)))


def test_join_equals_brute_force(spark, monkeypatch):
    rows = copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"set_id": F.lit("own"), "label": F.lit(1)})
    expected = brute_force(rows)
    assert Counter(map(tuple, jaccard_join.near_duplicates(docs).collect())) == expected
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_cut_into_blocks(spark):
    rows = [r for r in copies() if r[1] and r[1].strip()]
    sets = jaccard_join.shingle_sets(spark.createDataFrame(rows, "doc_id long, text string")).dropDuplicates(["set_id"])
    members = sets.select(F.lit(0).alias("label"), F.lit(sets.count()).alias("n"), "set_id", F.lit(1).alias("copies"), "shingles")
    totals = [{r.set_id: r.n for r in jaccard_join.exact_links(members, block=b).groupBy("set_id").agg(F.sum("links").alias("n")).collect()} for b in (7, 3000)]
    assert totals[0] == totals[1]


def test_all_members_of_a_large_bucket_are_compared(spark):
    """Pairs of equal tokens stay linked where all sets share one path and their bucket is far too large for one comparison."""
    n = 7000
    tokens = np.repeat(np.random.default_rng(5).integers(0, 1 << 32, (n // 2, jaccard_join.TOKENS), dtype="u4"), 2, axis=0)
    shared = (np.arange(36) + 30) % jaccard_join.TOKENS
    tokens[:, shared] = shared
    sets = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(tokens)], "set_id long, tokens binary")
    assert jaccard_join.chosen_paths(sets, 1).where("level = 3").select("bucket").distinct().count() == 1
    assert {(r.a, r.b) for r in jaccard_join.candidate_links(sets, 1).collect()} == {(i, i + 1) for i in range(0, n, 2)}


def test_similar_sets_meet_though_a_large_bucket_parts_them(spark):
    """All sets share the first bucket, which is too large; most pairs differ in one of the tokens by which it is dealt on."""
    rng, n, size = np.random.default_rng(6), 2400, jaccard_join.TOKENS
    tokens = np.repeat(rng.integers(0, 1 << 32, (n // 2, size), dtype="u4"), 2, axis=0)
    for i in range(1, n, 2):
        tokens[i, rng.choice(size, 24, replace=False)] = rng.integers(0, 1 << 32, 24, dtype="u4")
    tokens[:, int(mix(mix(np.array([1], "u8")) + np.uint64(1))[0] % np.uint64(size))] = 7
    sets = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(tokens)], "set_id long, tokens binary")
    assert jaccard_join.chosen_paths(sets, 1, depth=1).select("bucket").distinct().count() == 1
    assert {(r.a, r.b) for r in jaccard_join.candidate_links(sets, 1).collect()} == {(i, i + 1) for i in range(0, n, 2)}


def test_last_buckets_keep_all_their_members(spark):
    rows = [(i, 1, 7, 0) for i in range(12)] + [(i, 2, 8, 7) for i in range(12)]
    paths = spark.createDataFrame(rows, "set_id long, level int, bucket long, above long")
    assert [r.asDict() for r in jaccard_join.small_buckets(paths, depth=2, most=5).collect()] == [{"bucket": 8, "n": 12}]


def test_shingles_cross_chunks_and_long_texts(monkeypatch):
    texts = ["a b c d e f", None, "", "x", " lead  and trail \n", "é ü ß a b c", "word " * 500, "a b c d e f"]
    whole = [h[s[i]:s[i + 1]].tolist() for r, h, s in shingle_chunks(pa.array(texts)) for i in range(len(s) - 1)]
    monkeypatch.setattr("candlekit.llm.shingles.CHUNK_BYTES", 16)
    cut = [h[s[i]:s[i + 1]].tolist() for r, h, s in shingle_chunks(pa.array(texts)) for i in range(len(s) - 1)]
    assert cut == whole and whole[0] == whole[7]
    assert [len(set(w)) for w in whole] == [len(shingles(t)) for t in texts]


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(6000)]
    texts = [" ".join(words[:4000]), " ".join(words[2000:]), " ".join(words[:1000]), " ".join(words[:4000]), "", None]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = [fingerprints.decode(r.fingerprint) for r in fingerprints.fingerprint(docs).orderBy("doc_id").collect()]
    true = len(shingles(texts[0]) & shingles(texts[1])) / len(shingles(texts[0]) | shingles(texts[1]))
    assert abs(fingerprints.resemblance(found[0], found[1]) - true) < 0.15
    assert fingerprints.containment(found[2], found[0]) > 0.8 and abs(fingerprints.distinct_shingles(found[0]) / 3996 - 1) < 0.3
    assert np.array_equal(found[0], found[3]) and len(found[4]) == len(found[5]) == 0
    parts = [fingerprints.sketch_column(pa.array([" ".join(words[a:b])]))[0] for a, b in ((0, 2000), (1996, 4000))]
    assert np.array_equal(fingerprints.merge(parts), found[0])
    pair = docs.sparkSession.createDataFrame([("", None)], "a string, b string")
    assert pair.select(fingerprints.similarity("a", "b").alias("s")).first().s == 1


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v) for i, v in enumerate(np.round(rng.normal(0, 0.3, (400, 6)), 1).tolist())]  # rounded, so that scores tie
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [9.0] * 6), vectors[3], (50, [0.0] * 6)]
    frame = spark.createDataFrame(vectors[:50] + vectors[51:] + odd, "vec_id long, embedding array<float>")
    whole = vector_search.whole_numbers(frame)
    rows = [(r.vec_id, r.vector) for r in whole.collect()]
    found = vector_search.search(whole.where("vec_id % 50 = 0"), whole, block_vectors=90, block_queries=3).collect()
    for query, vector in [r for r in rows if r[0] % 50 == 0]:
        best = sorted((-int(np.dot(vector, v)), i) for i, v in rows if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == best
    tree = vector_search.MTree([v for _, v in rows], [i for i, _ in rows], page=8, fan_out=3)
    assert tree.search(rows[0][1], 5, rows[0][0]) == [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == rows[0][0]]
    assert vector_search.search(whole.limit(0), whole).count() == 0
    assert vector_search.search(whole, whole.limit(0)).count() == 0
