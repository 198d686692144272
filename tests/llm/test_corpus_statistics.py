"""Collocations, quality rules and lexical search, each against a plain-Python version."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("candlekit.llm")
from candlekit.llm import collocations, lexical_search, quality_rules


def plain_collocations(rows, most):
    """(lang, rank, phrase, a, l, r, n, score) of (text, lang) rows, by counting every phrase."""
    counts, words = {}, Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            held = counts.setdefault(lang or "und", Counter())
            held.update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    result = []
    for lang, held in counts.items():
        frequent = {p: a for p, a in held.items() if len(p) > 1 and a >= 30}
        longest = {}
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longest[p[i:i + k]] = max(longest.get(p[i:i + k], 0), a)
        scored = []
        for p, a in frequent.items():
            if 100 * longest.get(p, 0) < 80 * a:
                score, k = min((2000000 * a // (held[p[:k]] + held[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


ODD_TEXTS = [
    ("The cat SAT on the mat, the cat sat. On  the\tmat" + " the cat sat on the mat" * 40, "en"),
    ("a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a", None),
    ("Ünder\x01 der Brücke\x0bÜnder\x01 der Brücke!" * 35, "und"), (None, "en"), ("", None), (" .,;\n\t ", "xx"),
    ("one two three\r\n" * 31 + "one two", "en"), ("one two three\r\n" * 31 + "one two", "en"),
]


@pytest.mark.parametrize("budget", [7, 1 << 20])
def test_collocations_of_odd_texts(spark, budget):
    rows = spark.createDataFrame([(text, lang, 1) for text, lang in ODD_TEXTS], "text string, lang string, n int").repartition(3)
    found = collocations.collocations(rows, 9, budget)
    assert sorted(map(tuple, found.collect())) == plain_collocations(ODD_TEXTS, 9)
    assert collocations.collocations(rows.limit(0)).count() == 0


def test_collocations_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    assert sorted(map(tuple, collocations.collocations(docs, 2000, 5000).collect())) == plain_collocations(map(tuple, docs.collect()), 2000)


def test_long_pieces_are_cut_only_where_they_end(spark, monkeypatch):
    text = ("so it goes on and on; " * 50 + "without an end " * 80) * 3
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100)
    parts = list(collocations._chunks(__import__("pyarrow").array([text, None, "x y"])))
    assert b"".join(p.tobytes() for p in parts) == f"{text}\n\nx y\n".encode()
    assert all(p[-1:].tobytes() in b".,;:!?\n" for p in parts)


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


# Made up for the test: texts that break one or more rules.
RULE_TEXTS = [None, "", " \t\n\x0b", "a b c", "a b c a b c", "x " * 60, "x y é𝄞 z\n\nsame line\nsame line \nsame line\n", "one two\x0cthree # $ | <b>\r\none two\x0cthree",
              "THE END OF IT ALL " * 3 + " ".join(f"w{i}" for i in range(80)), "ab " * 40000, "it is so and it is so but it is not so " + " ".join(f"word{i}" for i in range(60))]


def test_measures_and_bits_of_odd_texts(spark):
    rows = spark.createDataFrame([(i, text, "en", 7) for i, text in enumerate([*RULE_TEXTS, RULE_TEXTS[4]])], "doc_id int, text string, words string, n_words int")
    found = quality_rules.ledger(rows).collect()
    assert len(found) == len(RULE_TEXTS) + 1 and all(r.words == "en" for r in found)
    for r in found:
        text = [*RULE_TEXTS, RULE_TEXTS[4]][r.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), text
        assert bool(r.failed_rules & 1) == (r.n_words < 50)
    assert quality_rules.ledger(rows.limit(0)).count() == 0


def test_measures_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality_rules.ledger(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id])


def test_newest_policy_tells_good_documents_from_bad_ones(spark, data_root):
    tables = f"{data_root}/sf0.1"
    kept = quality_rules.ledger(spark.read.parquet(f"{tables}/documents.parquet")).where("n_words >= 50").withColumn("kept", quality_rules.passes(quality_rules.POLICIES[2]))
    right = kept.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.99


def test_ablations_equal_applying_smaller_policies(spark):
    policy = quality_rules.Policy(("few_words", "symbols"), ("short_words", "long_words", "capitals"), 1)
    ledgers = spark.range(256).selectExpr("id % 128 AS failed_rules", "IF(id < 9, NULL, id % 3) AS source")
    kept = lambda p: ledgers.where(quality_rules.passes(p)).count()
    for r in quality_rules.ablations(ledgers, policy).collect():
        less = quality_rules.Policy(*(tuple(n for n in names if n != r.rule) for names in (policy.strict, policy.lenient)), 1)
        assert (r.texts, r.failing, r.only_by_it) == (256, 128, kept(less) - kept(policy))
    assert quality_rules.ablations(ledgers, policy, ["source"]).count() == 4 * 5


def plain_search(docs, items, most):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    holding = Counter(t for _, found in held for t in found)
    n, total = sum(bool(found) for _, found in held), sum(sum(found.values()) for _, found in held)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, found in held:
            m = 75 + 25 * sum(found.values()) * n // max(1, total)
            score = sum(often * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1000000000 * found[t] // (1000 * found[t] + 12 * m))
                        for t, often in terms(text).items() if t in found)
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


def test_search_of_odd_texts(spark):
    docs = [(1, "Über DIE Brücke, die brücke 12-34"), (2, None), (3, ""), (4, "die " * 5000), (5, "x1 [y2] ^z3~"), (6, "Y2 z3"), (6, "Y2 z3"), (None, "y2"),
            (7, "die brücke"), *((i, f"word{i % 7} word{i % 11} die") for i in range(100, 180))]
    items = [(1, "die Brücke Brücke über"), (2, "y2, Y2!"), (3, None), (4, " - "), (5, "nowhere"), (6, "word1 word2 word3"), (7, "die die")]
    texts = spark.createDataFrame([(i, text, 1.5) for i, text in docs], "doc_id long, text string, score double").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for most in (3, 200):
        found = lexical_search.search(texts, asked, most, items_at_a_time=3)
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items, most)
    assert lexical_search.search(texts.limit(0), asked).count() == lexical_search.search(texts, asked.limit(0)).count() == 0


def test_search_of_documents_for_benchmark_items(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_search(map(tuple, docs.select("doc_id", "text").collect()), map(tuple, items.select("item_id", "text").collect()), 20)
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == expected


def test_bounds_are_never_below_scores(spark, sf0001):
    docs, rows = spark.read.parquet(f"{sf0001}/documents.parquet"), spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
    index = lexical_search.build_index(docs)
    items = lexical_search._weighted(docs, index, lexical_search._read_items(rows))
    scores = {(items.ids[r.item], r.doc_id): r.score for r in lexical_search._scored(
        docs, docs.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(len(items.ids) - 1))).alias("item")), items).collect()}
    hashes = lexical_search._level_hashes(items.terms)
    for r in index.collect():
        bounds = lexical_search._bounds(items, hashes, np.array(r.lengths), r.width, bytes(r.slices))
        assert all(bounds[i, k] >= scores.get((item_id, doc_id), 0) for i, item_id in enumerate(items.ids) for k, doc_id in enumerate(r.doc_ids))
