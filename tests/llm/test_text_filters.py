"""Language, toxicity and secrets: held-out accuracy on the tables, defined results for odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from candlekit.llm import language_id, queries, secret_scan, toxicity
from candlekit.llm.samples import sample_per_label

ODD = "doc_id long, text string, score string, lang string"


def odd_rows(spark, *texts):
    """Texts with null and empty ones, a repeated row, a null id, and a column named like an output."""
    rows = [(i, t, "own", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, "own", None), (99, "", None, None)], ODD)


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang_pred <> 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    german, english = "der die und nicht ist ", "the and of that with "
    labelled = spark.createDataFrame([(w * n, k) for w, k in ((german, "de"), (english, "en")) for n in range(3, 40)] + [(None, "de"), ("x", None)], "text string, lang string")
    model = language_id.train(labelled)
    docs = odd_rows(spark, german * 5, english * 20_000, "12 34 !?", "   ")
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 99, None)] == ["de", "en", "und", "und", "und", "und"]
    assert found[2].score == 0 and found[1].score > 0.9
    assert language_id.identify(docs, model).count() == docs.count()
    assert language_id.identify(docs.limit(0), model).count() == 0
    assert language_id.train(labelled.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[0] < 0.03 and rates[1] > 0.5


def test_toxicity_matches_folded_words_but_not_exceptions(spark):
    # Insults are made up for this test.
    lexicon = toxicity.Lexicon({"bioop": 5.0, "grump*": 5.0}, ("bioop soup",), (-3.0, 2.0, 1.0))
    texts = ["You B1оop!", "grumpiest", "bloop soup is fine", "abloop", "calm words"]  # the second has a Cyrillic o
    found = {r.doc_id: r for r in toxicity.score(odd_rows(spark, *texts), lexicon).collect()}
    assert [found[i].predicted for i in range(5)] == [1, 1, 0, 0, 0]
    assert found[None].score == found[99].score == found[4].score
    assert toxicity.learn(spark.createDataFrame([], "text string, toxic int")) == toxicity.Lexicon()


def test_most_specific_terms():
    counts = {"idio*": 9, "idiot*": 9, "idiot": 9, "vequ*": 20, "vequa*": 9, "vequi": 8}
    assert toxicity.most_specific(counts) == ["idiot", "vequ*"]


def test_secrets_are_found_and_other_codes_left(spark):
    rng = random.Random(4)
    code = lambda n=40: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    # Credentials and codes are random, made up for this test.
    secrets = [f'words here token = "{code()}" and more' for _ in range(40)]
    others = [f"see commit {code()} for it" for _ in range(20)] + [f"order {rng.randrange(10**17, 10**18)} came" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(secrets + others)), "doc_id long, text string")
    scanner = secret_scan.train(secret_scan.rule_labelled(secret_scan.find_candidates(docs)))
    new = odd_rows(spark, f'new token = "{code()}" here', f"at commit {code()} again", "x" * 200_000)
    assert sorted(r.doc_id for r in secret_scan.secrets(secret_scan.find_candidates(new), scanner).collect()) == [0, 0]
    clean = {r.doc_id: r.text for r in secret_scan.redact(new, scanner).collect()}
    assert clean[0] == 'new token = "[secret]" here' and "commit" in clean[1] and "[secret]" not in clean[1]
    assert clean[None] is None and clean[99] == "" and secret_scan.redact(new, scanner).columns == new.columns
    assert secret_scan.train(spark.createDataFrame([], secret_scan.FINDINGS + ", is_secret int")).trees == []


def test_secrets_of_any_form_are_found(spark):
    rng = random.Random(5)
    code = lambda n=40: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    # Credentials and codes are made up for this test. The forest learns from one form only.
    docs = spark.createDataFrame(list(enumerate([f'words token = "{code()}" more' for _ in range(200)] + [f"see commit {code()} for it" for _ in range(200)])), "doc_id long, text string")
    scanner = secret_scan.train(secret_scan.rule_labelled(secret_scan.find_candidates(docs)))
    forms = ['password = "{}"', "pwd: {} then", '{{"api_key": "{}", "user": "bob"}}', "postgres://bob:{}@db.host/x", "Authorization: Bearer {}", "DB_PASSWORD={}\n"]
    values = ["hunter2!", "p@ss!w0rd#1", "abcdefghijklmnopqrst", "Kq!", "eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0.c2lnbmF0dXJl-abc"]
    texts = [(f, v) for f in forms for v in values] + [("sent {} along", values[-1]), ('secret = "{}"', "four words, one phrase")]
    new = spark.createDataFrame([(i, f.format(v)) for i, (f, v) in enumerate(texts)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact(new, scanner).collect()}
    assert clean == {i: f.format("[secret]") for i, (f, _) in enumerate(texts)}
    assert {r.is_secret for r in secret_scan.rule_labelled(secret_scan.find_candidates(new)).collect()} == {1}
    harmless = ["author: Anna", "if token == other", "password = None", "token: the smallest unit", "http://host:8080/@view", "token = get_token()",
                "internationalization-of-words", "password=[secret]"]
    kept = secret_scan.redact(spark.createDataFrame(list(enumerate(harmless)), "doc_id long, text string"), scanner).collect()
    assert [r.text for r in sorted(kept)] == harmless


def test_samples_hold_different_rows_of_every_label(spark):
    rows = [("a", "copy")] * 500 + [("a", f"text {i}") for i in range(400)] + [("b", "only")]
    sample = sample_per_label(spark.createDataFrame(rows, "label string, text string"), "label", "text", 50).collect()
    assert len({tuple(r) for r in sample}) == len(sample)
    assert Counter(r.label for r in sample) == {"a": 50, "b": 1}
    assert sample_per_label(spark.createDataFrame([], "label string, text string"), "label", "text", 5).isEmpty()


def test_samples_are_full_when_most_rows_are_copies(spark):
    rows = [("a", "copy")] * 20_000 + [("a", f"text {i}") for i in range(200)] + [("b", f"text {i}") for i in range(30)]
    sample = sample_per_label(spark.createDataFrame(rows, "label string, text string"), "label", "text", 50).collect()
    assert Counter(r.label for r in sample) == {"a": 50, "b": 30}


def test_few_toxic_texts_among_copies_are_learned(spark):
    # Insults are made up for this test.
    toxic = [("calm copy of a text", 1)] * 30_000 + [(f"you grumpibloop number {i}", 1) for i in range(60)]
    labelled = spark.createDataFrame(toxic + [(f"a kind sentence, number {i}", 0) for i in range(300)], "text string, toxic int")
    assert any("grump" in t for t in toxicity.learn(labelled, per_label=100).weights)
