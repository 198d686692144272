"""Toxicity scores from a weighted lexicon.

Texts are folded (small letters, lookalike letters of other scripts, digits that stand for
letters) and searched for all lexicon terms at once with an Aho-Corasick automaton. A term is a
whole word, or a stem (``term*``) that any ending may follow. Matches count where they start a
word and are not part of an exception phrase. The sum of their weights, alone
and divided by the text's length, gives the score through a logistic curve. Terms, weights,
exceptions and the curve are learned from labelled texts.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from candlekit.llm.batches import add_columns, giving_back, ship_package
from candlekit.llm.samples import label_totals, sample_per_label

SAMPLE_PER_LABEL = 3000
MOST_TERMS = 2000
STEM_LENGTHS = range(4, 11)
THRESHOLD = 0.3

# Letters of other scripts and their Latin lookalikes, and the letters that digits stand for.
LOOKALIKES = ("аеорсухіјѕԁһкмтвαοεικνρτυ", "aeopcyxijsdhkmtbaoeiknptu")
DIGITS = ("0134578", "oieastb")
# I, l and 1 look the same, so all three are folded to i.
_FOLD = str.maketrans(LOOKALIKES[0] + DIGITS[0] + "l", LOOKALIKES[1] + DIGITS[1] + "i")
_FOLD |= {code: chr(code - 0xFEE0) for code in range(0xFF41, 0xFF5B)}  # full-width letters
_WORD = re.compile(r"[^\W_]+")


def fold(text):
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights, phrases in which they don't count, and the curve's three numbers."""

    weights: dict = field(default_factory=dict)
    exceptions: tuple = ()
    curve: tuple = (-3.0, 1.0, 1.0)

    def __hash__(self):
        return hash((tuple(self.weights.items()), self.exceptions, self.curve))


@lru_cache(maxsize=4)
def _automaton(lexicon):
    search = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        search.add_word(phrase, [(len(phrase), True, None)])
    for term, weight in lexicon.weights.items():
        stem = term.removesuffix("*")
        search.add_word(stem, [*search.get(stem, []), (len(stem), stem == term, weight)])
    search.make_automaton()
    return search


def matches(folded, lexicon):
    """(start, end, weight) of every counted term in a folded text."""
    if not lexicon.weights:
        return []
    hits, excused = [], []
    for last, terms in _automaton(lexicon).iter(folded):
        for length, whole, weight in terms:
            start, end = last + 1 - length, last + 1
            if (start == 0 or not folded[start - 1].isalnum()) and not (whole and end < len(folded) and folded[end].isalnum()):
                (excused if weight is None else hits).append((start, end, weight))
    return [h for h in hits if not any(s <= h[0] and h[1] <= e for s, e, _ in excused)] if excused else hits


def evidence(texts, lexicon):
    """Two numbers per text: the logarithm of its summed weights, and of that sum per 1000 characters."""
    sums = np.array([sum(w for _, _, w in matches(fold(t or ""), lexicon)) for t in texts], float)
    lengths = np.array([len(t or "") for t in texts], float)
    return np.log1p(np.stack([sums, sums * 1000 / np.maximum(lengths, 200)], 1))


def score(docs, lexicon, text="text", threshold=THRESHOLD):
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every whole text.

    A null text scores like an empty one, which is the score of any text without a match.
    """

    def compute(batch):
        x = evidence(batch.column(text).to_pylist(), lexicon) if batch.num_rows else np.zeros((0, 2))
        values = 1 / (1 + np.exp(-(lexicon.curve[0] + x @ np.array(lexicon.curve[1:]))))
        return [pa.array(values), pa.array((values >= threshold).astype("i4"))]

    return add_columns(docs, "score double, predicted int", compute)


def _labelled_texts(labelled):
    return labelled.where(F.col("toxic").isin(0, 1)).select(F.col("toxic").cast("int").alias("toxic"), F.coalesce("text", F.lit("")).alias("text"))


def training_sample(labelled, per_label=SAMPLE_PER_LABEL, totals=None):
    """At most ``per_label`` different texts of each label 0 and 1, chosen by a hash of the text."""
    return sample_per_label(_labelled_texts(labelled), "toxic", "text", per_label, totals)


def _terms(text):
    """The different folded words of a text, and their stems."""
    words = {w for w in _WORD.findall(fold(text)) if 2 < len(w) < 40}
    return {*words, *(w[:k] + "*" for w in words for k in STEM_LENGTHS if k <= len(w))}


def _phrases(text, lexicon):
    """Each counted term with the word before it, and with the word after it."""
    folded, found = fold(text), set()
    for start, end, _ in matches(folded, lexicon):
        before, after = _WORD.findall(folded[max(0, start - 40):start]), _WORD.findall(folded[end:end + 40])
        found.update(f"{word} {folded[start:end]}" for word in before[-1:])
        found.update(f"{folded[start:end]} {word}" for word in after[:1])
    return found


def _counts(sample, find, most_held=100_000):
    """Texts of each label that hold each word which ``find`` returns, summed up in each task before the shuffle."""

    def run(batches):
        held = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held[toxic].update(find(text))
                if len(held[0]) + len(held[1]) > most_held:
                    yield _flush(held)
        yield _flush(held)

    counted = sample.select("toxic", "text").mapInArrow(giving_back(run), "word string, clean long, toxic long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _flush(held):
    words = list(held[0].keys() | held[1].keys())
    columns = [pa.array(words, pa.string()), *(pa.array([h[w] for w in words], pa.int64()) for h in held)]
    for h in held:
        h.clear()
    return pa.RecordBatch.from_arrays(columns, ["word", "clean", "toxic"])


def most_specific(counts):
    """Of nested terms that mark the same texts, keep the most specific; of the others, the stem that covers them.

    ``counts`` maps terms to the number of toxic texts that hold them.
    """
    def longer(term):
        stem = term.removesuffix("*")
        return [t for t in inner.get(stem, []) if counts[t] >= 0.95 * counts[term]] if stem != term else []

    inner, kept = {}, []
    for term in counts:
        inner.setdefault(term if not term.endswith("*") else term[:-2], []).append(term)
    for term in sorted(counts, key=lambda t: (len(t.removesuffix("*")), t)):
        stem = term.removesuffix("*")
        if any(stem[:k] + "*" in counts for k in range(1, len(stem) + (stem == term))):
            continue  # a shorter stem covers it
        while further := longer(term):
            term = max(further, key=lambda t: (counts[t], not t.endswith("*")))
        kept.append(term)
    return kept


def learn(labelled, per_label=SAMPLE_PER_LABEL, **bounds):
    """Learn a lexicon from columns text and toxic (0 or 1), on a bounded sample; see ``learn_from_sample``."""
    totals = label_totals(_labelled_texts(labelled), "toxic", "text")
    sample = training_sample(labelled, per_label, {label: different for label, (different, _) in totals.items()})
    return learn_from_sample(sample, {label: rows for label, (_, rows) in totals.items()}, **bounds)


def learn_from_documents(docs, labels, per_label=SAMPLE_PER_LABEL, **bounds):
    """Learn a lexicon from documents (doc_id, text) and their labels (doc_id, toxic), on a bounded sample.

    Labels are joined to a hash of each text, so of all texts only those of the sample leave the place they are read.
    """
    place = F.xxhash64(F.coalesce("text", F.lit(""))).alias("place")
    labelled = docs.select("doc_id", place).join(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)"), "doc_id")
    totals = label_totals(labelled, "toxic", "place")
    chosen = sample_per_label(labelled, "toxic", "place", per_label, {label: different for label, (different, _) in totals.items()})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place)
    sample = texts.join(F.broadcast(chosen), ["doc_id", "place"]).select("toxic", "text").dropDuplicates()
    return learn_from_sample(sample, {label: rows for label, (_, rows) in totals.items()}, **bounds)


def learn_from_sample(sample, labels, least_weight=2.5, least_evidence=20.0):
    """Learn a lexicon from a bounded sample (toxic, text); ``labels`` has the number of all rows of each label.

    Terms are words and stems whose log odds ratio is ``least_weight`` or more and whose counts are
    so uneven that chance explains them less than once in exp(``least_evidence``) times. Exceptions
    are phrases of a term and its neighbour that clean texts hold and toxic texts nearly never do.
    Without labelled texts of both kinds the lexicon is empty.
    """
    if len(labels) < 2:
        return Lexicon()
    ship_package(sample.sparkSession)
    sample = sample.persist()
    try:
        sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
        toxic, clean, every = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
        odds = F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes[0] + 1))
        total = sizes[0] + sizes[1]
        evidence_of = (toxic * F.log(toxic * total / (every * sizes[1]))
                       + F.when(clean > 0, clean * F.log(clean * total / (every * sizes[0]))).otherwise(0))
        terms = (_counts(sample, _terms).where(toxic >= 3).withColumns({"weight": odds, "evidence": evidence_of})
                 .where((F.col("weight") >= least_weight) & (F.col("evidence") >= least_evidence))
                 .orderBy(F.desc("evidence"), "word").limit(10 * MOST_TERMS).collect())
        weights = {r.word: float(r.weight) for r in terms}
        lexicon = Lexicon({t: weights[t] for t in most_specific({r.word: r.toxic for r in terms})[:MOST_TERMS]})
        safe = (_counts(sample, lambda text: _phrases(text, lexicon)).where((F.col("clean") >= 3) & (F.col("toxic") * sizes[0] < 0.1 * F.col("clean") * sizes[1]))
                .orderBy(F.desc("clean"), "word").limit(MOST_TERMS).collect())
        lexicon = Lexicon(lexicon.weights, tuple(r.word for r in safe))

        @F.pandas_udf("array<double>")
        def found(texts: pd.Series) -> pd.Series:
            return pd.Series(list(evidence(texts, lexicon)))

        seen = sample.select("toxic", found("text").alias("x")).toPandas().sort_values("toxic", kind="stable")
    finally:
        sample.unpersist()
    x, y = np.array(seen.x.tolist()), seen.toxic.to_numpy()
    share = np.where(y == 1, labels[1] / sizes[1], labels[0] / sizes[0])
    return Lexicon(lexicon.weights, lexicon.exceptions, _fit(x, y, share / share.sum()))


def _fit(x, y, weight, steps=60, ridge=1e-3):
    """Weighted logistic regression by Newton's method; the slopes never become negative."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * b
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b))
        b = b + np.clip(np.linalg.solve(curvature, slope), -2, 2)
        b[1:] = np.maximum(b[1:], 0)
    return tuple(map(float, b))
