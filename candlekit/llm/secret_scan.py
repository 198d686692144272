"""Secrets in texts: values given as credentials and token-like strings, with false positives removed by a random forest.

Candidates are values of any length and signs that are assigned to a credential's name, passwords
in addresses (``scheme://user:password@host``), and long runs of letters, digits and a few signs,
also joined by dots. The forest judges each by its length, how it moves between kinds of characters,
how likely its letter pairs are in ordinary words, how much of it is made of known words, its signs, whether
it is part of a path or address, and the words next to it. It is trained on labelled findings and never
sees the rule that labels them.
"""

import hashlib
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from candlekit.llm.batches import add_columns, giving_back, ship_package
from candlekit.llm.samples import sample_per_label

SAMPLE_PER_LABEL = 3000
CONTEXT = 48
REDACTED = "[secret]"
FINDINGS = "doc_id long, start long, length long, before string, candidate string, after string"

_SIGNS = "[A-Za-z0-9+/_=-]"
_SIGNED_TOKEN = r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*"  # header.payload.signature, each JSON in base64
_RUN = re.compile(rf"(?<!{_SIGNS})(?:{_SIGNED_TOKEN}|{_SIGNS}{{16,}}(?:\.{_SIGNS}{{16,}})*)")
_WORD = re.compile(r"[^\W\d_]{3,}")
# Words that name a credential (not author, secretary or tokenizer), and words that name other long codes.
_CREDENTIAL = r"(?:token(?!i[sz])|secret(?!ar)|passw|passphrase|passcode|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|credential|bearer)"
CREDENTIAL_WORDS = re.compile(rf"(?i){_CREDENTIAL}")
REFERENCE_WORDS = re.compile(r"(?i)\b(commit|revision|sha\d*|md5|checksum|digest|hash|uuid|guid|isbn|phone|tel|card|order|invoice|version|id)\b")
_ASSIGNED = re.compile(r"[=:]\s*[\"'`]?$")
_ADDRESS = re.compile(r"(://|www\.|@)\S*$|[/.@]$")

# An assignment is looked for by its sign; a name and its quotes stand in the NAME_REACH characters before it.
NAME_REACH = 96
_SIGN = re.compile(r"(?:=>|:=|[=:])(?![=:~]|//)")
_HINTS = ("token", "secret", "pass", "pwd", "key", "auth", "credential", "bearer")
_NAME = rf"{_CREDENTIAL}[\w.-]{{0,64}}[\"'`\\\])]{{0,4}}[ \t]{{0,16}}"
_NAME_BEFORE = re.compile(rf"(?i){_NAME}$")
_SCHEME = r"(?:(?:bearer|basic|token)[ \t]+)?"
_VALUE = re.compile(rf"(?i)[ \t]*+{_SCHEME}(?:(?P<quote>[\"'`]){_SCHEME}(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])++)(?P=quote)|[\\\"'`]*+(?P<plain>\S+))")
_NEXT_ASSIGNMENT = re.compile(r"[;&,][\"'\w.-]+[=:]")
_GIVEN = re.compile(rf"(?i){_NAME}(?:=>|:=|[=:])[ \t]*{_SCHEME}[\\\"'`]*{_SCHEME}$")
_LOGIN = re.compile(r"://[^\s:/@]*:(?!\d{1,5}[/?#])(?:([^\s/?\"<>]+)|((?:(?!://)[^\s\"<>])+?))@")
_LOGIN_BEFORE = re.compile(r"://[^\s:/@]*:$")
# What stands for a value without being one: null, a variable, a call or a mask; after a colon also the next word of a sentence.
_NO_VALUE = re.compile(r"(?i)none|null|nil|true|false|undefined|\$\w+|\$?\{+[^{}]*\}+|\$\(.*\)?|<[^<>]*>|[*.•]+|(?:os\.environ|process\.env)\b.*"
                       r"|[a-z_]\w*\((?:\)|[\"'].*)|[a-z_]\w*(?:\.\w+)+\([^()]*\)?")
_SENTENCE_WORD = re.compile(r"(?i)an?|the|this|that|is|are|it|in|of|to|for|and|or|not|no|see|your")
# Words, alone or joined by signs.
_WORDS = re.compile(r"[+/_=.-]*(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=.-]+(?:[A-Z]?[a-z]+|[A-Z]+))*[+/_=.-]*")


def _is_no_value(before, candidate):
    return bool(_NO_VALUE.fullmatch(candidate) or before[-2:] == ": " and _SENTENCE_WORD.fullmatch(candidate))


def _assigned(text):
    """(start of the name, start and end of the value) of every assignment to a credential's name."""
    end = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < end:  # part of the value before
            continue
        since = max(0, sign.start() - NAME_REACH)
        head = text[since:sign.start()]
        lower = head.lower()
        if not any(h in lower for h in _HINTS) or not (name := _NAME_BEFORE.search(head)) or not (value := _VALUE.match(text, sign.end())):
            continue
        start, end = value.span("quoted" if value["quoted"] else "plain")
        if value["plain"]:
            if more := _NEXT_ASSIGNMENT.search(text, start, end):
                end = more.start()
            if not _NO_VALUE.fullmatch(text, start, end):
                end = start + len(text[start:end].rstrip("\\\"'`,;.)]}>"))
        if start < end and not text.startswith(REDACTED[:-1], start):
            yield since + name.start(), start, end


def _logins(text):
    """(start of the address, start and end of the password) of every address with a password."""
    for login in _LOGIN.finditer(text):
        start, end = login.span(1 if login[1] else 2)
        if text[start:end] != REDACTED:
            yield login.start(), start, end


def candidates(text):
    """(start of what names it, start, candidate) of every value given as a credential and every token-like string, in order."""
    found, at = [], 0
    for since, start, end in [*sorted([*_assigned(text), *_logins(text)]), (len(text),) * 3]:
        if start < at:  # overlaps the one before
            if end > at:
                since, start, _ = found.pop()
                found.append((since, start, text[start:end]))
                at = end
            continue
        found += [(m.start(), m.start(), m.group()) for m in _RUN.finditer(text, at, max(at, since)) if any(map(str.isalnum, m.group()))]
        if start < end:
            found.append((since, start, text[start:end]))
        at = end
    return found


def is_given(before, candidate, after):
    """Whether a candidate is assigned to a credential's name, is the password of an address, or is a signed token."""
    return bool(_GIVEN.search(before) or _ASSIGNED.search(before) and CREDENTIAL_WORDS.search(before[-32:])
                or after[:1] == "@" and _LOGIN_BEFORE.search(before) or re.fullmatch(_SIGNED_TOKEN, candidate))


def rule_label(before, candidate, after):
    """1 for a value given as a credential, 0 for what only stands for a value, a number, an address, words or a named other code, else None."""
    if is_given(before, candidate, after):
        return int(not _is_no_value(before, candidate))
    if (candidate.isdigit() or _ADDRESS.search(before) or after[:1] in ("@", "/") or REFERENCE_WORDS.search(before[-32:])
            or _WORDS.fullmatch(candidate)):
        return 0
    return None


def _examples(rng, count=1000):
    """Made-up values in every form, so that the forest also knows forms that a corpus has few of: (is_secret, before, candidate, after)."""
    forms = [('password = "', '"'), ("pwd: ", " "), ("api_key=", " "), ("secret='", "'"), ("://user:", "@host"), ("Authorization: Bearer ", " "), ("passwd=", "\n")]
    signs = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHJKMNPQRSTabcdefghjkmnpqrst", "abcdefghkmnpRSTUVW23456789", "abcdefgRSTUVW2345!@#$%^&*.-_", "0123456789"]
    nothing = ["None", "null", "${PASSWORD}", "<password>", "****", "get_token()", "$TOKEN", "os.environ"]
    words = ["river", "cold", "seven", "lamp,", "stone", "of", "green", "window", "a", "table"]
    plain = ["internationalization", "state-of-the-art-design", "getElementsByClassName", "src/main/resources/images", "MAXIMUM_NUMBER_OF_ROWS", "x" * 400, "ha" * 12, "Donaudampfschifffahrt"]
    for i in range(count):
        before, after = forms[i % len(forms)]
        value = "".join(rng.choice(list(signs[i // 2 % len(signs)]), rng.integers(3, 48)))
        if i % 6 == 1:  # a word with a few other signs
            value = rng.choice(words[:3]) + "".join(rng.choice(list(signs[3][-17:]), rng.integers(1, 5)))
        if i % 10 == 9:  # a signed token needs no name
            yield 1, "with ", ".".join("eyJ" + "".join(rng.choice(list(signs[2]), rng.integers(12, 30))) for _ in range(3)), " "
        elif i % 10 == 7:  # a passphrase
            yield 1, forms[i // 10 % 2 * 3][0], " ".join(rng.choice(words, rng.integers(3, 7))), "'"
        elif i % 2:
            yield 1, before, value, after
        elif i % 8 == 0:
            yield 0, before, nothing[i // 8 % len(nothing)], after
        elif i % 8 == 2:
            yield 0, "token: ", ("the", "a", "is", "your")[i // 8 % 4], " "
        else:
            yield 0, "with ", plain[i // 8 % len(plain)], " "


@dataclass
class Tree:
    """Nodes as parallel lists; a leaf has feature -1 and its share of secrets as value."""

    feature: list = field(default_factory=list)
    split: list = field(default_factory=list)
    below: list = field(default_factory=list)
    value: list = field(default_factory=list)

    def grow(self, x, y, rng, depth):
        node = len(self.feature)
        for column, first in ((self.feature, -1), (self.split, 0.0), (self.below, (0, 0)), (self.value, float(y.mean()))):
            column.append(first)
        if depth and 0 < y.sum() < len(y):
            best = min((self._impurity(x[:, f], y, s), f, s) for f in rng.choice(x.shape[1], 4, replace=False)
                       for s in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 12))))
            right = x[:, best[1]] > best[2]
            if right.any() and not right.all():
                self.feature[node], self.split[node] = int(best[1]), float(best[2])
                self.below[node] = self.grow(x[~right], y[~right], rng, depth - 1), self.grow(x[right], y[right], rng, depth - 1)
        return node

    @staticmethod
    def _impurity(column, y, split):
        right = column > split
        return sum(len(side) * side.mean() * (1 - side.mean()) for side in (y[right], y[~right]) if len(side))

    def predict(self, x):
        feature, split, below, value = map(np.array, (self.feature, self.split, self.below, self.value))
        at = np.zeros(len(x), int)
        while (inner := feature[at] >= 0).any():
            rows = np.flatnonzero(inner)
            at[rows] = below[at[rows], (x[rows, feature[at[rows]]] > split[at[rows]]).astype(int)]
        return value[at]


@dataclass
class Scanner:
    """Trees, the likelihood of letter pairs and the known words. Without trees the labelling rule decides."""

    trees: list = field(default_factory=list)
    pairs: dict = field(default_factory=dict)
    words: frozenset = frozenset()

    def features(self, before, candidate, after):
        kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in candidate])
        letters = candidate.lower()
        likely = [self.pairs.get(letters[i:i + 2], -9.0) for i in range(len(letters) - 1)] or [-9.0]
        known = sum(len(w) for w in _WORD.findall(letters) if w in self.words)
        near = before[-32:]
        return [len(candidate), (np.diff(kinds) != 0).sum() / len(likely), (kinds == 0).mean(), len(set(letters)) / len(letters), sum(likely) / len(likely),
                known / len(candidate), float(bool(_ADDRESS.search(before)) or after[:1] in ("/", "@") or candidate.count("/") > 1),
                float(bool(CREDENTIAL_WORDS.search(near))), float(bool(REFERENCE_WORDS.search(near))), float(bool(_ASSIGNED.search(before))),
                (kinds == 3).mean(), float(before[-1:] == ":"), float(candidate.count(".") == 2), float(" " in candidate), float(candidate[0] in "$<*{"), float(candidate[-1] in ">*)}")]

    def scores(self, findings):
        """Probability of a secret for each (before, candidate, after)."""
        if not findings:
            return np.zeros(0)
        if not self.trees:
            return np.array([float(rule_label(*f) or 0) for f in findings])
        x = np.array([self.features(*f) for f in findings], float)
        return np.mean([tree.predict(x) for tree in self.trees], 0)


def _in_context(text):
    return [(start, text[max(0, min(since, start - CONTEXT)):start], found, text[start + len(found):start + len(found) + CONTEXT])
            for since, start, found in candidates(text)]


def find_candidates(docs, text="text"):
    """Every candidate of every whole text: doc_id, start, length, before, candidate, after."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            rows = [(doc_id, start, len(found), before, found, after)
                    for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for start, before, found, after in _in_context(value.as_py() or "")]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["doc_id", "start", "length", "before", "candidate", "after"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(giving_back(run), FINDINGS)


def rule_labelled(found):
    """Label findings by what stands around them, where that is beyond doubt; adds is_secret (0, 1 or null)."""

    def compute(batch):
        columns = (batch.column(c).to_pylist() for c in ("before", "candidate", "after"))
        return [pa.array([rule_label(*f) for f in zip(*columns, strict=True)], pa.int32())]

    return add_columns(found, "is_secret int", compute)


def train(labelled, per_label=SAMPLE_PER_LABEL, trees=24, depth=6, seed=3):
    """Fit a scanner to findings with before, candidate, after and is_secret, at most ``per_label`` different ones of each label with a digit, and as many without.

    With findings of one kind only there is nothing to learn, and the labelling rule decides.
    """
    columns = ["is_secret", "before", "candidate", "after"]
    different = (labelled.where(F.col("is_secret").isin(0, 1)).groupBy("is_secret", "candidate")
                 .agg(F.min("before").alias("before"), F.min("after").alias("after")).persist())
    try:
        kinds = different.withColumn("kind", F.col("is_secret") + F.when(F.col("candidate").rlike("[0-9]"), 0).otherwise(2))
        sample = sample_per_label(kinds, "kind", "candidate", per_label).select(columns).toPandas().sort_values(columns, ignore_index=True)
    finally:
        different.unpersist()
    if sample.is_secret.nunique() < 2:
        return Scanner()
    words = [w.lower() for w in _WORD.findall(" ".join(sample.before + " " + sample.after))]
    names, counts = np.unique(words, return_counts=True) if words else ([], np.zeros(0))
    pairs, times = np.unique([w[i:i + 2] for w in words for i in range(len(w) - 1)], return_counts=True) if words else ([], np.zeros(0))
    scanner = Scanner([], dict(zip(map(str, pairs), np.log(times / max(1, times.sum())).tolist(), strict=True)), frozenset(str(n) for n, c in zip(names, counts, strict=True) if c > 1))
    rng = np.random.default_rng(seed)
    rows = [*sample[columns].itertuples(index=False, name=None), *_examples(rng)]
    x, y = np.array([scanner.features(*f[1:]) for f in rows], float), np.array([f[0] for f in rows], float)
    sides = [np.flatnonzero(y == label) for label in (0, 1)]
    for _ in range(trees):  # each tree sees as many secrets as other findings
        rows = np.concatenate([rng.choice(side, max(map(len, sides))) for side in sides])
        tree = Tree()
        tree.grow(x[rows], y[rows], rng, depth)
        scanner.trees.append(tree)
    return scanner


def secrets(found, scanner, threshold=0.5):
    """The findings judged to be secrets: doc_id, start, length, secret_sha256 and score; never the secret itself."""

    def compute(batch):
        columns = [batch.column(c).to_pylist() for c in ("before", "candidate", "after")]
        return [pa.array([hashlib.sha256(c.encode()).hexdigest() for c in columns[1]], pa.string()), pa.array(scanner.scores(list(zip(*columns, strict=True))), pa.float64())]

    return add_columns(found, "secret_sha256 string, score double", compute).where(F.col("score") >= threshold).select(
        "doc_id", "start", "length", "secret_sha256", "score")


def redact(docs, scanner, text="text", threshold=0.5):
    """Put ``[secret]`` in place of every secret; all rows and columns stay, a null text stays null."""

    def clean(value):
        found = _in_context(value) if value else []
        parts, at = [], 0
        for (start, _, secret, _), score in zip(found, scanner.scores([f[1:] for f in found]), strict=True):
            if score >= threshold:
                parts += value[at:start], REDACTED
                at = start + len(secret)
        return "".join([*parts, value[at:]]) if parts else value

    names = docs.columns
    return add_columns(docs, f"`{text}` string", lambda batch: [pa.array(map(clean, batch.column(text).to_pylist()), pa.string())]).select(*names)
