"""Quality rules over whole texts, kept as a ledger from which any policy can be applied.

Every rule is evaluated once. The ledger holds what was measured and one bit for each rule that a text
fails. Policies are versioned sets of rules; applying one, or finding out what each of its rules costs,
reads only the bits and never the texts again. All work is done by Spark's own functions.
"""

from dataclasses import dataclass

from pyspark.sql import functions as F

#: What is measured on every text, from its words (runs without ASCII white space), as SQL over ``text`` and ``words``.
MEASURES = {
    "n_words": "size(words)",
    "word_chars": r"length(translate(text, ' \t\n\u000B\u000C\r', ''))",
    "n_symbols": "length(text) - length(translate(text, '#*$%&|<>', ''))",
    "n_capitals": r"length(text) - length(regexp_replace(text, '\\p{Lu}+', ''))",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
}


@dataclass(frozen=True)
class Rule:
    """A bit of the ledger, and the SQL condition on the measures under which a text fails."""

    bit: int
    fails: str


#: Bits are never used again for another rule, so that older ledgers stay readable.
RULES = {
    "few_words": Rule(0, "n_words < 50"),
    "repeated_words": Rule(1, "100 * n_repeat_words > 50 * n_words"),
    "symbols": Rule(2, "10 * n_symbols > n_words"),
    "short_words": Rule(3, "word_chars < 3 * n_words"),
    "long_words": Rule(4, "word_chars > 12 * n_words"),
    "repeated_lines": Rule(5, "n_lines > 3 AND 100 * n_dup_lines > 50 * n_lines"),
    "capitals": Rule(6, "3 * n_capitals > word_chars"),
}


def mask(names):
    """The bits of some rules."""
    return sum(1 << RULES[name].bit for name in names)


@dataclass(frozen=True)
class Policy:
    """A text goes if it fails any of the ``strict`` rules, or more than ``allowed`` of the ``lenient`` ones."""

    strict: tuple
    lenient: tuple = ()
    allowed: int = 0


BASE = ("few_words", "repeated_words")
POLICIES = {
    1: Policy(BASE),
    2: Policy((*BASE, "symbols", "repeated_lines", "capitals"), ("short_words", "long_words"), 0),
}
NEWEST = max(POLICIES)

_WINDOWS = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> {}(w, {} words[i + 1], {} words[i + 2]))"

# Words that lie in a window of three which occurs elsewhere in the text too. Where all windows' hashes differ there are none.
# Otherwise windows are sorted with their places, so that equal ones are neighbours; each repeated window then adds the
# words that the one before it does not cover.
_REPEATED = f"""
    IF(transform(array({_WINDOWS.format('xxhash64', '', '')}), hashes -> size(array_distinct(hashes)) = size(hashes))[0], 0L,
        transform(array(sort_array(transform({_WINDOWS.format('concat', "' ',", "' ',")}, (w, i) -> struct(w, i)))), sorted ->
            aggregate(
                sort_array(transform(filter(sorted, (s, j) -> s.w <=> get(sorted, j - 1).w OR s.w <=> get(sorted, j + 1).w), s -> s.i)),
                struct(0L AS covered, -3 AS last),
                (sum, place) -> struct(sum.covered + least(3, place - sum.last) AS covered, place AS last)).covered)[0])"""


def ledger(docs, text="text"):
    """Replace the text by its measures (long) and ``failed_rules``, the bits of the rules that it fails.

    A null text has no words. All other columns and every row stay; columns with a measure's name are replaced.
    """
    names = [*MEASURES, "n_repeat_words", "failed_rules"]
    kept = [c for c in docs.columns if c != text and c not in names]
    texts = docs.select(F.struct(*kept).alias("kept") if kept else F.struct(F.lit(None).alias("_")).alias("kept"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A lambda's argument is evaluated once, so texts are cut into words and lines once.
    measured = ", ".join(f"CAST({sql} AS LONG) AS {name}" for name, sql in [*MEASURES.items(), ("n_repeat_words", _REPEATED)])
    once = rf"""inline(transform(array(struct(
        filter(split(text, '[ \\t-\\r]+'), w -> w != '') AS words,
        filter(split(text, '\n'), line -> line RLIKE '[^ \\t-\\r]') AS lines)), cut ->
        transform(array(cut.words), words -> transform(array(cut.lines), lines -> struct({measured}))[0])[0]))"""
    rows = texts.select("kept", F.expr(once))
    bits = " | ".join(f"IF({rule.fails}, {1 << rule.bit}L, 0L)" for rule in RULES.values())
    return rows.select(*(F.col(f"kept.`{c}`") for c in kept), *names[:-1], F.expr(bits).alias("failed_rules"))


def passes(policy, failed_rules="failed_rules"):
    """Column: whether a policy keeps a text, from the bits of its failed rules."""
    failed = F.col(failed_rules)
    strict, lenient = failed.bitwiseAND(F.lit(mask(policy.strict))), failed.bitwiseAND(F.lit(mask(policy.lenient)))
    return (strict == 0) & (F.bit_count(lenient) <= policy.allowed)


def ablations(ledgers, policy, by=()):
    """What each rule of a policy costs: texts that fail it, and texts that would stay without it.

    ``by`` names columns to count apart, such as the source. Rows are merged by their bits before
    the rules are looked at, so the work depends on the number of different bit patterns.
    """
    names = [*policy.strict, *policy.lenient]
    patterns = ledgers.groupBy(*by, F.col("failed_rules").bitwiseAND(F.lit(mask(names))).alias("failed_rules")).agg(F.count(F.lit(1)).alias("texts"))
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << RULES[n].bit).cast("long").alias("bit")) for n in names))).alias("of")
    each = patterns.select("*", rules).select("*", "of.rule", "of.bit").withColumn("others", F.expr("failed_rules & ~bit"))
    return each.groupBy(*by, "rule").agg(
        F.sum("texts").alias("texts"),
        F.sum(F.expr("IF(failed_rules & bit != 0, texts, 0)")).alias("failing"),
        F.sum(F.when(~passes(policy) & passes(policy, "others"), F.col("texts")).otherwise(0)).alias("only_by_it"))
