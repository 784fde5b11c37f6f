"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one long whose bit *n* says that rule *n* failed. A policy is a named,
versioned set of rules, so changing what is rejected means comparing bits, not
reading the texts again, and the effect of leaving a rule out is a count over
the few distinct bit patterns.

Null and blank texts have no words and fail ``too_few_words``. Columns other
than the text are neither read nor changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.expressions import WHITE_SPACE, count_chars, let, total, words

SYMBOLS = "#*$%&|<>"

# Rule name -> failing condition over the measurements, in bit order. Append new
# rules at the end: stored ledgers keep their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeated_word_runs": lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 50,
    "repeated_lines": lambda m: m["n_dup_lines"] * 2 > m["n_lines"],
    "many_symbols": lambda m: m["n_symbols"] * 10 > m["n_words"],
    "odd_word_length": lambda m: (m["word_chars"] < m["n_words"] * 2)
                                 | (m["word_chars"] > m["n_words"] * 15),
    "shouting": lambda m: m["n_capitals"] * 2 > m["word_chars"],
    "few_letters": lambda m: m["n_letters"] * 2 < m["word_chars"],
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals", "n_letters")


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document is rejected when any of them failed."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_word_runs"))
FULL_POLICY = Policy("full-1", tuple(RULES))


def repeated_window_words(tokens: Column, window: int = 3) -> Column:
    """Number of words lying in a ``window``-word run that occurs twice or more.

    Each run becomes one long: the upper bits are its hash, the lower ones (just
    enough for the text's length) its position. Sorting brings equal runs side by
    side, in O(n log n) for texts of any length.
    """
    def covered(hashes: Column) -> Column:
        n = F.size(hashes)
        # -2^b: clears the b low bits that hold a position below n
        mask = F.call_function("shiftleft", F.lit(-1).cast("long"),
                               F.length(F.bin(n.cast("long"))))

        def runs(keep: Column) -> Column:
            return F.sort_array(F.transform(
                F.slice(hashes, F.lit(1), F.greatest(n - (window - 1), F.lit(0))),
                lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, window)])
                .bitwiseAND(keep).bitwiseOR(i.cast("long"))))

        def repeats(keep: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                return F.coalesce(a.bitwiseXOR(b).bitwiseAND(keep) == 0, F.lit(False))
            return let(runs(keep), lambda s: F.filter(
                s, lambda r, i: same(r, F.get(s, i + 1)) | same(r, F.get(s, i - 1))))

        def starts(keep: Column) -> Column:
            return F.sort_array(F.transform(
                repeats(keep), lambda r: r.bitwiseAND(F.bitwise_not(keep))))

        return let(let(mask, starts), lambda at: total(F.transform(
            at, lambda p, i: F.least(F.lit(window).cast("long"),
                                     F.coalesce(F.get(at, i + 1) - p,
                                                F.lit(window).cast("long"))))))
    return let(F.transform(tokens, lambda w: F.xxhash64(w)), covered)


def measurements(text: Column) -> Column:
    """Struct of every measurement in ``MEASURES`` (all long), from one pass over the text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.ltrim(s, F.lit(WHITE_SPACE)) != "")
    return F.struct(
        let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"))).alias("w"),
        let(lines, lambda s: F.struct(
            F.size(s).cast("long").alias("n_lines"),
            (F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"))).alias("l"),
        (F.length(text) - count_chars(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace(text, r"[^\p{L}]+", "")).cast("long").alias("n_letters"))


def ledger(text: Column) -> Column:
    """Struct of the measurements and ``failed_rules``, the bits of the rules that failed."""
    def with_bits(m: Column) -> Column:
        fields = {name: (m["w"] if name in ("n_words", "n_repeat_words") else
                         m["l"] if name in ("n_lines", "n_dup_lines") else m)[name]
                  for name in MEASURES}
        return let(F.struct(*[c.alias(n) for n, c in fields.items()]), lambda r: F.struct(
            *[r[n].alias(n) for n in MEASURES], failed_bits(r).alias("failed_rules")))
    return let(measurements(text), with_bits)


def failed_bits(measured: Column) -> Column:
    """One long with the bit of every rule that the measured document fails."""
    bits = F.lit(0).cast("long")
    for n, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(measured), F.lit(1 << n)).otherwise(F.lit(0))
                              .cast("long"))
    return bits


def passes(failed_rules: Column, policy: Policy) -> Column:
    """True when the document failed none of the policy's rules."""
    return failed_rules.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def keep_documents(docs: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """The documents that pass ``policy``, with their columns unchanged."""
    return docs.where(passes(ledger(docs["text"])["failed_rules"], policy))


def ablation(ledgers: DataFrame, policies: list[Policy]) -> DataFrame:
    """For every rule of every policy: how many documents fail it, and fail it alone.

    ``ledgers`` needs the column ``failed_rules``. Its rows are first counted per
    bit pattern, so whatever follows works on a handful of rows. Leaving a rule
    out of its policy would bring back exactly its ``failed_alone`` documents.
    """
    patterns = ledgers.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("documents"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(p.name).alias("policy"), F.lit(rule).alias("rule"),
                 F.lit(p.mask).cast("long").alias("mask"),
                 F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for p in policies for rule in p.rules]))
    hit = F.col("failed_rules").bitwiseAND(F.col("r.mask"))
    return (patterns.withColumn("r", rules).groupBy("r.policy", "r.rule").agg(
        F.sum(F.when(hit.bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0))
        .alias("failed"),
        F.sum(F.when(hit == F.col("r.bit"), F.col("documents")).otherwise(0))
        .alias("failed_alone")))
