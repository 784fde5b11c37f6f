"""Log-probability of texts by online logistic mixing of bit predictors.

A text is coded word by word, case folded, through yes-or-no questions:

1. Does the word follow the same word as the last time that one came up?
2. If not, did the word occur earlier in the text?

Each answer is predicted by several counters chosen by hashed contexts and by the
corpus itself; a set of weights picked by the question mixes them in the logistic
domain, and a final table corrects what the mix gets wrong. All of it learns as the
text goes on. The word is then drawn from those the answers leave, by its frequency in
the training corpus and, for words seen before, in the text.

The corpus contributes the count of every distinct word. Documents are scored in blocks
of a few megabytes, and each block gets the counts of its own words by a join, so the
vocabulary may outgrow any single task. A block asks for a word once, however many of
its documents hold it. Null and empty texts hold only the end of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import whole_texts
from tidewater.llm.expressions import words
from tidewater.session import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TINY = 1e-6
SEED = 42  # of Spark's xxhash64
SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("base_score", pa.float64()), ("score", pa.float64()),
                    ("n_bytes", pa.int64())])


class BitMixer:
    """Predicts answers from hashed contexts, and learns from each."""

    def __init__(self, inputs: int, rate: float = 0.02):
        self.rate = rate
        self.counters: dict[int, tuple[float, int]] = {}
        self.start = [1.0] + [0.15] * inputs
        self.weights: dict[int, list[float]] = {}
        self.corrections: dict[tuple[int, int], float] = {}

    def code(self, answer: bool, prior: float, contexts: tuple[int, ...], gate: int) -> float:
        """Natural log of the probability given to ``answer``."""
        prior = min(max(prior, TINY), 1 - TINY)
        base = log(prior / (1 - prior))
        inputs, states = [base], []
        for context in contexts:
            p, n = self.counters.get(context, (prior, 0))
            states.append((p, n))
            # a counter says how far the text departs from the corpus
            inputs.append(log(p / (1 - p)) - base)
        weights = self.weights.setdefault(gate, self.start.copy())
        mix = max(-13.0, min(13.0, sum(w * x for w, x in zip(weights, inputs))))
        mixed = 1 / (1 + exp(-mix))
        cell = (gate, round(mix))
        fixed = mixed + 0.5 * self.corrections.get(cell, 0.0)
        fixed = min(max(fixed, TINY), 1 - TINY)

        target = 1.0 if answer else 0.0
        step = self.rate * (target - mixed)
        for n, x in enumerate(inputs):
            weights[n] += step * x
        for context, (p, n) in zip(contexts, states):
            p += (target - p) / (n + 3)
            self.counters[context] = (min(max(p, 0.001), 0.999), min(n + 1, 60))
        off = self.corrections.get(cell, 0.0)
        self.corrections[cell] = off + 0.02 * (target - mixed - off)
        return log(fixed if answer else 1 - fixed)


def text_log10(tokens: list[int], chance: dict[int, float], unknown: float) -> float:
    """Log10 probability of a text, given the corpus frequency of its words.

    A word missing in ``chance`` has the frequency ``unknown``.
    """
    mixer = BitMixer(inputs=3)
    seen: dict[int, int] = {}
    after: dict[int, int] = {}
    seen_chance, total, previous, history, run = 0.0, 0.0, 0, 0, 0
    for place, token in enumerate(tokens):
        p = chance.get(token, unknown)
        guess = after.get(previous)
        follows = False
        if guess is not None:
            follows = guess == token
            total += mixer.code(follows, max(chance.get(guess, unknown), 0.02),
                                (min(run, 15), 16 + (previous & 0xFFFF) * 64, 32 + history % 4),
                                min(run, 3))
        run = run + 1 if follows else 0
        known = token in seen
        if not follows:
            if place:
                total += mixer.code(known, seen_chance,
                                    (64 + history, 17 + (previous & 0xFFFF) * 64,
                                     128 + place.bit_length()), 4 + history % 4)
            if known:
                total += log(0.5 * seen[token] / place + 0.5 * p / seen_chance)
            else:
                total += log(p / max(1 - seen_chance, p))
        if not known:
            seen_chance += p
        seen[token] = seen.get(token, 0) + 1
        after[previous] = token
        previous, history = token, (history * 2 + known) % 16
    return total / log(10)


def hashed_words(text: Column) -> Column:
    """Hashes of a text's words, with A to Z in lower case, and of its end."""
    return F.concat(F.transform(words(F.translate(text, UPPER, LOWER)), lambda w: F.xxhash64(w)),
                    F.array(F.xxhash64(F.lit(""))))  # no word is empty


def token_hashes(text: str) -> list[int]:
    """What ``hashed_words`` gives for a text, worked out inside a task."""
    from xxhash import xxh64_intdigest

    # bytes: only A to Z change, and only ASCII white space parts words
    found = [xxh64_intdigest(word, SEED) for word in text.encode().lower().split()]
    return np.array([*found, xxh64_intdigest(b"", SEED)], dtype=np.uint64).view(np.int64).tolist()


def in_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``doc_id`` and ``text`` of every row, a few megabytes of text to a block."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, (doc_ids, texts) in enumerate(whole_texts(batches)):
            yield pa.record_batch({"block": pa.array([first + n] * len(texts), pa.int64()),
                                   "doc_id": doc_ids, "text": texts})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        number, "block long, doc_id long, text string")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id`` and scores of every document, learning from those where ``training``.

    ``base_score`` is the add-one unigram log10 probability, ``score`` the mixer's.
    """
    counts = stage(docs.where(training).select(F.explode(hashed_words(F.col("text"))).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("c")), "word-counts")
    sums = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
                      F.count(F.lit(1)).alias("v")).first()
    n_tokens, size = sums["n"], sums["n"] + sums["v"] + 1
    blocks = stage(in_blocks(docs), "document-blocks")
    asked = blocks.select("block", F.explode(
        F.array_distinct(hashed_words(F.col("text")))).alias("word")).distinct()
    answers = stage(asked.join(counts, "word").select("block", "word", "c"), "block-words")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        held = dict(zip(known["word"].to_pylist(),
                        ((known["c"].to_numpy() + 1) / size).tolist()))
        rows = []
        for text in block["text"]:
            tokens = token_hashes(text.as_py())
            chances = np.array([held.get(t, 1 / size) for t in tokens])
            rows.append((len(tokens), sum(t in held for t in tokens),
                         float(np.log10(chances).sum()), text_log10(tokens, held, 1 / size)))
        return pa.table([block["doc_id"], *zip(*rows), pc.binary_length(block["text"])],
                        names=SCORES.names).cast(SCORES)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, "
               "n_bytes long").select(
        "doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
        (-F.col("score") * (log(10) / log(2)) / F.greatest("n_bytes", F.lit(1)))
        .alias("bits_per_byte"))
