"""The language of every word of a text, and so of the text, by a conditional random field.

Words follow each other in a chain whose hidden labels are languages. A word speaks for a
language through weights of its affixes and letter n-grams and through a lexicon of
frequent words; learned transitions speak for staying in a language or changing to
another. The forward-backward algorithm turns both into the probability of every language
at every word, so a text may change its language in the middle. The text's own language
is the one with the largest share of its words.

Words are runs of letters, compared in lower case. The lexicon counts the words of all
labelled texts. The weights are fitted to a bounded sample: passages of ``passage_words``
words from at most ``max_documents`` texts of each language, joined into sequences that
change their language.

Null texts and texts without a letter are ``und`` with score 0. Without any labelled text
``und`` is the only language there is. Rows whose language is null teach nothing; repeated rows count, and are
returned, as often as they occur. Equal shares go to the language that sorts first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.blocks import lists, sums, whole_texts

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
FEATURES = 1 << 18
GRAMS = (2, 3, 4)  # with the mark around a word: affixes of one to three letters
LABELLED = ("doc_id long, lang_pred string, score double, n_words long, "
            "runs array<struct<lang: string, words: long>>")


def gram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter n-grams of all words, and the number of the word of each.

    A line break marks where words begin and end, which makes the outermost n-grams affixes.
    """
    marked = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "replace"), "<u4")
    breaks = marked == 10
    word = np.cumsum(breaks) - 1
    found, parents = [], []
    for n in GRAMS:
        size = len(marked) - n + 1
        if size <= 0:
            continue
        code = np.full(size, n, np.uint64)
        inner = np.zeros(size, bool)
        for k in range(n):
            code = (code ^ marked[k:size + k]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
            if 0 < k < n - 1:
                inner |= breaks[k:size + k]
        keep = ~inner & ~(breaks[:size] & breaks[n - 1:])
        found.append((code[keep] % np.uint64(FEATURES)).astype(np.int32))
        parents.append(word[:size][keep])
    return np.concatenate(found), np.concatenate(parents)


def chain(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray,
          width: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all sequences at once: each word's label probabilities and
    the expected number of moves between labels.

    ``scores`` has a row per word and a column per label, ``starts`` marks the first word
    of each sequence and ``moves`` holds the scores of transitions. The words are cut into
    up to ``width`` stretches that advance side by side; products of their steps
    first tell what enters each stretch, so the result is that of one long pass.
    """
    count, labels = scores.shape
    if not count:
        return scores, np.zeros_like(moves)
    width = min(width, int(count ** 0.5) + 1)
    steps = -(-count // width)
    padded = np.ones((width * steps, labels))
    padded[:count] = np.exp(scores - scores.max(axis=1, keepdims=True))
    fresh = np.ones(width * steps, bool)
    fresh[:count] = starts
    step = np.exp(moves - moves.max())
    at = padded.reshape(width, steps, labels).transpose(1, 0, 2)
    new = fresh.reshape(width, steps).T[:, :, None]

    def ahead(before: np.ndarray, t: int) -> np.ndarray:
        after = np.where(new[t], before.sum(-1, keepdims=True), before @ step) * at[t]
        return after / after.sum(-1, keepdims=True)

    # a stretch's effect on each label that may enter it, and how likely each makes it
    through = np.broadcast_to(np.eye(labels), (width, labels, labels)).copy()
    weight = np.zeros((width, labels))
    for t in range(steps):
        spread = np.where(new[t][:, None], through.sum(-1, keepdims=True), through @ step)
        through = spread * at[t][:, None]
        size = through.sum(-1)
        weight += np.log(size)
        through /= size[..., None]
    through *= np.exp(weight - weight.max(axis=1, keepdims=True))[..., None]
    enters, leaves = np.ones((width, labels)), np.ones((width, labels))
    for k in range(1, width):
        enters[k] = enters[k - 1] @ through[k - 1]
        enters[k] /= enters[k].sum()
    for k in range(width - 1, 0, -1):
        leaves[k - 1] = through[k] @ leaves[k]
        leaves[k - 1] /= leaves[k - 1].sum()
    forward, backward = np.empty_like(at), np.empty_like(at)
    for t in range(steps):
        enters = forward[t] = ahead(enters, t)
    for t in range(steps - 1, -1, -1):
        backward[t] = leaves
        seen = leaves * at[t]
        leaves = np.where(new[t], seen.sum(-1, keepdims=True), seen @ step.T)
        leaves = leaves / leaves.sum(-1, keepdims=True)
    forward, backward = (x.transpose(1, 0, 2).reshape(-1, labels)[:count]
                         for x in (forward, backward))
    found = forward * backward
    found /= found.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~starts[1:])
    both = forward[inner], padded[inner + 1] * backward[inner + 1]
    scale = 1 / np.einsum("ti,ij,tj->t", both[0], step, both[1])
    return found, np.einsum("ti,tj->ij", both[0] * scale[:, None], both[1]) * step


@dataclass
class LanguageModel:
    """Languages in order, weights of the features, of the lexicon and of transitions."""

    languages: list[str]
    grams: np.ndarray  # feature, language
    lexicon: dict[str, int]
    shares: np.ndarray  # word of the lexicon, language; the last row is for other words
    lexicon_weights: np.ndarray  # language the lexicon names, language it speaks for
    moves: np.ndarray

    def known(self, words: list[str]) -> np.ndarray:
        return self.shares[[self.lexicon.get(w, -1) for w in words]]

    def scores(self, words: list[str]) -> np.ndarray:
        """What each word says for each language, apart from its neighbours."""
        features, parents = gram_features(words)
        weights = self.grams[features]
        found = np.stack([np.bincount(parents, weights[:, n], len(words))
                          for n in range(len(self.languages))], axis=1)
        return found + self.known(words) @ self.lexicon_weights

    def label(self, doc_ids: pa.Array, texts: pa.Array) -> pa.Table:
        """One row per text, as ``LABELLED`` says."""
        number: dict[str, int] = {}
        spoken = [[number.setdefault(w, len(number)) for w in WORD.findall(t.lower())]
                  for t in texts.to_pylist()]
        distinct = list(number)
        lettered = np.fromiter((any(map(str.isalpha, w)) for w in distinct), bool, len(distinct))
        at = np.concatenate([np.array(s, np.int64) for s in spoken])
        lengths = sums(lettered[at], np.fromiter(map(len, spoken), np.int64, len(spoken)))
        at = at[lettered[at]]
        starts = np.zeros(len(at), bool)
        starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        scores = self.scores(distinct)[at] if len(at) else np.zeros((0, len(self.languages)))
        found, _ = chain(scores, starts, self.moves)
        share = np.stack([np.bincount(np.repeat(np.arange(len(lengths)), lengths), column,
                                      len(lengths)) for column in found.T], axis=1)
        best = share.argmax(axis=1)
        score = share[np.arange(len(best)), best] / np.maximum(lengths, 1)
        names = pa.array([*self.languages, UNKNOWN])
        spoke = found.argmax(axis=1)
        turns = np.flatnonzero(starts | (np.diff(spoke, prepend=-1) != 0))
        runs = pa.StructArray.from_arrays(
            [names.take(pa.array(spoke[turns])), pa.array(np.diff(turns, append=len(at)))],
            names=["lang", "words"])
        begins = np.zeros(len(at), np.int64)
        begins[turns] = 1
        return pa.table({
            "doc_id": doc_ids,
            "lang_pred": names.take(pa.array(np.where(lengths > 0, best, len(self.languages)))),
            "score": np.clip(score, 0, 1), "n_words": lengths,
            "runs": lists(runs, sums(begins, lengths))})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, lang, n`` over all texts; each block of texts is counted before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in whole_texts(batches, "lang"):
            spoken = [WORD.findall(t.lower()) for t in texts.to_pylist()]
            parents = np.repeat(np.arange(len(spoken)), [len(s) for s in spoken])
            words = pa.array([w for s in spoken for w in s], pa.string())
            counted = pa.table({"word": words, "lang": langs.take(pa.array(parents))}).group_by(
                ["word", "lang"], use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["word", "lang", "n"]).to_batches()

    return (docs.select("lang", "text").mapInArrow(count, "word string, lang string, n long")
            .groupBy("word", "lang").agg(F.sum("n").alias("n")))


def first_of_language(rows: DataFrame, count: int, key: str, *order) -> DataFrame:
    """The first ``count`` rows of each language, whose ``key`` and ``order`` are unique.

    They are among the first of 64 shares of the language. Choosing those first keeps the
    last choice small, however many rows a language has.
    """
    share = F.pmod(F.hash(key), F.lit(64))
    for within in (("lang", share), ("lang",)):
        place = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        rows = rows.withColumn("n_before", place).where(F.col("n_before") <= count).drop("n_before")
    return rows


def passages(docs: DataFrame, max_documents: int, passage_words: int) -> pd.DataFrame:
    """``lang, words`` of the sampled texts, in an order that mixes the languages."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spoken = [WORD.findall(t.lower()) for t in batch["text"]]
            first = [h % max(1, len(s) - passage_words + 1) for h, s in zip(batch["place"], spoken)]
            yield pd.DataFrame({
                "place": batch["place"], "lang": batch["lang"],
                "words": [s[i:i + passage_words] for i, s in zip(first, spoken)]})

    place = F.xxhash64("doc_id")
    chosen = first_of_language(docs.select("doc_id", "lang", place.alias("place")), max_documents,
                               "doc_id", "place", "doc_id").select(
        F.col("doc_id").alias("chosen"), "place").distinct()
    found = (docs.join(chosen, F.col("doc_id") == F.col("chosen")).select("place", "lang", "text")
             .mapInPandas(cut, "place long, lang string, words array<string>").toPandas())
    return found[found["words"].map(len) > 0].sort_values(["place", "lang"])


def fit(docs: DataFrame, max_documents: int = 600, passage_words: int = 60,
        lexicon_words: int = 4000, steps: int = 60) -> LanguageModel:
    """Fit to the languages of ``docs`` (``doc_id``, ``text``, ``lang``).

    The sample holds at most ``max_documents`` texts and the lexicon the ``lexicon_words``
    most frequent words of each language.
    """
    taught = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    frequent = first_of_language(word_counts(taught), lexicon_words, "word", F.desc("n"),
                                 "word").toPandas()
    sample = passages(taught, max_documents, passage_words)
    languages = sorted(frequent["lang"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((FEATURES, 1)), {}, *np.zeros((3, 1, 1)))
    table = frequent.pivot_table(index="word", columns="lang", values="n", fill_value=0.0,
                                 aggfunc="sum").reindex(columns=languages)
    rates = table.to_numpy(float) / np.maximum(table.sum().to_numpy(float), 1)
    shares = rates / np.maximum(rates.sum(axis=1, keepdims=True), 1e-300)
    model = LanguageModel(
        languages, np.zeros((FEATURES, len(languages))), {w: n for n, w in enumerate(table.index)},
        np.vstack([shares, np.zeros((1, len(languages)))]),
        np.zeros((len(languages), len(languages))), np.zeros((len(languages), len(languages))))
    if len(sample):
        descend(model, sample, steps)
    return model


def descend(model: LanguageModel, sample: pd.DataFrame, steps: int, joined: int = 8,
            rate: float = 0.1, decay: float = 1e-6) -> None:
    """Maximise the likelihood of the sample's labels, by Adam on all of it at once.

    ``joined`` neighbouring passages make a sequence, so languages change within it.
    """
    size = len(model.languages)
    lengths = sample["words"].map(len).to_numpy()
    codes, words = pd.factorize(np.concatenate(sample["words"].to_list()))
    truth = np.eye(size)[np.repeat(np.searchsorted(model.languages, sample["lang"]), lengths)]
    starts = np.zeros(len(codes), bool)
    starts[(np.cumsum(lengths) - lengths)[::joined]] = True
    features, parents = gram_features(list(words))
    known = model.known(list(words))
    inner = np.flatnonzero(~starts[1:])
    moved = truth[inner].T @ truth[inner + 1]
    used, features = np.unique(features, return_inverse=True)
    theta = [np.zeros((len(used), size)), model.lexicon_weights, model.moves]
    mean, square = ([np.zeros_like(t) for t in theta] for _ in range(2))

    def gathered(values: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
        return np.stack([np.bincount(places, column, count) for column in values.T], axis=1)

    for step in range(1, steps + 1):
        scores = gathered(theta[0][features], parents, len(words)) + known @ theta[1]
        found, moves = chain(scores[codes], starts, theta[2])
        excess = gathered(found - truth, codes, len(words))
        slopes = [gathered(excess[parents], features, len(used)), known.T @ excess, moves - moved]
        for n, slope in enumerate(slopes):
            slope = slope / len(codes) + decay * theta[n]
            mean[n] = 0.9 * mean[n] + 0.1 * slope
            square[n] = 0.99 * square[n] + 0.01 * slope ** 2
            theta[n] -= (rate * (mean[n] / (1 - 0.9 ** step))
                         / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-6))
    model.grams[used] = theta[0]


def label_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, its language and score, its number of words and their ``runs``.

    ``runs`` lists the languages in the order of the text, each with the number of
    consecutive words that most probably belong to it.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in whole_texts(batches):
            yield from model.label(doc_ids, texts).to_batches()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(label, LABELLED))
