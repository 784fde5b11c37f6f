"""Toxicity of documents, learnt from document labels but judged by sentence.

Each sentence gets a probability from a logistic model over its hashed words. A
document is toxic when any sentence is: the sentence probabilities are combined by
noisy-or, ``1 - prod(1 - p)``, and the weights are fitted to the document labels
through it. The same sentence probabilities then point at the offending sentences.

The fit uses at most ``max_labelled`` labelled documents, chosen by a hash of their
id; every document is scored, whole. Null and empty texts have no sentence and score 0.
Without any labelled document every sentence is as likely as not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"\w+")
FEATURES = 1 << 18


def sentences(text: str | None) -> list[str]:
    return [s for s in SENTENCE_END.split(text or "") if WORD.search(s)]


def features(sentence: str) -> np.ndarray:
    """Hashed distinct words of a sentence."""
    found = {crc32(w.encode("utf-8", "replace")) % FEATURES
             for w in WORD.findall(sentence.lower())}
    return np.fromiter(found, np.int32, len(found))


class SentenceModel:
    """Word weights and a bias, giving each sentence its probability."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """A text's probability, and its sentences that are toxic by themselves."""
        parts = sentences(text)
        logits = np.array([self.bias + self.weights[features(s)].sum() for s in parts])
        clean = float(np.exp(-np.logaddexp(0, logits).sum()))
        return 1 - clean, [s for s, z in zip(parts, logits) if z >= 0]


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000,
        steps: int = 150) -> SentenceModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic``) names."""
    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[features(s) for s in sentences(t)] for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "words": [np.concatenate(f) if f else np.empty(0, np.int32) for f in found],
                "lengths": [np.array([len(x) for x in f], np.int32) for f in found]})

    chosen = (labels.where("toxic is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    sample = (docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")
              .mapInPandas(words, "doc_id long, toxic int, words array<int>, lengths array<int>")
              .toPandas().sort_values("doc_id"))
    sample = sample[sample["lengths"].map(len) > 0]
    if sample.empty:
        return SentenceModel(np.zeros(FEATURES), 0.0)
    return SentenceModel(*descend(
        np.concatenate(sample["words"].to_list()), np.concatenate(sample["lengths"].to_list()),
        sample["lengths"].map(len).to_numpy(), sample["toxic"].to_numpy(), steps))


def descend(words: np.ndarray, lengths: np.ndarray, counts: np.ndarray, toxic: np.ndarray,
            steps: int, rate: float = 0.1, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Minimise the log loss of the noisy-or by Adam on all rows at once.

    ``words`` holds the features of all sentences in turn, ``lengths`` their number
    in each sentence and ``counts`` the sentences of each document.
    """
    sentence_of = np.repeat(np.arange(len(lengths)), lengths)
    doc_of = np.repeat(np.arange(len(counts)), counts)
    theta = np.zeros(FEATURES + 1)
    theta[-1] = -5.0  # most sentences are clean
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logits = theta[-1] + np.bincount(sentence_of, theta[words], len(lengths))
        clean = -np.bincount(doc_of, np.logaddexp(0, logits), len(counts))  # log of the product
        # toxic documents pull their likeliest sentences up, clean ones push all down
        pull = np.where(toxic == 1, -1 / np.expm1(np.maximum(-clean, 1e-9)), 1.0)
        slope = pull[doc_of] / (1 + np.exp(-logits))
        grad = np.append(np.bincount(words, slope[sentence_of], FEATURES), slope.sum())
        grad = grad / len(counts) + decay * np.append(theta[:-1], 0)
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return theta[:-1], theta[-1]


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with ``toxicity``: a struct of ``score`` and the ``offending`` sentences."""
    @F.pandas_udf("score double, offending array<string>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "offending"])
    return docs.withColumn("toxicity", judge("text"))
