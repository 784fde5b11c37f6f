"""The language field against all label sequences and on made-up languages."""

import itertools
import random

import numpy as np
import pytest

from tidewater.llm.languages import chain, fit, label_texts

SCHEMA = "doc_id long, text string, lang string, score double, words int"


def all_sequences(scores, starts, moves):
    """Probabilities of labels and expected moves by adding up every labelling."""
    found, moved = np.zeros_like(scores), np.zeros_like(moves)
    cuts = [*np.flatnonzero(starts), len(scores)]
    for i, j in zip(cuts, cuts[1:]):
        total, labels, steps = 0, np.zeros((j - i, scores.shape[1])), np.zeros_like(moves)
        for path in itertools.product(range(scores.shape[1]), repeat=j - i):
            pairs = list(zip(path, path[1:]))
            weight = np.exp(scores[range(i, j), path].sum() + sum(moves[p] for p in pairs))
            total += weight
            labels[range(j - i), path] += weight
            for p in pairs:
                steps[p] += weight
        found[i:j] = labels / total
        moved += steps / total
    return found, moved


@pytest.mark.parametrize("words", [1, 2, 7, 40])
def test_chain_equals_all_sequences(words):
    rng = np.random.default_rng(words)
    scores, moves = rng.normal(0, 3, (words, 3)), rng.normal(0, 2, (3, 3))
    starts = np.arange(words) % 6 == 0
    for got, expected in zip(chain(scores, starts, moves), all_sequences(scores, starts, moves)):
        assert np.allclose(got, expected)


def invented(rng: random.Random, lang: str, words: int) -> str:
    """Made-up words from the syllables of a made-up language."""
    parts = {"x": ["ka", "ro", "mi", "tak"], "y": ["sch", "ell", "und", "ig"]}[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(n, invented(rng, "xy"[n % 2], 40), "xy"[n % 2], 0.0, n) for n in range(120)]
    return fit(spark.createDataFrame([*rows, (500, "ka", None, 0.0, 0), (None, None, "z", 0.0, 0)],
                                     SCHEMA), steps=30)


def test_held_out_texts_and_changes_of_language(spark, model):
    rng = random.Random(8)
    rows = [(n, invented(rng, "xy"[n % 2], 30), "xy"[n % 2]) for n in range(60)]
    mixed = (100, f"{invented(rng, 'x', 30)}. {invented(rng, 'y', 20)}!", None)
    long = (101, invented(rng, "y", 200_000), "y")
    docs = spark.createDataFrame([(*r, 0.0, 0) for r in [*rows, mixed, long]], SCHEMA)
    found = {r.doc_id: r for r in label_texts(docs, model).collect()}
    assert sum(found[n].lang_pred == lang for n, _, lang in [*rows, long]) >= 60
    runs = [(r.lang, r.words) for r in found[100].runs]
    assert [lang for lang, _ in runs] == ["x", "y"] and abs(runs[0][1] - 30) <= 1
    assert 0.5 < found[100].score < 0.7 and found[101].n_words == 200_000


def test_texts_without_letters_and_empty_tables(spark, model):
    texts = [None, "", "12 ² _ !", "ka", "ka"]
    docs = spark.createDataFrame([(7, t, None, 0.0, 0) for t in texts], SCHEMA)
    found = sorted((r.lang_pred, r.score > 0, r.n_words) for r in label_texts(docs, model).collect())
    assert found == [("und", False, 0)] * 3 + [("x", True, 1)] * 2
    assert label_texts(docs.limit(0), model).count() == 0
    untaught = fit(docs)
    assert {r.lang_pred for r in label_texts(docs, untaught).collect()} == {"und"}
