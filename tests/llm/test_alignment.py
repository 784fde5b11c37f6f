"""Aligned tokens against a plain walk over both token lists."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import alignment
from tidewater.llm.alignment import TokenizerPair, align
from tidewater.llm.tokens import tokenizer_path
from tidewater.session import stage

A, B = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def spans(ids, lengths):
    end = 0
    for token in ids:
        end += lengths[token]
        yield end - lengths[token], end, token


def brute_force(rows):
    """Encode whole texts and compare every token of a group with every other."""
    pair = TokenizerPair(A, B)
    values = [pair.a_bytes.to_pylist(), pair.b_bytes.to_pylist()]
    sizes = [[len(v) for v in side] for side in values]
    links, facts = {}, {}
    for doc_id, text in rows:
        links[doc_id], facts[doc_id] = [], (0, 0, 0, "")
        if not text:
            continue
        ids = [pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)]
        if any(b"".join(v[i] for i in side) != (" " + text).encode()
               for v, side in zip(values, ids)):
            continue
        a, b = (list(spans(side, size)) for side, size in zip(ids, sizes))
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            inside = [[t for t in side if start < t[1] <= end] for side in (a, b)]
            groups.append("|".join(",".join(str(t[2]) for t in side) for side in inside))
            links[doc_id] += [(x[2], y[2]) for x in inside[0] for y in inside[1]
                              if max(x[0], y[0]) < min(x[1], y[1])]
            start = end
        facts[doc_id] = len(a), len(b), len(groups), ";".join(groups)
    counts = Counter(pair for found in links.values() for pair in found)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return {i: (*facts[i][:3], len(found), sum(counts[x] == highest[x[1]] for x in found),
                sum(counts[x] for x in found), facts[i][3]) for i, found in links.items()}


@pytest.fixture(scope="module")
def odd_texts():
    # made-up texts that mix scripts, kinds of white space and strings of special tokens
    rng = random.Random(4)
    marks = [*"aB 1'.,\n\t\r\x1c　\xa0\x85́Σ中\x00\U0001f600▁", "  ", "   ",
             "'ll", "<|endoftext|>", "<s>", "<0x41>", " the", " and"]
    return ["".join(rng.choices(marks[n % 2 * 3:-1 - n % 3], k=rng.randint(0, 50)))
            for n in range(600)]


def test_alignment_equals_a_walk_over_whole_texts(spark, odd_texts):
    rows = [*enumerate([None, "", " ", "  ", "a ", "the same text"] + odd_texts),
            (9000, "the same text"), (9001, "long words and short ones " * 3000)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows],
                                 "doc_id long, text string, block long, pair int").repartition(4)
    assert {r[0]: tuple(r)[1:] for r in align(docs, A, B).collect()} == brute_force(rows)


def test_alignment_of_no_rows_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "some words")] * 2 + [(None, "more")],
                                 "doc_id long, text string")
    assert align(docs.limit(0), A, B).count() == 0
    found = align(docs, A, B).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == ["1", "1", "None"]
    assert {r.count_sum for r in found if r.doc_id == 1} == {4}


def test_few_blocks_share_a_file(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 50)
    monkeypatch.setattr(alignment, "stage", lambda *a: staged.append(stage(*a)) or staged[-1])
    docs = spark.range(40).coalesce(1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("words "), F.lit(10)).alias("text"))
    assert align(docs, A, B).count() == 40
    files = staged[0].groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 40 and max(f["count"] for f in files) <= 8
