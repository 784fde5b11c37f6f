"""The corpus operators against brute force and round trips, on rows made up here."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.llm import (
    chat,
    context_mixing,
    fingerprints,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    token_files,
    tokens,
    toxicity,
)
from tidewater.llm.tokens import encode, tokenizer_path
from tidewater.session import run_folder, stage

SCHEMA = "doc_id long, text string, source string, n long, id long, key long"


def prose(seed: int, words: int) -> str:
    """Made-up words, so that only planted copies resemble each other."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 120).split()
    near = [" ".join([*base[:60], f"new{n}", *base[61:]]) for n in range(6)]
    return [None, "", " \n\t", "one", "ONE", *near, near[0], near[0].upper(), prose(2, 80),
            prose(3, 5000), "é" * 40, "x\ny\nx"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like the operators' own must do no harm
    return spark.createDataFrame([(n, t, "ab"[n % 2] if n % 5 else None, n, n, n)
                                  for n, t in enumerate(texts)], SCHEMA)


def components(texts: list[str | None], width: int, percent: int) -> dict[int, int]:
    """Brute force: compare all pairs of shingle sets and merge what is alike."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        k = min(width, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_near_duplicates_match_all_pairs(docs, texts):
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_copies_below_the_limit_are_not_compared_in_full(spark, monkeypatch):
    # 40 copies of one text, each without another seventh of its sentences
    sentences = [prose(500 + n, 10) for n in range(42)]
    left_out = [random.Random(n).sample(range(42), 6) for n in range(40)]
    rows = [(n, " ".join(s for m, s in enumerate(sentences) if m not in left_out[n]))
            for n in range(40)]
    compared = []

    def counted(df, label):
        staged = stage(df, label)
        compared.extend([staged.count()] if label == "candidates" else [])
        return staged

    monkeypatch.setattr(near_duplicates, "stage", counted)
    found = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == components([t for _, t in rows], 3, 85)
    assert sum(compared) < 100  # of 780 pairs


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_stay_remembered(name, monkeypatch):
    path = tokenizer_path(name)
    texts = [prose(n, 50) + ",\n" + prose(n + 1, 9) for n in range(20)]
    before = [ids.tolist() for ids in encode(texts, path)]
    with monkeypatch.context() as patched:
        patched.setattr(tokens.encoder(path), "tokenizer", None)  # no text is encoded again
        assert [ids.tolist() for ids in encode(texts, path)] == before
    monkeypatch.setattr(tokens, "MOST_HELD", 500)  # most words are forgotten
    assert [ids.tolist() for ids in encode(texts, path)] == before


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    marks = [*"aB 1'.,\n\t\r\x1c\u3000\xa0\x85\u0301\u03a3\u4e2d", "  ", "'ll", "<|endoftext|>"]
    odd = ["".join(rng.choices(marks, k=rng.randint(0, 40))) for _ in range(2000)]
    whole = Tokenizer.from_file(tokenizer_path(name))
    whole.encode_special_tokens = True
    for text, ids in zip(odd, encode(odd, tokenizer_path(name))):
        assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]


def test_pieces_rebuild_every_document(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack(docs, path, size=256, open_windows=4).collect()
    ids = {n: b"" for n in range(len(texts))}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(ids[p.doc_id]) == 4 * p.start
        ids[p.doc_id] += bytes(p.ids)
    assert ids == {n: x.tobytes() for n, x in enumerate(encode(texts, path))}
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 256


def test_token_files_keep_every_id_in_order(spark, docs, texts):
    path, out = tokenizer_path("word_bpe_49k.json"), run_folder(spark, "files-test")
    token_files.write_token_files(docs, out, path, size=64, file_tokens=500)
    found = sorted(token_files.read_documents(spark, out).collect())
    start = 0
    for (doc_id, at, n, crc), ids in zip(found, encode(texts, path), strict=True):
        assert (at, n, crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += n


def test_fingerprints_ignore_order_and_measure_edits(spark):
    a, b, c = prose(4, 300), prose(5, 300), prose(6, 300)
    rows = spark.createDataFrame([(f"{a}\n{b}", f"{b}\n{a}", f"{a}\n{c}")], "x string, y string, z string")
    x, y, z = (fingerprints.fingerprint(F.col(n)) for n in "xyz")
    same, half = rows.select(x == y, fingerprints.likeness(x, z)).first()
    assert same and 0.25 < half < 0.75


def test_likeness_of_texts_that_differ_by_more_words_than_a_counter_holds(spark):
    text = prose(9, 140_000)
    rows = spark.createDataFrame([(text, text[:len(text) // 2])], "x string, y string")
    prints = rows.select(*[fingerprints.fingerprint(F.col(n)).alias(n) for n in "xy"]).collect()
    found = spark.createDataFrame(prints, "x array<long>, y array<long>").select(
        fingerprints.likeness(F.col("x"), F.col("y")))
    assert found.first()[0] == pytest.approx(2 / 3, abs=0.2)


def test_next_document_wraps_round_over_gaps(spark):
    ids = [3, 5, 1024, 9000, 9001]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    found = fingerprints.with_next(rows, ["text"]).select("doc_id", "next.text").collect()
    assert sorted(map(tuple, found)) == [(i, str(j)) for i, j in zip(ids, ids[1:] + ids[:1])]


def test_texts_move_once_to_meet_the_next(spark):
    rows = spark.createDataFrame([(n, str(n)) for n in range(9)], "doc_id long, text string")
    plan = fingerprints.with_next(rows, ["text"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_repeated_lines_stay_once(spark):
    line = prose(7, 30)
    rows = spark.createDataFrame([(1, f"a b\n{line}"), (2, f"{line}!\nown"), (3, f"{line}\na b"),
                                  (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert found == {1: f"a b\n{line}", 2: "own", 3: "", 4: None, 5: ""}


def test_lines_without_letters_stay(spark):
    rows = spark.createDataFrame([(1, "12\n\nyes"), (2, "12\n\nYes!"), (3, "--\n\n7")],
                                 "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert found == {1: "12\n\nyes", 2: "12\n", 3: "--\n\n7"}


def edited(line: str, changed: int, seed: int) -> str:
    """The line with some of its words replaced by others."""
    words = line.split()
    for n, at in enumerate(random.Random(seed).sample(range(len(words)), changed)):
        words[at] = prose(10**6 + 100 * seed + n, 1)
    return " ".join(words)


def test_lines_with_changed_words_are_found(spark):
    # a fifth of the characters at most, so all pairs are alike
    sizes = [(5, 1), (8, 1), (12, 1), (12, 2), (20, 1), (20, 4), (40, 1), (40, 6), (60, 10)]
    lines = [(prose(100 + n, sizes[n % 9][0]), sizes[n % 9][1]) for n in range(180)]
    rows = spark.createDataFrame(
        [(n, line) for n, (line, _) in enumerate(lines)]
        + [(1000 + n, edited(line, c, n)) for n, (line, c) in enumerate(lines)],
        "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert all(found[n] == line for n, (line, _) in enumerate(lines))
    assert sum(found[1000 + n] == "" for n in range(180)) >= 178


def test_long_lines_are_judged_like_short_ones(spark):
    line = prose(9, 200).split()
    other = " ".join("other" if n % 40 == 20 else w for n, w in enumerate(line))
    rows = spark.createDataFrame([(1, " ".join(line)), (2, other)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert found == {1: " ".join(line), 2: ""}


def test_period_stays_within_a_block_of_every_share():
    weights = {"a": 5, "b": 3, "c": 1, "d": 11}
    served = dict.fromkeys(weights, 0)
    for source, _, slot in sorted(mixing.period_slots(weights), key=lambda s: s[2]):
        served[source] += 1
        assert all(abs(served[s] - w * (slot + 1) / 20) < 1 for s, w in weights.items())
    assert served == weights


def test_mixing_keeps_every_row(docs, texts):
    mixed = mixing.interleave(docs, mixing.tempered_weights(docs, period=10), block=2)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(len(texts)))


def test_many_sources_keep_their_weights(spark):
    # 1000 small sources and one as large as 400 of them, which weighs as much as 20
    rows = spark.range(5600).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
        F.when(F.col("id") < 4000, F.col("id") % 1000).otherwise(-1).cast("string").alias("source"))
    weights = mixing.tempered_weights(rows)
    assert weights == {"=-1": 20, mixing.REST: 980}
    mixed = [r.source for r in mixing.schedule(rows, weights).orderBy("mix_slot", "mix_place")
             .collect()]
    assert len(mixed) == 5600
    small = [s for s in mixed if s != "-1"]
    for start in range(0, 4000, 1000):  # every source once in each thousand
        assert len(set(small[start:start + 1000])) == 1000


def test_toxic_sentences_are_found(spark):
    rng = random.Random(8)
    rows = []
    for n in range(400):
        parts = [prose(rng.randrange(60), 6) + "." for _ in range(5)]
        if n % 4 == 0:
            parts[rng.randrange(5)] = "you are nasty."  # made-up offence
        rows.append((n, " ".join(parts), int(n % 4 == 0)))
    data = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.fit(data.drop("toxic"), data.where("doc_id < 300").select("doc_id", "toxic"))
    for r in toxicity.score_documents(data, model).where("doc_id >= 300").collect():
        assert (r.toxicity.score >= 0.5) == (r.toxic == 1)
        assert r.toxicity.offending == (["you are nasty."] if r.toxic else [])


def test_dialogue_from_each_side(spark):
    turns = spark.createDataFrame(  # a made-up dialogue
        [(1, 0, "ann", "hi"), (1, 1, "bob", "yes"), (1, 1, "bob", "yes"), (1, 2, "ann", None)],
        "conv_id long, turn long, role string, text string")
    found = {r.speaker: r for r in chat.perspectives(turns).collect()}
    assert {s: [r.text[a:b] for a, b in r.learn] for s, r in found.items()} == {
        "ann": ["hi<|end|>\n", "<|end|>\n"], "bob": ["yes<|end|>\n"]}
    assert found["bob"].text.startswith("<|user name=ann|>\nhi")


def test_language_scores_follow_the_counts(docs, texts):
    found = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("doc_id") != 13).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    seen = [t for n, ts in enumerate(tokens) if n != 13 for t in ts]
    size = len(seen) + len(set(seen)) + 1
    for n in (0, 3, 5, 13):
        base = sum(np.log10((seen.count(t) + 1) / size) for t in tokens[n])
        assert found[n].base_score == pytest.approx(base)
        assert found[n].n_tokens == len(tokens[n]) and found[n].score < 0


def test_words_are_hashed_alike_in_and_outside_of_tasks(spark):
    texts = ["", " \t", "One two\x0bTWO", "\u00c9t\u00e9 \U0001f600\x00 a\u00a0b", "x" * 70]
    data = spark.createDataFrame([(t,) for t in texts], "text string")
    hashed = [r.h for r in data.select(context_mixing.hashed_words(F.col("text")).alias("h")).collect()]
    assert hashed == [context_mixing.token_hashes(t) for t in texts]


def test_language_scores_ask_once_for_shared_words(spark, monkeypatch):
    staged = {}

    def keep(data, label):
        staged[label] = stage(data, label)
        return staged[label]
    monkeypatch.setattr(context_mixing, "stage", keep)
    text = " ".join(f"word{n}" for n in range(40))
    docs = spark.range(300).coalesce(1).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    assert context_mixing.score_texts(docs, F.lit(True)).where("n_known = 41").count() == 300
    assert staged["block-words"].count() == 41


def test_packed_pieces_are_not_moved_again(docs):
    packed = packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))
    assert "SortMergeJoin" not in packed._jdf.queryExecution().executedPlan().toString()


def test_ablation_counts_documents_failing_alone(spark, docs):
    ledgers = docs.select(quality_rules.ledger(F.col("text")).alias("l")).select("l.*")
    found = {r.rule: r for r in quality_rules.ablation(ledgers, [quality_rules.BASE_POLICY]).collect()}
    short = ledgers.where("n_words < 50").count()
    assert found["too_few_words"].failed == short


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert line_dedup.remove_repeated_lines(none).isEmpty()
    assert mixing.interleave(none, mixing.tempered_weights(none)).isEmpty()
    assert packing.pack(none, tokenizer_path("byte_bpe_50k.json")).isEmpty()
    assert context_mixing.score_texts(none, F.lit(True)).isEmpty()
