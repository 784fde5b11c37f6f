"""How two tokenizers cut the same texts, and which of their tokens go together.

A byte-level tokenizer (A) reads a space and the text; a sentence-piece model (B) reads
the text and adds that space itself. Both then cover the same bytes, so their tokens can
be laid side by side:

* two tokens are *linked* where their byte ranges overlap;
* offsets where tokens of both end cut a text into *groups*;
* the *count* of a pair of ids is the number of its links in all texts.

Neither tokenizer joins a word with the space before it to the word before, so texts are
cut there and every distinct piece of a block of texts is encoded and aligned once. The
alignment itself is Arrow work: token lists are flattened beside the index of their
piece, lengths are summed within pieces, a hash join on the end offsets finds where
tokens of both end, and ``group_by`` counts the pairs of a block. Spark adds the counts of
all blocks and hands each block only the pairs that occur in it.

Null and empty texts have no tokens, nor have texts that the ids do not give back byte for
byte. Repeated rows count, and are returned, as often as they occur. A block holds whole
texts, so the memory of a task grows with its longest text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import lists, sums, whole_texts
from tidewater.session import stage

# Blocks become single rows, which Spark moves and sorts as a whole.
BLOCK_BYTES = 3 << 19
BLOCKS_PER_FILE = 8  # Parquet holds many rows at once, whatever their size
CHUNK_BYTES = 1 << 15
BLOCKS = ("block long, doc_ids array<long>, doc_pieces array<int>, pieces array<int>, "
          "piece_links array<int>, links array<int>, pairs array<long>, pair_counts array<long>")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups string")


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """One row for each of ``docs``: ``doc_id`` and its alignment.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are numbers of tokens, groups and links,
    ``count_sum`` adds up the counts of the links and ``n_best`` says how many of them have
    the highest count of their B id. ``groups`` lists the ids, as in ``11,12|7;13|8,9``.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pair = TokenizerPair(byte_tokenizer, piece_model)
        number = TaskContext.get().partitionId() << 32
        for ids, texts in whole_texts(batches, size=BLOCK_BYTES):
            yield from pair.block(number, ids, texts).to_batches()
            number += 1

    found = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(blocks, BLOCKS), "aligned-blocks", BLOCKS_PER_FILE)
    listed = found.select("block", F.posexplode(F.arrays_zip("pairs", "pair_counts"))).select(
        "block", "pos", F.col("col.pairs").alias("pair"), F.col("col.pair_counts").alias("n"))
    counts = pair_counts(listed)
    wanted = listed.select("block", "pos", "pair").join(counts, "pair").select(
        F.col("block").alias("of_block"), "pos", "count", "best")
    return (found.groupBy("block").cogroup(wanted.groupBy("of_block"))
            .applyInArrow(describe_block, ALIGNED))


def pair_counts(partial: DataFrame) -> DataFrame:
    """Counts of all pairs from partial ones, and whether each is the best of its B id."""
    counts = partial.groupBy("pair").agg(F.sum("n").alias("count")).withColumn(
        "b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def byte_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an unsliced array of texts, and where each text begins and ends."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8)[:ends[-1]], ends


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, each with the space before it, and the number of each text.

    A cut lies before a single space that no other white space follows. Lead bytes of
    wider spaces (U+0085 to U+3000) and control characters rule a cut out, too.
    """
    data, ends = byte_values(pc.binary_join_element_wise("", texts, " "))
    before, after = np.roll(data, 1), np.roll(data, -1)
    unsafe = np.zeros(256, bool)
    unsafe[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
    cut = (data == 32) & (before != 32) & ~unsafe[after]
    cut[ends[:-1]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pieces, np.diff(np.searchsorted(starts, ends))


class TokenizerPair:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        # Spark runs a task on every core; threads of the tokenizer would only compete
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_model)
        # Byte-level vocabularies write these bytes as themselves, the others in order
        # as the characters from U+0100.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [n for n in range(256) if n not in shown]
        value = {chr(n): n for n in shown} | {chr(256 + k): n for k, n in enumerate(hidden)}
        names = {n: token for token, n in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = pa.array([bytes(value[c] for c in names.get(n, ""))
                                 for n in range(max(names) + 1)], pa.binary())
        self.b_bytes = pa.array([
            bytes([int(self.b.id_to_piece(n)[3:5], 16)]) if self.b.is_byte(n)
            else self.b.id_to_piece(n).replace("▁", " ").encode()
            for n in range(self.b.vocab_size())], pa.binary())

    def encode_a(self, pieces: pa.Array) -> np.ndarray:
        """Ids of all pieces in turn.

        Neighbours are encoded in one go unless white space meets between them.
        """
        data, ends = byte_values(pieces)
        last = [data[np.maximum(ends[1:] - n, 0)] for n in (1, 2, 3)]
        blank = (last[0] <= 32) | (last[1] == 0xC2) | np.isin(last[2], (0xE1, 0xE2, 0xE3))
        full = np.diff(ends[1:] // CHUNK_BYTES, append=-1) != 0
        stops = ends[1:][blank | full]
        whole = data.tobytes()
        chunks = [whole[i:j].decode() for i, j in zip([0, *stops[:-1]], stops)]
        found = (self.a.encode_batch_fast(chunks[n:n + 8], add_special_tokens=False)
                 for n in range(0, len(chunks), 8))  # encodings are far larger than their ids
        return np.fromiter((i for part in found for f in part for i in f.ids), np.int32)

    def encode_b(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in turn, and their number in each piece."""
        found = self.b.encode([p[1:] for p in pieces.to_pylist()], num_threads=1)
        return (np.fromiter(chain.from_iterable(found), np.int32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def links(self, pieces: pa.Array) -> tuple[pa.Table, np.ndarray]:
        """Every link of every piece in order, and which pieces both tokenizers give back.

        The others have no links. ``new_a`` and ``new_b`` mark where a token begins.
        """
        a_ids, (b_ids, b_lengths) = self.encode_a(pieces), self.encode_b(pieces)
        start = byte_values(pieces)[1].astype(np.int64)
        a_bytes, b_bytes = self.a_bytes.take(pa.array(a_ids)), self.b_bytes.take(pa.array(b_ids))
        a_ends = np.cumsum(pc.binary_length(a_bytes).to_numpy(), dtype=np.int64)
        a_parent = np.searchsorted(start[1:], a_ends)
        a_lengths = np.bincount(a_parent, minlength=len(pieces))[:len(pieces)]
        raw = pieces.cast(pa.binary())
        whole = pc.and_(*[
            pc.equal(pc.binary_join(lists(tokens, lengths), b""), raw)
            for tokens, lengths in ((a_bytes, a_lengths), (b_bytes, b_lengths))]).to_numpy(
                zero_copy_only=False).astype(bool)
        b_parent = np.repeat(np.arange(len(pieces)), b_lengths)
        b_sizes = pc.binary_length(b_bytes).to_numpy().astype(np.int64)
        inside = np.cumsum(b_sizes)
        first = np.append(0, inside)[np.append(0, np.cumsum(b_lengths))[:-1]]
        b_ends = start[b_parent] + inside - first[b_parent]
        a, b = whole[a_parent], whole[b_parent]
        joined = pa.table({"end": a_ends[a], "a": a_ids[a]}).join(
            pa.table({"end": b_ends[b], "b": b_ids[b]}), "end", join_type="full outer",
            use_threads=False).sort_by("end").combine_chunks()
        ends = joined["end"].to_numpy()
        closes = [joined[c].is_valid().to_numpy() for c in "ab"]
        return pa.table({
            "piece": np.searchsorted(start[1:], ends),
            "a": pc.fill_null_backward(joined["a"]), "b": pc.fill_null_backward(joined["b"]),
            **{f"new_{c}": np.append(True, shut[:-1])[:len(ends)]
               for c, shut in zip("ab", closes)}}), whole

    def block(self, number: int, doc_ids: pa.Array, texts: pa.Array) -> pa.Table:
        """One row that holds the pieces of all texts, their links and the pairs' counts."""
        words, doc_words = cut_texts(texts)
        coded = words.dictionary_encode()
        at = coded.indices.to_numpy()
        links, whole = self.links(coded.dictionary)
        keep = (sums(~whole[at], doc_words) == 0) & (pc.binary_length(texts).to_numpy() > 0)
        at, doc_words = at[np.repeat(keep, doc_words)], np.where(keep, doc_words, 0)
        piece = links["piece"].to_numpy()
        often = np.bincount(at, minlength=len(whole))
        pair = links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()
        counted = (pa.table({"pair": pair, "n": often[piece]}).group_by("pair", use_threads=False)
                   .aggregate([("n", "sum")]).combine_chunks())
        place = pc.index_in(pa.array(pair), counted["pair"].combine_chunks()).to_numpy()
        marks = links["new_a"].to_numpy() * 2 + links["new_b"].to_numpy()
        row = {"doc_ids": doc_ids, "doc_pieces": doc_words, "pieces": at,
               "piece_links": np.bincount(piece, minlength=len(whole)), "links": place * 4 + marks,
               "pairs": counted["pair"], "pair_counts": counted["n_sum"]}
        wide = ("doc_ids", "pairs", "pair_counts")
        return pa.table({"block": pa.array([number])} | {
            name: lists(flat(values, pa.int64() if name in wide else pa.int32()), [len(values)])
            for name, values in row.items()})


def flat(values: pa.Array | pa.ChunkedArray | np.ndarray, kind: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray):
        return pa.array(values, kind)
    return (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values).cast(kind)


def describe_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The rows of a block's texts, given the counts of its pairs in all texts."""
    held = {name: pc.list_flatten(block[name]).combine_chunks() for name in block.column_names[1:]}
    numbers = {name: held[name].to_numpy() for name in held if name != "doc_ids"}
    pieces, doc_pieces = numbers["pieces"], numbers["doc_pieces"]
    place, marks = numbers["links"] >> 2, numbers["links"] & 3
    count, best = (np.zeros(len(numbers["pairs"]), np.int64) for _ in range(2))
    count[counts["pos"].to_numpy()] = counts["count"].to_numpy()
    best[counts["pos"].to_numpy()] = counts["best"].to_numpy()

    def per_text(values: np.ndarray) -> np.ndarray:
        return sums(sums(values, numbers["piece_links"])[pieces], doc_pieces)

    pair = numbers["pairs"][place]
    opens = marks == 3
    group = np.cumsum(opens) - 1
    sides = []
    for ids, new in ((pair >> 32, marks >= 2), (pair & 0xFFFFFFFF, marks % 2 == 1)):
        lengths = np.bincount(group[new], minlength=int(opens.sum()))
        sides.append(pc.binary_join(lists(pa.array(ids[new]).cast(pa.string()), lengths), ","))
    of_piece = pc.binary_join(lists(pc.binary_join_element_wise(*sides, "|"),
                                    sums(opens, numbers["piece_links"])), ";")
    return pa.table({
        "doc_id": held["doc_ids"], "n_a": per_text(marks >= 2), "n_b": per_text(marks % 2 == 1),
        "n_groups": per_text(opens), "n_links": per_text(np.ones_like(marks)),
        "n_best": per_text(best[place]), "count_sum": per_text(count[place]),
        "groups": pc.binary_join(lists(of_piece.take(pa.array(pieces)), doc_pieces), ";")})
