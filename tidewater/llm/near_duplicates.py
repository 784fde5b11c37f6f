"""Near-duplicate documents through MinHash samples and odd sketches.

A document's set holds its distinct word shingles; a text with fewer words than a
shingle has its whole word sequence as the one member, and a text without words has
no member and no links. Documents with equal sets are reduced to one first. The
rest are bucketed by bands of MinHash samples. Each candidate pair is first judged
by its odd sketches: bitmaps in which every sample flips one bit, so the bits set in
their XOR tell how many samples differ. What passes is confirmed on the full sets.

With 24 bands of 6 samples a pair at similarity 0.85 is missed once in 80,000
times, at 0.8 once in 1,400. Rows with the same ``doc_id`` count as one document;
rows without one are linked with nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import linked_groups
from tidewater.session import stage

BANDS, ROWS = 24, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256  # for the samples
SET_BITS = 1024  # for the whole set
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(1, 1 << 63, SAMPLES, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)

SIGNATURE = ("doc_id long, n_shingles long, same binary, bands array<long>, sketch array<long>, "
             "whole array<long>")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    found = np.full(count, width, dtype=np.uint64)
    for n in range(width):
        found = mixed(found + hashes[n:n + count])
    return np.unique(found)


def samples(members: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(members), 1024):
        part = members[first:first + 1024, None] * _FACTORS
        np.minimum(lowest, (part + _OFFSETS).min(axis=0), out=lowest)
    return lowest


def odd_sketch(values: np.ndarray, size: int) -> np.ndarray:
    """Fold mixed values into a bitmap of ``size`` bits that keeps the parity of each bit's hits."""
    bits = values >> np.uint64(65 - size.bit_length())
    parity = np.bincount(bits.astype(np.int64), minlength=size) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def differing_bits(a: Column, b: Column, size: int) -> Column:
    """How many bits differ between two bitmaps."""
    return sum((F.bit_count(F.get(a, F.lit(n)).bitwiseXOR(F.get(b, F.lit(n))))
                for n in range(size // 64)), F.lit(0))


def sketch_limit(similarity: float) -> int:
    """Most differing sketch bits to accept for pairs of at least ``similarity``.

    It is the expected number at 0.2 below, over four standard deviations away.
    """
    differing = 2 * SAMPLES * (1 - max(similarity - 0.2, 0.0))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS)))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set digest, band keys and odd sketch of every document."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                members = shingles(text, width)
                if not len(members):
                    rows.append((0, None, None, None, None))
                    continue
                lowest = samples(members)
                keys = np.arange(BANDS, dtype=np.uint64)
                for n in range(ROWS):
                    keys = mixed(keys + lowest[n::ROWS])
                rows.append((len(members), hashlib.blake2b(members, digest_size=16).digest(),
                             keys.view(np.int64),
                             odd_sketch(mixed(lowest ^ _OFFSETS), SKETCH_BITS),
                             odd_sketch(members, SET_BITS)))
            found = pd.DataFrame(rows, columns=["n_shingles", "same", "bands", "sketch", "whole"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object))
            yield found
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        sign, SIGNATURE)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Two documents are linked when their sets share at least ``percent`` per cent of
    their union; a component is all that links reach, named by its smallest id.
    """
    signed = stage(signatures(docs, width), "signatures")
    firsts = stage(signed.where("n_shingles > 0 and doc_id is not null").groupBy("same")
                   .agg(F.min("doc_id").alias("first"),
                        F.min_by(F.struct("bands", "sketch", "whole", "n_shingles"), "doc_id").alias("s"))
                   .select("same", "first", "s.*"), "distinct-sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: str, y: str) -> bool:
            x, y = shingles(x, width), shingles(y, width)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs, "candidates")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        found = texts.join(wanted, "id", "left_semi")
        for side in ("a", "b"):
            pairs = pairs.join(found.select(F.col("id").alias(side),
                                            F.col("text").alias(f"text_{side}")), side)
        return pairs.where(similar("text_a", "text_b"))

    def likely(a: Column, b: Column) -> Column:
        sizes = (a["size"], b["size"])
        # with d differing members the union holds (sizes + d) / 2, and links differ in at
        # most 100 - percent per cent of it
        return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
                & ((100 + percent) * differing_bits(a["whole"], b["whole"], SET_BITS)
                   <= (100 - percent) * (a["size"] + b["size"]))
                & (differing_bits(a["bits"], b["bits"], SKETCH_BITS) <= sketch_limit(percent / 100)))

    groups = linked_groups(
        firsts.select(F.explode("bands").alias("key"), F.col("first").alias("id")), confirm,
        firsts.select(F.col("first").alias("id"), F.struct(
            F.col("n_shingles").alias("size"), F.col("sketch").alias("bits"), "whole").alias("sketch")),
        likely)
    named = firsts.join(groups, F.col("first") == F.col("id"), "left").select(
        "same", F.coalesce("group", "first").alias("group"))
    component = F.coalesce("group", "doc_id")
    return signed.select("doc_id", "n_shingles", "same").join(named, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
