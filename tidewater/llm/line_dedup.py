"""Removing lines that nearly repeat across documents.

Lines are compared without case and punctuation, and only if they hold the same numbers:
"Chapter 3" is no copy of "Chapter 4". Equal ones are grouped by hash. Others are alike
if few enough edits turn one into the other; such lines have many pairs of neighbouring
words in common. So each line keeps its ten longest pairs, and lines that share two of the
ten are compared. Long pairs are rare: short ones like "of the" stand in lines that have
nothing else in common, and comparing those would take time that grows with their square. Lines of up to three words are also compared if they
share four of ten pairs of neighbouring letters. Pairs that no other line keeps are dropped
before the rest are combined, since most lines have few that others keep, too.
Lines with a small change in most of their words can be missed.

Of every connected group the first occurrence (by ``doc_id``, then line number)
stays and the others are removed. Lines without a letter (blank ones too) stay as they
are. Null texts and rows without a repeated line are unchanged, and so are all other
columns. All but the counting of edits is done by built-in functions.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidewater.llm.expressions import let
from tidewater.llm.groups import linked_groups
from tidewater.session import stage

SKETCH = 10  # pairs of neighbours kept of a line
FEW_WORDS = 3  # up to here letters are compared as well


def normalised(line: Column) -> Column:
    """Lower-case words of a line joined by one space, without digits and punctuation."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}]+", " "))


def numbers(line: Column) -> Column:
    """The numbers of a line in order, joined by one space."""
    return F.trim(F.regexp_replace(line, r"[^\p{N}]+", " "))


def neighbours(parts: Column) -> Column:
    """Hashes of all pairs of neighbours in an array, whose ends count as neighbours too."""
    return let(F.transform(parts, lambda x: F.xxhash64(x)), lambda h: F.array_distinct(F.concat(
        F.array(F.xxhash64(F.lit(0), F.get(h, F.lit(0)))),
        F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))))


def long_pairs_first(parts: Column) -> Column:
    """Hashes of all pairs of neighbouring words; the longer the pair, the smaller its hash.

    The first and the last word count as pairs by themselves, too.
    """
    def hashed(pair: Column) -> Column:
        length = F.least(F.length(pair), F.lit(127)).cast("long")
        return F.shiftleft(-length, 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(pair), 8))
    return let(F.concat(F.array(F.lit("")), parts), lambda p: F.array_distinct(F.transform(
        p, lambda x, i: hashed(F.concat_ws(" ", x, F.get(p, i + 1))))))


def sketch(hashes: Column) -> Column:
    """The smallest hashes of an array."""
    return F.slice(F.sort_array(hashes), 1, SKETCH)


def bucket_keys(hashes: Column, together: int) -> Column:
    """One key for every ``together`` hashes of a sketch."""
    places = F.array(*[F.array(*map(F.lit, c)) for c in combinations(range(SKETCH), together)])
    there = F.filter(places, lambda c: F.get(c, F.lit(together - 1)) < F.size(hashes))
    return F.transform(there, lambda c: F.xxhash64(
        *[F.get(hashes, F.get(c, F.lit(n))) for n in range(together)]))


def shared_keys(sketches: DataFrame) -> DataFrame:
    """``(key, id)`` for every key made of hashes that other lines with the same numbers keep."""
    kinds = {"words": 2, "letters": 4}
    kept = sketches.select("id", F.explode(F.concat(*[
        F.transform(F.coalesce(kind, F.array().cast("array<bigint>")), lambda h: F.struct(
            F.lit(together).alias("together"),
            F.xxhash64(h, "numbers", F.lit(together)).alias("hash")))
        for kind, together in kinds.items()])).alias("kept")).select("id", "kept.*")
    same = Window.partitionBy("hash")
    shared = (kept.withColumns({"low": F.min("id").over(same), "high": F.max("id").over(same)})
              .where("low < high").groupBy("id", "together")
              .agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
              .where(F.size("hashes") >= F.col("together")))
    keys = F.when(F.col("together") == 2, bucket_keys(F.col("hashes"), 2)).otherwise(
        bucket_keys(F.col("hashes"), 4))
    return shared.select(F.explode(keys).alias("key"), "id")


def most_edits(a: Column, b: Column, percent: int) -> Column:
    """How many edits may lie between alike lines of lengths ``a`` and ``b``."""
    return F.floor(F.greatest(a, b) * (100 - percent) / 100).cast("int")


def edits(a: str, b: str) -> int:
    """The fewest edits that turn one text into the other.

    Each integer holds a column of the edit table, one bit for a row's step up (``rises``)
    or down (``falls``), so a whole column is computed at once (Myers 1999, Hyyro 2003).
    """
    full, places = (1 << len(a)) - 1, {}
    for n, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << n
    rises, falls = full, 0
    for char in b:
        same = places.get(char, 0) | falls
        diagonal = (((same & rises) + rises ^ rises) | same) & full
        right = (falls | (rises | diagonal) ^ full) << 1 | 1
        falls = right & diagonal
        rises = ((rises & diagonal) << 1 | (right | diagonal) ^ full) & full
    return len(b) + rises.bit_count() - falls.bit_count()


def within(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` edits turn one text into the other."""
    # Beginnings that need more edits can be made up for only by the difference in length.
    start, apart = 2 * most, abs(len(a) - len(b))
    return edits(a[:start], b[:start]) <= most + apart and edits(a, b) <= most


@F.pandas_udf(BooleanType())
def near(a: pd.Series, b: pd.Series, most: pd.Series) -> pd.Series:
    """Whether the edits between two lines are at most ``most``."""
    return pd.Series([within(*row) for row in zip(a, b, most)], dtype=bool)


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with every repeated line but its first occurrence taken out of ``text``."""
    # Documents are told apart by id and text, so a repeated id does no harm.
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    lines = (docs.select("doc_id", row.alias("row_key"), F.posexplode(F.split("text", "\n"))
                         .alias("line_no", "line"))
             .withColumns({"numbers": numbers(F.col("line")), "line": normalised(F.col("line"))})
             .where(F.col("line") != "")
             .withColumn("id", F.xxhash64("line", "numbers")))
    place = F.struct("doc_id", "row_key", "line_no")
    firsts = stage(lines.groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                           F.any_value("line").alias("line"),
                                           F.any_value("numbers").alias("numbers")),
                   "distinct-lines")
    parts = F.split("line", " ")
    sketches = stage(firsts.select(
        "id", "numbers", F.length("line").alias("size"),
        sketch(long_pairs_first(parts)).alias("words"),
        F.when(F.size(parts) <= FEW_WORDS, sketch(neighbours(F.split("line", "")))).alias("letters")),
        "line-sketches")

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs, "line-candidates")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        texts = firsts.select("id", "line").join(wanted, "id", "left_semi")
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("id").alias(side),
                                            F.col("line").alias(f"line_{side}")), side)
        # comparing costs far more than moving: spread the pairs over all cores
        tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
        return pairs.repartition(tasks, "a", "b").where(
            near("line_a", "line_b", most_edits(F.length("line_a"), F.length("line_b"), percent)))

    groups = linked_groups(
        shared_keys(sketches), confirm,
        sketches.select("id", F.col("size").alias("sketch")),
        lambda a, b: F.abs(a - b) <= most_edits(a, b, percent))
    # A few rows per repeated line: where its group occurs first.
    named = firsts.drop("line", "numbers").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    kept = (named.join(groups.select("group").distinct(), "group", "left_semi")
            .groupBy("group").agg(F.min("first").alias("group_first")))
    repeated = (named.join(kept, "group", "left")
                .withColumn("keep", F.coalesce("group_first", "first"))
                .where("keep < last").select("id", "keep"))
    removed = (lines.select("id", place.alias("place")).join(repeated, "id")
               .where(F.col("place") != F.col("keep"))
               .groupBy(F.col("place.row_key").alias("row_key"))
               .agg(F.collect_set("place.line_no").alias("removed")))
    # the documents' own columns stay apart from those that are joined to them
    before = F.col("doc.text")
    every = F.split(before, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), before).otherwise(
        let(every, lambda all_lines: F.array_join(
            F.transform(left, lambda n: F.get(all_lines, n)), "\n")))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row_key")).join(
        removed, "row_key", "left")
    return marked.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
