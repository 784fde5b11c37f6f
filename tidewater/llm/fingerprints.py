"""Order-independent document fingerprints that can be updated paragraph by paragraph.

A fingerprint is a vector of longs, added up over a text's paragraphs (its lines):

- four sums of whole-paragraph hashes modulo 2^64, for equality;
- 64 counters modulo 2^16, four to a long: counter *b* counts the three-word runs
  of the paragraph whose hash has bit *b* set, for likeness.

The sum does not depend on the order of paragraphs, and adding or subtracting a
paragraph's own vector inserts or deletes it. Null texts count as empty. Only
built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.expressions import let, words
from tidewater.session import stage

EQUALITY = 4
LANES = 16  # longs of four 16-bit counters
LANE_MASK = 0x0001000100010001
RANGE = 1024  # ids to a group when looking for the next document


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def wrapping_sum(values: Column) -> Column:
    """Sum modulo 2^64 of an array of longs, also where overflow is an error."""
    low = 0xFFFFFFFF

    def add(a: Column, x: Column) -> Column:
        small = a.bitwiseAND(_long(low)) + x.bitwiseAND(_long(low))
        high = F.shiftrightunsigned(a, 32) + F.shiftrightunsigned(x, 32) + \
            F.shiftrightunsigned(small, 32)
        return F.shiftleft(high, 32).bitwiseOR(small.bitwiseAND(_long(low)))
    return F.aggregate(values, _long(0), add)


def add_counters(a: Column, b: Column) -> Column:
    """Sum of two longs holding four 16-bit counters each; no counter spills into the next."""
    even = 0x0000FFFF0000FFFF

    def half(shift: int) -> Column:
        return (F.shiftrightunsigned(a, shift).bitwiseAND(_long(even))
                + F.shiftrightunsigned(b, shift).bitwiseAND(_long(even))).bitwiseAND(_long(even))
    return half(0).bitwiseOR(F.shiftleft(half(16), 16))


def fingerprint(text: Column) -> Column:
    """The vector of a text, as an array of ``1 + EQUALITY + LANES`` longs.

    Its first entry is the number of word runs. Runs do not cross paragraphs.
    """
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")

    def runs(paragraph: Column) -> Column:
        return let(F.transform(words(paragraph), lambda w: F.xxhash64(w)), lambda h: F.transform(
            h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))

    def lanes(hashes: Column) -> Column:
        def lane(j: int, add: Callable[[Column, Column], Column]) -> Column:
            return F.aggregate(hashes, _long(0), lambda a, h: add(
                a, F.shiftrightunsigned(h, j).bitwiseAND(_long(LANE_MASK))))

        def counted(add: Callable[[Column, Column], Column]) -> Column:
            return F.array(F.size(hashes).cast("long"), *[lane(j, add) for j in range(LANES)])
        # below 2^15 runs no counter can spill over, so plain addition does
        return F.when(F.size(hashes) < 1 << 15, counted(lambda a, x: a + x)).otherwise(
            counted(add_counters))

    def whole(p: Column, n: int) -> Column:
        return wrapping_sum(F.transform(p, lambda x: F.xxhash64(F.lit(n), x)))

    equal = let(paragraphs, lambda p: F.array(*[whole(p, n) for n in range(EQUALITY)]))
    return F.concat(equal, let(F.flatten(F.transform(paragraphs, runs)), lanes))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two fingerprints have in common, 0 to 1.

    With counts taken around their mean, the expected square of a counter's
    difference is the number of runs in one text only.
    """
    runs_a, runs_b = F.get(a, F.lit(EQUALITY)), F.get(b, F.lit(EQUALITY))

    def counters(vector: Column) -> Column:
        return F.flatten(F.transform(
            F.slice(vector, EQUALITY + 2, LANES),
            lambda x: F.array(*[F.shiftrightunsigned(x, s).bitwiseAND(_long(0xFFFF))
                                for s in (0, 16, 32, 48)])))

    def square(x: Column, y: Column) -> Column:
        # the difference of two counters, known modulo 2^16, lies around half that of the runs
        expected = F.shiftright(runs_a - runs_b, 1)
        apart = F.pmod(x - y - expected + 32768, _long(65536)) - 32768 + expected
        centred = (apart * 2 - (runs_a - runs_b)).cast("double")
        return centred * centred
    apart = F.aggregate(F.zip_with(counters(a), counters(b), square), F.lit(0.0),
                        lambda s, x: s + x) / (4 * LANES)
    return (F.when(a == b, 1.0).when(runs_a + runs_b == 0, 0.0)
            .otherwise(F.greatest(F.lit(0.0), 1 - apart / (runs_a + runs_b))))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the next document by ``doc_id``.

    The last document's next is the first. Documents are grouped by ranges of ids;
    the first of each range is also sent to the range before it, so no task sees
    more than one range. Null ids sort first; equal ids follow each other by text.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long"))
    ranged = docs.withColumn("range_no", F.floor(key / RANGE))
    # one row per range of ids
    ranges = ranged.groupBy("range_no").agg(F.min(key).alias("first_id"))
    everything = Window.orderBy("range_no")
    borders = ranges.select(
        "first_id", F.lag("range_no").over(everything).alias("before"),
        F.max("range_no").over(Window.partitionBy()).alias("last"))
    # Written first, so that Spark knows how small they are and need not move the texts to join them
    borders = stage(borders.select("first_id", F.coalesce("before", "last").alias("before")),
                    "range-borders")
    sent = ranged.join(borders, key == F.col("first_id"), "left")
    copies = F.explode(F.when(F.col("first_id").isNull(), F.array(
        F.struct(F.col("range_no").alias("at"), F.lit(False).alias("copy"))))
        .otherwise(F.array(F.struct(F.col("range_no").alias("at"), F.lit(False).alias("copy")),
                           F.struct(F.col("before").alias("at"), F.lit(True).alias("copy")))))
    inside = Window.partitionBy("at").orderBy("copy", key, "text")
    return (sent.withColumn("c", copies).select(*docs.columns, "c.*")
            .withColumn("next", F.lead(F.struct(*columns)).over(inside))
            .where(~F.col("copy")).drop("at", "copy"))
