"""Interleaving sources so that every stretch of the data has the target weights.

Each source's documents are cut into blocks. With weight *w* (its share of the
slots), a source's *k*-th block is released at slot ``floor((k - 1) / w)`` and due by
``ceil(k / w)``; every slot goes to the released block due first. At any slot each
source is then less than one block from its share, for as long as it has blocks.

Weights are whole slots of a period, so the schedule repeats and is worked out once
for a period. Sources with less than a slot in a period, or beyond the largest, share
the slots of ``REST``, which have the sum of their weights. Among themselves they are
mixed document by document: the *k*-th of a source comes at the time ``(k - 1/2) / w``.

No document is dropped or repeated: when a source runs out, its slots
stay empty and the others keep theirs. Null sources count as one source. Only built-in
functions touch the documents.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1024  # parts of a source that are numbered separately
REST = "rest"
STEPS = 64  # times are told apart in steps of 1 in 64 of a doubling, about 1%


def period_slots(weights: dict[str, int]) -> list[tuple[str, int, int]]:
    """``(source, n, slot)``: the slot of each source's *n*-th block in a period."""
    period = sum(weights.values())
    served = dict.fromkeys(weights, 0)
    slots = []
    for slot in range(period):
        due = [(-(-(served[s] + 1) * period // w), s) for s, w in weights.items()
               if served[s] * period // w <= slot and served[s] < w]
        source = min(due)[1]
        slots.append((source, served[source], slot))
        served[source] += 1
    return slots


def source_name() -> Column:
    return F.concat(F.lit("="), F.coalesce("source", F.lit("")))


def tempered_weights(docs: DataFrame, power: float = 0.5, period: int = 1000,
                     most: int = 200) -> dict[str, int]:
    """Slots for each source in proportion to its document count to the ``power``.

    The ``most`` largest sources get slots of their own if that comes to at least one;
    all others share those of ``REST``.
    """
    counts = docs.groupBy(source_name().alias("name")).count()
    total = counts.agg(F.sum(F.pow("count", F.lit(power)))).first()[0] or 1.0
    largest = counts.orderBy(F.desc("count"), "name").limit(most).collect()
    shares = {r["name"]: period * r["count"] ** power / total for r in largest}
    own = {name: share for name, share in shares.items() if share >= 1}
    return {**{name: round(share) for name, share in own.items()},
            REST: max(1, round(period - sum(own.values())))}


def numbered(docs: DataFrame, group: str, cell: str) -> DataFrame:
    """``docs`` with ``mix_number``, counted from 0 in each group by cell and hashed order,
    and ``mix_total``, the size of the group.

    Only the counts of the cells meet, so a large group is spread over many tasks.
    """
    everything = Window.partitionBy(group)
    before = everything.orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = docs.groupBy(group, cell).count().select(
        group, cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("mix_first"),
        F.sum("count").over(everything).alias("mix_total"))
    inside = Window.partitionBy(group, cell).orderBy("mix_order")
    return (docs.join(cells, [group, cell])
            .withColumn("mix_number", F.col("mix_first") + F.row_number().over(inside) - 1)
            .drop("mix_first"))


def schedule(docs: DataFrame, weights: dict[str, int], block: int = 32,
             power: float = 0.5) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_place``, its place in the slot's block.

    A source's documents are numbered in a hashed order. ``power`` tempers the weights
    of the sources without slots of their own.
    """
    slots = json.dumps([{"s": s, "n": n, "slot": at} for s, n, at in period_slots(weights)])
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(slots), "array<struct<s:string,n:long,slot:long>>"))).withColumnRenamed("s", "mix_s")
    sizes = F.from_json(F.lit(json.dumps(weights)), "map<string,long>")
    named = (docs.withColumn("mix_s", source_name())
             .withColumn("mix_order", F.xxhash64("doc_id", "text"))
             .withColumn("mix_cell", F.pmod("mix_order", F.lit(CELLS))))
    own = F.col("mix_s").isin([s for s in weights if s != REST])
    time = (F.col("mix_number") + 0.5) / F.pow("mix_total", F.lit(power))
    step = F.floor(F.log2(time) * STEPS) * STEPS + F.pmod("mix_order", F.lit(STEPS))
    rest = (numbered(named.where(~own), "mix_s", "mix_cell")
            .withColumn("mix_cell", step).withColumn("mix_s", F.lit(REST))
            .drop("mix_number", "mix_total"))
    placed = (numbered(named.where(own).unionByName(rest), "mix_s", "mix_cell")
              .withColumn("mix_block", F.floor(F.col("mix_number") / block))
              .withColumn("mix_size", F.try_element_at(sizes, F.col("mix_s")))
              .withColumn("n", F.col("mix_block") % F.col("mix_size")))
    slot = F.floor(F.col("mix_block") / F.col("mix_size")) * sum(weights.values()) + F.col("slot")
    return placed.join(F.broadcast(table), ["mix_s", "n"]).select(  # one row per slot of a period
        *[placed[c] for c in docs.columns], slot.alias("mix_slot"),
        (F.col("mix_number") % block).alias("mix_place"))


def in_order(scheduled: DataFrame) -> DataFrame:
    """Scheduled documents in the order of their slots, over tasks and within them."""
    return (scheduled.repartitionByRange("mix_slot", "mix_place")
            .sortWithinPartitions("mix_slot", "mix_place"))


def interleave(docs: DataFrame, weights: dict[str, int], block: int = 32) -> DataFrame:
    """``docs`` in the order of their schedule, ready to be written."""
    return in_order(schedule(docs, weights, block)).select(*docs.columns)
