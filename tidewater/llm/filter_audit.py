"""What each filter of a chain removes, in every order the filters could run in.

Filters interact: one that runs late removes only what the earlier ones left. Every
document is judged once by all filters, which gives a mask of failures. Per part of the
corpus, the masks and how often they occur become a decision diagram with one level for
each filter: from a node, one edge leads to the documents that pass the filter and one to
those that fail it, and equal subdiagrams are stored once. Exchanging two neighbouring
levels touches only those two, and exchanges alone lead from one order to all others. In
each order, the path on which everything passes shows the steps: the weight that branches
off at a level is what its filter removes.

A null text is empty and a null part is the empty part. Of equal texts the one with the
smallest ``doc_id`` is the original and the others are copies, repeated rows too. Labels
that name a document more than once count by their highest value. An empty table has no
parts and so no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.expressions import count_chars, let, words

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Letter -> failing condition over a text, in bit order; copies are found across the table.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda t: F.size(words(t)) < 100,
    "B": lambda t: let(words(t), lambda w: F.size(F.array_distinct(w)) * 100 < F.size(w) * 80),
    "C": lambda t: count_chars(t, CAPITALS) * 100 > F.length(t) * 10,
    "D": lambda t: t.rlike("[#$%&*|]"),
}
COPIES = "E"
WEIGHTS = ("documents", "good", "toxic")
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failure_masks(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part, mask`` and how many documents, good and toxic ones have that mask.

    Copies share their text and so their other failures. They are counted per text before
    any of them meet, so a text that fills a third of the table is a few rows by then.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails(F.col("text")), 1 << n).otherwise(0)
                for n, fails in enumerate(TEXT_FILTERS.values())), F.lit(0))
    judged = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
    judged = judged.select("doc_id", "part", bits.alias("bits"),
                           F.unhex(F.sha2("text", 256)).alias("print"))
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = {c: F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")}
    rows = (judged.join(known, F.col("doc_id") == F.col("labelled"), "left")
            .select("doc_id", "part", "bits", "print", *flags.values()))
    kinds = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "good", "toxic")
    groups = rows.groupBy("print", "bits", "part", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min(kinds).alias("first"))
    texts = groups.groupBy("print", "bits").agg(
        F.min("first").alias("first"), F.collect_list(F.struct("part", "good", "toxic", "n"))
        .alias("kinds"))
    # the original is one document of one kind; all others of the text are copies
    same = [F.col("kind")[c] == F.col("first")[c] for c in ("part", "good", "toxic")]
    original = F.when(same[0] & same[1] & same[2], 1).otherwise(0)
    counted = texts.select("bits", "first", F.explode("kinds").alias("kind")).select(
        "bits", "kind.*", F.explode(F.array(
            F.struct(F.lit(0).alias("copy"), original.cast("long").alias("documents")),
            F.struct(F.lit(1 << len(TEXT_FILTERS)).alias("copy"),
                     (F.col("kind.n") - original).alias("documents")))).alias("c"))
    number = F.col("c.documents")
    return (counted.groupBy("part", (F.col("bits") + F.col("c.copy")).alias("mask"))
            .agg(F.sum(number).alias("documents"), F.sum(F.when(F.col("good"), number).otherwise(0))
                 .alias("good"), F.sum(F.when(F.col("toxic"), number).otherwise(0)).alias("toxic")))


class Diagram:
    """Counts of failure masks as a decision diagram whose levels can change places."""

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        self.nodes: list[tuple[int, int] | None] = []  # passing and failing branch; None: leaf
        self.weights: list[np.ndarray] = []
        self.known: dict[tuple, int] = {}
        none = (0,) * len(WEIGHTS)
        row = [self.leaf(counts.get(mask, none)) for mask in range(1 << len(filters))]
        self.levels: list[set[int]] = []
        for _ in filters:  # the last filter is the highest bit: halves meet from there
            half = len(row) // 2
            row = [self.node(len(self.levels), row[n], row[n + half]) for n in range(half)]
            self.levels.append(set(row))
        self.root, = row
        # built from the highest bit down, so the levels stand from the first filter on
        self.levels.reverse()

    def leaf(self, weight: tuple[int, ...]) -> int:
        return self.stored(("leaf", *weight), None, np.array(weight, np.int64))

    def node(self, level: int, passing: int, failing: int) -> int:
        """The node of a level with these branches; equal ones are one node."""
        return self.stored((level, passing, failing), (passing, failing),
                           self.weights[passing] + self.weights[failing])

    def stored(self, key: tuple, branches: tuple[int, int] | None, weight: np.ndarray) -> int:
        if key not in self.known:
            self.known[key] = len(self.nodes)
            self.nodes.append(branches)
            self.weights.append(weight)
        return self.known[key]

    def swap(self, level: int) -> None:
        """Exchange a level with the next; nodes above and below stay as they are."""
        lower: dict[tuple[int, int], int] = {}

        def below(passing: int, failing: int) -> int:
            if (passing, failing) not in lower:
                lower[passing, failing] = len(self.nodes)
                self.nodes.append((passing, failing))
                self.weights.append(self.weights[passing] + self.weights[failing])
            return lower[passing, failing]

        for n in self.levels[level]:
            (pp, pf), (fp, ff) = (self.nodes[branch] for branch in self.nodes[n])
            self.nodes[n] = below(pp, fp), below(pf, ff)
        self.levels[level + 1] = set(lower.values())
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def steps(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Along the path that passes everything: filter, weights kept and removed."""
        at = self.root
        for name in self.order:
            at, removed = self.nodes[at]
            yield name, self.weights[at], self.weights[removed]


def exchanges(n: int) -> Iterator[int]:
    """Places to swap with their neighbour so that all orders of ``n`` things come up once.

    The last thing wanders through every order of the others, from one end to the other.
    """
    if n < 2:
        return
    down = True
    for other in chain(exchanges(n - 1), [None]):
        yield from (range(n - 2, -1, -1) if down else range(n - 1))
        if other is not None:
            yield other + down  # the wanderer stands first now, or last
            down = not down


def chain_steps(masks: pd.DataFrame, filters: str) -> pd.DataFrame:
    """Every step of every order of ``filters`` for the masks of one part."""
    diagram = Diagram(filters, {m.mask: (m.documents, m.good, m.toxic)
                                for m in masks.itertuples()})
    rows = []
    for place in chain([None], exchanges(len(filters))):
        if place is not None:
            diagram.swap(place)
        order = "".join(diagram.order)
        rows += [(order, n, name, int(kept[0]), *map(int, removed))
                 for n, (name, kept, removed) in enumerate(diagram.steps(), 1)]
    found = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed",
                                        "good_lost", "toxic_lost"])
    removed = found.groupby("filter")["removed"]
    # a filter removes all its failures when it runs first and only its own when last
    found["redundant"] = removed.transform("max") - found["removed"]
    found["unique_fails"] = removed.transform("min")
    found["shapley"] = removed.transform("sum")
    return found


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, as described above.

    ``removed`` documents go at the step and ``kept`` ones are left; ``redundant`` ones fail
    its filter but are gone before; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are the removed ones that ``labels`` calls good or toxic; ``shapley`` adds
    up what the filter removes over all orders.
    """
    filters = "".join(TEXT_FILTERS) + COPIES
    columns = [c.split()[0] for c in STEPS.split(", ")]

    def steps(key: tuple, masks: pd.DataFrame) -> pd.DataFrame:
        return chain_steps(masks, filters).assign(part=key[0])[columns]

    return failure_masks(docs, labels, part).groupBy("part").applyInPandas(steps, STEPS)


# The same report in DuckDB's dialect over the tables documents and labels: every document
# meets every order, and goes at the first filter it fails.
FILTER_STEPS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
failures AS (
  SELECT part, l.quality = 1 AS good, l.toxic = 1 AS toxic,
         list_filter(['A', 'B', 'C', 'D', 'E'], lambda f: CASE f
           WHEN 'A' THEN len(words) < 100
           WHEN 'B' THEN 100 * len(list_distinct(words)) < 80 * len(words)
           WHEN 'C' THEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text)
           WHEN 'D' THEN regexp_matches(text, '[#$%&*|]')
           ELSE doc_id > original END) AS fails
  FROM (SELECT *, min(doc_id) OVER (PARTITION BY text) AS original FROM texts)
  LEFT JOIN labels l USING (doc_id)),
masks AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (WHERE good) AS good,
         count(*) FILTER (WHERE toxic) AS toxic
  FROM failures GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
gone AS (
  SELECT part, filter_order, fails, n, good, toxic,
         coalesce(list_min(list_transform(fails, lambda f: instr(filter_order, f))), 6) AS goes
  FROM masks, orders),
steps AS (
  SELECT part, filter_order, step, filter_order[step] AS filter,
         sum(n) FILTER (WHERE goes > step) AS kept, sum(n) FILTER (WHERE goes = step) AS removed,
         sum(n) FILTER (WHERE goes < step AND list_contains(fails, filter_order[step])) AS redundant,
         sum(n) FILTER (WHERE fails = [filter_order[step]]) AS unique_fails,
         sum(good) FILTER (WHERE goes = step) AS good_lost,
         sum(toxic) FILTER (WHERE goes = step) AS toxic_lost
  FROM gone, (SELECT unnest([1, 2, 3, 4, 5])::INTEGER AS step) GROUP BY ALL)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept,
       coalesce(removed, 0)::BIGINT AS removed, coalesce(redundant, 0)::BIGINT AS redundant,
       coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, filter), 0)::BIGINT AS shapley
FROM steps
"""
