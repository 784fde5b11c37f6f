"""The nearest neighbours of every point, without comparing all points with each other.

Space is cut into cells of about ``CELL_POINTS`` points: quantiles of the first
coordinate give slabs, quantiles of the second within each slab give columns, and those
of the third cells. Dense regions so get small cells. Then

1. the points of a cell are compared with each other, which gives every point a distance
   within which it has enough neighbours for certain;
2. every point is sent to the cells that this distance reaches, and only there compared.

Points whose cell is too small search outwards with a growing distance until they have
enough. The result is exact. Everything is joined on cell numbers, and points that share
all their coordinates are compared once: they have the same neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stage

CELL_POINTS = 64
QUANTILES = 256


def _place(value: Column, cuts: Column) -> Column:
    """Number of the interval between ``cuts`` that holds ``value``."""
    return F.size(F.filter(cuts, lambda c: c <= value))


def _cut(points: DataFrame, axes: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """``points`` with a cell number per axis, and the cuts of each axis in its slab."""
    tables = []
    for n, axis in enumerate(axes):
        within = [f"in_{a}" for a in axes[:n]]
        cells = F.ceil(F.pow(F.col("held") / CELL_POINTS, F.lit(1 / (len(axes) - n))))
        step = F.greatest(F.lit(1), F.floor(QUANTILES / cells)).cast("int")
        cuts = (points.groupBy(*within).agg(
            F.count(F.lit(1)).alias("held"),
            F.percentile_approx(axis, [k / QUANTILES for k in range(1, QUANTILES)]).alias("all"))
            .select(*within, F.array_distinct(F.filter(
                F.col("all"), lambda _, k: (k + 1) % step == 0)).alias(f"cuts_{axis}")))
        cuts = stage(cuts, f"cuts-{axis}")
        tables.append(cuts)
        points = _with_cuts(points, cuts, within).withColumn(
            f"in_{axis}", _place(F.col(axis), F.col(f"cuts_{axis}"))).drop(f"cuts_{axis}")
    return points, tables


def _with_cuts(points: DataFrame, cuts: DataFrame, within: list[str]) -> DataFrame:
    """Join the cuts of each slab; those of the first two axes are at most 0.5 MB."""
    if not within:
        return points.withColumn("one", F.lit(1)).join(
            F.broadcast(cuts.withColumn("one", F.lit(1))), "one").drop("one")
    return points.join(F.broadcast(cuts) if len(within) == 1 else cuts, within)


def _apart(axes: list[str]) -> Column:
    return F.sqrt(reduce(Column.__add__, [
        (F.col(a) - F.col(f"to_{a}")) * (F.col(a) - F.col(f"to_{a}")) for a in axes]))


def _closest(pairs: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("place").orderBy("distance", "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest(points: DataFrame, axes: list[str], k: int) -> DataFrame:
    """``id, other, rank, distance``: for each point its ``k`` nearest others, or all.

    ``points`` holds a unique ``id`` and finite coordinates ``axes``. Of others at the same
    distance any may be chosen.
    """
    # one more than k, as a point finds itself; no more are needed of equal points
    need = k + 1
    same = F.row_number().over(Window.partitionBy(*axes).orderBy("id"))
    kept = points.withColumn("copy", same).where(F.col("copy") <= need)
    kept, tables = _cut(stage(kept.select("id", *axes, "copy"), "points"), axes)
    kept = stage(kept, "points-in-cells")
    cell = [f"in_{a}" for a in axes]
    others = kept.select(*cell, F.col("id").alias("other"), *[F.col(a).alias(f"to_{a}") for a in axes])
    places = kept.where("copy = 1").select(F.col("id").alias("place"), *axes, *cell)

    inside = places.join(others, cell).select("place", "other", _apart(axes).alias("distance"))
    bound = _closest(inside, need).where(F.col("rank") == need).select("place", "distance")
    bounded = stage(places.drop(*cell).join(bound, "place", "left")
                    .withColumnRenamed("distance", "reach"), "reach")
    # twice the extent of all points reaches every cell from every point
    widest = bounded.agg(F.max("reach"), *[F.max(a) - F.min(a) for a in axes]).first()
    extent = 2 * sum(side or 0.0 for side in widest[1:]) + 1.0
    reach, found = widest[0] or extent, []
    searching = bounded.where("reach is not null")
    waiting = bounded.where("reach is null").drop("reach")
    while True:
        near = stage(_closest(_within_reach(searching, tables, others, axes), need), "neighbours")
        if not found:
            found.append(near)
        else:
            full = (near.groupBy("place").agg(F.max("rank").alias("most"))
                    .where((F.col("most") == need) | F.lit(reach >= extent)).select("place"))
            found.append(near.join(full, "place", "left_semi"))
            waiting = waiting.join(full, "place", "left_anti")
            reach *= 4
        if waiting.isEmpty():
            break
        searching = waiting.withColumn("reach", F.lit(reach))

    near = reduce(DataFrame.unionByName, found)
    members = points.select("id", *axes).join(places.select("place", *axes), axes)
    order = Window.partitionBy("id").orderBy("distance", "other")
    return (members.select("id", "place").join(near.drop("rank"), "place")
            .where(F.col("id") != F.col("other")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("id", "other", "rank", "distance"))


def _within_reach(searching: DataFrame, tables: list[DataFrame], others: DataFrame,
                  axes: list[str]) -> DataFrame:
    """Every point with the others no farther away than its ``reach``."""
    reach = F.col("reach") * (1 + 1e-9)  # rounding must not lose the outermost
    for n, (axis, cuts) in enumerate(zip(axes, tables)):
        ends = [_place(F.col(axis) + side, F.col(f"cuts_{axis}")) for side in (-reach, reach)]
        searching = _with_cuts(searching, cuts, [f"in_{a}" for a in axes[:n]]).withColumn(
            f"in_{axis}", F.explode(F.sequence(*ends))).drop(f"cuts_{axis}")
    pairs = searching.join(others, [f"in_{a}" for a in axes])
    return (pairs.withColumn("distance", _apart(axes)).where(F.col("distance") <= reach)
            .select("place", "other", "distance"))
