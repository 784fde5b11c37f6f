"""Grouping rows that share a bucket and pass a closer comparison.

All pairs of a bucket would grow with its square. Instead a few members of every
bucket, its centres, are compared with the other members. Pairs that are already
in one group need no comparison, so a bucket of true copies is done after one
centre. Buckets that still hold several groups go on to their next centres until
every pair of different groups has been compared: no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.session import stage


def linked_groups(members: DataFrame, confirm: Callable[[DataFrame], DataFrame],
                  sketches: DataFrame, likely: Callable[[Column, Column], Column]) -> DataFrame:
    """``(id, group)`` for every id linked with another; ``group`` is the smallest id.

    ``members`` holds ``(key, id)`` rows, one for each bucket of an id, and ``sketches``
    one ``(id, sketch)`` row for each id. Pairs whose sketches are ``likely`` links go to
    ``confirm``, which takes distinct pairs ``(a, b)`` and returns those that are links.
    """
    # Most keys belong to one id only. They go before anything is joined to them.
    bucket = Window.partitionBy("key")
    shared = (members.select("key", "id", F.min("id").over(bucket).alias("low"),
                             F.max("id").over(bucket).alias("high"))
              .where("low < high").select("key", "id").distinct())
    members = stage(shared.join(sketches, "id"), "bucket-members")
    groups = members.select("id", F.col("id").alias("group")).where(F.lit(False))
    links: DataFrame | None = None
    done, centres = 0, 1
    while True:
        labelled = members.join(groups, "id", "left").withColumn(
            "group", F.coalesce("group", "id"))
        mixed = (labelled.groupBy("key")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"),
                      F.max("group").alias("high"))
                 .where((F.col("low") < F.col("high")) & (F.col("n") > done + 1)).select("key"))
        live = stage(labelled.join(mixed, "key"), "mixed-buckets")
        if live.isEmpty():
            return groups
        place = F.row_number().over(Window.partitionBy("key").orderBy("id"))
        heads = (live.withColumn("place", place).where(F.col("place") <= done + centres)
                 .where(F.col("place") > done)
                 .select("key", F.col("id").alias("a"), F.col("group").alias("a_group"),
                         F.col("sketch").alias("a_sketch")))
        wanted = ((F.col("a") < F.col("id")) & (F.col("a_group") != F.col("group"))
                  & likely(F.col("a_sketch"), F.col("sketch")))
        pairs = (live.join(heads, "key").where(wanted)
                 .select("a", F.col("id").alias("b")).distinct())
        found = stage(confirm(pairs).select("a", "b"), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("key"))
            groups = (connected_components(ends.select("id").distinct(), ends, node="id")
                      .withColumnRenamed("component", "group"))
        done, centres = done + centres, max(64, centres * 8)
