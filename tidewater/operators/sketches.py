"""Frequent items in bounded memory (mergeable Misra-Gries summaries).

Each task summarises its own values with at most ``k`` counters, reading them
batch by batch, so its memory does not grow with the data. The per-task
summaries are merged with a distributed group-by: counters of the same item are
added, and the (k+1)-th largest sum is subtracted from all of them. The result
undercounts every item by at most ``N / (k + 1)`` for ``N`` values in total.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Tasks run this module's functions; ship their code with the task so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def _summaries(column: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            for item, c in batch[column].dropna().value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
            counts = _reduce(counts, k)
        if counts:  # an empty frame has no type that Arrow could take for text
            yield pd.DataFrame({"item": list(counts), "count": list(counts.values())})
    return summarise


def frequent_items(df: DataFrame, column: str, k: int) -> DataFrame:
    """``(item, count)`` estimates for a superset of the items above ``N / (k + 1)``.

    Estimates never exceed the true count and fall short of it by at most
    ``N / (k + 1)``. NULL values are ignored.
    """
    schema = T.StructType([T.StructField("item", df.schema[column].dataType),
                           T.StructField("count", T.LongType())])
    partial = df.select(column).mapInPandas(_summaries(column, k), schema)
    summed = partial.groupBy("item").agg(F.sum("count").alias("count"))
    cut = (summed.orderBy(F.col("count").desc()).limit(k + 1)
           .agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)).alias("cut"))
           .withColumn("_one", F.lit(1)))
    merged = summed.withColumn("_one", F.lit(1)).join(F.broadcast(cut), "_one")
    return (merged.select("item", (F.col("count") - F.col("cut")).alias("count"))
            .where(F.col("count") > 0))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Items whose share may reach ``support``, with counts within ``error * N``.

    Every item with at least ``support * N`` occurrences is returned; items
    returned have an estimate of at least ``(support - error) * N``, so none
    below ``(support - error) * N`` appears.
    """
    k = int(1 / error)
    total = (df.where(F.col(column).isNotNull()).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_one", F.lit(1)))
    estimates = frequent_items(df, column, k).withColumn("_one", F.lit(1))
    return (estimates.join(F.broadcast(total), "_one")
            .where(F.col("count") >= F.lit(support - error) * F.col("n"))
            .select(F.col("item").alias(column), "count"))
