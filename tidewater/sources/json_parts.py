"""JSON documents of any size, kept as parts that form the document when put end to end.

A document is given as small fragments with an order. Spark sorts the fragments across
tasks and each task joins its share into files of about ``PART_BYTES``, so neither the
document nor a long array inside it ever has to fit into one value or task. Files are named
in order: ``cat`` makes the document of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_BYTES = 8 << 20


def write_parts(fragments: DataFrame, path: str, order: list[str]) -> None:
    """Write the column ``fragment``, sorted by ``order``, as text files below ``path``.

    Fragments are cut between JSON tokens, since a line break follows each. One that is
    larger than ``PART_BYTES`` makes a part of its own.
    """
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str] = []
        size = 0
        for batch in batches:
            for fragment in batch["fragment"]:
                more = len(fragment.encode()) + 1
                if held and size + more > PART_BYTES:
                    yield pd.DataFrame({"value": ["\n".join(held)]})
                    held, size = [], 0
                held.append(fragment)
                size += more
        if held:
            yield pd.DataFrame({"value": ["\n".join(held)]})

    (fragments.repartitionByRange(*order).sortWithinPartitions(*order).select("fragment")
     .mapInPandas(joined, "value string").write.option("maxRecordsPerFile", 1).text(path))


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """``part, text`` of the files below ``path``, numbered from 1 in order of name.

    File names hold the number of the task and of the file within the task.
    """
    number = [F.regexp_extract("_metadata.file_name", r"^part-(\d+)-.*-c(\d+)\.", n).cast("long")
              for n in (1, 2)]
    files = (spark.read.text(path, wholetext=True)
             .select(number[0].alias("task"), number[1].alias("file"), F.col("value").alias("text"))
             .where("text != ''"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.count(F.lit(1)).alias("files")).select(
        "task", F.coalesce(F.sum("files").over(before), F.lit(0)).alias("earlier"))
    return files.join(tasks, "task").select((F.col("earlier") + F.col("file") + 1).alias("part"), "text")
