"""Running aggregates in a log's order, without one task per key.

A running maximum or product ordered by a sequence number is a prefix scan. A
plain window over a whole key would place every row of a hot key (or, with no
key, the whole log) in one task. Instead the order column is cut into chunks
of ``chunk_span`` consecutive values:

1. each (key, chunk) is reduced to one total;
2. a window over those totals gives the carry from earlier chunks of the key
   (one row per chunk, so even a hot key's carry table is small);
3. a window inside each (key, chunk) gives the local running value, and the
   carry is folded in.

Chunks are a pure function of the order value, so reruns after an executor
loss place every row in the same chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SPAN = 1 << 20

_AGGS = {"max": F.max, "min": F.min, "product": F.product, "sum": F.sum}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind == "product":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry * local)
    return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)


def running_aggregate(df: DataFrame, order_col: str, value_col: str, kind: str, out_col: str,
                      keys: list[str] | None = None, inclusive: bool = True,
                      chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Add ``out_col``: ``kind`` of ``value_col`` over earlier rows of the same keys.

    Rows are ordered by ``order_col`` (a unique integer such as a log sequence
    number). ``inclusive`` includes the row itself. NULL values are skipped;
    with no earlier value the result is NULL.
    """
    keys = list(keys or [])
    agg = _AGGS[kind]
    chunk = "__chunk"
    chunked = df.withColumn(chunk, F.floor(F.col(order_col) / F.lit(chunk_span)).cast("long"))
    totals = chunked.groupBy(*keys, chunk).agg(agg(value_col).alias("__total"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*keys, chunk, agg("__total").over(before).alias("__carry"))
    end = 0 if inclusive else -1
    inside = (Window.partitionBy(*keys, chunk).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, end))
    local = chunked.withColumn("__local", agg(value_col).over(inside))
    joined = local.join(carries, [*keys, chunk], "left")
    return (joined.withColumn(out_col, _combine(kind, F.col("__carry"), F.col("__local")))
            .drop(chunk, "__carry", "__local"))
