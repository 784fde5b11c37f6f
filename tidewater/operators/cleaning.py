"""Row cleaning: drop empty rows, coerce numbers, fill missing values.

All three are narrow transformations (no shuffle) built from column
expressions, so they fuse into the scan's generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.numeric import parse_decimal


def _is_blank(df: DataFrame, name: str) -> Column:
    """NULL, or empty text for string columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def drop_empty_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows whose columns are all NULL or empty text."""
    columns = columns or df.columns
    all_blank = reduce(lambda a, b: a & b, [_is_blank(df, c) for c in columns])
    return df.where(~all_blank)


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse text columns as doubles; text that is not a decimal number is NULL."""
    return df.withColumns({c: parse_decimal(F.col(c)) for c in columns})


def fill_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace every missing value with zero: 0 in numbers, '0' in text, false in flags.

    Empty text counts as missing.
    """
    columns = columns or df.columns
    filled = {}
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.StringType):
            filled[name] = F.when(c.isNull() | (c == ""), F.lit("0")).otherwise(c)
        elif isinstance(dtype, T.BooleanType):
            filled[name] = F.coalesce(c, F.lit(False))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            filled[name] = F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(dtype)).otherwise(c)
        elif isinstance(dtype, T.NumericType):
            filled[name] = F.coalesce(c, F.lit(0).cast(dtype))
    return df.withColumns(filled)


def with_constants(df: DataFrame, values: dict[str, tuple[object, str]]) -> DataFrame:
    """Add or overwrite columns with a constant (or NULL) of a given type.

    ``values`` maps a column to ``(value, spark_type)``, e.g. ``{"explicit": (None, "string")}``.
    """
    return df.withColumns({c: F.lit(v).cast(t) for c, (v, t) in values.items()})


def update_where(df: DataFrame, column: str, predicate: Column, new_value: Column) -> DataFrame:
    """Rewrite ``column`` to ``new_value`` on rows where ``predicate`` is true.

    A NULL predicate leaves the row unchanged, as a SQL ``UPDATE ... WHERE`` does.
    """
    return df.withColumn(column, F.when(F.coalesce(predicate, F.lit(False)), new_value)
                         .otherwise(F.col(column)))
