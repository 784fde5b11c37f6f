"""Readers for raw CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Missing-value tokens that tabular tools commonly read as empty.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "n/a", "#N/A")


def check_visible(path: str) -> str:
    """Refuse paths whose last name starts with ``_`` or ``.``.

    Spark's file listing treats such names as hidden and would return an empty
    table without any error; failing loudly is better than a silent empty read.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.startswith(("_", ".")):
        raise ValueError(f"{path!r}: Spark skips file names starting with '_' or '.'; "
                         "rename the file or link it under a plain name")
    return path


def read_delimited(spark: SparkSession, path: str, sep: str = ";",
                   schema: T.StructType | str | None = None,
                   multiline: bool = False, keep_empty_text: bool = True) -> DataFrame:
    """Read a delimited text file with a header.

    Without a schema every column is read as text, so cleaning decides what is a
    number (inference would need an extra pass over the data). Doubled quotes
    escape quotes, as spreadsheet tools write them. Blank lines are skipped.
    With ``keep_empty_text`` a quoted empty field (``""``) reads as empty text
    and an unquoted empty field as NULL, which is how ``write_csv`` tells them
    apart.
    """
    check_visible(path)
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("multiLine", str(multiline).lower())
              .option("encoding", "UTF-8"))
    if keep_empty_text:
        reader = reader.option("nullValue", "\u0000")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_records(spark: SparkSession, path: str,
                      schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON arrays of objects (one array per file); an absent key is NULL.

    Pass a schema to keep a fixed column order and skip inference.
    """
    check_visible(path)
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
