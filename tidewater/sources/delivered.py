"""Delivered CSV and JSON files that arrive whole, one row of ``path, body`` per file.

Files differ in column order, line ends and quality, and each one names its own columns.
Bodies are taken apart by built-in expressions, and whatever cannot be read comes back with
a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# While a body is split, these noncharacters stand for the ends of fields and records. The
# third one escapes all three where a text really holds them.
FIELD_END, RECORD_END, ESCAPE = "\ufdd1", "\ufdd2", "\ufdd3"
_ESCAPED = ((ESCAPE, ESCAPE + "0"), (FIELD_END, ESCAPE + "1"), (RECORD_END, ESCAPE + "2"))
BYTE_ORDER_MARK = "\ufeff"


def _replace(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _records(text: Column, sep: str) -> Column:
    """Records of a CSV text that are not blank, their fields still joined.

    Every quote opens or closes a quoted stretch, doubled ones both, so only every other
    piece between quotes can hold separators.
    """
    ends = [("\r\n", "\n"), ("\r", "\n"), (sep, FIELD_END), ("\n", RECORD_END)]
    pieces = F.transform(F.split(_replace(text, _ESCAPED), '"', -1), lambda piece, n: F.when(
        n % 2 == 0, _replace(piece, ends)).otherwise(piece))
    return F.filter(F.split(F.array_join(pieces, '"'), RECORD_END, -1), lambda r: r != "")


def _fields(record: Column) -> Column:
    """The fields of a record as they were before quoting."""
    def plain(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return _replace(F.when(field.startswith('"'), inner).otherwise(field),
                        [(new, old) for old, new in reversed(_ESCAPED)])
    return F.transform(F.split(record, FIELD_END, -1), plain)


def csv_records(files: DataFrame, sep: str) -> DataFrame:
    """``files`` without ``body`` but with ``record_no``, ``header``, ``fields`` and ``reason``.

    The first record of a file names its columns and the others are numbered from 1; blank
    lines do not count. ``reason`` says why a record cannot be used: it has more fields than
    the header. A file that is not UTF-8 or leaves a quote open gives one row, which has a
    reason and no record.
    """
    kept = [c for c in files.columns if c != "body"]
    text = F.col("body").cast("string")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    reason = (F.when(text.isNull(), "no content").when(~F.is_valid_utf8(text), "not valid UTF-8")
              .when(quotes % 2 == 1, "open quote"))
    whole = F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, F.lit(2), F.length(text))
                   ).otherwise(text)
    read = files.select(*kept, reason.alias("broken"),
                        F.when(reason.isNull(), _records(whole, sep)).alias("records"))
    bad = read.where("broken is not null").select(*kept, F.col("broken").alias("reason"))
    split = read.where("broken is null").select(
        *kept, _fields(F.get("records", F.lit(0))).alias("header"),
        F.posexplode("records").alias("record_no", "record")).where("record_no > 0")
    good = split.select(*kept, F.col("record_no").cast("long").alias("record_no"), "header",
                        _fields(F.col("record")).alias("fields")).withColumn(
        "reason", F.when(F.size("fields") > F.size("header"), "more fields than the header"))
    return good.unionByName(bad, allowMissingColumns=True)


def named_field(name: str, missing: tuple[str, ...]) -> Column:
    """The field below the header ``name``; absent, empty and ``missing`` ones are NULL."""
    value = F.get("fields", F.array_position("header", name).cast("int") - 1)
    return F.when(~value.isin("", *missing), value)


def json_rows(files: DataFrame, schema: str) -> DataFrame:
    """``files`` without ``body`` but with ``row`` (a struct of ``schema``) and ``reason``.

    A body must be one complete JSON array of objects. Absent keys are NULL and others are
    ignored. Any other file gives one row with a reason and no ``row``.
    """
    kept = [c for c in files.columns if c != "body"]
    text = F.col("body").cast("string")
    # inside another object, text after the array is an error
    found = F.from_json(F.concat(F.lit('{"rows":'), text, F.lit("}")),
                        f"rows array<struct<{schema}>>")["rows"]
    complete = F.is_valid_utf8(text) & F.rtrim(text, F.lit(" \t\r\n")).endswith("]")
    read = files.select(*kept, F.when(complete, found).alias("rows"))
    good = read.where("rows is not null").select(*kept, F.explode("rows").alias("row"))
    bad = read.where("rows is null").select(*kept, F.lit("not a JSON array of objects").alias("reason"))
    return good.where("row is not null").unionByName(bad, allowMissingColumns=True)
