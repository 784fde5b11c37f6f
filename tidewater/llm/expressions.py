"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are maximal runs of anything but ASCII white space.
WHITE_SPACE = " \t\n\x0b\f\r"
_GAP = "[ \\t\\n\\x0B\\f\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def total(values: Column) -> Column:
    """Sum of an array of longs; 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are one of ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")
