"""Number parsing expressions.

All of these are built-in column expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, allowing
# surrounding white space: 12, -3, 12.0, .5, 1e3, +2.5E-4. Words such as NaN,
# inf or n/a, and suffixed forms such as 12d, do not match.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An integer: an optional sign and digits, allowing surrounding white space.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (tabs and line breaks too)."""
    return F.trim(_col(c), F.lit(ASCII_WHITESPACE))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number as defined by DECIMAL_PATTERN."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Text to double; anything that is not a decimal number becomes NULL.

    Spark's own cast accepts forms such as ``1d`` or ``NaN``; the pattern check
    rejects them first so only plain decimal numbers survive.
    """
    c = _col(c)
    return F.when(is_decimal_text(c), strip_spaces(c).try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Text to long for a sign and digits; other text (or overflow) becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), strip_spaces(c).try_cast("long"))


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as a missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def leading_number(c: Column | str) -> Column:
    """The number formed by the text's leading digits, 0 if it has none.

    NULL stays NULL, so averages skip it: ``'45'`` gives 45, ``'> 89'`` and
    ``''`` give 0.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"^(\d+)", 1)
    return F.when(c.isNotNull(),
                  F.when(digits == "", F.lit(0.0)).otherwise(digits.try_cast("double")))
