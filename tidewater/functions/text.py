"""Text expressions: byte decoding, line and pair splitting, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it, in code point order: tab, line
# feed, vertical tab, form feed, carriage return, the separators U+001C-U+001F,
# space, next line U+0085, no-break space U+00A0, ogham space U+1680, the spaces
# U+2000-U+200A, line and paragraph separators U+2028-U+2029, narrow no-break
# space U+202F, medium mathematical space U+205F and ideographic space U+3000.
UNICODE_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                      "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                      "\u2028\u2029\u202f\u205f\u3000")

# Line ends: CRLF, a lone CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# While undecodable bytes are dropped, U+FDD0 escapes itself and genuine U+FFFD.
_ESCAPE = "\ufdd0"
_REPLACEMENT = "\ufffd"
_ESCAPED = ((_ESCAPE, _ESCAPE + "0"), (_REPLACEMENT, _ESCAPE + "1"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Trim white space from both ends, Unicode spaces included."""
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def decode_utf8_lenient(c: Column | str) -> Column:
    """Decode UTF-8 bytes, dropping every byte that is not valid UTF-8.

    Spark marks invalid sequences with U+FFFD; genuine U+FFFD characters are
    escaped first so that only the marks are removed.
    """
    text = _col(c).cast("string")
    for plain, escaped in _ESCAPED:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    text = F.replace(F.make_valid_utf8(text), F.lit(_REPLACEMENT), F.lit(""))
    for plain, escaped in reversed(_ESCAPED):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def decode_utf8_strict(c: Column | str) -> Column:
    """Decode UTF-8 bytes, failing the task on any invalid byte."""
    return F.validate_utf8(_col(c).cast("string"))


def key_value_pairs(block: Column | str) -> Column:
    """Array of (k, v) structs from the ``key::value`` lines of a text block.

    Lines without ``::`` are skipped; only the first ``::`` splits; key and
    value are trimmed; pair order follows the lines.
    """
    lines = F.split(_col(block), LINE_BREAK, -1)
    with_sep = F.filter(lines, lambda line: line.contains("::"))
    return F.transform(
        with_sep,
        lambda line: F.struct(
            strip_text(F.substring_index(line, "::", 1)).alias("k"),
            strip_text(F.regexp_replace(line, r"(?s)^.*?::", "")).alias("v"),
        ),
    )


def last_value_of(pairs: Column, key: str) -> Column:
    """The value of the last pair with key ``key`` (a later repeat wins), else NULL."""
    matching = F.filter(pairs, lambda p: p["k"] == F.lit(key))
    return F.try_element_at(matching, F.lit(-1))["v"]


def pairs_to_map(pairs: Column) -> Column:
    """Map of every key to its last value, in the order of those last values."""
    last_of_key = F.filter(
        pairs,
        lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs) - i - 1),
                               lambda q: q["k"] == p["k"]),
    )
    return F.map_from_entries(last_of_key)


def name_key(c: Column | str) -> Column:
    """A matching key that ignores case, surrounding white space and Unicode form."""
    from tidewater.functions.unicode import nfc
    return F.lower(strip_text(nfc(_col(c))))


def parse_flag(c: Column | str) -> Column:
    """True exactly when the trimmed text is ``true`` in any case."""
    return F.coalesce(F.lower(strip_text(_col(c))) == "true", F.lit(False))
