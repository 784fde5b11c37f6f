"""Column expressions used by the operators and reports."""

from tidewater.functions.dates import parse_date_any, parse_timestamp_any
from tidewater.functions.numeric import (
    is_decimal_text,
    leading_number,
    nan_to_null,
    parse_decimal,
    parse_integer,
    strip_spaces,
)
from tidewater.functions.text import (
    decode_utf8_lenient,
    decode_utf8_strict,
    key_value_pairs,
    last_value_of,
    name_key,
    pairs_to_map,
    parse_flag,
    strip_text,
)

__all__ = [
    "decode_utf8_lenient", "decode_utf8_strict", "is_decimal_text", "key_value_pairs",
    "last_value_of", "leading_number", "name_key", "nan_to_null", "pairs_to_map", "parse_date_any",
    "parse_decimal", "parse_flag", "parse_integer", "parse_timestamp_any", "strip_spaces",
    "strip_text",
]
