"""Column expressions shared by the jobs. None of them is a UDF."""

from syncwright.functions.numbers import (
    cents,
    decimal_prefix,
    integer_prefix,
    is_js_number,
    js_number,
    valid_record_id,
)
from syncwright.functions.text import (
    JS_WHITESPACE,
    blank_to,
    trim_ws,
    utf16_length,
    utf16_longer_than,
)
from syncwright.functions.times import iso_to_utc, is_iso_datetime, updated_at_or_now

__all__ = [
    "JS_WHITESPACE",
    "blank_to",
    "cents",
    "decimal_prefix",
    "integer_prefix",
    "is_iso_datetime",
    "is_js_number",
    "iso_to_utc",
    "js_number",
    "trim_ws",
    "updated_at_or_now",
    "utf16_length",
    "valid_record_id",
]
