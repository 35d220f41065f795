"""Number expressions with JavaScript parsing rules, written as Spark SQL.

Spark's own string-to-double cast accepts ``1d``, ``inf`` and ``NaN`` and rejects
``0x10``, and its integer cast rejects ``1.9``; the sync rules need JavaScript's
``Number``, ``parseInt`` and ``parseFloat`` instead. Every function here expects
text that has already been trimmed with :func:`syncwright.functions.trim_ws`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JavaScript decimal literal: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_LITERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The same, as a leading prefix of longer text (what parseFloat reads).
DECIMAL_PREFIX = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
# An unsigned hexadecimal, octal or binary integer literal (0x.., 0o.., 0b..).
RADIX_LITERAL = r"^0([xX][0-9a-fA-F]+|[oO][0-7]+|[bB][01]+)$"
# A leading integer: optional sign and digits (what parseInt reads).
INTEGER_PREFIX = r"^[+-]?\d+"
# A record id as the lenient sync accepts it: optional plus sign and digits.
RECORD_ID = r"^\+?\d+$"

INT32_MAX = 2147483647


def _fold_digits(digits: Column, base: float) -> Column:
    """Fold an array of digit characters into a double in a fixed base.

    The lambdas see only their own arguments; a single digit always fits in
    ``conv``, which would overflow on the whole literal under ANSI mode.
    """
    values = F.transform(digits, lambda d: F.conv(d, 16, 10).cast("double"))
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc * F.lit(base) + v)


def _radix_value(text: Column) -> Column:
    """Value of a 0x/0o/0b literal as a double, digit by digit."""
    marker = F.lower(F.substring(text, 2, 1))
    digits = F.split(F.lower(F.substring(text, 3, 1 << 30)), "")
    return (
        F.when(marker == "x", _fold_digits(digits, 16.0))
        .when(marker == "o", _fold_digits(digits, 8.0))
        .otherwise(_fold_digits(digits, 2.0))
    )


def is_js_number(text: Column) -> Column:
    """Whether the text is a JavaScript number literal; null for null."""
    return text.rlike(DECIMAL_LITERAL) | text.rlike(RADIX_LITERAL)


def js_number(text: Column) -> Column:
    """``Number(text) || 0``: the text as a JavaScript number literal, else 0.

    Accepts a signed decimal literal with optional fraction and exponent, or an
    unsigned 0x/0o/0b integer. Null, empty, ``NaN`` and anything else give 0,
    and so does negative zero. Overflowing literals give infinity.
    """
    parsed = (
        F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))
        .when(text.rlike(RADIX_LITERAL), _radix_value(text))
    )
    # Adding 0.0 turns negative zero into zero; null (NaN in JavaScript) is 0.
    return F.coalesce(parsed, F.lit(0.0)) + F.lit(0.0)


def integer_prefix(text: Column) -> Column:
    """``parseInt``: the leading signed integer of the text, null when none.

    Returned as a double so that ids beyond the 64-bit range still compare.
    """
    digits = F.regexp_extract(text, INTEGER_PREFIX, 0)
    return F.when(digits != "", digits.try_cast("double"))


def decimal_prefix(text: Column) -> Column:
    """``parseFloat``: the longest leading decimal literal, null when none."""
    digits = F.regexp_extract(text, DECIMAL_PREFIX, 0)
    return F.when(digits != "", digits.try_cast("double"))


def valid_record_id(text: Column) -> Column:
    """The record id of trimmed text when it is ``+``-optional digits worth
    1 to 2,147,483,647; null otherwise (leading zeros are allowed)."""
    as_number = F.when(text.rlike(RECORD_ID), text.try_cast("decimal(38,0)"))
    return F.when(
        (as_number >= 1) & (as_number <= INT32_MAX), as_number.cast("long")
    )


def cents(value: Column) -> Column:
    """Round a double half-up to cents as ``decimal(10,2)``; null when the
    rounded value does not fit (|v| reaches 10^8), or for NaN and infinity.

    Spark converts a double through its shortest decimal representation, so
    1.005 rounds to 1.01 as it does when the literal is read as text.
    """
    return value.try_cast("decimal(10,2)")
