"""Text expressions: JavaScript-compatible trimming and UTF-16 lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that JavaScript's String.prototype.trim removes: U+0009-000D
# (tab, line feed, vertical tab, form feed, carriage return), U+0020 space,
# U+00A0 no-break space, U+1680 ogham space mark, U+2000-200A (en quad to hair
# space), U+2028 line separator, U+2029 paragraph separator, U+202F narrow
# no-break space, U+205F medium mathematical space, U+3000 ideographic space and
# U+FEFF byte order mark. Spark's plain trim only removes U+0020.
JS_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u0020"
    "\u00a0"
    "\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029"
    "\u202f"
    "\u205f"
    "\u3000"
    "\ufeff"
)


def trim_ws(col: Column) -> Column:
    """Strip JavaScript white space from both ends; null stays null."""
    return F.btrim(col, F.lit(JS_WHITESPACE))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``length`` counts it.

    Spark's ``length`` counts code points, so an emoji is 1 there and 2 here.
    """
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("long")


def blank_to(col: Column, default: str) -> Column:
    """Replace null or empty text with ``default``."""
    return F.when(col.isNull() | (col == ""), F.lit(default)).otherwise(col)


def utf16_longer_than(col: Column, limit: int) -> Column:
    """``utf16_length(col) > limit`` without encoding short texts.

    A text has between one and two UTF-16 units per code point, so only texts
    whose code-point length lies in (limit/2, limit] need to be measured.
    """
    n = F.length(col)
    return (
        F.when(n > limit, F.lit(True))
        .when(n * 2 <= limit, F.lit(False))
        .otherwise(utf16_length(col) > limit)
    )
