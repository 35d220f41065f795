"""Open records and pages of them, ordered by id.

Rows are counted per range of ids first. A page then reads only the ranges it
overlaps, so its cost does not depend on how deep it lies, and the full export
ranks every range on its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.operators.ranking import ID_LEVELS, bucketed_rank

RECORD_COLUMNS = ["id", "name", "value", "status", "updated_at"]
# Ranges that are counted at once. The first count gives each an equal share of
# the 31-bit ids, and ids beyond them one more.
RANGES = 4096
FIRST_WIDTH = 2**31 // RANGES
# Rows besides its own that a page may sort.
MOST_SORTED = 1 << 16


def open_records(store: DataFrame) -> DataFrame:
    """Store rows with ``is_open`` true (null counts as closed), unchanged."""
    return store.filter(F.col("is_open")).select(*RECORD_COLUMNS)


def open_total(store: DataFrame) -> DataFrame:
    """One row: the number of open records, zero when none."""
    return store.agg(F.count_if(F.col("is_open")).alias("total"))


def ranked_open(store: DataFrame) -> DataFrame:
    """Open records with ``rank``, their 0-based position by id."""
    return bucketed_rank(open_records(store), [], "id", "rank", levels=ID_LEVELS)


class Span(NamedTuple):
    """Neighbouring ranges of ids: their ends, the rows before and inside them."""

    low: int
    high: int
    before: int
    rows: int


def spanned(ranges: Iterable[tuple[int, int, int]], start: int, end: int) -> Span | None:
    """The ranges ``(low, high, rows)`` that hold the positions from ``start`` to
    before ``end``."""
    held, before = [], 0
    for low, high, rows in sorted(ranges):
        if before < end and before + rows > start:
            held.append(Span(low, high, before, rows))
        before += rows
    if not held:
        return None
    return Span(held[0].low, held[-1].high, held[0].before, sum(r.rows for r in held))


def _counted(rows: DataFrame, part: Column) -> list[tuple[int, int, int]]:
    """Least id, greatest id and rows of each part; there are few parts."""
    found = rows.groupBy(part).agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    return [(r.low, r.high, r.n) for r in found.collect()]


def page(store: DataFrame, page_no: int, page_size: int, *, before: int = 0, total: int | None = None) -> DataFrame:
    """Page ``page_no`` (from 1) of ``page_size`` open records, with the total.

    ``store`` may be a part of all records that is known to hold the page; then
    ``before`` counts the open records before that part, and ``total`` all of them.
    Raises ``ValueError`` when the page or its size is below 1.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    start = (page_no - 1) * page_size - before
    end = start + page_size
    rows = open_records(store)
    ranges = _counted(rows, F.expr(f"least(greatest(id div {FIRST_WIDTH}, -1), {RANGES})"))
    if total is None:
        total = sum(n for _, _, n in ranges)
    span = spanned(ranges, start, end)
    while span and span.rows > page_size + MOST_SORTED and span.low < span.high:
        width = (span.high - span.low) // RANGES + 1
        inside = _counted(rows.filter(F.col("id").between(span.low, span.high)), F.expr(f"(id - {span.low}) div {width}"))
        found = spanned(inside, start - span.before, end - span.before)
        if found.rows == span.rows:
            break
        span = found._replace(before=span.before + found.before)
    if span is None:
        found = rows.limit(0)
    else:
        found = rows.filter(F.col("id").between(span.low, span.high)) \
            .orderBy("id").offset(start - span.before).limit(page_size)
    return found.select(
        *RECORD_COLUMNS,
        F.lit(total).cast("long").alias("total"),
        F.lit(page_no).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
    )


def paged(store: DataFrame, page_size: int) -> DataFrame:
    """Every open record with the page that returns it, in one pass: the same
    rows as requesting pages 1, 2, ... until one comes back empty."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    ranked = ranked_open(store)
    return ranked.select(
        "id",
        (F.floor(F.col("rank") / F.lit(page_size)) + F.lit(1)).cast("int").alias("page"),
        "name",
        "value",
        "status",
        "updated_at",
    )
